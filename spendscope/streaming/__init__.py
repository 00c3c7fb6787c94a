"""Structured Streaming jobs: continuous ingest, upsert and live KPIs."""
