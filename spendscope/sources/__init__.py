"""Readers and writers: landed documents, JSON envelopes, CSV and JSON exports."""
