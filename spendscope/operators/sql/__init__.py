"""DuckDB reference SQL for the reports, over the landed tables as views.

Each report has its own file, named after the report. They all read a
``lines`` relation (lines.sql) built from a ``documents`` relation: the landed
documents by default, the JSON deliveries for envelope ingest, or the latest
version of each order for the version-aware tables. The SQL states the
reports' rules directly (joins back to the lines, per-SKU windows), so it is
an independent statement of each result, not a copy of the Spark plans.
"""

from __future__ import annotations

from importlib import resources

_DOCUMENT_SOURCES = {
    "ingest_order_envelopes": "delivered",
    "streaming_envelope_ingest": "delivered",
    "latest_order_lines": "latest_landed",
    "price_in_force": "latest_landed",
    "order_fulfilment": "latest_landed",
    "supplier_delivery": "latest_landed",
    "upsert_order_deliveries": "latest_all",
    "streaming_order_upsert": "latest_all",
}

# Streaming jobs end in the same table as a batch report.
_SAME_AS = {
    "ingest_order_envelopes": "clean_purchase_orders",
    "latest_order_lines": "clean_purchase_orders",
    "upsert_order_deliveries": "clean_purchase_orders",
    "streaming_order_ingest": "clean_purchase_orders",
    "streaming_envelope_ingest": "clean_purchase_orders",
    "streaming_order_upsert": "clean_purchase_orders",
    "streaming_monthly_spend": "monthly_spend_trend",
    "streaming_spend_totals": "spend_totals",
    "streaming_pending_rate": "pending_rate",
    "streaming_best_price": "best_price_per_sku",
}

_PARTS = {"lines", "landed_documents", "delivered_documents", "latest_documents"}


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()


def _documents(kind: str) -> str:
    landed = _text("landed_documents")
    if kind == "landed":
        return landed
    if kind == "delivered":
        return _text("delivered_documents")
    if kind == "latest_landed":
        return _text("latest_documents").replace("(LANDED)", f"({landed})")
    both = f"SELECT * FROM ({landed})\nUNION ALL\nSELECT * FROM ({_text('delivered_documents')})"
    return _text("latest_documents").replace("(LANDED)", f"({both})")


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def compose(name: str) -> str:
    """Full SQL of report ``name`` over the landed tables as views."""
    body = _strip_comments(_text(_SAME_AS.get(name, name)))
    prefix = (
        f"WITH documents AS ({_strip_comments(_documents(_DOCUMENT_SOURCES.get(name, 'landed')))}),\n"
        f"lines AS ({_strip_comments(_text('lines'))})"
    )
    if body.upper().startswith("WITH "):
        return f"{prefix},\n{body[5:]}"
    return f"{prefix}\n{body}"


def report_names() -> list[str]:
    files = [p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    names = sorted(n for n in files if n not in _PARTS)
    return sorted(set(names) | set(_SAME_AS))


def reference_sql() -> dict[str, str]:
    return {name: compose(name) for name in report_names()}
