"""Small invented inputs for the tests, built as landed documents or JSON deliveries."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from spendscope.schema import LANDED_DOCUMENT_SCHEMA
from spendscope.sources.documents import conform_documents, envelope_documents

LANDED = dt.datetime(2024, 5, 1, 8, 0, 0)


def envelope_frame(spark: SparkSession, bodies: list[str], names: list[str] | None = None,
                   landed: list[dt.datetime] | None = None) -> DataFrame:
    names = names or [f"inbound/file-{i:03d}.json" for i in range(len(bodies))]
    landed = landed or [LANDED + dt.timedelta(hours=i) for i in range(len(bodies))]
    return spark.createDataFrame(
        list(zip(names, landed, bodies)), "file_name string, landed_at timestamp_ntz, body string"
    )


def documents_from_json(spark: SparkSession, payload: dict | str, name: str = "inbound/golden.json") -> DataFrame:
    body = payload if isinstance(payload, str) else json.dumps(payload)
    return envelope_documents(envelope_frame(spark, [body], [name]))


def item(product_id, description, quantity, unit_price, net_value, material_group="M1", unit="EA"):
    return {
        "product_id": product_id,
        "description": description,
        "quantity": quantity,
        "unit": unit,
        "unit_price": unit_price,
        "net_value": net_value,
        "material_group": material_group,
    }


def order(po, created, supplier, items, status="Completed", plant="PL1", group="PG1"):
    return {
        "purchase_order_id": po,
        "created_date": created,
        "status": status,
        "supplier_id": supplier,
        "plant": plant,
        "purchasing_group": group,
        "items": items,
    }


def landed_documents(spark: SparkSession, orders: list[dict], feed_file: str = "po-feed-20240501-00.json",
                     landed: dt.datetime = LANDED) -> DataFrame:
    """Orders as rows of the landed-document table, text leaves as given (numbers become text)."""

    def text(v):
        return None if v is None else str(v)

    rows = []
    for pos, o in enumerate(orders):
        items = o.get("items")
        rows.append(
            (
                text(o.get("purchase_order_id")),
                text(o.get("created_date")),
                text(o.get("status")),
                text(o.get("supplier_id")),
                text(o.get("plant")),
                text(o.get("purchasing_group")),
                None if items is None else [tuple(text(i.get(f)) for f in
                                                  ["product_id", "description", "quantity", "unit",
                                                   "unit_price", "net_value", "material_group"]) for i in items],
                o.get("feed_file", feed_file),
                o.get("feed_pos", pos),
                o.get("landed_at", landed),
            )
        )
    return conform_documents(spark.createDataFrame(rows, LANDED_DOCUMENT_SCHEMA))


# The nine-line purchase-order fixture whose answers can be worked out by hand.
GOLDEN = {
    "purchase_orders": [
        order("PO1", "2024-01-10", "S2", [item("A", "Bolt", 10, 10, 100), item("B", "Pump", 2, 50, 100, "M2")]),
        order("PO2", "2024-02-05", "S1", [item("A", "Bolt", "20", 10, 200), item("C", "Tape", 10, 5, 50)],
              status="Pending"),
        order("PO3", "2024-03-15", "S3", [item("A", "Bolt", 10, 20, 200), item("C", "Tape", 10, 10, 100)],
              plant="PL2", group="PG2"),
        order("PO4", "2024-03-31", "S2", [item("B", "Pump", 2, 40, 80, "M2"), item("D", "Seal", 1, 50, 50, "M2")],
              status="Pending", group="PG2"),
        order("PO5", "2024-04-01", "S2", [item("B", "Pump", 2, 60, 120, "M2")], status="pending"),
        order("PO6", "2024-04-02", "S4", [], status="Pending", plant="PL2", group="PG2"),
    ],
    "count": 6,
}
