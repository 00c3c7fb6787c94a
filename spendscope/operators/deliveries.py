"""Reports that set shipments beside the orders they belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.functions import parse_created_date, sum0

_KEYS = ["purchase_order_id", "product_id"]


def received_items(shipments: DataFrame) -> DataFrame:
    """One row for each item of every shipment that has arrived."""
    arrived = shipments.where(F.col("received_at").isNotNull())
    items = arrived.select("shipment_id", "purchase_order_id", F.col("received_at").cast("timestamp_ntz").alias("received_at"), F.explode("items").alias("item"))
    return items.select("shipment_id", "purchase_order_id", "item.product_id", "item.quantity", "received_at")


def order_fulfilment(lines: DataFrame, received: DataFrame) -> DataFrame:
    """Per order and SKU: the quantity ordered, arrived and still owed.

    ``lines`` are those of the latest order versions, ``received`` comes from
    :func:`received_items`. Both are summed up before they meet.
    """
    ordered = lines.dropna(subset=_KEYS).groupBy(*_KEYS).agg(
        F.max("status").alias("status"), sum0("quantity").cast("double").alias("ordered_quantity")
    )
    arrived = received.dropna(subset=_KEYS).groupBy(*_KEYS).agg(
        sum0("quantity").cast("double").alias("received_quantity"), F.max("received_at").alias("last_received_at")
    )
    got = F.coalesce("received_quantity", F.lit(0.0))
    return ordered.join(arrived, _KEYS, "left").select(
        *_KEYS, "status", "ordered_quantity", got.alias("received_quantity"),
        F.greatest(F.col("ordered_quantity") - got, F.lit(0.0)).alias("open_quantity"), "last_received_at",
    )


def unordered_items(fulfilment: DataFrame, received: DataFrame) -> DataFrame:
    """Received items that no order line asks for, those without order or SKU included."""
    return received.join(fulfilment.select(*_KEYS), _KEYS, "left_anti")


def supplier_delivery(documents: DataFrame, shipments: DataFrame) -> DataFrame:
    """Per supplier: shipments, mean days from order to arrival, and the share that came on time.

    ``documents`` are the latest order versions. Shipments of cancelled orders
    count only if they arrived. One is due if it has a promised time and arrived, or
    was promised before the latest arrival of all; so an overdue one that is still
    missing counts as late.
    """
    orders = documents.dropna(subset=["purchase_order_id", "supplier_id"]).select(
        "purchase_order_id", "supplier_id", "status", parse_created_date(F.col("created_date")).alias("created_date")
    )
    as_of = shipments.agg(F.max("received_at").alias("as_of"))
    arrived, promised = F.col("received_at").isNotNull(), F.col("promised_at").isNotNull()
    due = promised & (arrived | F.coalesce(F.col("promised_at") < F.col("as_of"), F.lit(False)))
    in_time = due & F.coalesce(F.col("received_at") <= F.col("promised_at"), F.lit(False))
    days = F.datediff(F.col("received_at").cast("date"), F.col("created_date").cast("date"))
    return (
        shipments.join(orders, "purchase_order_id")
        .where(arrived | ~F.coalesce(F.col("status") == "Cancelled", F.lit(False)))
        .crossJoin(F.broadcast(as_of))
        .groupBy("supplier_id")
        .agg(
            F.count(F.lit(1)).alias("shipment_count"),
            F.avg(F.when(arrived, days)).alias("mean_lead_days"),
            F.count_if(due).alias("due_count"),
            F.try_divide(100.0 * F.count_if(in_time), F.count_if(due)).alias("on_time_pct"),
        )
    )
