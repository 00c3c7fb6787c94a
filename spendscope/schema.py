"""Column names and types of the raw documents and the typed line table."""

from __future__ import annotations

from pyspark.sql import types as T

# Header fields of a purchase-order document, in document order.
HEADER_FIELDS = [
    "purchase_order_id",
    "created_date",
    "status",
    "supplier_id",
    "plant",
    "purchasing_group",
]

# Fields of one order item, in document order.
ITEM_FIELDS = [
    "product_id",
    "description",
    "quantity",
    "unit",
    "unit_price",
    "net_value",
    "material_group",
]

MEASURES = ["quantity", "unit_price", "net_value"]

ITEM_TYPE = T.StructType([T.StructField(f, T.StringType()) for f in ITEM_FIELDS])

# A landed order document: every leaf is text so one bad value cannot spoil a record.
DOCUMENT_FIELDS = [T.StructField(f, T.StringType()) for f in HEADER_FIELDS] + [
    T.StructField("items", T.ArrayType(ITEM_TYPE)),
]
DOCUMENT_TYPE = T.StructType(DOCUMENT_FIELDS)

# The landed table adds where and when each document arrived.
LANDED_DOCUMENT_SCHEMA = T.StructType(
    DOCUMENT_FIELDS
    + [
        T.StructField("feed_file", T.StringType()),
        T.StructField("feed_pos", T.LongType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

MONEY = T.DecimalType(18, 4)

# The fourteen report columns of the line table, in their fixed order.
LINE_COLUMNS = [
    ("purchasing_group", T.StringType()),
    ("plant", T.StringType()),
    ("material_group", T.StringType()),
    ("description", T.StringType()),
    ("supplier_id", T.StringType()),
    ("product_id", T.StringType()),
    ("quantity", MONEY),
    ("unit_price", MONEY),
    ("net_value", MONEY),
    ("month", T.StringType()),
    ("unit", T.StringType()),
    ("purchase_order_id", T.StringType()),
    ("created_date", T.TimestampNTZType()),
    ("status", T.StringType()),
]
LINE_NAMES = [n for n, _ in LINE_COLUMNS]

# Position of a line in landing order: file, document in the file, item in the document.
ORDER_COLUMNS = [
    ("feed_file", T.StringType()),
    ("feed_pos", T.LongType()),
    ("item_pos", T.IntegerType()),
]
ORDER_NAMES = [n for n, _ in ORDER_COLUMNS]

LINES_SCHEMA = T.StructType([T.StructField(n, t) for n, t in LINE_COLUMNS + ORDER_COLUMNS])
LINES_NAMES = LINE_NAMES + ORDER_NAMES

CSV_LINES_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in LINE_NAMES])
