"""Exact copies, found with a Bloom filter so that only possible copies are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.session import materialize

# A repeated text has 16 bits of room, up to a filter of 256 MB.
_ROOM = 16
_MOST_BITS = 1 << 31
_SEEDS = (0, 1)


def normal_text(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _bits(hashed: Column, filter_bits: int) -> list[Column]:
    """The places in the filter that a hashed digest sets, one for each hash function."""
    return [F.pmod(F.xxhash64(hashed, F.lit(seed)), F.lit(filter_bits)) for seed in _SEEDS]


def repeated_filter(rows: DataFrame, digest: str, filter_bits: int | None = None) -> tuple[DataFrame, int]:
    """The first pass: a Bloom filter of the digests that occur more than once, and its size in bits.

    Rows are counted by a 64-bit hash of their digest, the only thing of them that
    is shuffled. What occurs once never enters the filter, so it takes no room
    there. The filter is a table of 4 KB bitmaps (``bucket``, ``bitmap``). It grows
    with the number of repeated digests up to 256 MB, room for 134 million of them.
    Beyond that, more rows count as possible copies, and results stay the same.
    """
    hashes = rows.select(F.xxhash64(digest).alias("hash"))
    repeated = materialize(hashes.groupBy("hash").count().where("count > 1").select("hash"), "repeated_hashes")
    if filter_bits is None:
        filter_bits = min(_MOST_BITS, max(1 << 15, 1 << (_ROOM * repeated.count() - 1).bit_length()))
    places = repeated.select(F.explode(F.array(*_bits(F.col("hash"), filter_bits))).alias("place"))
    bitmaps = places.groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bitmap")
    )
    return materialize(bitmaps, "repeated_digests"), filter_bits


def possible_copies(rows: DataFrame, digest: str, filter_bits: int | None = None) -> DataFrame:
    """Adds ``possible_copy``: false only for rows whose digest surely occurs once."""
    bitmaps, filter_bits = repeated_filter(rows, digest, filter_bits)
    bitmaps = F.broadcast(bitmaps)
    maybe = F.lit(True)
    for n, place in enumerate(_bits(F.xxhash64(digest), filter_bits)):
        bitmap = bitmaps.select(F.col("bucket").alias(f"_bucket{n}"), F.col("bitmap").alias(f"_bitmap{n}"))
        rows = rows.withColumn(f"_place{n}", place)
        rows = rows.join(bitmap, F.bitmap_bucket_number(f"_place{n}") == F.col(f"_bucket{n}"), "left")
        position = F.bitmap_bit_position(f"_place{n}")
        byte = F.substring(f"_bitmap{n}", (position / 8).cast("int") + 1, F.lit(1))
        value = F.conv(F.hex(byte), 16, 10).cast("int")
        is_set = F.call_function("shiftright", value, (position % 8).cast("int")).bitwiseAND(F.lit(1)) == 1
        maybe = maybe & F.coalesce(is_set, F.lit(False))
    own = [f"_{name}{n}" for n in range(len(_SEEDS)) for name in ("bucket", "bitmap", "place")]
    return rows.withColumn("possible_copy", maybe).drop(*own)


def label_copies(
    rows: DataFrame, digest: str, key: str = "doc_id", filter_bits: int | None = None
) -> DataFrame:
    """Adds ``keep_id``, ``group_size`` and ``kept`` to every row.

    Rows with equal ``digest`` are copies; the one with the smallest ``key`` is
    kept. Only rows that pass the filter of repeated digests are shuffled. All
    others are the only ones of their kind and pass straight through. ``rows`` is
    read several times, so it should be a written table.

    A row without key is kept only where its whole group has none. Rows that
    repeat the smallest key are all marked as kept. Columns named like the added
    ones are replaced.
    """
    rows = possible_copies(rows.drop("keep_id", "group_size", "kept"), digest, filter_bits)
    single = rows.where(~F.col("possible_copy")).select(
        "*", F.col(key).alias("keep_id"), F.lit(1).cast("long").alias("group_size")
    )
    maybe = rows.where("possible_copy")
    groups = maybe.groupBy(F.col(digest).alias("_digest")).agg(
        F.min(key).alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    # Only between plain tables does Spark split the partition of a very large group in a join.
    groups = materialize(groups, "copy_groups")
    several = maybe.join(groups, F.col(digest) == F.col("_digest")).drop("_digest")
    return (
        single.unionByName(several)
        .withColumn("kept", F.col(key).eqNullSafe(F.col("keep_id")))
        .drop("possible_copy")
    )


def drop_copies(
    docs: DataFrame, key: str = "doc_id", text: str = "text", filter_bits: int | None = None
) -> DataFrame:
    """One whole row for each text that is equal after normalising white space.

    The row with the smallest key stays (a row without key only if all have none;
    of rows that share that key, one). Texts known to be unique never leave their
    task; possible copies are combined before they are shuffled. The columns are
    those of ``docs``.
    """
    digest = F.unhex(F.sha2(normal_text(F.col(text)), 256))
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"), digest.alias("digest"))
    rows = possible_copies(rows, "digest", filter_bits)
    single = rows.where(~F.col("possible_copy")).select("row.*")
    order = F.struct(F.col(f"row.`{key}`").isNull(), F.col(f"row.`{key}`"))
    several = rows.where("possible_copy").groupBy("digest").agg(F.min_by("row", order).alias("row"))
    return single.unionByName(several.select("row.*"))
