"""A hash tree over a table: one root for all rows, and for each row the proof that it belongs to it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.operators.running import running_totals
from spendscope.session import materialize

ARITY = 8
# Nodes that one window holds at most. Runs of siblings never cross its borders.
_BLOCK = ARITY**3


def row_hash(*columns: Column) -> Column:
    """The SHA-256 of a row: each value with its length in bytes before it, ``-`` for null."""
    texts = [column.cast("string") for column in columns]
    parts = [F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Adds the digests before and after each node of a run, and to the first node of a run its parent's."""
    order = Window.partitionBy("tree", F.floor(F.col("place") / _BLOCK)).orderBy("place")
    slot = F.col("place") % ARITY
    length = F.least(F.lit(ARITY), F.col("n") - F.col("place") + slot)
    steps = range(1, ARITY)
    before = [F.when(slot >= k, F.lag("node", k).over(order)).otherwise("") for k in reversed(steps)]
    after = [F.when(slot + k < length, F.lead("node", k).over(order)).otherwise("") for k in steps]
    nodes = nodes.withColumns({"left": F.concat(*before), "right": F.concat(*after)})
    return nodes.withColumn("parent", F.when((slot == 0) & (F.col("n") > 1), F.sha2(F.concat("node", "right"), 256)))


def _climb(leaves: DataFrame, name: str) -> list[DataFrame]:
    """All levels of the trees over ``leaves`` (tree, place, n, node), lowest first."""
    most = leaves.agg(F.max("n")).first()[0] or 0
    levels, nodes = [], leaves
    while True:
        levels.append(materialize(_with_siblings(nodes), name))
        if most <= 1:
            return levels
        most = -(-most // ARITY)
        nodes = levels[-1].where("parent is not null").select(
            "tree",
            F.floor(F.col("place") / ARITY).alias("place"),
            F.ceil(F.col("n") / ARITY).alias("n"),
            F.col("parent").alias("node"),
        )


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Adds to the lowest level what ``tops`` has for each tree, with ``steps`` from the leaf upwards."""
    tops = tops.withColumn("place", F.lit(-1).cast("long"))
    names = [name for name in tops.columns if name not in ("tree", "place", "steps")]
    above = tops
    for level in reversed(levels):
        upper = above.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), "steps", *names)
        up = F.when(F.col("n") == 1, F.lit(-1)).otherwise(F.floor(F.col("place") / ARITY))
        joined = level.join(upper, F.col("tree").eqNullSafe(F.col("_tree")) & (up == F.col("_place")))
        step = F.when(F.col("n") > 1, F.array(F.struct("left", "right"))).otherwise(F.array())
        found = joined.withColumn("steps", F.concat(step, "steps"))
        above = found.select("tree", "place", "steps", *names).unionByName(tops)
    return found


def prove_rows(rows: DataFrame, leaf: str, tree: str, key: str) -> DataFrame:
    """Adds ``subroot``, ``root`` and ``steps`` to every row of a table.

    The rows of each ``tree`` value, in order of ``key`` (nulls first), are the
    leaves of one tree. Runs of eight neighbours share a parent, which hashes
    their digests; the last run may be shorter. The top of each tree is its
    ``subroot``, and the subroots in order of ``tree`` (nulls first) are the leaves
    of a last tree with the ``root`` on top. ``steps`` has for each level, from the
    leaf to the root, the digests ``left`` and ``right`` of a node in its run.

    Siblings come from lag and lead columns over blocks of at most 512 nodes, so
    no task holds a whole tree, however large. Only the height of the trees is
    known to the driver. Rows that repeat a key are ordered by their digest.
    Columns named like the added ones are replaced; an empty table stays empty.
    """
    rows = rows.drop("subroot", "root", "steps")
    own = rows.select(
        F.col(tree).cast("string").alias("tree"),
        F.col(key).alias("key"),
        F.col(leaf).alias("node"),
        F.struct(*[F.col(f"`{name}`") for name in rows.columns]).alias("row"),
        F.lit(1).cast("long").alias("one"),
        F.monotonically_increasing_id().alias("tie"),  # lets equal rows go to different tasks
    )
    placed = running_totals(own, [F.col("key"), F.col("node"), F.col("tie")], ["one"], ["tree"], "hash_tree_places")
    leaves = placed.select("tree", (F.col("one_running") - 1).alias("place"), F.col("one_total").alias("n"), "node", "row")
    levels = _climb(leaves, "hash_tree_levels")

    tops = reduce(DataFrame.union, [level.where("n = 1").select("tree", "node") for level in levels])
    tops = running_totals(tops.withColumn("one", F.lit(1).cast("long")), [F.col("tree")], ["one"], (), "hash_tree_tops")
    tops = tops.select(
        F.lit("").alias("tree"), (F.col("one_running") - 1).alias("place"), F.col("one_total").alias("n"),
        "node", F.col("tree").alias("own"),
    )
    crown = _climb(tops, "hash_tree_crown")
    root = crown[-1].where("n = 1").select(
        "tree", F.col("node").alias("root"), F.array().cast("array<struct<left:string,right:string>>").alias("steps")
    )
    subroots = _descend(crown, root).select(F.col("own").alias("tree"), F.col("node").alias("subroot"), "root", "steps")
    proven = _descend(levels, materialize(subroots, "hash_tree_subroots"))
    return proven.select("row.*", "subroot", "root", "steps")


def proof_hash(steps: Column) -> Column:
    """The SHA-256 of all digests that a proof consists of, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(steps, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def folded_root(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and the digests of its proof lead to; the true one only for an unchanged row."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))
