"""Finds the largest groups of items that enough orders hold."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import functions as F


def largest_groups(orders: Iterable[tuple[Iterable[int], int]], least: int) -> list[list[int]]:
    """All groups that orders numbering ``least`` or more hold, and that are part of no larger such group.

    ``orders`` has different sets of items, each with the number of its orders. A
    group grows by one item after the other, from the rarest on. Items that all of its
    orders share join it at once, and a search that can only end within a group
    already found is left out. So a long list that many orders repeat is one step,
    and its countless parts are never listed.
    """
    found, holders = [], defaultdict(int)  # holders: for each item a bit for every group found that has it
    todo = [((), [(frozenset(items), n) for items, n in orders], None)]
    while todo:
        group, rows, later = todo.pop()
        if later is not None:
            later, merged = frozenset(later[0][later[1] :]), Counter()
            for items, n in rows:
                merged[items & later] += n
            rows = merged.items()
        total, counts = 0, Counter()
        for items, n in rows:
            total += n
            for item in items:
                counts[item] += n
        group = (*group, *(item for item, n in counts.items() if n == total))
        rest = sorted((n, item) for item, n in counts.items() if least <= n < total)
        rest = [item for _, item in rest]
        if reduce(and_, (holders[item] for item in (*group, *rest)), (1 << len(found)) - 1):
            continue
        if not rest:
            for item in group:
                holders[item] |= 1 << len(found)
            found.append(sorted(group))
            continue
        holding = {item: [] for item in rest}
        for row in rows:
            for item in row[0]:
                if item in holding:
                    holding[item].append(row)
        todo += [((*group, item), holding[item], (rest, n)) for n, item in reversed([*enumerate(rest, 1)])]
    return [group for group in found if group]


def groups_held(least: int):
    """A column function giving the largest groups of an array of ``items`` sets, each with its number ``n`` of orders."""

    @F.arrow_udf("array<array<long>>")
    def groups(column: pa.Array) -> pa.Array:
        rows = (largest_groups(((own["items"], own["n"]) for own in row.as_py()), least) for row in column)
        return pa.array(rows, pa.list_(pa.list_(pa.int64())))

    return groups
