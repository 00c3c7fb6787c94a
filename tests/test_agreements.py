"""Price levels and SKUs ordered together, against searches that try everything."""

from __future__ import annotations

import random
from itertools import combinations
from statistics import median

import pytest

from spendscope.functions.price_levels import cut_levels
from spendscope.operators import agreements
from spendscope.operators.lines import flatten_documents
from tests.fixtures import item, landed_documents, order


def _cost(prices, ends):
    levels = [prices[a:b] for a, b in zip([0, *ends], ends)]
    return sum(abs(p - median(level)) for level in levels for p in level) / median(prices) + 0.3 * len(levels)


def test_the_cut_into_levels_is_the_cheapest_of_all():
    rng = random.Random(4)
    for _ in range(300):
        n = rng.randint(1, 12)
        prices = [rng.choice([10, 12, 15]) + rng.random() for _ in range(n)]
        prices = sorted(prices) if rng.random() < 0.5 else prices
        cuts = [[*own, n] for size in range(4) for own in combinations(range(1, n), size)]
        cuts = [own for own in cuts if len(own) == 1 or min(b - a for a, b in zip([0, *own], own)) >= 3]
        ends = cut_levels(prices)
        assert ends in cuts and _cost(prices, ends) == pytest.approx(min(_cost(prices, own) for own in cuts))
        assert cut_levels([price * 1024 for price in prices]) == ends


def test_a_lasting_price_starts_a_level_and_an_odd_one_does_not(spark):
    months = [("A", "S1", [10, 10, 10, 12, 12, 12]), ("A", "S2", [10, 10, 15, 10, 10, 10]), ("B", "S1", [5, 9])]
    docs = [
        order(f"{sku}{supplier}{n}{copy}", f"2024-{n:02}-05", supplier, [item(sku, "x", 1, price + copy, 1), item(sku, "x", 1, 0, 1)])
        for sku, supplier, prices in months for n, price in enumerate(prices, 1) for copy in (-1, 1)
    ]
    docs += [order("x", None, "S1", [item("A", "x", 1, 99, 1)]), order("y", "2024-01-01", None, [item("A", "x", 1, 99, 1)])]
    rows = agreements.price_level_shifts(flatten_documents(landed_documents(spark, docs))).collect()
    found = {(r.product_id, r.supplier_id, r.month): (r.month_price, r.level_no, r.level_price) for r in rows}
    levels = {("A", "S1"): [(1, 10)] * 3 + [(2, 12)] * 3, ("A", "S2"): [(1, 10)] * 6, ("B", "S1"): [(1, 7)] * 2}
    assert len(rows) == len(found) and found == {
        (sku, supplier, f"2024-{n:02}"): (price, *levels[sku, supplier][n - 1])
        for sku, supplier, prices in months for n, price in enumerate(prices, 1)
    }


def test_skus_bought_together_equal_a_count_of_all_groups(spark):
    rng = random.Random(6)
    placed = [[(rng.choice("ABCDEFé"), rng.choice([None, 1, 2.5])) for _ in range(rng.randint(0, 6))] for _ in range(60)]
    docs = [order(str(n), "2024-01-01", "S1", [item(sku, "x", 1, 1, net) for sku, net in own]) for n, own in enumerate(placed)]
    docs.append(order(None, "2024-01-01", "S1", [item("A", "x", 1, 1, 1), item("B", "x", 1, 1, 1)]))
    lines = flatten_documents(landed_documents(spark, docs))
    for least in (3, 8):
        groups = {}
        for size in range(2, 8):
            for group in combinations(sorted("ABCDEFé"), size):
                holding = [own for own in placed if set(group) <= {sku for sku, _ in own}]
                if len(holding) >= least:
                    groups[group] = (len(holding), sum(net or 0 for own in holding for sku, net in own if sku in group))
        wanted = {group: own for group, own in groups.items() if not any(set(group) < set(other) for other in groups)}
        rows = agreements.skus_bought_together(lines, least).collect()
        assert {tuple(row.skus): (row.order_count, row.total_net_value) for row in rows} == wanted and len(rows) == len(wanted)
    assert agreements.skus_bought_together(lines.limit(0)).count() == 0


def test_a_long_list_that_many_orders_repeat_is_one_group(spark):
    # 2^40 parts of this list are ordered as often as the whole.
    skus = [f"SKU{n:02}" for n in range(40)]
    docs = [order(str(n), "2024-01-01", "S1", [item(sku, "x", 1, 1, 2) for sku in skus[n // 20 :]]) for n in range(40)]
    rows = agreements.skus_bought_together(flatten_documents(landed_documents(spark, docs))).collect()
    assert [tuple(row) for row in rows] == [(skus, 20, 1600)]
