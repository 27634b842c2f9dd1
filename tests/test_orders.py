"""Stored orders, parts bought together and suggested parts."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import numpy as np
from tessera.plans import orders
from tessera.plans.orders import joined_orders, pairs_bought_together, store_by_order
from .test_plans import plan_text

LINES = "l_orderkey bigint, l_partkey bigint, l_extendedprice double, l_discount double"


def test_stored_orders_join_without_an_exchange(spark):
    rows = [(i, i % 5, "F", "1-URGENT", dt.datetime(2020, 1, 1 + i % 20)) for i in range(100)]
    orders = spark.createDataFrame(rows, "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_orderpriority string, o_orderdate timestamp_ntz")
    lines = spark.createDataFrame([(i % 120, i, 10.0, 0.1) for i in range(500)], LINES)
    joined = joined_orders(spark, *store_by_order(orders, lines, buckets=4))
    assert joined.count() == sum(i % 120 < 100 for i in range(500))
    text = plan_text(joined)
    assert "SortMergeJoin" in text and "Exchange" not in text and text.count("SelectedBucketsCount: 4 out of 4") == 2


def test_pairs_match_counts_over_all_orders(spark):
    rng = random.Random(6)
    rows = [(rng.randrange(150), rng.choice([None, *range(12)]), 1.0, 0.0) for _ in range(500)]
    # Two large orders that share most parts, and one that shares none.
    rows += [(order, part, 1.0, 0.0) for order, first in ((900, 0), (901, 3), (902, 500)) for part in range(first, first + 60)]
    baskets = {}
    for order, part, *_ in rows:
        if part is not None:
            baskets.setdefault(order, set()).add(part)
    single = Counter(p for b in baskets.values() for p in b)
    both = Counter(pair for b in baskets.values() for pair in combinations(sorted(b), 2))
    want = {(a, b, n, round(n * len(baskets) / (single[a] * single[b]), 9)) for (a, b), n in both.items() if n >= 3}
    got = pairs_bought_together(spark.createDataFrame(rows + rows[:50], LINES), min_orders=3).collect()
    assert {(r.part_a, r.part_b, r.n_orders, round(r.lift, 9)) for r in got} == want and len(got) == len(want)
    assert pairs_bought_together(spark.createDataFrame([], LINES), 2).count() == 0


def test_pairs_are_made_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(orders, "PAIRING_ROWS", 20)
    lines = spark.createDataFrame([(i // 4, i % 4, 1.0, 0.0) for i in range(2000)], LINES)
    pairs = pairs_bought_together(lines)
    assert pairs.count() == 6 and {r.n_orders for r in pairs.collect()} == {500}
    assert ", 100), REPARTITION_BY_NUM" in plan_text(pairs)
