"""Work along time against plain loops over every pair of rows, with ties, gaps, nulls and several slices."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators.timeline import latest_before, open_at_start, sessions

START = dt.datetime(2024, 2, 28, 22)


def moments(rng, n, minutes):
    """Times at a few shared instants, so that ties and exact distances occur; some are missing."""
    return [None if rng.random() < 0.05 else START + dt.timedelta(minutes=rng.randrange(0, minutes, 5)) for _ in range(n)]


@pytest.mark.parametrize("slices", ["hour", "day", "month"])
def test_latest_before(spark, slices):
    rng = random.Random(1)
    left = [(i, rng.choice([1, 1, 1, 2, None]), t) for i, t in enumerate(moments(rng, 120, 6000))]
    right = [(rng.randrange(9), rng.choice([1, 2, 3, None]), t) for t in moments(rng, 60, 6000)]
    schema = "id int, key int, at timestamp_ntz"
    got = latest_before(
        spark.createDataFrame(left, schema), spark.createDataFrame(right + right, schema), "key", "at", "id", {"id": "found", "at": "found_at"}, slices
    ).collect()
    want = []
    for i, key, at in left:
        before = [(t, j) for j, k, t in right if None not in (key, at, k, t) and k == key and t < at]
        best = max(before, default=(None, None))
        want.append((i, key, at, best[1], best[0]))
    assert sorted(map(tuple, got), key=lambda r: r[0]) == want


@pytest.mark.parametrize("slices", ["hour", "day"])
def test_sessions(spark, slices):
    rng = random.Random(2)
    rows = [(rng.choice([1, 1, 2, 3, None]), t, 1) for t in moments(rng, 150, 6000)]
    # One key without a pause for days, and a pause of exactly the limit over midnight.
    rows += [(9, START + dt.timedelta(minutes=30 * i), 1) for i in range(200)]
    got = sessions(spark.createDataFrame(rows, "key int, at timestamp_ntz, n int"), "key", "at", 30, {"n": F.col("n")}, slices).collect()
    want = []
    for key in (1, 2, 3, 9):
        for at in sorted(t for k, t, _ in rows if k == key and t is not None):
            if want and want[-1][0] == key and at - want[-1][2] <= dt.timedelta(minutes=30):
                want[-1][2:] = [at, want[-1][3] + 1]
            else:
                want.append([key, at, at, 1])
    assert sorted(map(list, got)) == want


@pytest.mark.parametrize("slices", ["day", "month"])
def test_open_at_start(spark, slices):
    rng = random.Random(3)
    rows = [(rng.choice([1, 2, None]), a, b) for a, b in zip(moments(rng, 200, 9000), moments(rng, 200, 12000))]
    got = open_at_start(spark.createDataFrame(rows, "key int, a timestamp_ntz, b timestamp_ntz"), "key", "a", "b", slices).collect()
    known = [r for r in rows if r[0] is not None and r[1] is not None]
    want = {
        (k, a): (sum(r[:2] == (k, a) for r in known), sum(r[0] == k and r[2] is not None and r[1] < a < r[2] for r in known))
        for k, a, _ in known
    }
    assert {(r.key, r.a): (r.begun, r.open) for r in got} == want and len(got) == len(want)


def test_empty_tables_and_unknown_slices(spark):
    none = spark.createDataFrame([], "key int, at timestamp, b timestamp")
    assert latest_before(none, none, "key", "at", "b", {"b": "found"}).count() == 0
    assert sessions(none, "key", "at", 5, {}).count() == 0 and open_at_start(none, "key", "at", "b").count() == 0
    with pytest.raises(ValueError):
        sessions(none, "key", "at", 5, {}, slices="week")
