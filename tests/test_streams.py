"""Streams against plain loops over all events, fed in several rounds that resume from their checkpoint."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from tessera.streaming.error_alerts import run_error_alerts
from tessera.streaming.hourly_events import EVENTS_SCHEMA, read_late_events, run_hourly_events
from tessera.streaming.shipments import LINES_SCHEMA, ORDERS_SCHEMA, run_prompt_shipments

START = dt.datetime(2024, 3, 30, 20)
HOUR = dt.timedelta(hours=1)


def event(rng, i, minutes, step=1):
    """A made-up event at one of a few instants, so that ties occur."""
    at = START + dt.timedelta(minutes=rng.randrange(0, minutes, step))
    return i, at, rng.randrange(4), rng.choice(["error", "view", "click", None]), rng.choice([None, 1.5, 2.0]), "{}"


@pytest.mark.parametrize("rounds", [1, 3])
def test_hourly_events(spark, tmp_path, rounds):
    rng = random.Random(7)
    deliveries = defaultdict(list)
    for i in range(400):
        row = event(rng, i, 8 * 1440, 30)
        deliveries[row[1].date() + dt.timedelta(days=5 * (i % 10 == 0))].append(row)
    want, late, newest = defaultdict(lambda: [0, 0.0, 0]), set(), None
    for day in sorted(deliveries):
        for r in deliveries[day]:
            hour = r[1].replace(minute=0)
            slot = want[hour, r[3]]
            if newest and hour + 25 * HOUR <= newest:
                slot[2] += 1
                late.add(r[0])
            else:
                slot[0] += 1
                slot[1] += r[4] or 0
        newest = max([r[1] for r in deliveries[day]] + ([newest] if newest else []))
    days = sorted(deliveries)
    for k in range(rounds):
        part = [(*r, day) for day in days[k * len(days) // rounds : (k + 1) * len(days) // rounds] for r in deliveries[day]]
        rows = spark.createDataFrame(part + [(-1, None, 1, "view", 1.0, "", part[0][-1])], f"{EVENTS_SCHEMA}, delivery date")
        rows.write.partitionBy("delivery").mode("append").parquet(f"{tmp_path}/in")
        got = run_hourly_events(spark, f"{tmp_path}/in", f"{tmp_path}/table", f"{tmp_path}/checkpoint")
    assert {(r.hour, r.event_type): [r.n_events, r.total_value, r.n_late] for r in got.collect()} == dict(want)
    assert late and {r.event_id for r in read_late_events(spark, f"{tmp_path}/table").collect()} == late
    still_open = spark.read.parquet(f"{tmp_path}/table/open").where("turn = %d" % ((rounds - 1) % 2))
    assert still_open.where(f"hour <= timestamp_ntz'{newest - 25 * HOUR}'").count() == 0


@pytest.mark.parametrize("rounds", [1, 4])
def test_error_alerts(spark, tmp_path, rounds):
    rng = random.Random(9)
    rows = sorted((event(rng, i, 1200, 10) for i in range(300)), key=lambda r: r[1])
    rows += rows[-5:]
    rows.sort(key=lambda r: r[1])
    newest = rows[-1][1]
    want = sorted(
        (i, user, at, at + HOUR) for i, at, user, kind, *_ in rows
        if kind == "error" and newest > at + HOUR and not any(k == "view" and u == user and at < t <= at + HOUR for _, t, u, k, *_ in rows)
    )
    got = []
    for k in range(rounds):
        part = rows[k * len(rows) // rounds : (k + 1) * len(rows) // rounds]
        spark.createDataFrame(part + [(-1, None, 1, "error", None, "")], EVENTS_SCHEMA).write.mode("append").parquet(f"{tmp_path}/in")
        before, got = got, sorted(map(tuple, run_error_alerts(spark, f"{tmp_path}/in", f"{tmp_path}/t", f"{tmp_path}/c").collect()))
        assert set(before) <= set(got) and len(got) > len(before)
    assert got == want


@pytest.mark.parametrize("rounds", [1, 3])
def test_prompt_shipments(spark, tmp_path, rounds):
    rng = random.Random(4)
    day = lambda n: None if rng.random() < 0.05 else dt.datetime(2020, 1, 1) + dt.timedelta(days=n)
    orders = [(i, rng.choice([None, 5]), day(rng.randrange(0, 720, 30))) for i in range(150)]
    lines = [(rng.randrange(170), i % 7, i, None, day(rng.randrange(0, 900, 30))) for i in range(400)]
    lines += lines[:20]
    want = [
        (key, n, part, supplier, customer, ordered, shipped) for key, n, part, supplier, shipped in lines for k, customer, ordered in orders
        if k == key and ordered and shipped and dt.timedelta() <= shipped - ordered <= dt.timedelta(days=90)
    ]
    cut = [dt.datetime.min] + [dt.datetime(2020, 1, 1) + dt.timedelta(days=900 * k // rounds) for k in range(1, rounds)] + [dt.datetime.max]
    for first, end in zip(cut, cut[1:]):
        within = lambda row: row[-1] is not None and first <= row[-1] < end
        spark.createDataFrame([r for r in orders if within(r)], ORDERS_SCHEMA).write.mode("append").parquet(f"{tmp_path}/o")
        spark.createDataFrame([r for r in lines if within(r)], LINES_SCHEMA).write.mode("append").parquet(f"{tmp_path}/l")
        got = run_prompt_shipments(spark, f"{tmp_path}/o", f"{tmp_path}/l", f"{tmp_path}/t", f"{tmp_path}/c")
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, got.collect()), key=key) == sorted(want, key=key)
