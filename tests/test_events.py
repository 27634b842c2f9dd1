"""Summaries of event periods: estimates stay within their bounds, and stored days are all that longer periods need."""

import datetime as dt
import random

import pytest

from tessera.plans.events import daily_summaries, event_period_summary, period_summary

from .conftest import ODD, SF, duck

PERIODS = """
WITH p AS (SELECT period, CAST(date_trunc(period, ts) AS DATE) AS start_date, user_id, value
           FROM events, (VALUES ('day'), ('week'), ('month')) AS v(period) WHERE ts IS NOT NULL)
SELECT period, start_date, count(*), count(DISTINCT user_id), list(value ORDER BY value) FILTER (WHERE value IS NOT NULL)
FROM p GROUP BY period, start_date
"""


def close(rank, value, values):
    """Whether ``value`` is a quantile of ``values`` at ``rank``, give or take 1% of their number and one."""
    lowest, highest = sum(v < value for v in values), sum(v <= value for v in values)
    slack = 0.01 * len(values) + 1
    return value in values and lowest - slack <= rank * len(values) <= highest + slack


@pytest.mark.parametrize("folder", [SF, ODD])
def test_period_summary_is_close_to_exact_numbers(spark, folder):
    want = {(p, d): (n, users, values) for p, d, n, users, values in duck(folder).sql(PERIODS).fetchall()}
    got = event_period_summary(spark, folder).collect()
    assert {(r.period, r.start_date) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        n, users, values = want[r.period, r.start_date]
        assert r.n_events == n and abs(r.n_users - users) <= 0.05 * users
        assert close(0.5, r.median_value, values) and close(0.95, r.p95_value, values)


def test_summaries_of_many_users_missing_values_and_no_events(spark):
    rng = random.Random(5)
    schema = "ts timestamp_ntz, user_id bigint, value double"
    rows = [(dt.datetime(2024, 12, 30 + i % 2, i % 24), rng.randrange(40_000), rng.random()) for i in range(100_000)]
    rows += [(dt.datetime(2025, 1, 2), None, None), (None, 1, 1.0)]
    got = {(r.period, r.start_date): r for r in period_summary(daily_summaries(spark.createDataFrame(rows, schema))).collect()}
    week = got["week", dt.date(2024, 12, 30)]
    users = len({u for t, u, _ in rows[:-1] if u is not None})
    assert week.n_events == 100_001 and abs(week.n_users - users) < 0.05 * users and abs(week.median_value - 0.5) < 0.01
    alone = got["day", dt.date(2025, 1, 2)]
    assert (alone.n_events, alone.n_users, alone.median_value, alone.p95_value) == (1, 0.0, None, None)
    assert period_summary(daily_summaries(spark.createDataFrame([], schema))).count() == 0
