"""Reports over user events: clicks behind purchases, visits, and summaries of days, weeks and months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.timeline import latest_before, sessions
from tessera.scratch import fresh_path
from tessera.sources.tables import read_table

# Minutes without an event after which a user's next event starts a new visit.
IDLE_MINUTES = 30
# Sizes of the stored sketches: errors of about 1.6% in user numbers and 0.4% in ranks.
USER_SKETCH_BITS = 12
VALUE_SKETCH_SIZE = 800


def purchase_last_click(spark: SparkSession, root: str) -> DataFrame:
    """Every purchase with the same user's latest click before it, to credit sales to clicks.

    A click at the same instant is not before the purchase; of clicks at the
    same latest instant the one with the largest id is taken.  Purchases
    without a click, user or time stay, with nulls.
    """
    events = read_table(spark, root, "events")
    purchases = events.where("event_type = 'purchase'").select("event_id", "user_id", "ts", "value")
    clicks = events.where("event_type = 'click'").select("event_id", "user_id", "ts")
    return latest_before(purchases, clicks, "user_id", "ts", "event_id", {"event_id": "click_id", "ts": "click_ts"})


PURCHASE_LAST_CLICK_SQL = """
WITH c AS (SELECT user_id, ts, max(event_id) AS event_id FROM events
           WHERE event_type = 'click' AND user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id, ts)
SELECT p.event_id, p.user_id, p.ts, p.value, c.event_id AS click_id, c.ts AS click_ts
FROM (SELECT * FROM events WHERE event_type = 'purchase') p ASOF LEFT JOIN c ON p.user_id = c.user_id AND p.ts > c.ts
"""


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visits of each user, split after 30 idle minutes, with their events and purchases."""
    events = read_table(spark, root, "events").select("user_id", "ts", "event_type", "value")
    bought = F.coalesce(F.col("event_type") == "purchase", F.lit(False))
    return sessions(events, "user_id", "ts", IDLE_MINUTES, {
        "n_events": F.lit(1), "n_purchases": bought.cast("int"),
        "purchase_value": F.coalesce(F.when(bought, F.col("value")), F.lit(0.0)),
    })


USER_SESSIONS_SQL = """
WITH e AS (SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 30 MINUTES THEN 0 ELSE 1 END AS starts
           FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
     s AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS number FROM e)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_events,
       count(*) FILTER (WHERE event_type = 'purchase') AS n_purchases,
       coalesce(sum(value) FILTER (WHERE event_type = 'purchase'), 0) AS purchase_value
FROM s GROUP BY user_id, number
"""


def daily_summaries(events: DataFrame) -> DataFrame:
    """day, n_events and sketches of the users and values of each day; their size doesn't grow with the events."""
    return events.where("ts IS NOT NULL").groupBy(F.col("ts").cast("date").alias("day")).agg(
        F.count("*").alias("n_events"),
        F.hll_sketch_agg("user_id", USER_SKETCH_BITS).alias("users"),
        F.kll_sketch_agg_double("value", VALUE_SKETCH_SIZE).alias("values"),
        F.count("value").alias("n_values"),
    )


def period_summary(days: DataFrame) -> DataFrame:
    """Days, weeks and months from stored daily summaries alone."""
    day = F.col("day")
    periods = F.array(*(
        F.struct(F.lit(name).alias("period"), first.cast("date").alias("start_date"))
        for name, first in (("day", day), ("week", F.trunc(day, "week")), ("month", F.trunc(day, "month")))
    ))
    merged = days.select("*", F.inline(periods)).groupBy("period", "start_date").agg(
        F.sum("n_events").alias("n_events"), F.hll_union_agg("users").alias("users"),
        F.kll_merge_agg_double("values").alias("values"), F.sum("n_values").alias("n_values"),
    )

    def value_at(rank: float):
        return F.when(F.col("n_values") > 0, F.kll_sketch_get_quantile_double("values", F.lit(rank)))

    return merged.select(
        "period", "start_date", "n_events", F.hll_sketch_estimate("users").cast("double").alias("n_users"),
        value_at(0.5).alias("median_value"), value_at(0.95).alias("p95_value"),
    )


def event_period_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users and typical values per day, week and month.

    The events are read once, into one small summary per day that is stored;
    longer periods merge these, so a user active on several days counts once.
    User numbers and quantiles are estimates.
    """
    path = fresh_path(spark, "event-days")
    daily_summaries(read_table(spark, root, "events").select("ts", "user_id", "value")).write.parquet(path)
    return period_summary(spark.read.parquet(path))
