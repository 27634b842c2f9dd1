"""Hourly event totals while events arrive in deliveries, with rows that come too late set aside.

A delivery is a folder ``delivery=<date>`` of event files.  An event is late
when its clock hour ended a day or more before the latest event of all earlier
deliveries.  Late events go to a side table with all their columns.  The
running state holds only hours that can still change; an hour moves to the
closed totals once nothing but late events can follow.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.streaming.batches import (
    finish, latest_state, read_or_empty, start_batches, state_before, write_result, write_state,
)
from tessera.streaming.state_totals import arriving_rows

EVENTS_SCHEMA = "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, props STRING"
TOTALS_SCHEMA = "hour TIMESTAMP_NTZ, event_type STRING, n_events BIGINT, total_value DOUBLE, last_ts TIMESTAMP_NTZ"
# Hours that may pass between the end of an event's clock hour and the latest event before it is late.
LATE_HOURS = 24


def _hour(ts: str) -> Column:
    """The start of the clock hour, whatever the session's time zone."""
    return F.col(ts) - F.make_dt_interval(mins=F.minute(ts), secs=F.extract(F.lit("SECOND"), ts))


def _over(hour: Column, newest: Column) -> Column:
    """Whether ``hour`` ended so long before ``newest`` that further events of it are late."""
    return F.coalesce(hour + F.make_dt_interval(hours=F.lit(1 + LATE_HOURS)) <= newest, F.lit(False))


def split_late(events: DataFrame, newest: datetime.datetime | None) -> DataFrame:
    """``events`` with ``hour`` and ``late``; ``newest`` is the latest ts of all deliveries before these.

    The events of a batch are judged delivery by delivery, so it makes no
    difference how many deliveries a batch holds.
    """
    before = Window.orderBy("_delivery").rowsBetween(Window.unboundedPreceding, -1)
    # One row per delivery.
    last = events.groupBy(F.col("delivery").alias("_delivery")).agg(F.max("ts").alias("_last"))
    seen = last.select("_delivery", F.greatest(F.max("_last").over(before), F.lit(newest).cast("timestamp_ntz")).alias("_seen"))
    return events.join(seen, F.col("delivery") == F.col("_delivery")).select(
        *events.columns, _hour("ts").alias("hour"), _over(_hour("ts"), F.col("_seen")).alias("late")
    )


def start_hourly_events(
    spark: SparkSession, source_dir: str, table_path: str, checkpoint_dir: str, available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the query over deliveries that land in ``source_dir`` in the order of their dates."""

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        state = state_before(spark, f"{table_path}/open", TOTALS_SCHEMA, batch_id)
        events = split_late(batch.where("ts IS NOT NULL"), state.agg(F.max("last_ts")).first()[0]).persist()
        write_result(events.where("late").drop("late"), f"{table_path}/late", batch_id)
        added = events.where("NOT late").groupBy("hour", "event_type").agg(
            F.count("*").alias("n_events"), F.coalesce(F.sum("value"), F.lit(0.0)).alias("total_value"), F.max("ts").alias("last_ts")
        )
        totals = state.unionByName(added).groupBy("hour", "event_type").agg(
            F.sum("n_events").alias("n_events"), F.sum("total_value").alias("total_value"), F.max("last_ts").alias("last_ts")
        ).persist()
        # The hour of the newest event is always open, so the state keeps that time.
        closed = _over(F.col("hour"), F.lit(totals.agg(F.max("last_ts")).first()[0]).cast("timestamp_ntz"))
        write_result(totals.where(closed), f"{table_path}/closed", batch_id)
        write_state(totals.where(~closed), f"{table_path}/open", batch_id)
        totals.unpersist()
        events.unpersist()

    arriving = arriving_rows(spark, source_dir, files_per_batch, f"{EVENTS_SCHEMA}, delivery DATE")
    return start_batches(arriving, checkpoint_dir, add_batch, available_now)


def read_late_events(spark: SparkSession, table_path: str) -> DataFrame:
    """All events that came too late, with their delivery and hour."""
    return read_or_empty(spark, f"{table_path}/late", f"{EVENTS_SCHEMA}, delivery DATE, hour TIMESTAMP_NTZ").drop("batch")


def read_hourly_events(spark: SparkSession, table_path: str) -> DataFrame:
    """hour, event_type, n_events, total_value and n_late as far as events have arrived."""
    columns = ["hour", "event_type", "n_events", "total_value"]
    closed = read_or_empty(spark, f"{table_path}/closed", TOTALS_SCHEMA).select(columns)
    in_time = closed.union(latest_state(spark, f"{table_path}/open", TOTALS_SCHEMA).select(columns)).withColumn("n_late", F.lit(0))
    late = read_late_events(spark, table_path).select(
        "hour", "event_type", F.lit(0).alias("n_events"), F.lit(0.0).alias("total_value"), F.lit(1).alias("n_late")
    )
    return in_time.unionByName(late).groupBy("hour", "event_type").agg(
        *(F.sum(c).alias(c) for c in ("n_events", "total_value", "n_late"))
    )


def run_hourly_events(
    spark: SparkSession, source_dir: str, table_path: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Add every delivery that has arrived, then return the hourly totals."""
    finish(start_hourly_events(spark, source_dir, table_path, checkpoint_dir, files_per_batch=files_per_batch))
    return read_hourly_events(spark, table_path)
