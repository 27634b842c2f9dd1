"""Alerts for errors that no view follows in time, while events arrive in the order of their times.

The running state is the list of errors still waiting: a view resolves all
earlier ones of its user at once, so views need not be kept.  The clock is the
latest event of any user, so an alert never waits for the user to return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.streaming.batches import finish, read_or_empty, start_batches, state_before, write_result, write_state
from tessera.streaming.hourly_events import EVENTS_SCHEMA
from tessera.streaming.state_totals import arriving_rows

# Minutes in which a view resolves an error.
WAIT_MINUTES = 60
WAITING_SCHEMA = "event_id BIGINT, user_id BIGINT, ts TIMESTAMP_NTZ"
ALERTS_SCHEMA = "event_id BIGINT, user_id BIGINT, error_ts TIMESTAMP_NTZ, due_at TIMESTAMP_NTZ"


def unresolved(waiting: DataFrame, events: DataFrame) -> DataFrame:
    """event_id, user_id, ts and due_at of the errors that no view among ``events`` resolves.

    ``waiting`` are errors from before.  A view resolves errors of the same
    user that are earlier than it by ``WAIT_MINUTES`` at most.
    """
    errors = waiting.unionByName(events.where("event_type = 'error'").select("event_id", "user_id", "ts"))
    views = events.where("event_type = 'view'").select("user_id", "ts", F.col("ts").alias("_view"))
    # At one instant views come first, so that an error sees only later ones.
    onwards = Window.partitionBy("user_id").orderBy("ts", F.col("_view").isNull()).rowsBetween(1, Window.unboundedFollowing)
    due_at = F.col("ts") + F.make_dt_interval(mins=F.lit(WAIT_MINUTES))
    seen = errors.unionByName(views, allowMissingColumns=True).withColumn("_next", F.min("_view").over(onwards)).where("_view IS NULL")
    return seen.withColumn("due_at", due_at).where("_next IS NULL OR _next > due_at").select("event_id", "user_id", "ts", "due_at")


def start_error_alerts(
    spark: SparkSession, source_dir: str, table_path: str, checkpoint_dir: str, available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the query over event files that land in ``source_dir`` in the order of their times."""

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        events = batch.where("user_id IS NOT NULL AND ts IS NOT NULL")
        waiting = state_before(spark, f"{table_path}/waiting", WAITING_SCHEMA, batch_id).select("event_id", "user_id", "ts")
        now = events.agg(F.max("ts")).first()[0]
        still = unresolved(waiting, events).persist()
        due = F.coalesce(F.col("due_at") < F.lit(now).cast("timestamp_ntz"), F.lit(False))
        write_result(still.where(due).withColumnRenamed("ts", "error_ts"), f"{table_path}/alerts", batch_id)
        write_state(still.where(~due).drop("due_at"), f"{table_path}/waiting", batch_id)
        still.unpersist()

    return start_batches(arriving_rows(spark, source_dir, files_per_batch, EVENTS_SCHEMA), checkpoint_dir, add_batch, available_now)


def read_alerts(spark: SparkSession, table_path: str) -> DataFrame:
    """All alerts raised so far."""
    return read_or_empty(spark, f"{table_path}/alerts", ALERTS_SCHEMA).select("event_id", "user_id", "error_ts", "due_at")


def run_error_alerts(
    spark: SparkSession, source_dir: str, table_path: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read every event that has arrived, then return all alerts."""
    finish(start_error_alerts(spark, source_dir, table_path, checkpoint_dir, files_per_batch=files_per_batch))
    return read_alerts(spark, table_path)
