"""Order lines shipped soon after their order, reported while both arrive as streams.

Orders and lines are joined as they come in, whichever is first.  Watermarks
on both sides let Spark drop orders too old for any line still to come, and
lines whose order would have arrived before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.dates import utc_instant
from tessera.streaming.batches import finish, read_or_empty
from tessera.streaming.state_totals import arriving_rows

ORDERS_SCHEMA = "o_orderkey BIGINT, o_custkey BIGINT, o_orderdate TIMESTAMP_NTZ"
LINES_SCHEMA = "l_orderkey BIGINT, l_linenumber INT, l_partkey BIGINT, l_suppkey BIGINT, l_shipdate TIMESTAMP_NTZ"
SHIPMENTS_SCHEMA = (
    "l_orderkey BIGINT, l_linenumber INT, l_partkey BIGINT, l_suppkey BIGINT, o_custkey BIGINT, "
    "o_orderdate TIMESTAMP_NTZ, l_shipdate TIMESTAMP_NTZ"
)
# Days of 24 hours from the order to a prompt shipment.
PROMPT_DAYS = 90


def prompt_shipments(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per line that is shipped within ``PROMPT_DAYS`` days of its order, not before it."""
    # An hour of patience keeps rows that share the last instant of the batch before.
    ordered = orders.where("o_orderdate IS NOT NULL").withColumn("_ordered", utc_instant(F.col("o_orderdate"))).withWatermark("_ordered", "1 hour")
    shipped = lines.where("l_shipdate IS NOT NULL").withColumn("_shipped", utc_instant(F.col("l_shipdate"))).withWatermark("_shipped", "1 hour")
    # The first test is exact.  The second, a day wider, tells Spark how long rows can match: there a day may have 23 or 25 hours.
    exact = (F.col("l_shipdate") >= F.col("o_orderdate")) & (
        F.col("l_shipdate") <= F.col("o_orderdate") + F.make_dt_interval(days=F.lit(PROMPT_DAYS)))
    bounded = F.expr(f"_shipped >= _ordered AND _shipped <= _ordered + INTERVAL {PROMPT_DAYS + 1} DAYS")
    joined = shipped.join(ordered, (F.col("l_orderkey") == F.col("o_orderkey")) & exact & bounded)
    return joined.select("l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "o_custkey", "o_orderdate", "l_shipdate")


def start_prompt_shipments(
    spark: SparkSession, orders_dir: str, lines_dir: str, table_path: str, checkpoint_dir: str, available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the join over files that land in the order of their order and ship dates."""
    orders = arriving_rows(spark, orders_dir, files_per_batch, ORDERS_SCHEMA)
    lines = arriving_rows(spark, lines_dir, files_per_batch, LINES_SCHEMA)
    writer = prompt_shipments(orders, lines).writeStream.format("parquet").option("path", table_path)
    writer = writer.option("checkpointLocation", checkpoint_dir).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_prompt_shipments(
    spark: SparkSession, orders_dir: str, lines_dir: str, table_path: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Join everything that has arrived, then return all prompt shipments so far."""
    finish(start_prompt_shipments(spark, orders_dir, lines_dir, table_path, checkpoint_dir, files_per_batch=files_per_batch))
    return read_or_empty(spark, table_path, SHIPMENTS_SCHEMA)
