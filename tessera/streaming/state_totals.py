"""Running births per (region, year) while region name rows arrive as files.

A Structured Streaming query reads arriving Parquet files with a declared
schema, drops redelivered ids (state kept in the state store, so an id
counts once whenever it arrives), aggregates per (state, year) and writes
the whole, small result table after each micro-batch, as a new version beside
the one before: readers never meet a table that is half written.  Progress
lives in the checkpoint folder: a stopped query restarted on the same
checkpoint resumes where it left off, and a replayed batch writes the same
totals again, so no row is lost or counted twice.  Nothing is dropped for
lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.streaming.batches import OwnVersions, complete_versions, finish

STATE_NAMES_SCHEMA = "id BIGINT, name STRING, year INT, gender STRING, state STRING, count INT, loaded_at TIMESTAMP"
TOTALS_SCHEMA = "state STRING, year INT, births BIGINT, n_rows BIGINT"


def arriving_rows(spark: SparkSession, source_dir: str, files_per_batch: int | None = None,
                  schema: str = STATE_NAMES_SCHEMA) -> DataFrame:
    """Streaming frame over Parquet files as they land in ``source_dir``.

    ``files_per_batch`` caps the files of one micro-batch; by default a
    batch takes every file that has arrived, so a backlog is caught up in
    few, large batches.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def state_totals(rows: DataFrame) -> DataFrame:
    """births and distinct-id row count per (state, year), each id once."""
    once = rows.dropDuplicates(["id"])
    return (
        once.where(F.col("state").isNotNull())
        .groupBy("state", "year")
        .agg(F.sum("count").cast("bigint").alias("births"), F.count("id").alias("n_rows"))
    )


def start_state_totals(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the running-totals query; each micro-batch writes the current totals as the next version.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running until stopped.
    """

    own = OwnVersions(spark)

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        path = f"{table_path}/version={max(complete_versions(spark, table_path), default=-1) + 1}"
        # A version that a failed batch left incomplete is written anew.
        batch.write.mode("overwrite").parquet(path)
        own.add("totals", path)

    writer = (
        state_totals(arriving_rows(spark, source_dir, files_per_batch))
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_snapshot)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_state_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest totals; no rows before the first arrival."""
    versions = complete_versions(spark, table_path)
    if not versions:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    return spark.read.schema(TOTALS_SCHEMA).parquet(f"{table_path}/version={versions[-1]}")


def run_state_totals(
    spark: SparkSession, source_dir: str, table_path: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Process every file that has arrived, then return the totals table."""
    finish(start_state_totals(spark, source_dir, table_path, checkpoint_dir, files_per_batch=files_per_batch))
    return read_state_totals(spark, table_path)
