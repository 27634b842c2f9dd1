"""Merge arriving region name rows into a keyed table: each key keeps its latest version.

Keys are hashed into a fixed number of buckets, and the table stores each
bucket's versions separately (``<table>/bucket=<b>/version=<v>``).  A
micro-batch reads the newest version of only the buckets its rows touch,
merges, and writes those buckets as the next version; untouched buckets are
not rewritten.  The number of buckets is stored with the rows, so a later run
keeps to it whatever it asks for.

The merge keeps, per (name, year, gender, state), the row with the greatest
(loaded_at, id); that rule is idempotent and order-free, so a redelivered
row changes nothing.  A batch replayed after a failure, or fed again under
another checkpoint, therefore merges into the same result; progress is
checkpointed, so a restart resumes without loss.  Readers take, per bucket, the newest version.
Only those are read by the next batch, and a run removes versions of its own
that it has replaced.
"""

from __future__ import annotations

import math

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.plans.name_files import NAME_KEY, STATE_NAMES_DDL, STATE_NAMES_DDL_COLUMNS, latest_versions
from tessera.streaming.batches import OwnVersions, finish
from tessera.streaming.state_totals import arriving_rows

# Buckets of the keyed table; a batch rewrites only the buckets it touches, so
# large tables fed by small batches want many buckets.
DEFAULT_BUCKETS = 16
# Rows that one task sorts and writes; a larger bucket is written by several tasks, each its own file.
FILE_ROWS = 500_000


def bucket_of(buckets: int):
    """Bucket number of a row's key."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in NAME_KEY]), F.lit(buckets)).cast("int")


def merge_latest(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Insert-or-update: the latest (loaded_at, id) row per key over both inputs."""
    rows = incoming.select(*STATE_NAMES_DDL_COLUMNS)
    if current is not None:
        rows = current.select(*STATE_NAMES_DDL_COLUMNS).unionByName(rows)
    return latest_versions(rows, NAME_KEY).select(*STATE_NAMES_DDL_COLUMNS)


def newest_versions(spark: SparkSession, table_path: str) -> dict[int, int]:
    """The number of the newest version of every bucket."""
    try:
        stored = spark.read.parquet(table_path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return {}
    # Both are names of folders, so no rows are read.
    return {r.bucket: r.version for r in stored.groupBy("bucket").agg(F.max("version").alias("version")).collect()}


def read_versions(spark: SparkSession, table_path: str, versions: dict[int, int]) -> DataFrame | None:
    """The rows of these versions of these buckets; None if there are none."""
    paths = [f"{table_path}/bucket={b}/version={v}" for b, v in versions.items()]
    return spark.read.option("basePath", table_path).parquet(*paths) if paths else None


def start_upsert(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Start the merge query over files arriving in ``source_dir``."""

    own = OwnVersions(spark)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        newest = newest_versions(spark, table_path)
        version = max(newest.values(), default=-1) + 1
        # The number of buckets is the same in every row.
        one = read_versions(spark, table_path, dict(list(newest.items())[:1]))
        count = buckets if one is None else one.select("buckets").first()[0]
        incoming = batch.withColumn("bucket", bucket_of(count))
        for k in NAME_KEY:
            incoming = incoming.where(F.col(k).isNotNull())
        arrived = {r.bucket: r["count"] for r in incoming.groupBy("bucket").count().collect()}
        touched = list(arrived)
        if not touched:
            return
        current = read_versions(spark, table_path, {b: v for b, v in newest.items() if b in touched})
        # Rows of the largest bucket, unless arrivals replace some; those in the table are counted from its file footers.
        before = {} if current is None else {r.bucket: r["count"] for r in current.groupBy("bucket").count().collect()}
        files = math.ceil(max(n + before.get(b, 0) for b, n in arrived.items()) / FILE_ROWS)
        merged = merge_latest(current, incoming).withColumn("bucket", bucket_of(count))
        file = F.pmod(F.xxhash64(F.lit("file"), *NAME_KEY), F.lit(files))
        (
            merged.repartition(2 * len(touched) * files, "bucket", file)
            .withColumns({"version": F.lit(version), "buckets": F.lit(count)})
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket", "version")
            .parquet(table_path)
        )
        for bucket in touched:
            own.add(str(bucket), f"{table_path}/bucket={bucket}/version={version}")

    writer = (
        arriving_rows(spark, source_dir, files_per_batch)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(merge_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_latest(spark: SparkSession, table_path: str) -> DataFrame:
    """The keyed table as it stands: the newest version of every bucket; empty before the first arrival."""
    rows = read_versions(spark, table_path, newest_versions(spark, table_path))
    if rows is None:
        return spark.createDataFrame([], STATE_NAMES_DDL)
    return rows.select(*STATE_NAMES_DDL_COLUMNS)


def run_upsert(
    spark: SparkSession, source_dir: str, table_path: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Merge every file that has arrived, then return the keyed table."""
    finish(start_upsert(spark, source_dir, table_path, checkpoint_dir, files_per_batch=files_per_batch))
    return read_latest(spark, table_path)
