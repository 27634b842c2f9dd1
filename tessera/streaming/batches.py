"""Tables that a stream's batches write so that a repeated batch changes nothing.

Results go to one folder per batch, which a repeated batch writes again.  State
that a batch hands to the next one takes turns between two folders: each batch
reads the one of the batch before and writes the other, so old states don't
pile up and the one that a batch started from is still there if it is repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or no rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def state_before(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """The state that the batch before ``batch_id`` left; the first batch starts from none."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return read_or_empty(spark, f"{path}/turn={(batch_id - 1) % 2}", schema)


def write_state(state: DataFrame, path: str, batch_id: int) -> None:
    """Leave ``state`` to the next batch."""
    state.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(f"{path}/turn={batch_id % 2}")


def latest_state(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The state that the last batch left, if it has any rows."""
    both = read_or_empty(spark, path, f"{schema}, batch BIGINT")
    newest = both.agg(F.max("batch")).first()[0]
    return both.where(F.col("batch") == newest).drop("batch", "turn")


def write_result(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write what one batch adds to a result."""
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def start_batches(
    rows: DataFrame, checkpoint_dir: str, add_batch: Callable[[DataFrame, int], None], available_now: bool
) -> StreamingQuery:
    """Hand every batch of a stream to ``add_batch``; with ``available_now`` the query stops once all arrivals are read."""
    writer = rows.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(add_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def finish(query: StreamingQuery) -> None:
    """Wait for a query that stops by itself, and raise its error if it had one."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _files(spark: SparkSession, path: str):
    """A path as Hadoop knows it, and its file system."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark._jsc.hadoopConfiguration())


def complete_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the versions under ``path`` that were written to the end, oldest first."""
    marks, files = _files(spark, f"{path}/version=*/_SUCCESS")
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in files.globStatus(marks) or [])


class OwnVersions:
    """Folders that one run writes and removes again once newer ones replace them.

    The last folder before the newest stays, for readers that have begun with
    it.  Folders of other runs are never touched.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.written: dict[str, list[str]] = {}

    def add(self, part: str, path: str) -> None:
        """Note that ``path`` now holds the newest version of ``part``, and remove what nobody needs any more."""
        paths = self.written.setdefault(part, [])
        if path not in paths:
            paths.append(path)
        while len(paths) > 2:
            old, files = _files(self.spark, paths.pop(0))
            files.delete(old, True)
