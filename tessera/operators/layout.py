"""Physical layout of written datasets: file counts, even files, partition reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compact_files(df: DataFrame, path: str, max_files: int, mode: str = "errorifexists") -> None:
    """Rewrite ``df`` into at most ``max_files`` files without a shuffle (``coalesce``).

    The narrow merge keeps every row where it is read; the write runs in
    ``max_files`` tasks, which is what a file-count limit asks for.  ``mode``
    is Spark's save mode; by default an existing ``path`` is left alone and
    the write fails.
    """
    df.coalesce(max_files).write.mode(mode).parquet(path)


def rebalance_files(df: DataFrame, path: str, files: int, mode: str = "errorifexists") -> None:
    """Rewrite ``df`` into ``files`` files of even row counts (round-robin ``repartition``)."""
    df.repartition(files).write.mode(mode).parquet(path)


def profile_partitions(df: DataFrame, key: str) -> DataFrame:
    """Rows and key range of every partition of ``df``, computed where the rows are.

    One pass over the key column and a tiny aggregate; a partition holding
    far more rows than the others shows up at once.
    """
    return (
        df.select(F.spark_partition_id().alias("partition"), F.col(key).alias("key"))
        .groupBy("partition")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("key").alias("min_key"), F.max("key").alias("max_key"))
    )
