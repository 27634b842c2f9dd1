"""Access to the raw Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw tables a data folder holds, one Parquet file or folder each.
RAW_TABLES = (
    "state_names",
    "national_names",
    "name_file_lines",
    "passengers",
    "animals",
    "animal_classes",
    "developers",
    "commits",
    "payroll_lines",
    "int_lines",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with the schema stored in its Parquet footer."""
    return spark.read.parquet(table_path(root, name))


def once_per_id(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key where rows sharing the key are known copies.

    Deliveries repeat whole rows under the same id, so the distinct rows are
    exactly one row per id.  ``distinct`` runs as a keys-only hash
    aggregation with a map-side combine, where ``dropDuplicates([key])``
    would keep ``first`` of every other column and fall back to sorting
    both sides of the shuffle.  Select and filter before calling this: the
    fewer columns, the smaller the shuffle, and a filter on the row's own
    values treats all copies alike.
    """
    if key not in df.columns:
        raise ValueError(f"{key} is not a column of {df.columns}")
    return df.distinct()
