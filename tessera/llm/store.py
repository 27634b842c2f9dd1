"""Intermediate tables in the shared folder of the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.scratch import fresh_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and return it as a fresh scan.

    The written table cuts the lineage, so later steps neither recompute it
    nor lose it with an executor, and Spark knows its true size.
    """
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
