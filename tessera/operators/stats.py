"""Whole-column statistics and filters built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summary_stats(values: DataFrame, col: str = "value") -> DataFrame:
    """Count, mean, min, max and population standard deviation in one pass."""
    c = F.col(col)
    return values.agg(
        F.count(c).alias("n"),
        F.avg(c).alias("mean"),
        F.min(c).alias("min_value"),
        F.max(c).alias("max_value"),
        F.stddev_pop(c).alias("stddev_pop"),
    )


def sigma_filter(values: DataFrame, col: str = "value", k: float = 3.0) -> DataFrame:
    """Rows strictly within ``k`` population deviations of the mean, in a single pass.

    Mean and deviation are scalar subqueries over the same input: Spark
    computes each once and inlines the value into the filter, with no join.
    """
    c = F.col(col)
    mean = values.select(F.avg(c)).scalar()
    sd = values.select(F.stddev_pop(c)).scalar()
    return values.where(F.abs(c - mean) < F.lit(k) * sd)
