"""Custom pipeline stages and small helpers shared by the model jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.feature import PCA, PCAModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.scratch import shared_root


class DropColumns(Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage that removes columns, e.g. raw text once it has been indexed."""

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.drop(*self.getInputCols())


_decomposing = Lock()


class ComponentAnalysis(PCA):
    """``PCA`` for pipelines that are fitted from several threads: its fits take turns.

    The covariance is decomposed in the driver by routines that share state
    between calls, so that fits at the same time can fail to converge.  Each
    also holds several copies of the matrix there.
    """

    def _fit(self, dataset: DataFrame) -> PCAModel:
        with _decomposing:
            return super()._fit(dataset)


def null_profile_exprs(df: DataFrame) -> list:
    """Aggregates counting rows and, per column, rows that are null (or NaN for floats)."""
    kinds = dict(df.dtypes)
    exprs = [F.count(F.lit(1)).alias("__rows")]
    for name in df.columns:
        missing = F.col(name).isNull()
        if kinds[name] in ("double", "float"):
            missing = missing | F.isnan(F.col(name))
        exprs.append(F.count_if(missing).alias(name))
    return exprs


def null_profile(df: DataFrame, stage: str) -> DataFrame:
    """One row per column: stage, column_name, n_rows, n_nulls, from one aggregate pass."""
    counts = df.agg(*null_profile_exprs(df))
    stacked = ", ".join(f"'{c}', `{c}`" for c in df.columns)
    return counts.selectExpr(
        f"'{stage}' AS stage", "__rows AS n_rows", f"stack({len(df.columns)}, {stacked}) AS (column_name, n_nulls)"
    ).select("stage", "column_name", "n_rows", "n_nulls")


class NullProfile(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pass-through stage that reports row and null counts of the data passing it.

    The rows leave the stage unchanged.  The report, one row per column as
    :func:`null_profile` builds it, is kept in :attr:`last_profile` and runs
    only when someone reads it, so an unread report costs nothing.
    """

    stage = Param(Params._dummy(), "stage", "name of the point being profiled", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, stage: str = "profile") -> None:
        super().__init__()
        self._setDefault(stage="profile")
        self._set(**self._input_kwargs)
        self.last_profile: DataFrame | None = None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        self.last_profile = null_profile(dataset, self.getOrDefault(self.stage))
        return dataset


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder, cutting its lineage."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def one_row(df: DataFrame) -> DataFrame:
    """Compute a one-row aggregate (metrics, counts) now and return it as a small frame.

    Model scores are computed while the training data is still cached, so
    the report does not re-run the model after the cache is released.
    """
    return df.sparkSession.createDataFrame([df.first()], df.schema)


def accuracy_table(predictions: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """n_rows, accuracy and error = 1 - accuracy of a scored frame, as one aggregate."""
    right = (F.col(label).cast("double") == F.col(prediction).cast("double")).cast("double")
    return predictions.agg(F.count(F.lit(1)).alias("n_rows"), F.avg(right).alias("accuracy")).withColumn(
        "error", F.lit(1.0) - F.col("accuracy")
    )


# Set once for a deployment, about the number of cores that train: sampled models follow the partitions.
TRAINING_PARTITIONS = 32


@contextmanager
def training_rows(df: DataFrame, row_id: str, partitions: int = TRAINING_PARTITIONS) -> Iterator[DataFrame]:
    """Cached training rows, released on exit, that lie alike however the input was stored.

    Forests and split candidates sample rows partition by partition.  Rows
    are therefore dealt by ``row_id`` to a fixed number of partitions and
    sorted there, so that the same rows always give the same model.
    """
    cached = df.repartition(partitions, row_id).sortWithinPartitions(row_id).persist()
    try:
        yield cached
    finally:
        cached.unpersist()
