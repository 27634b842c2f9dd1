"""Forests of deep trees: branches that grow apart from each other, and what a task has to exchange."""

import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F


def _points(spark, count: int):
    x = F.pmod(F.xxhash64("id"), F.lit(1000)) / 1000
    return spark.range(0, count, 1, 2).select(array_to_vector(F.array(x)).alias("features"), (x > 0.5).cast("int").alias("label"))


def test_component_fits_of_several_threads_take_turns(spark, monkeypatch):
    """Decompositions at the same time share state in the driver and could fail to converge."""
    from tessera.ml.passengers import FOREST_RECIPE, survival_pipeline

    running, counts = [], []

    def fit(self, dataset):
        running.append(dataset)
        counts.append(len(running))
        time.sleep(0.05)
        running.pop()

    monkeypatch.setattr(PCA, "_fit", fit)
    stage = next(s for s in survival_pipeline(FOREST_RECIPE).getStages() if isinstance(s, PCA))
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(stage._fit, range(4)))
    assert counts == [1, 1, 1, 1]
