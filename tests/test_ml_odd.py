"""Model jobs on the odd sample: nulls in traits and numbers, repeated rows and keys."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tessera.ml import animals as animal_ml
from tessera.ml import passengers as pml

from .conftest import ODD, duck

pytestmark = pytest.mark.skipif(not os.path.isdir(ODD), reason="odd sample not present")


def test_passenger_features_are_gap_free(spark):
    n = duck(ODD).sql("SELECT count(DISTINCT passenger_id) FROM passengers").fetchall()[0][0]
    rows = pml.passenger_feature_vectors(spark, ODD).collect()
    assert len(rows) == n
    x = np.array([r.features for r in rows])
    assert x.shape == (n, 7) and np.isfinite(x).all()
    scaled = np.array([r.features for r in pml.normalize_l1_features(spark, ODD).collect()])
    sums = np.abs(scaled).sum(axis=1)
    assert np.all((np.abs(sums - 1) < 1e-9) | (sums == 0))


def test_recipes_on_odd_rows(spark):
    labels = duck(ODD).sql("SELECT survived FROM (SELECT DISTINCT * FROM passengers)").df()["survived"]
    majority = labels.value_counts(normalize=True).max()
    policies = {r.policy: r for r in pml.recipe_missing_values(spark, ODD).collect()}
    assert policies["constant"].n_rows == policies["mean"].n_rows == len(labels)
    assert policies["drop"].n_rows <= len(labels)
    for row in pml.recipe_categorical(spark, ODD).collect():
        assert row.n_rows == len(labels) and row.accuracy > majority


def test_animal_models_reject_incomplete_rows(spark):
    complete = duck(ODD).sql(
        "SELECT count(*) FROM (SELECT DISTINCT * FROM animals) WHERE "
        + " AND ".join(f"{t} IS NOT NULL" for t in animal_ml.TRAITS)
    ).fetchall()[0][0]
    vectors = animal_ml.TraitVectors(spark, ODD)
    assert vectors.valid.count() == complete
    total = duck(ODD).sql("SELECT count(DISTINCT animal_id) FROM animals").fetchall()[0][0]
    assert vectors.rejected.count() == total - complete
    tree = animal_ml.eatable_tree(spark, ODD).first()
    assert tree.n_rows == complete
    clusters = animal_ml.animal_kmeans(spark, ODD).toPandas()
    points = duck(ODD).sql("""SELECT DISTINCT animal_id, hair, milk, eggs FROM animals
                              WHERE hair IS NOT NULL AND milk IS NOT NULL AND eggs IS NOT NULL""").df()
    merged = points.merge(clusters, on="animal_id")
    assert len(merged) == len(points) == len(clusters)
    assert merged.groupby(["hair", "milk", "eggs"])["cluster"].nunique().max() == 1
