"""Feature and model jobs checked against brute-force recomputation and their stated laws."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tessera.ml import animals as animal_ml
from tessera.ml import passengers as pml
from tessera.plans.passengers import PASSENGERS_TYPED_SQL

from .conftest import SF, duck

TYPED_SQL = """
SELECT passenger_id, CAST(survived AS DOUBLE) AS survived, sex, embarked,
  CAST(pclass AS DOUBLE) AS pclass, CAST(sibsp AS DOUBLE) AS sibsp, CAST(parch AS DOUBLE) AS parch,
  CASE WHEN regexp_matches(age, '^\\s*[+-]?[0-9]+(\\.[0-9]+)?\\s*$') THEN CAST(trim(age) AS DOUBLE) END AS age,
  CASE WHEN regexp_matches(fare, '^\\s*[+-]?[0-9]+(\\.[0-9]+)?\\s*$') THEN CAST(trim(fare) AS DOUBLE) END AS fare,
  name
FROM (SELECT DISTINCT * FROM passengers)
"""


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86 32-bit in plain Python, as a signed integer."""
    c1, c2, h = 0xCC9E2D51, 0x1B873593, seed & 0xFFFFFFFF
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[n:]
    if tail:
        k = int.from_bytes(tail, "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def typed() -> pd.DataFrame:
    return duck(SF).sql(TYPED_SQL).df().set_index("passenger_id").sort_index()


def seven_features() -> pd.DataFrame:
    t = typed()
    out = pd.DataFrame(index=t.index)
    for c in ("pclass", "sibsp", "parch"):
        out[c] = t[c].fillna(t[c].mean())
    for c in ("sex", "embarked"):
        counts = t[c].value_counts()
        order = sorted(counts.index, key=lambda v: (-counts[v], v.encode()))
        code = {v: float(i) for i, v in enumerate(order)}
        out[c] = t[c].map(code).fillna(float(len(order)))
    for c in ("age", "fare"):
        out[c] = t[c].fillna(t[c].mean())
    return out


def _arrays(df, col: str) -> pd.Series:
    pdf = df.toPandas().set_index("passenger_id").sort_index()
    return pdf[col].apply(np.asarray)


def test_feature_vectors_match_brute_force(spark):
    expected = seven_features()
    got = _arrays(pml.passenger_feature_vectors(spark, SF), "features")
    assert list(got.index) == list(expected.index)
    np.testing.assert_allclose(np.stack(got.values), expected.values, rtol=1e-9)
    imputed = pml.impute_numeric_mean(spark, SF).toPandas().set_index("passenger_id").sort_index()
    np.testing.assert_allclose(imputed["age_imputed"].values, expected["age"].values, rtol=1e-9)
    idx = pml.index_passenger_categories(spark, SF).toPandas().set_index("passenger_id").sort_index()
    np.testing.assert_array_equal(idx["sex_index"].values, expected["sex"].values)
    np.testing.assert_array_equal(idx["embarked_index"].values, expected["embarked"].values)


def test_scaling_normalising_and_expansion(spark):
    x = seven_features().values
    lo, hi = x.min(axis=0), x.max(axis=0)
    scaled = np.where(hi > lo, (x - lo) / np.where(hi > lo, hi - lo, 1), 0.5)
    np.testing.assert_allclose(np.stack(_arrays(pml.scale_min_max_features(spark, SF), "features").values), scaled,
                               rtol=1e-9, atol=1e-12)
    l1 = np.abs(scaled).sum(axis=1, keepdims=True)
    normal = np.where(l1 > 0, scaled / np.where(l1 > 0, l1, 1), 0.0)
    np.testing.assert_allclose(np.stack(_arrays(pml.normalize_l1_features(spark, SF), "features").values), normal,
                               rtol=1e-9, atol=1e-12)
    blocks = []
    for k in range(7):
        blocks.append(x[:, k:k + 1])
        blocks += [x[:, k:k + 1] * x[:, j:j + 1] for j in range(k)]
        blocks.append(x[:, k:k + 1] ** 2)
    expanded = np.hstack(blocks)
    assert expanded.shape[1] == 35
    got = np.stack(_arrays(pml.expand_polynomial_features(spark, SF), "expanded").values)
    np.testing.assert_allclose(got, expanded, rtol=1e-9)
    comps = np.stack(_arrays(pml.pca_passenger_features(spark, SF), "components").values)
    cov = np.cov(expanded, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    top = vecs[:, np.argsort(vals)[::-1][:15]]
    want = expanded @ top
    scale = np.abs(want).max(axis=0)
    for i in range(15):
        agree = min(np.abs(comps[:, i] - want[:, i]).max(), np.abs(comps[:, i] + want[:, i]).max())
        assert agree <= 1e-6 * max(scale[i], 1.0), i


def test_name_tokens_and_hashed_buckets(spark):
    names = typed()["name"]
    import re
    stop = set(pml.NAME_STOP_WORDS)
    tokens = {pid: [t for t in re.findall(r"[a-z0-9_]+", (n or "").lower()) if t not in stop]
              for pid, n in names.items()}
    got = {r.passenger_id: list(r.tokens) for r in pml.passenger_name_tokens(spark, SF).collect()}
    assert got == tokens
    want = {}
    for pid, toks in tokens.items():
        for t in toks:
            b = murmur3_32(t.encode("utf-8")) % 1000
            want[(pid, b)] = want.get((pid, b), 0.0) + 1.0
    rows = pml.passenger_name_hashed_tf(spark, SF).collect()
    assert {(r.passenger_id, r.bucket): r.tf for r in rows} == want and len(rows) == len(want)


def test_split_is_repeatable_and_near_fraction(spark):
    a = {r.passenger_id: r.split for r in pml.train_test_split(spark, SF).collect()}
    b = {r.passenger_id: r.split for r in pml.train_test_split(spark, SF).repartition(3).collect()}
    assert a == b
    n = len(a)
    share = sum(1 for s in a.values() if s == "train") / n
    assert abs(share - 0.7) <= 4 / n ** 0.5


def test_null_profile_counts(spark):
    got = {r.column_name: (r.n_rows, r.n_nulls) for r in pml.stage_null_profile(spark, SF).collect()}
    t = typed()
    n = len(t)
    for c in ("pclass", "sibsp", "parch", "age", "fare", "survived", "name", "sex", "embarked"):
        assert got[c] == (n, int(t[c].isna().sum())), c
    assert got["passenger_id"] == (n, 0)


def _majority(labels) -> float:
    s = pd.Series(labels)
    return s.value_counts(normalize=True).max()


def test_recipes_beat_the_majority_class(spark):
    labels = typed()["survived"]
    majority = _majority(labels)
    for row in pml.recipe_missing_values(spark, SF).collect():
        assert row.error == 1 - row.accuracy
        if row.policy != "drop":
            assert row.n_rows == len(labels)
        assert row.accuracy >= majority - 0.01 or row.policy == "drop"
    for query in (pml.recipe_categorical, pml.recipe_scaled, pml.recipe_polynomial, pml.recipe_pca,
                  pml.recipe_text):
        for row in query(spark, SF).collect():
            assert row.split == "train" and row.n_rows == len(labels)
            assert row.accuracy > majority, query.__name__


def test_holdout_scores_only_test_rows(spark):
    split = {r.passenger_id: r.split for r in pml.train_test_split(spark, SF).collect()}
    labels = typed()["survived"]
    test_labels = [labels[p] for p, s in split.items() if s == "test"]
    row = pml.recipe_holdout(spark, SF).first()
    assert row.split == "test" and row.n_rows == len(test_labels)
    assert row.accuracy > _majority(test_labels) - 0.02


def _animal_points() -> pd.DataFrame:
    return duck(SF).sql("""SELECT DISTINCT animal_id, hair, milk, eggs FROM animals
                           WHERE hair IS NOT NULL AND milk IS NOT NULL AND eggs IS NOT NULL""").df()


def test_kmeans_assignment_laws(spark):
    pts = _animal_points().set_index("animal_id")
    got = animal_ml.animal_kmeans(spark, SF).toPandas().set_index("animal_id")
    assert set(got.index) == set(pts.index)
    df = pts.join(got)
    centres = df.groupby("cluster")[["hair", "milk", "eggs"]].mean()
    n_distinct = len(pts.drop_duplicates())
    assert len(centres) <= min(7, n_distinct)
    assert df.groupby(["hair", "milk", "eggs"])["cluster"].nunique().max() == 1
    x = df[["hair", "milk", "eggs"]].values
    d = ((x[:, None, :] - centres.values[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(df)), [list(centres.index).index(c) for c in df["cluster"]]]
    assert (own <= d.min(axis=1) + 1e-12).all()


def test_kmeans_centres_side_output(spark):
    result = animal_ml.cluster_animals(spark, SF)
    pts = _animal_points().set_index("animal_id").join(result.assignments.toPandas().set_index("animal_id"))
    centres = result.centres.toPandas().set_index("cluster")
    means = pts.groupby("cluster")[["hair", "milk", "eggs"]].mean()
    for c in means.index:
        np.testing.assert_allclose(centres.loc[c, ["hair", "milk", "eggs"]].values.astype(float),
                                   means.loc[c].values, atol=1e-9)


def test_kmeans_sweep_laws(spark):
    n_distinct = len(_animal_points()[["hair", "milk", "eggs"]].drop_duplicates())
    rows = animal_ml.kmeans_sweep(spark, SF).collect()
    assert [r.k for r in rows] == list(animal_ml.SWEEP_KS)
    for r in rows:
        assert r.sse >= 0 and r.n_centres <= min(r.k, n_distinct)
        assert (r.sse < 1e-9) == (r.n_centres == n_distinct)


def test_cluster_members_match_assignment(spark):
    got = animal_ml.cluster_members(spark, SF).collect()
    clusters = animal_ml.animal_kmeans(spark, SF).toPandas()
    names = duck(SF).sql("SELECT DISTINCT animal_id, cyr_name FROM animals").df()
    merged = clusters.merge(names, on="animal_id")
    by_cluster = {str(k): sorted(v) for k, v in merged.groupby("cluster")["cyr_name"]}
    assert {r.group_key: list(r.members) for r in got if r.grouping == "cluster"} == by_cluster
    classes = duck(SF).sql("""SELECT c.class_name, list(a.cyr_name ORDER BY a.cyr_name) FROM
        (SELECT DISTINCT * FROM animals) a JOIN animal_classes c ON a.type = c.class_number GROUP BY 1""").fetchall()
    assert {r.group_key: list(r.members) for r in got if r.grouping == "class"} == dict(classes)


def _trait_frame() -> pd.DataFrame:
    cols = ", ".join(animal_ml.TRAITS)
    cond = " AND ".join(f"{t} IS NOT NULL" for t in animal_ml.TRAITS)
    return duck(SF).sql(f"SELECT DISTINCT animal_id, {cols}, type, eatable FROM animals WHERE {cond}").df()


def test_type_tree_report_laws(spark):
    t = _trait_frame()
    tree = animal_ml.type_tree_report(spark, SF)
    rows = tree.rows.collect()
    report = tree.metrics.first().asDict()
    assert len(rows) == len(t)
    assert all((r.flag == "") == (r.actual == r.predicted) for r in rows)
    flags = [r.flag for r in rows]
    assert flags == sorted(flags, reverse=True)
    share_right = flags.count("") / len(flags)
    assert share_right >= t["type"].value_counts(normalize=True).max()
    assert abs(report["accuracy"] - share_right) < 1e-12


def test_linear_models_and_their_parameters(spark):
    t = _trait_frame()
    ovr = animal_ml.animal_type_one_vs_rest(spark, SF).first()
    assert ovr.n_models == t["type"].nunique() and ovr.n_rows == len(t)
    assert ovr.accuracy >= t["type"].value_counts(normalize=True).max() - 0.01
    svm = animal_ml.eatable_svm(spark, SF).first()
    params = animal_ml.model_parameters(spark, SF).toPandas()
    x = t[list(animal_ml.TRAITS)].values.astype(float)
    s = params[params.model == "svm"]
    coef = s[s.param == "coefficient"].sort_values("position")["value"].values
    margin = s[s.param == "intercept"]["value"].iloc[0] + x @ coef
    pred = (margin > 0).astype(float)
    assert abs((pred == t["eatable"].values).mean() - svm.accuracy) < 1e-12
    y = t["eatable"].values
    tpr = ((pred == 1) & (y == 1)).sum() / (y == 1).sum()
    tnr = ((pred == 0) & (y == 0)).sum() / (y == 0).sum()
    assert abs(svm.auc - (tpr + tnr) / 2) < 1e-12
    models = sorted(m for m in params.model.unique() if m.startswith("ovr_"))
    assert len(models) == ovr.n_models
    assert (params.groupby("model").size() == 17).all()


def test_tree_and_network_beat_the_majority(spark):
    t = _trait_frame()
    majority = t["eatable"].value_counts(normalize=True).max()
    tree = animal_ml.eatable_tree(spark, SF).first()
    assert tree.n_rows == len(t) and tree.accuracy >= majority
    net = animal_ml.eatable_perceptron(spark, SF).first()
    assert net.n_weights == 7600 and net.accuracy >= majority


def test_max_abs_scaling(spark):
    t = _trait_frame().set_index("animal_id").sort_index()
    x = t[list(animal_ml.TRAITS)].values.astype(float)
    m = np.abs(x).max(axis=0)
    want = np.where(m > 0, x / np.where(m > 0, m, 1), 0.0)
    got = animal_ml.max_abs_scale_traits(spark, SF).toPandas().set_index("animal_id").sort_index()
    np.testing.assert_allclose(np.stack(got["scaled"].apply(np.asarray).values), want, rtol=1e-12)


def test_null_profile_stage_passes_rows_through(spark):
    from pyspark.ml import Pipeline

    from tessera.ml.stages import NullProfile

    frame = pml.typed_frame(spark, SF)
    stage = NullProfile(stage="typed")
    out = Pipeline(stages=[stage]).fit(frame).transform(frame)
    assert out.columns == frame.columns and out.count() == frame.count()
    report = {r.column_name: r.n_nulls for r in stage.last_profile.collect()}
    assert report == {r.column_name: r.n_nulls for r in pml.stage_null_profile(spark, SF).collect()}


def test_forest_beats_the_majority_on_held_out_rows(spark):
    split = {r.passenger_id: r.split for r in pml.train_test_split(spark, SF).collect()}
    labels = typed()["survived"]
    test_labels = [labels[p] for p, s in split.items() if s == "test"]
    row = pml.recipe_forest(spark, SF).first()
    assert row.split == "test" and row.n_rows == len(test_labels)
    assert row.accuracy > _majority(test_labels)


def test_tuned_grid_has_one_winner(spark):
    from .conftest import SMALL

    rows = pml.recipe_tuned(spark, SMALL).collect()
    assert sorted((r.num_features, r.pca_k) for r in rows) == [(100, 10), (100, 100), (1000, 10), (1000, 100)]
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1 and chosen[0].cv_accuracy == max(r.cv_accuracy for r in rows)
    assert all((r.test_accuracy is None) == (not r.chosen) for r in rows)
    assert abs(chosen[0].test_error - (1 - chosen[0].test_accuracy)) < 1e-12


def test_scaled_recipe_reports_nulls_before_scaling(spark):
    report = pml.training_report(spark, SF, pml.SCALED_RECIPE, "recipe", "scaled")
    nulls = {r.column_name: (r.stage, r.n_rows, r.n_nulls) for r in report.nulls.collect()}
    n, ages = duck(SF).sql(f"SELECT count(*), count(*) - count(age) FROM ({PASSENGERS_TYPED_SQL})").fetchall()[0]
    assert nulls["age"] == ("before_scaling", n, ages) and nulls["base"] == ("before_scaling", n, 0)


def test_saved_model_scores_held_out_passengers(spark, tmp_path):
    path = str(tmp_path / "model")
    rows = pml.saved_model_scores(spark, SF, path).collect()
    test = {r.passenger_id for r in pml.train_test_split(spark, SF).where("split = 'test'").collect()}
    assert {r.passenger_id for r in rows} == test and len(rows) == len(test)
    assert all(0 <= r.probability <= 1 and r.prediction == (r.probability > 0.5) for r in rows)
    assert len({r.probability for r in rows}) <= 32
    share = sum(r.survived for r in rows) / len(rows)
    assert sum(r.prediction == r.survived for r in rows) / len(rows) > max(share, 1 - share) - 0.02


def test_type_rules_lead_every_animal_to_the_class_of_the_tree(spark):
    nodes = {r.node: r for r in animal_ml.animal_type_rules(spark, SF).collect()}
    below = {(r.parent, r.branch): r for r in nodes.values()}
    reached = dict.fromkeys(nodes, 0)
    vectors = animal_ml.animal_trait_vectors(spark, SF).collect()
    classes = {}
    for row in vectors:
        node = nodes[0]
        reached[0] += 1
        while node.trait:
            low = row.features[animal_ml.TRAITS.index(node.trait)] <= node.threshold
            node = below[node.node, "low" if low else "high"]
            reached[node.node] += 1
        classes[row.animal_id] = node.predicted
    assert {n: r.n_animals for n, r in nodes.items()} == reached
    names = {r.class_name: r.class_number for r in spark.read.parquet(f"{SF}/animal_classes.parquet").collect()}
    assert classes == {r.animal_id: names[r.predicted] for r in animal_ml.animal_type_tree(spark, SF).collect()}


def test_network_weights_evaluate_to_the_accuracy_of_the_network(spark):
    weights = animal_ml.eatable_network_weights(spark, SF).toPandas()
    assert len(weights) == 7600
    vectors = animal_ml.animal_trait_vectors(spark, SF).toPandas()
    x = np.array(vectors.features.tolist())
    for layer, part in weights.groupby("layer"):
        bias = part[part.source.isna()].sort_values("unit").value.to_numpy()
        matrix = part.dropna().pivot(index="source", columns="unit", values="value").to_numpy()
        x = x @ matrix + bias
        if layer < 4:
            x = 1 / (1 + np.exp(-x))
    accuracy = (x.argmax(axis=1) == vectors.eatable).mean()
    assert abs(accuracy - animal_ml.eatable_perceptron(spark, SF).first().accuracy) < 0.002


def test_cluster_counts_follow_from_the_centres(spark):
    rows = animal_ml.cluster_class_counts(spark, SF).collect()
    centres = {r.cluster: np.array(r.centre) for r in rows}
    points = duck(SF).sql(
        "SELECT hair, milk, eggs, type FROM (SELECT DISTINCT * FROM animals) WHERE hair + milk + eggs IS NOT NULL").fetchall()
    want = {}
    for *point, kind in points:
        nearest = min(centres, key=lambda c: ((centres[c] - point) ** 2).sum())
        want[nearest, kind] = want.get((nearest, kind), 0) + 1
    assert {(r.cluster, r.type): r.n_animals for r in rows} == want


def test_tuned_preparation_has_one_winner(spark):
    from .conftest import SMALL

    small = pml.Recipe(polynomial=True, text_features=10, pca_k=5, forest=True, trees=3, max_depth=3)
    rows = pml.recipe_preparation_tuned(spark, SMALL, recipe=small).collect()
    assert sorted((r.fill, r.degree) for r in rows) == [("mean", 2), ("mean", 3), ("median", 2), ("median", 3)]
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1 and chosen[0].cv_accuracy == max(r.cv_accuracy for r in rows)
    assert all((r.test_accuracy is None) == (not r.chosen) for r in rows)
