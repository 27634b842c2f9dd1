"""Animal trait jobs: class names, trait vectors, clustering and classifiers.

Clustering works on three binary traits, so the points take only a few
distinct values.  The k-means jobs therefore group equal points first
and fit weighted k-means on the distinct points: the objective is the
same as on every row, the fit touches a handful of rows however large
the table is, and every animal is then labelled by a narrow map with
the fitted model.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise
from typing import NamedTuple

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
    OneVsRest,
)
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import MaxAbsScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.ml.stages import accuracy_table, materialize, one_row, training_rows
from tessera.sources.tables import once_per_id, read_table

# The 16 trait columns, in the order they enter every feature vector.
TRAITS = (
    "hair", "feathers", "eggs", "milk", "airborne", "aquatic", "predator", "toothed",
    "backbone", "breathes", "venomous", "fins", "legs", "tail", "domestic", "catsize",
)
CLUSTER_TRAITS = ("hair", "milk", "eggs")
SWEEP_KS = (2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 20, 40)
SEED = 1234


def animals(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Each animal once, with animal_id and ``columns``: only those are read and shuffled."""
    return once_per_id(read_table(spark, root, "animals").select("animal_id", *columns), "animal_id")


def animals_with_class_names(spark: SparkSession, root: str) -> DataFrame:
    """Each animal with the name of its class."""
    classes = read_table(spark, root, "animal_classes")
    return animals(spark, root, "name", "cyr_name", "type").join(
        classes, F.col("type") == F.col("class_number"), "inner"
    ).select("animal_id", "name", "cyr_name", "type", "class_name")


ANIMALS_WITH_CLASS_NAMES_SQL = """
SELECT a.animal_id, a.name, a.cyr_name, a.type, c.class_name
FROM (SELECT DISTINCT * FROM animals) a JOIN animal_classes c ON a.type = c.class_number
"""


# The windows-1251 animal file read back holds exactly the source rows.
ANIMALS_BAG_SQL = "SELECT * FROM animals"


class TraitVectors:
    """Animals with all 16 traits as a vector; incomplete animals as the rejected output."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        rows = animals(spark, root, "name", *TRAITS, "type", "eatable")
        complete = F.lit(True)
        for t in TRAITS:
            complete = complete & F.col(t).isNotNull()
        self.rejected = rows.where(~complete).select("animal_id")
        self.valid = VectorAssembler(inputCols=list(TRAITS), outputCol="features", handleInvalid="error").transform(
            rows.where(complete).withColumns({t: F.col(t).cast("double") for t in TRAITS})
        )


def animal_trait_vectors(spark: SparkSession, root: str) -> DataFrame:
    return TraitVectors(spark, root).valid.select(
        "animal_id", vector_to_array("features").alias("features"), "type", "eatable"
    )


_TRAIT_LIST = ", ".join(f"CAST({t} AS DOUBLE)" for t in TRAITS)
_COMPLETE = " AND ".join(f"{t} IS NOT NULL" for t in TRAITS)
ANIMAL_TRAIT_VECTORS_SQL = f"""
SELECT animal_id, [{_TRAIT_LIST}] AS features, type, eatable
FROM (SELECT DISTINCT * FROM animals) WHERE {_COMPLETE}
"""


def max_abs_scale_traits(spark: SparkSession, root: str) -> DataFrame:
    """Each trait divided by its largest magnitude (0 stays 0 when the trait is all zero)."""
    vectors = TraitVectors(spark, root).valid
    scaled = MaxAbsScaler(inputCol="features", outputCol="scaled").fit(vectors).transform(vectors)
    return scaled.select("animal_id", vector_to_array("scaled").alias("scaled"))


def _points(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    rows = animals(spark, root, *CLUSTER_TRAITS, *columns)
    for t in CLUSTER_TRAITS:
        rows = rows.where(F.col(t).isNotNull())
    return rows.withColumn(
        "point", array_to_vector(F.array(*[F.col(t).cast("double") for t in CLUSTER_TRAITS]))
    )


def _distinct_points(points: DataFrame) -> DataFrame:
    """Equal points merged into one weighted row (a partial aggregate, then a tiny shuffle)."""
    return points.groupBy(*CLUSTER_TRAITS).agg(F.count(F.lit(1)).cast("double").alias("weight")).withColumn(
        "point", array_to_vector(F.array(*[F.col(t).cast("double") for t in CLUSTER_TRAITS]))
    )


def fit_kmeans(distinct_points: DataFrame, k: int, seed: int = SEED) -> KMeansModel:
    return KMeans(k=k, seed=seed, featuresCol="point", weightCol="weight", predictionCol="cluster",
                  maxIter=100).fit(distinct_points)


def cluster_centres(model: KMeansModel) -> list[list[float]]:
    return [[float(x) for x in c] for c in model.clusterCenters()]


class Clustering(NamedTuple):
    assignments: DataFrame
    centres: DataFrame


def cluster_animals(spark: SparkSession, root: str, k: int = 7) -> Clustering:
    """k-means on (hair, milk, eggs): the label of every animal, and the fitted centres as a side output."""
    points = _points(spark, root)
    model = fit_kmeans(_distinct_points(points), k)
    centres = spark.createDataFrame(
        [(i, *c) for i, c in enumerate(cluster_centres(model))],
        "cluster int, " + ", ".join(f"{t} double" for t in CLUSTER_TRAITS),
    )
    return Clustering(model.transform(points).select("animal_id", F.col("cluster").cast("int")), centres)


def animal_kmeans(spark: SparkSession, root: str, k: int = 7) -> DataFrame:
    """Cluster label per animal on (hair, milk, eggs)."""
    return cluster_animals(spark, root, k).assignments


def _sweep_row(weighted: DataFrame, k: int) -> DataFrame:
    model = fit_kmeans(weighted, k)
    centres = F.array(*[F.array(*[F.lit(x) for x in c]) for c in cluster_centres(model)])
    assigned = model.transform(weighted).select(
        "weight", vector_to_array("point").alias("p"), F.element_at(centres, F.col("cluster") + 1).alias("c")
    )
    sq = F.aggregate(F.zip_with("p", "c", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x)
    return one_row(assigned.agg(F.sum(F.col("weight") * sq).alias("sse")).select(
        F.lit(k).alias("k"), F.lit(len(model.clusterCenters())).alias("n_centres"), "sse"))


def kmeans_sweep(spark: SparkSession, root: str, ks: tuple[int, ...] = SWEEP_KS, parallelism: int = 4) -> DataFrame:
    """Within-cluster sum of squared distances for each k, computed from the fitted centres.

    The fits are independent, so up to ``parallelism`` of them run at once
    from driver threads, each as its own Spark jobs on the weighted points.
    """
    weighted = materialize(_distinct_points(_points(spark, root)))
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        parts = list(pool.map(lambda k: _sweep_row(weighted, k), ks))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cluster_members(spark: SparkSession, root: str, k: int = 7) -> DataFrame:
    """Members (sorted Cyrillic names) of each predicted cluster and of each true class."""
    labelled = animal_kmeans(spark, root, k).join(animals(spark, root, "cyr_name"), "animal_id")
    by_cluster = labelled.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_members"), F.sort_array(F.collect_list("cyr_name")).alias("members")
    ).select(F.lit("cluster").alias("grouping"), F.col("cluster").cast("string").alias("group_key"),
             "n_members", "members")
    by_class = animals_with_class_names(spark, root).groupBy("class_name").agg(
        F.count(F.lit(1)).alias("n_members"), F.sort_array(F.collect_list("cyr_name")).alias("members")
    ).select(F.lit("class").alias("grouping"), F.col("class_name").alias("group_key"), "n_members", "members")
    return by_cluster.unionByName(by_class)


def cluster_class_counts(spark: SparkSession, root: str, k: int = 7) -> DataFrame:
    """Animals per predicted cluster and true class, with the mean traits of the cluster.

    Animals are summed per cluster and class first; the means come from those few sums.
    """
    points = _points(spark, root, "type")
    clustered = fit_kmeans(_distinct_points(points), k).transform(points)
    counts = clustered.groupBy("cluster", "type").agg(
        F.count("*").alias("n_animals"), *[F.sum(t).alias(t) for t in CLUSTER_TRAITS]
    )
    cluster = Window.partitionBy("cluster")
    centre = F.array(*[F.sum(t).over(cluster) / F.sum("n_animals").over(cluster) for t in CLUSTER_TRAITS])
    names = _class_names(spark, root).select(F.col("class_number").alias("type"), "class_name")
    return counts.withColumn("centre", centre).join(names, "type", "left").select(
        "cluster", "type", "class_name", "n_animals", "centre"
    )


def _class_names(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "animal_classes")


def _labelled_types(spark: SparkSession, root: str) -> DataFrame:
    return TraitVectors(spark, root).valid.withColumn("label", F.col("type").cast("double"))


def fit_type_tree(labelled: DataFrame) -> DecisionTreeClassificationModel:
    return DecisionTreeClassifier(labelCol="label", featuresCol="features", maxDepth=5, seed=SEED).fit(labelled)


class TreeReport(NamedTuple):
    rows: DataFrame
    metrics: DataFrame


def type_tree_report(spark: SparkSession, root: str) -> TreeReport:
    """Decision tree for the class from 16 traits: a per-animal error report, and accuracy and error as
    a side output."""
    with training_rows(_labelled_types(spark, root), "animal_id") as vectors:
        model = fit_type_tree(vectors)
        scored = materialize(model.transform(vectors).select(
            "animal_id", "name", "type", F.col("prediction").cast("int").alias("predicted_type")))
    metrics = accuracy_table(scored, "type", "predicted_type")
    names = _class_names(spark, root)
    actual = names.select(F.col("class_number").alias("type"), F.col("class_name").alias("actual"))
    predicted = names.select(F.col("class_number").alias("predicted_type"), F.col("class_name").alias("predicted"))
    out = scored.join(actual, "type", "left").join(predicted, "predicted_type", "left")
    rows = out.select(
        "animal_id", "name", "actual", "predicted",
        F.when(F.col("actual").eqNullSafe(F.col("predicted")), "").otherwise("ERROR").alias("flag"),
    ).orderBy(F.col("flag").desc(), "animal_id")
    return TreeReport(rows, metrics)


def animal_type_tree(spark: SparkSession, root: str) -> DataFrame:
    """Per-animal report of the class tree: actual and predicted class names, 'ERROR' rows first."""
    return type_tree_report(spark, root).rows


def _indexed_types(spark: SparkSession, root: str) -> DataFrame:
    vectors = TraitVectors(spark, root).valid
    return StringIndexer(inputCol="type", outputCol="label", stringOrderType="alphabetAsc").fit(vectors).transform(
        vectors)


def fit_one_vs_rest(labelled: DataFrame):
    return OneVsRest(classifier=LogisticRegression(regParam=0.4, featuresCol="features", labelCol="label"),
                     labelCol="label", featuresCol="features", parallelism=4).fit(labelled)


def animal_type_one_vs_rest(spark: SparkSession, root: str) -> DataFrame:
    """One L2-regularised logistic model per class, the highest score wins."""
    with training_rows(_indexed_types(spark, root), "animal_id") as labelled:
        model = fit_one_vs_rest(labelled)
        report = accuracy_table(model.transform(labelled), "label").select(
            "n_rows", F.lit(len(model.models)).alias("n_models"), "accuracy", "error")
        return one_row(report)


def fit_svm(vectors: DataFrame):
    return LinearSVC(labelCol="eatable", featuresCol="features", maxIter=100, regParam=0.0).fit(vectors)


def eatable_svm(spark: SparkSession, root: str) -> DataFrame:
    """Linear SVM for edibility; accuracy, and ROC area of its 0/1 predictions ((TPR + TNR) / 2)."""
    with training_rows(TraitVectors(spark, root).valid, "animal_id") as vectors:
        scored = fit_svm(vectors).transform(vectors)
        y, p = F.col("eatable"), F.col("prediction")
        report = scored.agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg((y.cast("double") == p).cast("double")).alias("accuracy"),
            F.try_divide(F.count_if((y == 1) & (p == 1.0)), F.count_if(y == 1)).alias("tpr"),
            F.try_divide(F.count_if((y == 0) & (p == 0.0)), F.count_if(y == 0)).alias("tnr"),
        ).select("n_rows", "accuracy", (F.lit(1.0) - F.col("accuracy")).alias("error"),
                 ((F.col("tpr") + F.col("tnr")) / 2).alias("auc"))
        return one_row(report)


def eatable_tree(spark: SparkSession, root: str) -> DataFrame:
    with training_rows(TraitVectors(spark, root).valid, "animal_id") as vectors:
        model = DecisionTreeClassifier(labelCol="eatable", featuresCol="features", maxDepth=5, seed=SEED).fit(vectors)
        return one_row(accuracy_table(model.transform(vectors), "eatable"))


PERCEPTRON_LAYERS = [16, 50, 100, 16, 2]


def fit_perceptron(vectors: DataFrame) -> MultilayerPerceptronClassificationModel:
    return MultilayerPerceptronClassifier(labelCol="eatable", featuresCol="features", layers=PERCEPTRON_LAYERS,
                                          maxIter=200, seed=SEED, blockSize=10).fit(vectors)


def eatable_perceptron(spark: SparkSession, root: str) -> DataFrame:
    """Feed-forward network 16-50-100-16-2 for edibility, trained with L-BFGS."""
    with training_rows(TraitVectors(spark, root).valid, "animal_id") as vectors:
        model = fit_perceptron(vectors)
        report = accuracy_table(model.transform(vectors), "eatable").select(
            "n_rows", F.lit(model.weights.size).alias("n_weights"), "accuracy", "error")
        return one_row(report)


def model_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Intercepts and coefficients of the per-class logistic models and of the edibility SVM."""
    with training_rows(_indexed_types(spark, root), "animal_id") as labelled:
        ovr = fit_one_vs_rest(labelled)
        svm = fit_svm(labelled)
    rows = []
    for name, m in [(f"ovr_{i}", m) for i, m in enumerate(ovr.models)] + [("svm", svm)]:
        rows.append((name, "intercept", None, float(m.intercept)))
        rows += [(name, "coefficient", j, float(v)) for j, v in enumerate(m.coefficients.toArray())]
    return spark.createDataFrame(rows, "model string, param string, position int, value double")


def eatable_network_weights(spark: SparkSession, root: str) -> DataFrame:
    """Every weight and bias of the edibility network; ``source`` is null for a bias."""
    with training_rows(TraitVectors(spark, root).valid, "animal_id") as vectors:
        weights = iter(fit_perceptron(vectors).weights.toArray().tolist())
    rows = []
    for layer, (sources, units) in enumerate(pairwise(PERCEPTRON_LAYERS), 1):
        # Per layer: all weights of the first source, of the second, ..., then the biases.
        rows += [(layer, unit, source, next(weights)) for source in [*range(sources), None] for unit in range(units)]
    return spark.createDataFrame(rows, "layer int, unit int, source int, value double")


def animal_type_rules(spark: SparkSession, root: str) -> DataFrame:
    """The class tree as a table: one row per node with its test, or with the class that a leaf predicts."""
    with training_rows(_labelled_types(spark, root), "animal_id") as vectors:
        tree = fit_type_tree(vectors)
    rows = []

    def add(node, parent: int | None, branch: str | None, depth: int) -> None:
        number, inner = len(rows), node.subtreeDepth() > 0
        test = node.split() if inner else None
        rows.append((
            number, parent, branch, depth, TRAITS[test.featureIndex()] if inner else None,
            test.threshold() if inner else None, None if inner else int(node.prediction()), int(node.impurityStats().rawCount()),
        ))
        if inner:
            add(node.leftChild(), number, "low", depth + 1)
            add(node.rightChild(), number, "high", depth + 1)

    add(tree._call_java("rootNode"), None, None, 0)
    return spark.createDataFrame(
        rows, "node int, parent int, branch string, depth int, trait string, threshold double, predicted int, n_animals bigint"
    )
