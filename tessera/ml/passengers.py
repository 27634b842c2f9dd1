"""Passenger survival features and the survival-model recipes built on them.

All recipes are configurations of one pipeline builder,
:func:`survival_pipeline`: index categories, drop raw text, fill gaps with
means, assemble seven numbers, then optionally expand, add hashed name
tokens, scale, normalise or project, and end in a tree or a forest.  Each
stage is a ``pyspark.ml`` stage fitted in order, so a fitted pipeline
replays on any other rows (for example a held-out split).
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import (
    PCA,
    HashingTF,
    Imputer,
    MinMaxScaler,
    Normalizer,
    PolynomialExpansion,
    RegexTokenizer,
    StopWordsRemover,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.ml.forest import DeepForestClassifier
from tessera.ml.stages import ComponentAnalysis, DropColumns, NullProfile, accuracy_table, null_profile, one_row, training_rows
from tessera.plans.passengers import NUMERIC_COLUMNS, TEXT_COLUMNS, passengers, typed_passengers
from tessera.scratch import fresh_path

LABEL = "survived"
CATEGORIES = ("sex", "embarked")
FILLED = ("pclass", "sibsp", "parch", "age", "fare")
SEVEN = ("pclass_imputed", "sibsp_imputed", "parch_imputed", "sex_index", "embarked_index", "age_imputed", "fare_imputed")
# Name tokens left out of the text features: titles and single-letter initials.
NAME_STOP_WORDS = ["mr", "mrs", "miss", "master", "jr", "j", "c", "d"]
TOKEN_PATTERN = "[a-z0-9_]+"
SPLIT_SEED = 12345
MODEL_SEED = 42


def typed_frame(spark: SparkSession, root: str) -> DataFrame:
    """Each passenger once, numbers as doubles, with the text columns untouched."""
    return typed_passengers(passengers(spark, root, *NUMERIC_COLUMNS, *TEXT_COLUMNS)).select("passenger_id", *NUMERIC_COLUMNS, *TEXT_COLUMNS)


def stage_null_profile(spark: SparkSession, root: str, stage: str = "typed") -> DataFrame:
    """Row and null (or NaN) counts per column of the typed passenger table."""
    return null_profile(typed_frame(spark, root), stage)


def category_indexer() -> StringIndexer:
    """Codes by falling frequency, ties alphabetical; null gets one extra code."""
    return StringIndexer(
        inputCols=list(CATEGORIES),
        outputCols=[f"{c}_index" for c in CATEGORIES],
        handleInvalid="keep",
        stringOrderType="frequencyDesc",
    )


def mean_imputer(columns=FILLED) -> Imputer:
    return Imputer(inputCols=list(columns), outputCols=[f"{c}_imputed" for c in columns], strategy="mean")


def impute_numeric_mean(spark: SparkSession, root: str) -> DataFrame:
    """Null and NaN numbers replaced by their column's mean over all passengers."""
    typed = typed_frame(spark, root)
    filled = mean_imputer().fit(typed).transform(typed)
    return filled.select("passenger_id", *[f"{c}_imputed" for c in FILLED])


def index_passenger_categories(spark: SparkSession, root: str) -> DataFrame:
    typed = typed_frame(spark, root)
    return category_indexer().fit(typed).transform(typed).select("passenger_id", "sex_index", "embarked_index")


def name_token_stages(num_features: int = 1000) -> list:
    """Lower-cased word tokens of the name, stop words removed, hashed into buckets."""
    return [
        RegexTokenizer(inputCol="name_text", outputCol="name_tokens_all", pattern=TOKEN_PATTERN, gaps=False,
                       toLowercase=True),
        StopWordsRemover(inputCol="name_tokens_all", outputCol="name_tokens", stopWords=NAME_STOP_WORDS),
        HashingTF(inputCol="name_tokens", outputCol="name_tf", numFeatures=num_features),
    ]


def _with_name_text(df: DataFrame) -> DataFrame:
    return df.withColumn("name_text", F.coalesce(F.col("name"), F.lit("")))


def passenger_name_tokens(spark: SparkSession, root: str) -> DataFrame:
    frame = _with_name_text(passengers(spark, root, "name"))
    tokens = Pipeline(stages=name_token_stages()[:2]).fit(frame).transform(frame)
    return tokens.select("passenger_id", F.col("name_tokens").alias("tokens"))


def sparse_entries(vector_col: str) -> DataFrame:
    """Expression exploding a vector column into (index, value) of its stored entries.

    The vector is read through its JSON form, which keeps a sparse
    vector's indices and values, so a 1,000-bucket vector with three
    tokens yields three entries rather than 1,000.
    """
    parsed = F.from_json(
        F.to_json(F.struct(F.col(vector_col).alias("v"))),
        "v struct<type: int, size: int, indices: array<int>, values: array<double>>",
    )["v"]
    dense_idx = F.sequence(F.lit(0), F.size(parsed["values"]) - 1)
    idx = F.when(parsed["type"] == 0, parsed["indices"]).otherwise(dense_idx)
    return F.explode(F.arrays_zip(idx.alias("index"), parsed["values"].alias("value")))


def passenger_name_hashed_tf(spark: SparkSession, root: str, num_features: int = 1000) -> DataFrame:
    """Per passenger and non-empty bucket, the number of name tokens hashed there."""
    frame = _with_name_text(passengers(spark, root, "name"))
    tf = Pipeline(stages=name_token_stages(num_features)).fit(frame).transform(frame)
    entries = tf.select("passenger_id", sparse_entries("name_tf").alias("e"))
    return entries.select(
        "passenger_id", F.col("e.index").cast("int").alias("bucket"), F.col("e.value").alias("tf")
    ).where(F.col("tf") != 0)


@dataclass(frozen=True)
class Recipe:
    """What the survival pipeline contains beyond indexing, imputing and assembling."""

    features: tuple[str, ...] = SEVEN
    polynomial: bool = False
    text_features: int = 0
    scale: bool = False
    pca_k: int = 0
    forest: bool = False
    trees: int = 200
    max_depth: int = 5
    profile_stage: str | None = None


def survival_pipeline(recipe: Recipe) -> Pipeline:
    """The one pipeline builder behind every survival recipe."""
    stages: list = []
    if recipe.text_features:
        stages += name_token_stages(recipe.text_features)
    stages += [category_indexer(), DropColumns(inputCols=["name", "sex", "embarked", "cabin", "homedest"]),
               mean_imputer(), VectorAssembler(inputCols=list(recipe.features), outputCol="base")]
    current = "base"
    if recipe.polynomial:
        stages.append(PolynomialExpansion(degree=2, inputCol=current, outputCol="expanded"))
        current = "expanded"
    if recipe.text_features:
        stages.append(VectorAssembler(inputCols=[current, "name_tf"], outputCol="with_text"))
        current = "with_text"
    if recipe.profile_stage:
        stages.append(NullProfile(stage=recipe.profile_stage))
    if recipe.scale:
        stages += [MinMaxScaler(inputCol=current, outputCol="scaled"),
                   Normalizer(p=1.0, inputCol="scaled", outputCol="normalized")]
        current = "normalized"
    if recipe.pca_k:
        stages.append(ComponentAnalysis(k=recipe.pca_k, inputCol=current, outputCol="components"))
        current = "components"
    if recipe.forest:
        model = DeepForestClassifier(labelCol=LABEL, featuresCol=current, numTrees=recipe.trees,
                                     maxDepth=recipe.max_depth, seed=MODEL_SEED)
    else:
        model = DecisionTreeClassifier(labelCol=LABEL, featuresCol=current, maxDepth=recipe.max_depth,
                                       seed=MODEL_SEED)
    return Pipeline(stages=stages + [model])


def recipe_frame(spark: SparkSession, root: str) -> DataFrame:
    return _with_name_text(typed_frame(spark, root))


def fit_features(spark: SparkSession, root: str, stop_before: type) -> tuple[PipelineModel, DataFrame]:
    """Fit the seven-feature pipeline up to (not including) the first stage of a type."""
    frame = recipe_frame(spark, root)
    stages = survival_pipeline(Recipe(polynomial=True, scale=True, pca_k=15)).getStages()
    cut = next(i for i, s in enumerate(stages) if isinstance(s, stop_before))
    model = Pipeline(stages=stages[:cut]).fit(frame)
    return model, model.transform(frame)


def passenger_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """survived and the seven gap-free features per passenger; stages fitted once, in order."""
    _, out = fit_features(spark, root, PolynomialExpansion)
    return out.select("passenger_id", F.col(LABEL).alias("survived"), vector_to_array("base").alias("features"))


def scale_min_max_features(spark: SparkSession, root: str) -> DataFrame:
    frame = recipe_frame(spark, root)
    stages = [category_indexer(), mean_imputer(), VectorAssembler(inputCols=list(SEVEN), outputCol="base"),
              MinMaxScaler(inputCol="base", outputCol="scaled")]
    out = Pipeline(stages=stages).fit(frame).transform(frame)
    return out.select("passenger_id", vector_to_array("scaled").alias("features"))


def normalize_l1_features(spark: SparkSession, root: str) -> DataFrame:
    frame = recipe_frame(spark, root)
    stages = [category_indexer(), mean_imputer(), VectorAssembler(inputCols=list(SEVEN), outputCol="base"),
              MinMaxScaler(inputCol="base", outputCol="scaled"),
              Normalizer(p=1.0, inputCol="scaled", outputCol="normalized")]
    out = Pipeline(stages=stages).fit(frame).transform(frame)
    return out.select("passenger_id", vector_to_array("normalized").alias("features"))


def _expanded(spark: SparkSession, root: str) -> DataFrame:
    frame = recipe_frame(spark, root)
    stages = [category_indexer(), mean_imputer(), VectorAssembler(inputCols=list(SEVEN), outputCol="base"),
              PolynomialExpansion(degree=2, inputCol="base", outputCol="expanded")]
    return Pipeline(stages=stages).fit(frame).transform(frame)


def expand_polynomial_features(spark: SparkSession, root: str) -> DataFrame:
    return _expanded(spark, root).select("passenger_id", vector_to_array("expanded").alias("expanded"))


def pca_passenger_features(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """Uncentred expanded vectors projected on the top-k eigenvectors of their covariance."""
    expanded = _expanded(spark, root)
    model = PCA(k=k, inputCol="expanded", outputCol="components").fit(expanded)
    return model.transform(expanded).select("passenger_id", vector_to_array("components").alias("components"))


def split_column(id_col: str = "passenger_id", fraction: float = 0.7, seed: int = SPLIT_SEED):
    """'train' or 'test' from a seeded 64-bit hash of the id alone.

    The assignment depends only on the id and the seed, so reruns and other
    partitionings give the same split, unlike ``randomSplit``.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 30)) / float(1 << 30)
    return F.when(u < fraction, "train").otherwise("test")


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    return passengers(spark, root).select("passenger_id", split_column().alias("split"))


def _score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return accuracy_table(model.transform(rows), LABEL)


class TrainingReport(NamedTuple):
    """Accuracy of a fitted recipe, and the row and null counts of its profiling stage, if it has one."""

    accuracy: DataFrame
    nulls: DataFrame | None


def training_report(spark: SparkSession, root: str, recipe: Recipe, key: str, value: str) -> TrainingReport:
    """Fit a recipe on all passengers and score it on the same rows."""
    with training_rows(recipe_frame(spark, root), "passenger_id") as frame:
        model = survival_pipeline(recipe).fit(frame)
        profiles = [one_row_each(s.last_profile) for s in model.stages if isinstance(s, NullProfile)]
        report = _score(model, frame).select(
            F.lit(value).alias(key), F.lit("train").alias("split"), "n_rows", "accuracy", "error"
        )
        return TrainingReport(one_row(report), profiles[0] if profiles else None)


def _train_report(spark: SparkSession, root: str, recipe: Recipe, key: str, value: str) -> DataFrame:
    return training_report(spark, root, recipe, key, value).accuracy


def one_row_each(df: DataFrame) -> DataFrame:
    """A small report frame (a few metric rows) computed now."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def recipe_missing_values(spark: SparkSession, root: str) -> DataFrame:
    """Tree on pclass, sibsp and parch when gaps are dropped, set to constants, or set to means."""
    cols = ["pclass", "sibsp", "parch"]
    with training_rows(typed_frame(spark, root).select("passenger_id", LABEL, *cols), "passenger_id") as typed:
        variants = {
            "drop": typed.na.drop(how="any", subset=cols),
            "constant": typed.na.fill({"pclass": 1.0, "sibsp": 0.0, "parch": 0.0}),
            "mean": mean_imputer(cols).fit(typed).transform(typed).drop(*cols)
            .withColumnsRenamed({f"{c}_imputed": c for c in cols}),
        }
        reports = []
        for policy, rows in variants.items():
            pipe = Pipeline(stages=[VectorAssembler(inputCols=cols, outputCol="features"),
                                    DecisionTreeClassifier(labelCol=LABEL, maxDepth=5, seed=MODEL_SEED)])
            model = pipe.fit(rows)
            reports.append(_score(model, rows).select(
                F.lit(policy).alias("policy"), F.lit("train").alias("split"), "n_rows", "accuracy", "error"))
        out = reports[0]
        for r in reports[1:]:
            out = out.unionByName(r)
        return one_row_each(out)


def recipe_categorical(spark: SparkSession, root: str) -> DataFrame:
    """Tree on five features (class, family, indexed sex and port), then seven (plus age, fare)."""
    five = SEVEN[:5]
    a = _train_report(spark, root, Recipe(features=five), "variant", "5_features")
    b = _train_report(spark, root, Recipe(), "variant", "7_features")
    return a.unionByName(b)


SCALED_RECIPE = Recipe(scale=True, profile_stage="before_scaling")


def recipe_scaled(spark: SparkSession, root: str) -> DataFrame:
    """Tree on scaled features; :func:`training_report` also gives the null counts before scaling."""
    return _train_report(spark, root, SCALED_RECIPE, "recipe", "scaled")


def recipe_polynomial(spark: SparkSession, root: str) -> DataFrame:
    return _train_report(spark, root, Recipe(polynomial=True, scale=True), "recipe", "polynomial")


def recipe_pca(spark: SparkSession, root: str) -> DataFrame:
    return _train_report(spark, root, Recipe(polynomial=True, pca_k=15), "recipe", "pca")


TEXT_RECIPE = Recipe(polynomial=True, text_features=1000, pca_k=15)
FOREST_RECIPE = replace(TEXT_RECIPE, pca_k=100, forest=True, trees=200, max_depth=20)


def recipe_text(spark: SparkSession, root: str) -> DataFrame:
    return _train_report(spark, root, TEXT_RECIPE, "recipe", "text")


def _holdout_report(spark: SparkSession, root: str, recipe: Recipe, name: str) -> DataFrame:
    with training_rows(recipe_frame(spark, root).withColumn("split", split_column()), "passenger_id") as frame:
        train = frame.where(F.col("split") == "train")
        test = frame.where(F.col("split") == "test")
        model = survival_pipeline(recipe).fit(train)
        report = _score(model, test).select(
            F.lit(name).alias("recipe"), F.lit("test").alias("split"), "n_rows", "accuracy", "error"
        )
        return one_row(report)


def recipe_holdout(spark: SparkSession, root: str) -> DataFrame:
    """The text recipe fitted on the training split only and scored on the test split."""
    return _holdout_report(spark, root, TEXT_RECIPE, "holdout")


def recipe_forest(spark: SparkSession, root: str, recipe: Recipe = FOREST_RECIPE) -> DataFrame:
    """Held-out random forest on principal components of the expansion plus hashed names."""
    return _holdout_report(spark, root, recipe, "forest")


def saved_model_scores(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Survival probability of every held-out passenger, by a model that was fitted, saved and read back.

    The preparation stages are saved with the model; an earlier copy under ``path`` is replaced.
    """
    path = path or fresh_path(spark, "survival_model")
    frame = recipe_frame(spark, root).withColumn("split", split_column())
    with training_rows(frame.where("split = 'train'"), "passenger_id") as train:
        survival_pipeline(TEXT_RECIPE).fit(train).write().overwrite().save(path)
    scored = PipelineModel.load(path).transform(frame.where("split = 'test'"))
    survives = vector_to_array("probability")[1]
    return scored.select(
        "passenger_id", F.col(LABEL).cast("int").alias("survived"), survives.alias("probability"),
        (survives > 0.5).cast("int").alias("prediction"),
    )


class TunedRecipe(NamedTuple):
    """Mean fold accuracy per grid point, the best point, and the refitted model's accuracy on held-out rows."""

    fold_accuracy: list[float]
    best: int
    test_accuracy: float


def tune_recipe(
    spark: SparkSession, root: str, pipe: Pipeline, grid: list[dict], folds: int, parallelism: int
) -> TunedRecipe:
    """Choose the grid point with the best cross-validated accuracy on the training split.

    Folds come from a seeded hash of the passenger id (disjoint, covering
    the training rows, repeatable); test rows never enter fitting or choice.
    """
    frame = recipe_frame(spark, root).withColumn("split", split_column())
    training = frame.where(F.col("split") == "train").withColumn(
        "fold", F.pmod(F.xxhash64(F.lit(SPLIT_SEED + 1), F.col("passenger_id")), F.lit(folds)).cast("int")
    )
    with training_rows(training, "passenger_id") as train:
        evaluator = MulticlassClassificationEvaluator(labelCol=LABEL, metricName="accuracy")
        tuned = CrossValidator(estimator=pipe, estimatorParamMaps=grid, evaluator=evaluator, numFolds=folds,
                               foldCol="fold", parallelism=parallelism, seed=MODEL_SEED).fit(train)
    test = accuracy_table(tuned.bestModel.transform(frame.where(F.col("split") == "test")), LABEL).first()
    accuracy = [float(a) for a in tuned.avgMetrics]
    return TunedRecipe(accuracy, accuracy.index(max(accuracy)), float(test["accuracy"]))


def _tuning_rows(tuned: TunedRecipe, points: list[tuple]) -> list[tuple]:
    """Each grid point with its fold accuracy; the chosen one also with accuracy and error on the test rows."""
    test = (tuned.test_accuracy, 1 - tuned.test_accuracy)
    return [(*point, accuracy, i == tuned.best, *(test if i == tuned.best else (None, None)))
            for i, (point, accuracy) in enumerate(zip(points, tuned.fold_accuracy))]


_TUNING_COLUMNS = "cv_accuracy double, chosen boolean, test_accuracy double, test_error double"


def recipe_tuned(
    spark: SparkSession,
    root: str,
    num_features: tuple[int, ...] = (100, 1000),
    pca_ks: tuple[int, ...] = (10, 100),
    folds: int = 3,
    recipe: Recipe = FOREST_RECIPE,
    parallelism: int = 4,
) -> DataFrame:
    """Cross-validated choice of hash size and component count, refitted and tested."""
    pipe = survival_pipeline(recipe)
    hashing = next(s for s in pipe.getStages() if isinstance(s, HashingTF))
    pca = next(s for s in pipe.getStages() if isinstance(s, PCA))
    grid = ParamGridBuilder().addGrid(hashing.numFeatures, list(num_features)).addGrid(pca.k, list(pca_ks)).build()
    tuned = tune_recipe(spark, root, pipe, grid, folds, parallelism)
    rows = _tuning_rows(tuned, [(g[hashing.numFeatures], g[pca.k]) for g in grid])
    return spark.createDataFrame(rows, f"num_features int, pca_k int, {_TUNING_COLUMNS}")


def recipe_preparation_tuned(
    spark: SparkSession,
    root: str,
    fills: tuple[str, ...] = ("mean", "median"),
    degrees: tuple[int, ...] = (2, 3),
    folds: int = 3,
    recipe: Recipe = FOREST_RECIPE,
    parallelism: int = 4,
) -> DataFrame:
    """Cross-validated choice of the statistic that fills gaps and of the polynomial degree, refitted and tested."""
    pipe = survival_pipeline(recipe)
    imputer = next(s for s in pipe.getStages() if isinstance(s, Imputer))
    expansion = next(s for s in pipe.getStages() if isinstance(s, PolynomialExpansion))
    grid = ParamGridBuilder().addGrid(imputer.strategy, list(fills)).addGrid(expansion.degree, list(degrees)).build()
    tuned = tune_recipe(spark, root, pipe, grid, folds, parallelism)
    rows = _tuning_rows(tuned, [(g[imputer.strategy], g[expansion.degree]) for g in grid])
    return spark.createDataFrame(rows, f"fill string, degree int, {_TUNING_COLUMNS}")
