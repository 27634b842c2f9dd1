"""Credentials in texts: candidate strings, told from harmless ones by a random forest.

Everything runs as DataFrame expressions: long strings with digits become
candidates, described by their length, the changes between kinds of
characters, how much of them common words explain, whether they are part of a
path, and the words next to them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.store import stored

# A candidate holds this many characters of the alphabet of keys, a digit among them.
CANDIDATE = r"[A-Za-z0-9+/_\-]{16,}={0,2}"
# Words around a string that speak for a credential, and for something else.
KEY_WORDS = ("token", "secret", "password", "passwd", "pwd", "apikey", "api_key", "api-key", "access_key", "auth",
             "authorization", "bearer", "credential", "private", "key")
OTHER_WORDS = ("commit", "sha", "sha1", "sha256", "md5", "hash", "checksum", "digest", "uuid", "guid", "id", "etag",
               "example", "sample", "dummy", "file", "image", "version", "build", "order", "card", "isbn")
# Words that placeholders, names and file paths are made of.
COMMON_WORDS = ("your", "here", "test", "example", "sample", "dummy", "change", "changeme", "insert", "replace", "my",
                "api", "key", "token", "secret", "password", "user", "name", "file", "image", "home", "usr", "lib", "local",
                "bin", "src", "data", "report", "final", "version", "python", "node", "modules", "index", "page", "the", "and")
NEIGHBOURS = 3
FEATURES = ("length", "letters", "digits", "changes", "distinct", "common", "path", "key_words", "other_words", "assigned")


def candidates(texts: DataFrame) -> DataFrame:
    """All columns of ``texts`` but ``text``, with place (word number), secret, before and after, one row a candidate."""
    others = [F.col(f"`{c}`") for c in texts.columns if c not in ("text", "place", "secret", "before", "after")]
    words = texts.where(F.col("text").rlike(CANDIDATE)).select(*others, F.split("text", r"\s+").alias("_words"))
    # The neighbours are cut out after the words were split, not once per candidate.
    hit = lambda w: w.rlike(CANDIDATE) & w.rlike("[0-9]")
    found = words.withColumn("_hits", F.filter(F.transform("_words", lambda w, i: F.when(hit(w), i)), lambda i: i.isNotNull()))
    near = found.where(F.size("_hits") > 0).select(*others, "_words", F.explode("_hits").alias("place"))
    start = F.greatest(F.col("place") - NEIGHBOURS, F.lit(0))
    word = F.get("_words", F.col("place"))
    strings = near.select(
        *others, "place", F.regexp_extract_all(word, F.lit(CANDIDATE), F.lit(0)).alias("_secrets"),
        # Each string with what lies between it and the one before.
        F.regexp_extract_all(word, F.lit(rf"(?s)\G.*?{CANDIDATE}"), F.lit(0)).alias("_pieces"),
        F.concat_ws(" ", F.slice("_words", start + 1, F.col("place") - start), F.lit("")).alias("_left"),
        F.concat_ws(" ", F.slice("_words", F.col("place") + 2, F.lit(NEIGHBOURS))).alias("_right"),
    )
    # Within a word the neighbours are the next strings, so that a long word is not copied once per string.
    strings = strings.select(
        *others, "place", "_secrets", "_pieces", F.concat(F.array("_left"), "_secrets").alias("_previous"),
        F.concat(F.slice("_secrets", 2, F.size("_secrets")), F.array("_right")).alias("_next"),
    )
    each = strings.select(*others, "place", F.inline(F.arrays_zip("_secrets", "_pieces", "_previous", "_next")))
    gap = F.left("_pieces", F.length("_pieces") - F.length("_secrets"))
    return each.where(F.col("_secrets").rlike("[0-9]")).select(
        *others, "place", F.col("_secrets").alias("secret"), F.concat("_previous", gap).alias("before"),
        F.col("_next").alias("after"),
    )


def _count(text: Column, words: tuple[str, ...]) -> Column:
    parts = F.split(F.lower(text), r"[^a-z0-9_\-]+")
    return F.size(F.array_intersect(parts, F.array(*map(F.lit, words)))).cast("double")


def features(found: DataFrame) -> DataFrame:
    """``found`` with the numeric columns that the forest reads."""
    secret, length = F.col("secret"), F.length("secret").cast("double")

    def kept(pattern: str) -> Column:
        return F.length(F.regexp_replace(secret, pattern, "")) / length

    kinds = F.translate(secret, "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", "A" * 26 + "a" * 26 + "0" * 10 + "-" * 5)
    runs = F.length(F.regexp_replace(kinds, r"(.)\1+", "$1"))
    plain = F.regexp_replace(F.lower(secret), "|".join(sorted(COMMON_WORDS, key=len, reverse=True)), "")
    return found.select(
        "*", length.alias("length"), kept("[^A-Za-z]").alias("letters"), kept("[^0-9]").alias("digits"),
        ((runs - 1) / length).alias("changes"), (F.size(F.array_distinct(F.split(secret, ""))) / length).alias("distinct"),
        (1 - F.length(plain) / length).alias("common"),
        (secret.contains("/") | F.col("before").rlike(r"[/.]$")).cast("double").alias("path"),
        _count(F.col("before"), KEY_WORDS).alias("key_words"),
        _count(F.concat_ws(" ", "before", "after"), OTHER_WORDS).alias("other_words"),
        F.col("before").rlike("[=:]\\s*[\"']?$").cast("double").alias("assigned"),
    )


def fit_forest(labelled: DataFrame, trees: int = 40, depth: int = 8, seed: int = 5) -> PipelineModel:
    """A forest fitted on labelled findings: texts with ``is_secret`` (0 or 1) for the candidates in them."""
    rows = features(candidates(labelled)).select(*FEATURES, F.col("is_secret").cast("double").alias("is_secret"))
    rows = stored(rows, "labelled-findings")  # the trees read them once a level
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="_features"),
        RandomForestClassifier(featuresCol="_features", labelCol="is_secret", numTrees=trees, maxDepth=depth, seed=seed,
                               rawPredictionCol="_votes", probabilityCol="_share", predictionCol="_class"),
    ]
    return Pipeline(stages=stages).fit(rows)


def find_secrets(docs: DataFrame, forest: PipelineModel, threshold: float = 0.5) -> DataFrame:
    """doc_id, place, secret and probability of every candidate that the forest takes for a credential.

    ``place`` is the number of the white-space separated word, which can hold
    several credentials.  Null and empty
    texts hold none; repeated rows are reported once each; an empty table gives
    no rows and further columns are ignored.
    """
    scored = forest.transform(features(candidates(docs.select("doc_id", "text"))))
    return scored.select(
        "doc_id", "place", "secret", vector_to_array("_share")[1].alias("probability")
    ).where(F.col("probability") >= threshold)
