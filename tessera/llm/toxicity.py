"""Toxicity scores by weak supervision.

Many voters look at a text: a fixed lexicon of insults and word patterns
(whole words and word beginnings) mined from labelled documents.  A
generative label model estimates how often each voter speaks on toxic and on
clean texts and how far voters repeat each other, and turns their votes into
posterior labels.  A linear classifier over the patterns learns from those
posteriors and scores every document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tessera.llm.store import stored
from tessera.llm.words import word_blocks
from tessera.sources.tables import read_table

# Common English insults: voters that need no labels.
INSULTS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")
# Labelled documents that voters and classifier are fitted on, at most.
LABELLED_DOCUMENTS = 20_000
# Patterns kept as voters, at most.
PATTERNS = 300
# Evidence (log-likelihood against chance) that a pattern needs: of a million rare patterns, few reach it by luck.
EVIDENCE = 12.0
THRESHOLD = 0.3

_LETTERS = re.compile(r"[^\W\d_]+")
_PREFIXES = (4, 5, 6, 7)


def word_patterns(word: bytes) -> list[str]:
    """A word's patterns: each run of letters as a whole (ended by ``$``) and its beginnings."""
    found = []
    for run in _LETTERS.findall(word.decode().lower()):
        found.append(run + "$")
        found += [run[:n] for n in _PREFIXES if len(run) >= n]
    return found


class _Patterns(dict):
    """Numbers of the known patterns in a word, remembered per word."""

    def __init__(self, patterns: list[str]) -> None:
        super().__init__()
        self.numbers = {p: i for i, p in enumerate(patterns)}

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        if len(self) > 1_000_000:
            self.clear()
        found = self[word] = tuple({self.numbers[p] for p in word_patterns(word) if p in self.numbers})
        return found

    def of(self, data: bytes) -> set[int]:
        """Numbers of all patterns that occur in a text."""
        return {n for words in word_blocks(data) for found in map(self.__getitem__, set(words)) for n in found}


def mine_patterns(labelled: DataFrame, patterns: int = PATTERNS) -> list[str]:
    """Patterns that toxic documents of ``labelled`` (text, toxic) hold far more often than clean ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column(0).cast(pa.binary()), batch.column(1).to_pylist()):
                words = {w for block in word_blocks(text.as_py() or b"") for w in block}
                (toxic if label else clean).update({p for w in words for p in word_patterns(w)})
        names = [p for p, n in toxic.items()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array([toxic[p] for p in names], pa.int64()),
             pa.array([clean[p] for p in names], pa.int64())],
            ["pattern", "toxic", "clean"],
        )

    sizes = labelled.agg(F.count_if(F.expr("toxic = 1")).alias("toxic"), F.count_if(F.expr("toxic = 0")).alias("clean")).first()
    if not sizes.toxic or not sizes.clean:
        return []
    share = sizes.toxic / (sizes.toxic + sizes.clean)
    n = F.col("toxic") + F.col("clean")
    surprise = F.col("toxic") * F.log(F.col("toxic") / (n * share)) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (n * (1 - share)))
    ).otherwise(0)
    rows = (
        labelled.select("text", "toxic")
        .mapInArrow(count, "pattern string, toxic bigint, clean bigint")
        .groupBy("pattern").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") > 2 * share * n) & (surprise >= EVIDENCE))
        .orderBy(F.desc(surprise), "pattern")
        .limit(patterns)  # the voters, a model parameter
        .collect()
    )
    return [r.pattern for r in rows]


def posterior_labels(votes: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Probability of a toxic text per row of ``votes`` (0/1, one column per voter).

    Fits each voter's rate of speaking on toxic and on clean texts by
    expectation maximisation, starting from the texts on which the last
    voter, the most trusted one, speaks.  Voters that speak on the same texts
    of a class more often than chance share one vote: each counts with the
    inverse of its summed correlations.
    """
    fired = votes.astype(np.float32)
    posterior = np.where(votes[:, -1], 0.98, 0.02)
    for _ in range(rounds):
        toxic, clean = posterior.sum(), (1 - posterior).sum()
        on_toxic = (posterior @ fired + 0.05) / (toxic + 1)
        on_clean = ((1 - posterior) @ fired + 0.005) / (clean + 1)
        residual = fired - (np.outer(posterior, on_toxic) + np.outer(1 - posterior, on_clean)).astype(np.float32)
        spread = np.sqrt((residual**2).sum(axis=0)) + 1e-9
        correlation = np.clip((residual.T @ residual) / np.outer(spread, spread), 0, 1)
        correlation[correlation < 0.2] = 0
        np.fill_diagonal(correlation, 1)
        weight = 1 / correlation.sum(axis=1)
        speaks, silent = np.log(on_toxic / on_clean), np.log((1 - on_toxic) / (1 - on_clean))
        odds = np.log((toxic + 1) / (clean + 1)) + fired @ (weight * speaks) + (1 - fired) @ (weight * silent)
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def fit_linear(features: np.ndarray, target: np.ndarray, penalty: float = 0.3, rounds: int = 300) -> np.ndarray:
    """Logistic regression weights (last: intercept) by accelerated gradient descent on soft labels."""
    x = np.hstack([features.astype(np.float32), np.ones((len(features), 1), np.float32)])
    weights = look = np.zeros(x.shape[1], np.float32)
    vector, target = np.ones(x.shape[1], np.float32), target.astype(np.float32)
    for _ in range(20):  # the largest curvature sets the step
        vector = x.T @ (x @ vector)
        vector /= np.linalg.norm(vector)
    step = np.float32(1 / (0.25 * np.linalg.norm(x @ vector) ** 2 + penalty))
    ridge = np.append(np.full(x.shape[1] - 1, penalty, np.float32), np.float32(0))
    for i in range(rounds):
        slope = x.T @ (1 / (1 + np.exp(-np.clip(x @ look, -30, 30))) - target) + ridge * look
        after = look - step * slope
        look = after + np.float32(i / (i + 3)) * (after - weights)
        weights = after
    return weights


def fit(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Patterns and weights learned from ``labelled`` (text, toxic), a sample that the caller has bounded."""
    sample = stored(labelled.where("toxic IS NOT NULL").select("text", "toxic"), "labelled-documents")
    patterns = list(dict.fromkeys([w + "$" for w in INSULTS] + mine_patterns(sample)))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Patterns(patterns)
        for batch in batches:
            rows = [sorted(known.of(t.as_py() or b"")) for t in batch.column(0).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.list_(pa.int32())), batch.column(1).cast(pa.int32())], ["found", "toxic"]
            )

    rows = sample.mapInArrow(vote, "found array<int>, toxic int").collect()  # one short row per labelled document
    if not rows:
        weights = np.full(len(patterns) + 1, 2.0)
        weights[-1] = -2.0
        return patterns, weights
    votes = np.zeros((len(rows), len(patterns)), bool)
    for i, row in enumerate(rows):
        votes[i, row.found] = True
    annotated = np.array([r.toxic == 1 for r in rows])
    # The annotators' label is one more voter whose reliability is estimated like the others'.
    target = posterior_labels(np.hstack([votes, annotated[:, None]]))
    return patterns, fit_linear(votes, target)


def score_documents(docs: DataFrame, patterns: list[str], weights: np.ndarray, column: str = "toxicity") -> DataFrame:
    """``docs`` with ``column``, the probability that the text is toxic.

    A null text counts as empty; an earlier column of that name is replaced.
    """
    docs = docs.drop(column)
    names = docs.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Patterns(patterns)
        for batch in batches:
            texts = batch.column(names.index("text")).cast(pa.binary())
            odds = np.array([weights[-1] + weights[list(known.of(t.as_py() or b""))].sum() for t in texts], float)
            scores = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*names, column])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField(column, DoubleType())]))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def fit_on_corpus(docs: DataFrame, labels: DataFrame) -> tuple[list[str], np.ndarray]:
    """Fit on the labelled documents that are not held out; ``labels`` has doc_id and toxic."""
    known = labels.where("toxic IS NOT NULL").where(~held_out()).select("doc_id", F.col("toxic").cast("int"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_DOCUMENTS)
    return fit(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, held_out, score and predicted class of every document of the corpus."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit_on_corpus(docs, read_table(spark, root, "labels"))
    return score_documents(docs, *model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )
