"""Long passages that repeat across documents, found on a graph of token k-mers.

Every window of ``window`` words is an edge of a de Bruijn graph.  Edges that
occur in more than one document are the repeated part of the graph; each
takes its earliest occurrence as source coordinate.  Edges that follow one
another both in a document and at their source form a nonbranching path,
which joins compact to one span with the coordinates of both places.

Only windows that can repeat become edges: short word sequences, chosen by
their own content so that every window holds at least one, are counted first,
and a window with a sequence that no other document has is left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.store import stored
from tessera.llm.words import word_blocks
from tessera.sources.tables import read_table

# Words hashed together to rank the places where an anchor may begin.
_RANKED = 4
_SLICE = 1 << 18
_BASES = (0x9E3779B97F4A7C15, 0xD1B54A32D192ED03)


def _word_hashes(data: bytes) -> np.ndarray:
    parts = [np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)) for words in word_blocks(data)]
    return np.concatenate(parts)


def _rolling(hashes: np.ndarray, length: int, base: int) -> np.ndarray:
    """A 64-bit polynomial hash of every run of ``length`` entries."""
    n = len(hashes)
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    inverse = np.full(n - length + 1, pow(base, -1, 1 << 64), np.uint64)
    inverse[0] = 1
    sums = np.concatenate((np.zeros(1, np.uint64), np.add.accumulate(hashes * powers)))
    rolled = (sums[length:] - sums[:-length]) * np.multiply.accumulate(inverse)
    return (rolled ^ (rolled >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _slices(hashes: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Overlapping parts of bounded size that hold every run of ``length`` entries exactly once."""
    for start in range(0, len(hashes) - length + 1, _SLICE):
        yield start, hashes[start : start + _SLICE + length - 1]


def _anchor_words(window: int) -> int:
    """Length of the longest anchors of which every window of ``window`` words holds one."""
    return (window + _RANKED + 1) // 2


def _anchors(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors: runs whose first or last ranked place is the lowest of all in them."""
    length = _anchor_words(window)
    if len(hashes) < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    ranks = _rolling(hashes, _RANKED, _BASES[1])
    places = length - _RANKED + 1
    low, width = ranks, 1
    while 2 * width <= places:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    if places > width:
        low = np.minimum(low[: len(low) - (places - width)], low[places - width :])
    at = np.nonzero((ranks[: len(low)] == low) | (ranks[places - 1 :] == low))[0]
    return at, _rolling(hashes, length, _BASES[0])[at]


def _digest(docs: DataFrame, window: int) -> DataFrame:
    """Per document: word count, a hash of the word sequence, a digest of the joined words, distinct anchors."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for data in batch.column(1).cast(pa.binary()):
                data = data.as_py() or b""
                hashes = _word_hashes(data)
                found = [_anchors(part, window)[1] for _, part in _slices(hashes, _anchor_words(window))]
                kept, between = hashlib.sha256(), b""
                for words in filter(None, word_blocks(data)):
                    kept.update(between + b" ".join(words))
                    between = b" "
                rows.append((
                    len(hashes), xxhash.xxh64_intdigest(hashes.tobytes()) - (1 << 63), kept.hexdigest(),
                    np.unique(np.concatenate(found)).view(np.int64) if found else [],
                ))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(
                    columns, (pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()))))],
                ["doc_id", "n_words", "sequence", "digest", "anchors"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        read, "doc_id bigint, n_words bigint, sequence bigint, digest string, anchors array<bigint>"
    )


def _edges(docs: DataFrame, window: int) -> DataFrame:
    """Windows (two hashes, doc_id, position) all of whose anchors are in ``shared``."""
    reach = window - _anchor_words(window) + 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, data, shared in zip(*(batch.column(i) for i in range(3))):
                known = shared.values.to_numpy().view(np.uint64)
                for start, part in _slices(_word_hashes(data.as_py().encode()), window):
                    at, anchors = _anchors(part, window)
                    single = np.zeros(len(part) + 1, np.int64)
                    single[at[~np.isin(anchors, known)] + 1] = 1
                    single = np.cumsum(single)
                    windows = len(part) - window + 1
                    keep = np.nonzero(single[reach : reach + windows] == single[:windows])[0]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(_rolling(part, window, b)[keep].view(np.int64)) for b in _BASES]
                        + [pa.array(np.full(len(keep), doc_id.as_py(), np.int64)), pa.array(keep + start)],
                        ["edge", "check", "doc_id", "position"],
                    )

    return docs.select("doc_id", "text", "shared").mapInArrow(
        read, "edge bigint, check bigint, doc_id bigint, position bigint"
    )


def _paths(edges: DataFrame) -> DataFrame:
    """Runs of edges that follow one another in a document and at their earliest occurrence in a smaller doc_id."""
    source = edges.groupBy("edge", "check").agg(
        F.min(F.struct("doc_id", "position")).alias("source"), F.max("doc_id").alias("last")
    ).where("source.doc_id < last").drop("last")
    repeated = edges.join(source, ["edge", "check"]).where("source.doc_id < doc_id").select(
        "doc_id", "position", F.col("source.doc_id").alias("source_doc"),
        (F.col("source.position") - F.col("position")).alias("shift"),
    )
    along = Window.partitionBy("doc_id", "source_doc", "shift").orderBy("position")
    return (
        repeated.withColumn("path", F.col("position") - F.dense_rank().over(along))
        .groupBy("doc_id", "source_doc", "shift", "path")
        .agg(F.min("position").alias("start"), F.max("position").alias("last"))
        .select("doc_id", "start", "last", "source_doc", (F.col("start") + F.col("shift")).alias("source_start"))
    )


def _without(docs: DataFrame, window: int) -> DataFrame:
    """Word counts and digest of what is left once the words of all spans are removed."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for data, spans in zip(batch.column(1), batch.column(2).to_pylist()):
                words = [w for block in word_blocks(data.as_py().encode()) for w in block]
                cover = np.zeros(len(words) + 1, np.int64)
                for span in spans:
                    cover[span["start"]] += 1
                    cover[span["last"] + window] -= 1
                left = np.nonzero(np.cumsum(cover)[:-1] == 0)[0].tolist()
                digest = hashlib.sha256(b" ".join(map(words.__getitem__, left))).hexdigest()
                rows.append((len(words), len(words) - len(left), digest))
            columns = list(zip(*rows)) or [[]] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string())))],
                ["doc_id", "n_words", "n_removed", "kept_sha256"],
            )

    return docs.select("doc_id", "text", "spans").mapInArrow(
        read, "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string"
    )


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word inside a window of words that also begins in a document with a smaller doc_id.

    Returns per row of ``docs`` its word count, the number of removed words
    and a SHA-256 digest of the kept words joined by single spaces.  All
    windows are judged on the input.  A null text has no words; texts shorter
    than a window stay; rows that share a doc_id never remove each other's
    words; an empty table gives no rows and further columns are ignored.
    """
    digests = stored(_digest(docs, window), "word-digests")
    # A copy of an earlier document goes as a whole and is no source, so its windows are never built.
    first = digests.groupBy("sequence", "n_words").agg(F.min("doc_id").alias("first"))
    digests = digests.join(first, ["sequence", "n_words"])
    own = digests.where("doc_id = first").select("doc_id", F.explode("anchors").alias("anchor"))
    shared = own.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    marked = own.join(shared, "anchor", "left_semi").groupBy("doc_id").agg(F.collect_set("anchor").alias("shared"))
    texts = stored(docs.select("doc_id", "text").join(marked, "doc_id"), "texts-with-shared-anchors")
    paths = _paths(stored(_edges(texts, window), "repeated-windows"))
    spans = paths.groupBy("doc_id").agg(F.collect_list(F.struct("start", "last")).alias("spans"))
    changed = _without(texts.join(spans, "doc_id"), window)
    copied = (F.col("doc_id") > F.col("first")) & (F.col("n_words") >= window)
    empty = hashlib.sha256(b"").hexdigest()
    unchanged = digests.join(spans, "doc_id", "left_anti").select(
        "doc_id", "n_words", F.when(copied, F.col("n_words")).otherwise(0).alias("n_removed"),
        F.when(copied, F.lit(empty)).otherwise(F.col("digest")).alias("kept_sha256"),
    )
    return unchanged.union(changed)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document of the corpus without the passages of 50 words or more that an earlier one holds."""
    return remove_repeats(read_table(spark, root, "documents"))
