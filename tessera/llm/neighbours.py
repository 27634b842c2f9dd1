"""Nearest neighbours through randomly rotated one-bit codes.

Every vector, less the common mean, is rotated at random and kept as the sign
of each coordinate plus two scalars.  The signs give an unbiased estimate of
its inner product with a query and a bound on the estimate's error, so only
vectors whose bound reaches the nearest ones found so far are compared
exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.store import stored
from tessera.sources.tables import read_table

# Queries compared in one pass over the codes; their vectors are sent to every task.
QUERY_BLOCK = 8192
# Width of the error bound in standard deviations of the estimate.
ERROR_WIDTH = 4.0
_ROWS = 1024


def _rotation(size: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix, the same for the same seed."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) rows that have a direction, all of the most common length.

    Left out: null and zero vectors and those with null or non-finite components.
    """
    x = F.col("embedding").cast("array<double>")
    sound = vectors.select(F.col("vec_id").cast("bigint"), x.alias("embedding")).where(
        F.forall("embedding", lambda v: v.isNotNull() & (F.abs(v) < math.inf))
        & F.exists("embedding", lambda v: v != 0)
    )
    size = sound.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return sound.where(F.size("embedding") == (size.n if size else 0))


def _mean(vectors: DataFrame) -> np.ndarray:
    means = (
        vectors.select(F.posexplode("embedding").alias("at", "x")).groupBy("at").agg(F.avg("x").alias("x"))
    ).orderBy("at").collect()  # one row per dimension
    return np.array([r.x for r in means])


def one_bit_codes(vectors: DataFrame, mean: np.ndarray, seed: int = 7) -> DataFrame:
    """vec_id, embedding, packed sign bits, distance to ``mean``, and how far the signs point along the vector."""
    rotation = _rotation(len(mean), seed)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1) - mean
            length = np.sqrt((x * x).sum(axis=1))
            turned = x @ rotation / np.maximum(length, 1e-300)[:, None]
            along = np.abs(turned).sum(axis=1) / math.sqrt(len(mean))
            bits = np.packbits(turned > 0, axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([b.tobytes() for b in bits], pa.binary()),
                 pa.array(length), pa.array(along)],
                ["vec_id", "embedding", "code", "length", "along"],
            )

    return vectors.mapInArrow(
        encode, "vec_id bigint, embedding array<double>, code binary, length double, along double"
    )


def _search(codes: DataFrame, ids: np.ndarray, queries: np.ndarray, mean: np.ndarray, k: int, seed: int) -> DataFrame:
    """The k nearest rows of each task for every query."""
    size = len(mean)
    centred = queries - mean
    query_length = np.sqrt((centred * centred).sum(axis=1))
    turned = (centred @ _rotation(size, seed) / math.sqrt(size)).astype(np.float32)
    sent = codes.sparkSession.sparkContext.broadcast((ids, queries, query_length, turned))  # one bounded block

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries, query_length, turned = sent.value
        best = np.full((len(ids), k), math.inf)
        best_id = np.full((len(ids), k), np.iinfo(np.int64).max)
        for whole in batches:
            for at in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(at, _ROWS)
                vec_ids = batch.column(0).to_numpy()
                x = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
                packed = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(batch.num_rows, -1)
                signs = np.unpackbits(packed, axis=1, count=size).astype(np.float32) * 2 - 1
                length, along = batch.column(3).to_numpy(), np.maximum(batch.column(4).to_numpy(), 1e-9)
                products = (turned @ signs.T) / along * length
                error = ERROR_WIDTH * np.sqrt(np.maximum(1 - along**2, 0) / (along**2 * max(size - 1, 1))) * length
                middle = length**2 + (query_length**2)[:, None] - 2 * products
                margin = 2 * error * query_length[:, None] + 1e-5 * (1 + length**2 + (query_length**2)[:, None])
                first = np.argpartition(middle, min(k, len(vec_ids) - 1), axis=1)[:, : k + 1]
                for q in range(len(ids)):
                    limit = best[q, -1]
                    if limit == math.inf:  # nothing found yet: start from the best estimates
                        near = first[q][vec_ids[first[q]] != ids[q]][:k]
                        if len(near) == k:
                            limit = np.sqrt(((x[near] - queries[q]) ** 2).sum(axis=1)).max()
                    near = np.nonzero((middle[q] - margin[q] <= limit**2) & (vec_ids != ids[q]))[0]
                    if len(near):
                        exact = np.sqrt(((x[near] - queries[q]) ** 2).sum(axis=1))
                        found = np.concatenate((best[q], exact))
                        names = np.concatenate((best_id[q], vec_ids[near]))
                        order = np.lexsort((names, found))[:k]
                        best[q], best_id[q] = found[order], names[order]
        query, rank = np.nonzero(best < math.inf)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[query]), pa.array(best_id[query, rank]), pa.array(best[query, rank])],
            ["query_id", "vec_id", "score"],
        )

    return codes.mapInArrow(scan, "query_id bigint, vec_id bigint, score double")


def nearest_neighbours(vectors: DataFrame, every: int = 20, k: int = 10, seed: int = 7) -> DataFrame:
    """The ``k`` nearest other vectors of every row whose vec_id is divisible by ``every``.

    Returns query_id, rank from 1, vec_id and score, the Euclidean distance of
    the original vectors; ties go to the smaller vec_id.  Vectors without a
    direction take no part (see :func:`usable_vectors`); repeated vec_ids are
    one vector; fewer than ``k`` others give fewer rows; an empty table gives
    none.  Queries run in blocks of bounded size, each one pass over the codes.
    """
    sound = usable_vectors(vectors).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    sound = stored(sound, "vectors")
    mean = _mean(sound)
    codes = stored(one_bit_codes(sound, mean, seed), "one-bit-codes") if len(mean) else None
    chosen = sound.where(F.col("vec_id") % every == 0)
    blocks = math.ceil(chosen.count() / QUERY_BLOCK)
    found = sound.sparkSession.createDataFrame([], "query_id bigint, vec_id bigint, score double")
    for block in range(blocks):
        rows = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        ids = np.array([r.vec_id for r in rows], np.int64)
        queries = np.array([r.embedding for r in rows]).reshape(len(rows), len(mean))
        found = found.union(_search(codes, ids, queries, mean, k, seed))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth embedding."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), every=100)
