"""How far the sources of a language differ in their words, and which words set a source apart.

A source gives each word a probability that depends only on how often the word
occurs there.  So two sources need not be compared word by word: it is enough
to know how many words occur ``i`` times in one and ``j`` times in the other.
Indicator columns, one for each count in each source, hold a one where a word
has that count; the product of this matrix with its own transpose counts every
such table for all pairs of sources at once.  Each cell is then priced once.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.store import stored
from tessera.llm.words import word_blocks
from tessera.sources.tables import read_table

# A word is compared if at least this many documents of its language hold it.
MIN_DOCUMENTS = 30
# Occurrences added to each count, so that no word is impossible in a source.
SMOOTHING = 5
# Probabilities are whole numbers of this part of one.
SCALE = 1_000_000_000
# Words reported per source.
TOP = 50

# Words per block of the indicator matrix, and sources per tile of a product.
BLOCK, TILE = 64, 32
# Counted words that a task holds before it passes them on.
HELD_WORDS = 1_000_000

# Keeps ASCII letters, lower-cased, and every byte of other characters; the rest becomes white space.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _labelled(docs: DataFrame) -> DataFrame:
    return docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word per language and source, and documents that hold it, summed up within the task."""
    words: dict[tuple[str, str], Counter] = defaultdict(Counter)
    documents: dict[tuple[str, str], Counter] = defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in words.items():
            n = len(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), pa.array(list(found), pa.binary()).cast(pa.string()),
                 pa.array(list(found.values()), pa.int64()), pa.array([documents[lang, source][w] for w in found], pa.int64())],
                ["lang", "source", "term", "n", "documents"],
            )
        words.clear()
        documents.clear()

    for batch in batches:
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).cast(pa.binary())):
            seen: set[bytes] = set()
            for block in word_blocks(text.as_py().translate(_TO_WORDS)):
                words[lang, source].update(block)
                seen.update(block)
            documents[lang, source].update(seen)
        if sum(map(len, words.values())) > HELD_WORDS:
            yield from counted()
    yield from counted()


def term_counts(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """lang, term, total and counts, an array of (source, n), of each word that enough documents of its language hold."""
    each = _labelled(docs).mapInArrow(_count_words, "lang string, source string, term string, n bigint, documents bigint")
    # One exchange serves both sums: all rows of a word are in one partition.
    by_source = each.repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents")
    )
    return by_source.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("counts")
    ).where(F.col("documents") >= min_documents).drop("documents")


def group_sizes(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """lang, source, size (occurrences of kept words) and terms (kept words of the language) of every source."""
    sizes = terms.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("size"))
    kept = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = _labelled(docs.withColumn("text", F.lit(""))).select("lang", "source").distinct()
    return groups.join(sizes, ["lang", "source"], "left").join(kept, "lang", "left").na.fill(0, ["size", "terms"])


def probability(n: int, size: int, terms: int, smoothing: int = SMOOTHING) -> int:
    """The smoothed probability of a word that occurs ``n`` times among ``size``, in whole parts of ``SCALE``."""
    return 1 + SCALE * (n + smoothing) // (size + smoothing * terms)


def _distances(counts: np.ndarray, sizes: list[int], terms: int, smoothing: int) -> np.ndarray:
    """Summed differences in probability between all pairs of columns of ``counts`` (words x sources).

    All numbers stay whole and below 2**53, so the sums are exact.
    """
    levels = [np.unique(column, return_inverse=True) for column in counts.T]
    tiles = []
    for first in range(0, len(levels), TILE):
        part = levels[first : first + TILE]
        starts = np.cumsum([0] + [len(level) for level, _ in part])
        ones = np.zeros((len(counts), starts[-1]), np.float32)
        for start, (_, place) in zip(starts, part):
            ones[np.arange(len(counts)), start + place] = 1
        price = [probability(int(n), size, terms, smoothing) for (level, _), size in zip(part, sizes[first:]) for n in level]
        tiles.append((ones, np.array(price, np.float64), starts[:-1]))
    out = np.zeros((len(levels), len(levels)))
    for i, (ones, price, starts) in enumerate(tiles):
        for j, (other_ones, other_price, other_starts) in enumerate(tiles[: i + 1]):
            joint = ones.T @ other_ones
            cost = np.abs(price[:, None] - other_price[None, :]) * joint
            block = np.add.reduceat(np.add.reduceat(cost, starts, axis=0), other_starts, axis=1)
            rows, columns = slice(i * TILE, i * TILE + len(starts)), slice(j * TILE, j * TILE + len(other_starts))
            out[rows, columns] = block
            out[columns, rows] = block.T
    return out


def source_distances(terms: DataFrame, groups: DataFrame, smoothing: int = SMOOTHING) -> DataFrame:
    """lang, source, item (another source of the language) and value, their summed difference in probability.

    Every task reads the sizes of all sources and holds one sum per pair of
    them, which is no more than the result has rows.
    """
    known: dict[str, dict[str, int]] = defaultdict(dict)
    kept = {}
    for r in groups.orderBy("lang", "source").collect():
        known[r.lang][r.source] = r.size
        kept[r.lang] = r.terms

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = {lang: {source: i for i, source in enumerate(sizes)} for lang, sizes in known.items()}
        sums = {}

        def add(lang: str, rows: list[list[dict]]) -> None:
            counts = np.zeros((len(rows), len(places[lang])), np.int64)
            for row, found in zip(counts, rows):
                for pair in found:
                    row[places[lang][pair["source"]]] = pair["n"]
            sums[lang] = sums.get(lang, 0) + _distances(counts, list(known[lang].values()), kept[lang], smoothing)

        waiting: dict[str, list] = defaultdict(list)
        for batch in batches:
            for lang, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                waiting[lang].append(found)
                if len(waiting[lang]) == BLOCK:
                    add(lang, waiting.pop(lang))
        for lang, rows in waiting.items():
            add(lang, rows)
        for lang, values in sums.items():
            names = pa.array(list(known[lang]), pa.string())
            for i, row in enumerate(values):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(row), pa.string()), pa.array([names[i].as_py()] * len(row), pa.string()), names,
                     pa.array(row.astype(np.int64))],
                    ["lang", "source", "item", "value"],
                )

    # Words of like frequency share a block, so that few counts occur in it.
    ordered = terms.sortWithinPartitions("lang", "total").select("lang", "counts")
    parts = ordered.mapInArrow(measure, "lang string, source string, item string, value bigint")
    sums = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    return pairs.join(sums, ["lang", "source", "item"], "left").na.fill(0, ["value"])


def source_terms(terms: DataFrame, groups: DataFrame, smoothing: int = SMOOTHING) -> DataFrame:
    """lang, source, item (a word) and value, by how much it is likelier in the source than in its language."""
    def share(n: str, size: str) -> str:
        # Decimals keep the product exact where it outgrows 64 bits.
        return f"1 + (CAST({n} + {smoothing} AS DECIMAL(20)) * {SCALE}) DIV CAST({size} + {smoothing} * terms AS DECIMAL(20))"

    whole = groups.groupBy("lang").agg(F.sum("size").alias("lang_size"))
    sizes = groups.join(whole, "lang")
    each = terms.select("lang", "term", "total", F.inline("counts")).join(sizes, ["lang", "source"])
    value = F.expr(f"({share('n', 'size')}) - ({share('total', 'lang_size')})")
    return each.select("lang", "source", F.col("term").alias("item"), value.alias("value")).where("value > 0")


def source_divergence(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, smoothing: int = SMOOTHING, top: int = TOP
) -> DataFrame:
    """lang, source, part, item, value and rank: each source against the others, and the ``top`` words that set it apart.

    Part ``pair`` has every other source of the language, the most different
    one first; part ``term`` the words that are likelier in the source than in
    the whole language.  Ties go to the smaller item.  Words are runs of ASCII
    letters, lower-cased, and of characters beyond ASCII.  A null lang, source
    or text counts as empty; repeated rows count each time; a language without
    words that are common enough has distances of 0 and no words; a single
    source has no pairs; an empty table gives no rows.  Other columns are
    ignored.
    """
    terms = stored(term_counts(docs, min_documents), "term-counts")
    groups = stored(group_sizes(docs, terms), "source-sizes")

    def ranked(found: DataFrame, part: str) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return found.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    return ranked(source_distances(terms, groups, smoothing), "pair").union(
        ranked(source_terms(terms, groups, smoothing), "term").where(F.col("rank") <= top)
    )


def corpus_source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """The sources of the corpus against each other and against their languages."""
    return source_divergence(read_table(spark, root, "documents").select("lang", "source", "text"))
