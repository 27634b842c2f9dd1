"""Near-duplicate documents by SimHash fingerprints.

Python tasks turn each text into a 64-bit fingerprint; everything after that
is joins over distinct fingerprints.  Two fingerprints within ``k`` bits are
found through their per-segment bit counts: the Manhattan distance of the
counts never exceeds the bit distance, so fingerprints in far-apart cells of
the count grid need no comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.graph import components
from tessera.llm.store import stored
from tessera.llm.words import word_blocks
from tessera.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

# The low bit of each of the 32 two-bit segments.
_LOW_BITS = 0x5555555555555555


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of UTF-8 text: a bit is set where over half of the shingles' hashes have it set.

    A-Z count as a-z.  A text with fewer words than a shingle is one shingle;
    a text without words has fingerprint zero.
    """
    set_bits, shingles, carried = np.zeros(64, np.int64), 0, []
    for block in word_blocks(text.lower()):
        words = carried + block
        if len(words) >= shingle_words:
            joined = b" ".join(words)
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
            starts = np.concatenate(([0], ends[:-1] + 1))
            spans = map(slice, starts[: len(words) - shingle_words + 1].tolist(), ends[shingle_words - 1 :].tolist())
            count = len(words) - shingle_words + 1
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(HASH_SEED)), "<u8", count
            )
            for part in np.array_split(hashes, count // 65536 + 1):
                bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                set_bits += bits.sum(axis=0, dtype=np.int64)
            shingles += count
            carried = words[len(words) - shingle_words + 1 :]
        else:
            carried = words
    if not shingles:
        if not carried:
            return 0
        return xxhash.xxh64_intdigest(b" ".join(carried), HASH_SEED)
    return int.from_bytes(np.packbits(2 * set_bits > shingles, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (a signed 64-bit column holding the bits) of every document."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            values = [fingerprint(t.as_py() or b"", shingle_words) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(values, np.uint64).view(np.int64))], ["doc_id", "bits"]
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(digest, "doc_id bigint, bits bigint")


def _segment_groups(max_bits: int) -> list[tuple[int, int]]:
    """(mask, budget) of three groups of segments.

    If all three distances exceeded their budgets, their sum would exceed
    ``max_bits``; so any pair within ``max_bits`` is within budget in a group.
    """
    budgets = [(max_bits + 1) // 3 + (i < (max_bits + 1) % 3) - 1 for i in range(3)]
    bounds = [0, 22, 44, 64]
    return [((1 << b) - (1 << a), budget) for a, b, budget in zip(bounds, bounds[1:], budgets)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of fingerprints of different blocks at most ``max_bits`` apart, with their blocks.

    ``prints`` has one row per fingerprint: ``bits`` and ``block``, a label
    that pairs already known to be connected share; those are left out.
    """
    if not 0 <= max_bits <= 5:
        raise ValueError("the grid visits neighbouring cells at distance 1 only: at most 5 bits")
    # Two-bit fields that each hold their segment's bit count, 0 to 2: the half adder of its bits.
    low, high = (b.bitwiseAND(F.lit(_LOW_BITS)) for b in (F.col("bits"), F.shiftrightunsigned("bits", 1)))
    counts = F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseXOR(high))
    prints = prints.select("bits", "block", counts.alias("counts"))
    cells, probes = [], []
    for group, (mask, budget) in enumerate(_segment_groups(max_bits)):
        if budget < 0:
            continue
        own = F.col("counts").bitwiseAND(F.lit(_signed(mask)))
        near = [own]
        if budget:
            for shift in range((mask & -mask).bit_length() - 1, mask.bit_length(), 2):
                count = F.shiftrightunsigned("counts", shift).bitwiseAND(F.lit(3))
                # One more or one less: 0 and 1 differ in the field's low bit, 1 and 2 in both.
                near += [
                    F.when(count < 2, own.bitwiseXOR(F.lit(_signed(1 << shift)))),
                    F.when(count > 0, own.bitwiseXOR(F.lit(_signed(3 << shift)))),
                ]
        cells.append(F.struct(F.lit(group).alias("group"), own.alias("cell")))
        probes += [F.struct(F.lit(group).alias("group"), cell.alias("cell")) for cell in near]
    indexed = prints.select("bits", "block", F.inline(F.array(*cells)))
    probing = prints.select(
        F.col("bits").alias("a"), F.col("block").alias("a_block"), F.inline(F.array(*probes))
    ).where(F.col("cell").isNotNull())
    return (
        probing.join(indexed, ["group", "cell"])
        .where((F.col("a") < F.col("bits")) & (F.col("a_block") != F.col("block")))
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("bits"))) <= max_bits)
        .select("a", F.col("bits").alias("b"), "a_block", F.col("block").alias("b_block"))
    )


def _block_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links between fingerprints that differ only inside one aligned block of ``max_bits`` bits.

    All members of such a block are within ``max_bits`` of each other, so one
    link to the smallest member stands for all their pairs: large groups of
    near copies cost rows in proportion to their size.
    """
    width = max(max_bits, 1)
    masks = [F.lit(_signed(~(((1 << width) - 1) << at) & (2**64 - 1))) for at in range(0, 64, width)]
    blocks = F.array(*(F.struct(F.lit(i).alias("at"), F.col("bits").bitwiseAND(m).alias("rest")) for i, m in enumerate(masks)))
    rows = prints.select("bits", F.inline(blocks))
    first = rows.groupBy("at", "rest").agg(F.min("bits").alias("a"), F.count("*").alias("n")).where("n > 1")
    return rows.join(first, ["at", "rest"]).where("a < bits").select("a", F.col("bits").alias("b")).distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id reachable over near fingerprints.

    One row per input row: repeated rows stay, null and blank texts share
    fingerprint zero, an empty table gives no rows and further columns are
    ignored.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    classes = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("first")), "fingerprint-classes")
    known = stored(_block_links(classes, max_bits), "block-links") if max_bits else None
    blocks = classes.select("bits", F.col("bits").alias("block"))
    if known is not None:
        named = components(known)
        blocks = stored(
            classes.join(named, classes.bits == named.node, "left").select(
                "bits", F.coalesce("component", "bits").alias("block")
            ),
            "fingerprint-blocks",
        )
    # Links between blocks: the members of a block need no more links among themselves.
    merged = components(near_pairs(blocks, max_bits).selectExpr("a_block AS a", "b_block AS b"))
    grouped = (
        classes.join(blocks, "bits")
        .join(merged, F.col("block") == F.col("node"), "left")
        .select("bits", "first", F.coalesce("component", "block").alias("block"))
    )
    smallest = grouped.groupBy("block").agg(F.min("first").alias("component_id"))
    labels = grouped.join(smallest, "block").select("bits", "component_id")
    return marked.join(labels, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the corpus."""
    return near_duplicate_groups(read_table(spark, root, "documents"))
