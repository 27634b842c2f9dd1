"""Benchmark passages inside documents, found by counting shared character q-grams.

A passage that lies in a text with at most ``e`` edits still shares
``m + 1 - q * (e + 1)`` of its q-grams with it, all on nearby diagonals (text
position less passage position).  Shared q-grams are counted in overlapping
bands of diagonals; a band that reaches that number is verified by a banded
alignment.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.store import stored
from tessera.sources.tables import read_table

GRAM = 10
MAX_ERROR = 0.07
# Bytes of benchmark text searched for in one pass; the passages of a pass are sent to every task.
BLOCK_BYTES = 8 << 20
# Passages shorter than this count only as exact copies that stand alone.
EDITED_BYTES = 4 * GRAM
_TABLE_BITS = 22
_SLICE = 1 << 20
# Shared q-grams counted, and cells of alignment kept, at a time.
_MATCHES = 1 << 22
_CELLS = 1 << 18


def normal_form(text: str) -> bytes:
    """Lower-case UTF-8 with single spaces, in which texts and passages are compared."""
    return " ".join(text.lower().split()).encode()


def _grams(data: bytes) -> np.ndarray:
    """A 64-bit hash of every run of ``GRAM`` bytes."""
    n = len(data) - GRAM + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    padded = data + bytes(8)
    eights = np.empty(len(data) - 7 + (-(len(data) - 7)) % 8, np.uint64)
    for k in range(8):  # every eighth run of eight bytes, from each of the eight offsets
        part = np.frombuffer(padded, "<u8", (len(padded) - k) // 8, k)[: len(eights) // 8]
        eights[k::8][: len(part)] = part
    mixed = eights[:n] * np.uint64(0x9E3779B97F4A7C15) + eights[GRAM - 8 : GRAM - 8 + n] * np.uint64(0xC2B2AE3D27D4EB4F)
    return mixed ^ (mixed >> np.uint64(31))


def aligned_edits(
    passages: np.ndarray, firsts: np.ndarray, sizes: np.ndarray, text: np.ndarray, begins: np.ndarray, most: int
) -> np.ndarray:
    """Fewest edits that turn each passage into some part of ``text`` near its begin, or ``most + 1`` if it takes more.

    Passage ``i`` is the ``sizes[i]`` bytes of ``passages`` from ``firsts[i]``
    on.  It begins up to ``4 * most`` bytes after ``begins[i]``, which is the
    width of the band of diagonals that the alignment stays in.  All passages
    move on by one byte at a time; those that have taken too many edits drop
    out, so passages that share an opening cost little more than that opening.
    """
    edits = np.full(len(begins), most + 1)
    left, band = np.arange(len(begins)), np.arange(4 * most + 1)[:, None]
    steps = band.astype(np.int16 if most < 4096 else np.int64)  # no entry exceeds 5 * most + 2
    row = np.zeros((len(steps), len(begins)), steps.dtype)  # free start anywhere in the band
    for i in range(sizes.max(initial=0)):
        diagonal = row + (text[begins[left] + i + band] != passages[firsts[left] + i])
        diagonal[:-1] = np.minimum(diagonal[:-1], row[1:] + 1)
        row = np.minimum.accumulate(diagonal - steps, axis=0) + steps
        best = row.min(axis=0)
        ended = sizes[left] == i + 1
        if ended.any():
            edits[left[ended]] = np.minimum(best[ended], most + 1)
        going = (best <= most) & ~ended
        if not going.all():
            left, row = left[going], row[:, going]
            if not len(left):
                break
    return edits


class PassageIndex:
    """The q-grams of some passages with their places."""

    def __init__(self, passages: list[tuple[int, bytes]], max_error: float) -> None:
        self.passages = passages
        self.sizes = sizes = np.array([len(p) for _, p in passages])
        self.text = np.frombuffer(b"".join(p for _, p in passages), np.uint8)
        self.begins = np.cumsum(sizes) - sizes
        # The lemma needs one shared q-gram at least, which bounds the edits.
        self.edits = np.where(sizes < EDITED_BYTES, 0, np.minimum((sizes * max_error).astype(np.int64), sizes // GRAM - 1))
        self.needed = sizes + 1 - GRAM * (self.edits + 1)
        grams = [_grams(p) for _, p in passages]
        every = np.concatenate(grams)
        order = np.argsort(every, kind="stable")
        self.grams, self.first = np.unique(every[order], return_index=True)
        self.last = np.append(self.first[1:], len(every))
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams])[order]
        # Passages that begin like more others than they end like are aligned from their end.
        sharing = [(self.last - self.first)[np.searchsorted(self.grams, g[[0, -1]])] for g in grams]
        self.backwards = np.array([a > b for a, b in sharing])
        self.seen = np.zeros(1 << _TABLE_BITS, bool)
        self.seen[self.grams >> np.uint64(64 - _TABLE_BITS)] = True

    def search(self, data: bytes) -> Iterator[tuple[int, int, bytes]]:
        """(passage number, edits, matching region) of every passage in ``data``."""
        found: dict[int, tuple[int, bytes]] = {}
        reach = max(len(p) for _, p in self.passages) * 2
        parts = [(start, min(start + _SLICE, len(data))) for start in range(0, len(data), _SLICE)]
        while parts:  # overlapping parts of a very long text
            start, stop = parts.pop()
            part = data[start : stop + reach]
            at, known = self._shared(part)
            if (self.last[known] - self.first[known]).sum() > _MATCHES and stop - start > reach:
                middle = (start + stop) // 2
                parts += [(start, middle), (middle, stop)]
                continue
            for item, edits, region in self._verified(part, *self._bands(len(part), at, known)):
                found[item] = min(found.get(item, (edits, region)), (edits, region))
        for item, (edits, region) in found.items():
            yield item, edits, region

    def _shared(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``data`` whose q-gram some passage has, and the number of that q-gram."""
        grams = _grams(data)
        at = np.nonzero(self.seen[grams >> np.uint64(64 - _TABLE_BITS)])[0]
        known = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        same = self.grams[known] == grams[at]
        return at[same], known[same]

    def _bands(self, size: int, at: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(passage, begin of the region, shared q-grams) of every band of diagonals with enough of them."""
        if len(at) < self.needed.min():
            return (np.empty(0, np.int64),) * 3
        count = self.last[known] - self.first[known]
        entry = np.repeat(self.first[known] - np.append(0, np.cumsum(count)[:-1]), count) + np.arange(count.sum())
        item, diagonal = self.item[entry], np.repeat(at, count) - self.place[entry]
        band = (diagonal + size) // (self.edits[item] + 1)
        # A passage longer than the text begins so far before it that its bands are negative.
        lowest = int(self.sizes.max()) + 1
        width = 2 * size + lowest + 1
        keys = item * width + band + lowest
        # Each match counts in its own band and the one before: any run of edits + 1 diagonals lies in one pair.
        keys, counts = np.unique(np.concatenate((keys, keys - 1)), return_counts=True)
        enough = counts >= self.needed[keys // width]
        item, band = np.divmod(keys[enough], width)
        return item, (band - lowest) * (self.edits[item] + 1) - size - self.edits[item], counts[enough]

    def _verified(
        self, data: bytes, items: np.ndarray, begins: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[int, int, bytes]]:
        """The bands that hold their passage: exact copies, which share every q-gram, then the others by alignment."""
        exact, whole = set(), counts > self.sizes[items] - GRAM
        for item, begin in zip(items[whole].tolist(), begins[whole].tolist()):
            passage, most = self.passages[item][1], int(self.edits[item])
            region = data[max(begin, 0) : begin + len(passage) + 4 * most + 1]
            if passage in region and (most or _stands_alone(passage, data[max(begin - 4, 0) : begin + len(passage) + 5])):
                exact.add(item)
                yield item, 0, region if most else passage
        others = (self.edits[items] > 0) & ~np.isin(items, list(exact))
        items, begins = items[others], begins[others]
        if not len(items):
            return
        margin = 4 * self.edits[items].max() + self.sizes[items].max()
        text = np.frombuffer(bytes(margin) + data + bytes(2 * margin), np.uint8)
        for most in np.unique(self.edits[items]).tolist():
            for backwards in (False, True):
                alike = np.nonzero((self.edits[items] == most) & (self.backwards[items] == backwards))[0]
                step = max(_CELLS // (4 * most + 1), 1)
                for chunk in (alike[i : i + step] for i in range(0, len(alike), step)):
                    firsts, sizes, starts = self.begins[items[chunk]], self.sizes[items[chunk]], begins[chunk] + margin
                    if backwards:
                        firsts, starts = len(self.text) - firsts - sizes, len(text) - starts - sizes - 4 * most
                        edits = aligned_edits(self.text[::-1], firsts, sizes, text[::-1], starts, most)
                    else:
                        edits = aligned_edits(self.text, firsts, sizes, text, starts, most)
                    for i in np.nonzero(edits <= most)[0].tolist():
                        begin = int(begins[chunk[i]])
                        yield int(items[chunk[i]]), int(edits[i]), data[max(begin, 0) : begin + int(sizes[i]) + 4 * most]


def _stands_alone(passage: bytes, region: bytes) -> bool:
    """Whether no letter or digit touches the passage where it lies in the region."""
    return bool(re.search(rf"(?<!\w){re.escape(passage.decode())}(?!\w)", region.decode(errors="ignore")))


def contaminated(
    docs: DataFrame, benchmark: DataFrame, max_error: float = MAX_ERROR, min_bytes: int = GRAM, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """(doc_id, item_id, edits, region) of every benchmark passage that lies in a document.

    Texts are compared in lower case with single spaces.  A passage counts if
    at most ``max_error`` of its bytes were edited; one shorter than
    ``EDITED_BYTES`` counts only unedited and with no letter or digit next to
    it.  Passages shorter than ``min_bytes`` bytes, single words mostly, say
    nothing about a document and are left out, as are null texts on both
    sides.  Very long texts are searched whole; further columns are ignored; repeated documents are reported once per row and equal
    passages once per item_id.  An empty table on either side gives no rows.

    The benchmark is searched for in blocks of about ``block_bytes`` bytes.
    Each block passes through the driver to every task; with several of them
    the matches of one are written before the next is read.
    """
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").where(F.octet_length("text") >= max(min_bytes, GRAM))
    blocks = math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes)
    found = docs.sparkSession.createDataFrame([], "doc_id bigint, item_id bigint, edits int, region string")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        passages = [(r.item_id, p) for r in rows if len(p := normal_form(r.text)) >= max(min_bytes, GRAM)]
        if passages:
            sent = docs.sparkSession.sparkContext.broadcast(passages)  # at most about block_bytes
            matches = _search_block(docs, sent, max_error)
            if blocks > 1:
                matches = stored(matches, "benchmark-matches")
                sent.unpersist()
            found = found.union(matches)
    return found


def _search_block(docs: DataFrame, sent: Broadcast[list[tuple[int, bytes]]], max_error: float) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = PassageIndex(sent.value, max_error)
        for batch in batches:
            rows = [
                (doc_id, sent.value[item][0], edits, region.decode(errors="ignore"))
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                for item, edits, region in index.search(normal_form(text.as_py()))
            ]
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.string()))],
                ["doc_id", "item_id", "edits", "region"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").where("text IS NOT NULL").mapInArrow(
        search, "doc_id bigint, item_id bigint, edits int, region string"
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document of the corpus that holds a benchmark passage, with the passage."""
    return contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
