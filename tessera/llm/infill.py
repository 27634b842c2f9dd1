"""Fill-in-the-middle examples: a text is cut into prefix, middle and suffix, and the middle moves to the end.

Texts stay UTF-8 bytes throughout.  A sparse index lists only the characters
of several bytes with the bytes they take beyond one, so a cut is turned from
bytes into characters, or back, by one binary search; between such characters,
and in ASCII texts everywhere, the two differ by a constant.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tessera.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
# Percentage of documents that are rearranged, and of those the percentage that begins with the suffix.
REARRANGED = 50
SUFFIX_FIRST = 80
SEED = 42

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_ADDED = {"fim_text": StringType(), "fim_form": StringType(), "fim_units": LongType(), "prefix_chars": LongType(), "middle_chars": LongType()}


class WideCharacters:
    """The characters of several bytes in a UTF-8 text: where they begin and how many bytes they add."""

    def __init__(self, data: np.ndarray) -> None:
        self.bytes_at = np.flatnonzero(data >= 0xC0)
        lead = data[self.bytes_at]
        # excess[i]: bytes beyond one that the first i of these characters take.
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0), dtype=np.int64)])
        self.chars_at = self.bytes_at - self.excess[:-1]
        self.length = len(data) - int(self.excess[-1])

    def to_chars(self, cut: int) -> int:
        """Characters before the byte ``cut``, which begins a character or ends the text."""
        return int(cut - self.excess[np.searchsorted(self.bytes_at, cut)])

    def to_bytes(self, cut: int) -> int:
        """Bytes before the character ``cut``."""
        return int(cut + self.excess[np.searchsorted(self.chars_at, cut)])


def word_ends(data: np.ndarray) -> np.ndarray:
    """Byte ends of the words of a text; white space belongs to the word behind it, or is a last one of its own."""
    space = _SPACE[data]
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return np.append(ends, len(data)) if len(data) else ends


def rearranged(
    text: bytes, doc_id: int | None, unit: str = "word", share: int = REARRANGED, suffix_first: int = SUFFIX_FIRST, seed: int = SEED
) -> tuple[bytes, str, int, int | None, int | None]:
    """The text of one example, its form, number of units, and characters in prefix and middle.

    The hash of seed and ``doc_id`` alone decides, so that a repeated task
    makes the same cuts.
    """
    data = np.frombuffer(text, np.uint8)
    wide = WideCharacters(data)
    ends = word_ends(data) if unit == "word" else None
    units = wide.length if ends is None else len(ends)
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    one, two, moved, order = (int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4))
    if not text or moved % 100 >= share or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return text, "plain", units, None, None
    cuts = sorted((one % (units + 1), two % (units + 1)))
    if ends is None:
        a, b = map(wide.to_bytes, cuts)
    else:
        a, b = (int(ends[cut - 1]) if cut else 0 for cut in cuts)
    before, within = wide.to_chars(a), wide.to_chars(b) - wide.to_chars(a)
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < suffix_first:
        return b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)), "spm", units, before, within
    return b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)), "psm", units, before, within


def fill_in_middle(
    docs: DataFrame, unit: str = "word", share: int = REARRANGED, suffix_first: int = SUFFIX_FIRST, seed: int = SEED
) -> DataFrame:
    """``docs`` with fim_text, fim_form, fim_units, prefix_chars and middle_chars; columns of these names are replaced.

    ``share`` per cent of the documents are rearranged, as ``spm`` (suffix,
    prefix, middle) in ``suffix_first`` per cent of the cases and else as
    ``psm``; the others stay ``plain``, as do empty texts and texts that
    already hold a mark.  Cuts fall between words, or with ``unit``
    "character" between any two characters.  A null text counts as empty;
    repeated rows get equal results, and rows without a doc_id share one
    choice of cuts.  An empty table gives no rows.
    """
    if unit not in ("word", "character"):
        raise ValueError(f"unit is word or character, not {unit!r}")
    docs = docs.drop(*_ADDED)
    names = docs.columns
    schema = StructType([*docs.schema.fields, *(StructField(name, kind) for name, kind in _ADDED.items())])

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(names.index("text")).cast(pa.binary())
            ids = batch.column(names.index("doc_id")).to_pylist()
            made = [rearranged(t.as_py() or b"", i, unit, share, suffix_first, seed) for t, i in zip(texts, ids)]
            columns = list(zip(*made)) or [()] * len(_ADDED)
            added = [pa.array(columns[0], pa.binary()).cast(pa.string()), pa.array(columns[1], pa.string()),
                     *(pa.array(c, pa.int64()) for c in columns[2:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*names, *_ADDED])

    # Numbered names, since a column named with a dot can't be handed over.
    return docs.toDF(*map(str, range(len(names)))).mapInArrow(rearrange, schema)


def original_text(text: str = "fim_text", form: str = "fim_form") -> Column:
    """The text that an example was made from, put together from its parts."""
    parts = F.split(text, "<P>|<S>|<M>", -1)
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(F.col(form) == "plain", F.col(text)).when(
        F.col(form) == "psm", F.concat(first, middle, second)
    ).otherwise(F.concat(second, middle, first))


def infilling_examples(spark: SparkSession, root: str) -> DataFrame:
    """Every document of the corpus as an infilling example, with digests of the example and of the text rebuilt from it."""
    made = fill_in_middle(read_table(spark, root, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id", F.col("fim_units").alias("n"), F.col("fim_form").alias("form"), "prefix_chars", "middle_chars",
        F.sha2("fim_text", 256).alias("output_sha256"), F.sha2(original_text(), 256).alias("restored_sha256"),
    )
