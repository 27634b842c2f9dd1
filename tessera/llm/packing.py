"""Packing tokenised documents into training sequences of a fixed length.

Lengths fall into reciprocal-capacity classes: a piece of at most
``capacity / j`` tokens belongs to class ``j``, and a sequence of that class
holds exactly ``j`` pieces.  Documents may be cut, so a length that would
leave much of its slot empty gives up a piece that fills a slot of the next
class exactly, and only the rest goes on.  Every task fills its own sequences, which
needs no shuffle and no shared state.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.words import word_blocks
from tessera.sources.tables import read_table

SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)
_COLUMNS = [part.split()[0] for part in SCHEMA.split(", ")]

# Words whose token ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000

# Encoders of this Python worker, one per vocabulary; workers outlive tasks, so words are encoded once.
_ENCODERS: dict[int, "WordEncoder"] = {}


class WordEncoder(dict):
    """Token ids of whole texts, put together from remembered ids of their words.

    The tokenizer drops white space and never joins words across it, so a
    text's ids are the ids of its words in order.  Word by word, its general
    machinery costs more than the merging itself.  New words are therefore
    normalised and split here by the rules in the vocabulary file and merged
    by a plain byte-pair encoder that holds the same ranks, in which a line
    break stands for the end of a word.  Texts with special tokens go to the
    tokenizer itself.
    """

    def __init__(self, vocabulary: str) -> None:
        super().__init__()
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        rules = json.loads(vocabulary)
        pieces = rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        # Python's \s also takes the ASCII separators 1C to 1F, which are no white space in Unicode.
        self.pieces = regex.compile(pieces.replace(r"\s", r"\p{White_Space}")).findall
        plain = pieces.replace(r"\s", r"\t-\r ").replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9")
        self.ascii_pieces = re.compile(plain).findall
        self.special = re.compile("|".join(re.escape(t["content"]) for t in rules["added_tokens"]).encode() or b"(?!)")
        special = {t["content"] for t in rules["added_tokens"]}
        ranks = {self._bytes(token): rank for token, rank in rules["model"]["vocab"].items() if token not in special}
        self.merge = tiktoken.Encoding(
            "words", pat_str=r"[^\n]*\n", mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    @staticmethod
    def _bytes(token: str, alphabet: dict[str, int] = {}) -> bytes:
        """The bytes that a vocabulary entry stands for; printable Latin-1 stands for itself, the rest comes after."""
        if not alphabet:
            plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
            alphabet |= {chr(b): b for b in plain}
            alphabet |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        body = token.removesuffix("</w>") or token
        return bytes(alphabet[c] for c in body) + b"\n" * (body != token)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if text.isascii():
            found = self.ascii_pieces(text.lower())
        else:  # a capital sigma always becomes the common small one, also at a word's end
            found = self.pieces(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        ids = self[word] = array("I", self.merge("\n".join(found) + "\n") if found else ()).tobytes()
        return ids

    def encode(self, data: bytes) -> bytes:
        """Little-endian unsigned 32-bit ids of UTF-8 ``data``."""
        if self.special.search(data):
            return np.array(self.tokenizer.encode(data.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        parts = []
        for words in word_blocks(data):
            parts.append(b"".join(map(self.__getitem__, words)))
            if len(self) > REMEMBERED_WORDS:
                self.clear()
        return b"".join(parts)


class HarmonicPacker:
    """Sequences of one task: each class fills sequences with a fixed number of pieces."""

    def __init__(self, capacity: int, classes: int, first_sequence: int) -> None:
        self.capacity, self.classes, self.next_sequence = capacity, classes, first_sequence
        self.waiting: dict[int, list] = {}
        self.small_tokens = 0

    def cut(self, n: int) -> list[int]:
        """Lengths into which a document of ``n`` tokens is cut."""
        full, rest = divmod(n, self.capacity)
        lengths = [self.capacity] * full
        while rest:
            j = self.capacity // rest
            slot = self.capacity // j
            if j >= self.classes or (slot - rest) * self.classes <= slot:
                lengths.append(rest)
                break
            lengths.append(self.capacity // (j + 1))
            rest -= lengths[-1]
        return lengths

    def _emit(self, pieces: list) -> Iterator[tuple]:
        offset = 0
        for piece in pieces:
            yield (*piece, self.next_sequence, offset)
            offset += piece[2]
        self.next_sequence += 1

    def add(self, piece: tuple) -> Iterator[tuple]:
        """Place one piece (doc_id, start, length, ...); yields the pieces of a sequence once it is full."""
        j = min(self.capacity // piece[2], self.classes)
        held = self.waiting.setdefault(j, [])
        if j == self.classes:  # the smallest pieces, by their sum instead of their number
            if self.small_tokens + piece[2] > self.capacity:
                yield from self._emit(held)
                held.clear()
                self.small_tokens = 0
            self.small_tokens += piece[2]
            held.append(piece)
            return
        held.append(piece)
        if len(held) == j:
            yield from self._emit(held)
            held.clear()

    def finish(self) -> Iterator[tuple]:
        """Put what the unfilled sequences hold, at most a few hundred pieces, together, longest first."""
        bins: list[list] = []
        room: list[int] = []
        for piece in sorted((p for held in self.waiting.values() for p in held), key=lambda p: -p[2]):
            at = next((i for i, r in enumerate(room) if r >= piece[2]), len(bins))
            if at == len(bins):
                bins.append([])
                room.append(self.capacity)
            bins[at].append(piece)
            room[at] -= piece[2]
        for pieces in bins:
            yield from self._emit(pieces)
        self.waiting.clear()


def pack_documents(
    docs: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 2, classes: int = 32
) -> DataFrame:
    """Cut and pack all documents into sequences of at most ``capacity`` tokens.

    ``docs`` has ``doc_id`` and ``text`` (other columns are ignored);
    ``vocabulary`` is the content of a tokenizer file.  One row per piece:
    where it starts in its document, its length, a checksum of its ids, the
    document's token count (with the end token), its sequence and its offset
    there.  A null or blank text is its end token alone; repeated rows are
    packed once each; an empty table gives no rows.  Memory per task: one
    batch of documents, the remembered words and the unfilled sequences.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # a vocabulary file, a few MB
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = zlib.crc32(shared.value.encode())
        if key not in _ENCODERS:
            _ENCODERS[key] = WordEncoder(shared.value)
        encoder = _ENCODERS[key]
        packer = HarmonicPacker(capacity, classes, TaskContext.get().partitionId() << 40)

        def table(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows) if rows else [[] for _ in _COLUMNS]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], _COLUMNS)

        for batch in batches:
            rows: list[tuple] = []
            for doc_id, data in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                ids = encoder.encode(data or b"") + end
                tokens, start, view = len(ids) // 4, 0, memoryview(ids)
                for length in packer.cut(tokens):
                    crc = zlib.crc32(view[4 * start : 4 * (start + length)])
                    rows.extend(packer.add((doc_id, start, length, crc, tokens)))
                    start += length
            yield table(rows)
        yield table(list(packer.finish()))

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)


def read_vocabulary(path: str | None = None) -> str:
    """A tokenizer file's content; by default the word-level vocabulary in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents of the corpus packed into sequences of at most 4,096 tokens."""
    return pack_documents(read_table(spark, root, "documents"), read_vocabulary())
