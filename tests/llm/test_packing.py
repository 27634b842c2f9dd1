"""Packed sequences hold every token once and the tokenizer's own ids."""

import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tessera.llm.packing import HarmonicPacker, WordEncoder, pack_documents, read_vocabulary


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_vocabulary())


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(read_vocabulary())


ODD_TEXTS = [
    "it's we'll 'tis I'VE", "ΟΔΟΣ Σ ΣΑΣ", "İstanbul ß ﬁn", "éa ñ", "a b c", "x²½Ⅷ 12", "___a_b",
    "<|endoftext|> ends a<|startoftext|>b", "日本語 テスト", "́ a", "", " \n\t ", "a" * 5000, "!!!### ...", "😀👍🏽 ok",
]


def test_ids_equal_the_tokenizer_on_odd_texts(tokenizer, encoder):
    for text in ODD_TEXTS:
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == want, text


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.characters(max_codepoint=0x2FF, exclude_categories=["Cs"]), max_size=60))
def test_ids_equal_the_tokenizer_on_any_latin_text(tokenizer, encoder, text):
    want = tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == want


def test_every_token_lies_in_one_piece(corpus, tokenizer):
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["alpha", "beta", "gamma,", "Delta"], k=rng.randint(0, 900))) for _ in range(80)]
    texts += [None, "", "word " * 9000, texts[0]]
    rows = pack_documents(corpus(texts), read_vocabulary(), capacity=256).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert sorted(by_doc) == list(range(len(texts)))
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        at = 0
        for p in sorted(by_doc[i], key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for p in sorted(pieces, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 256


def test_little_padding_is_left():
    rng = random.Random(1)
    packer, rows, tokens = HarmonicPacker(4096, 32, 0), [], 0
    for doc in range(3000):
        n = int(rng.paretovariate(0.8) * 60) % 20000 + 1
        tokens += n
        for length in packer.cut(n):
            rows += packer.add((doc, 0, length))
    rows += packer.finish()
    assert sum(r[2] for r in rows) == tokens
    assert len({r[3] for r in rows}) * 4096 < 1.02 * tokens + 4096


def test_an_empty_table_gives_no_rows(corpus):
    assert pack_documents(corpus([]), read_vocabulary()).count() == 0
