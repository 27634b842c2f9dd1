"""Infilling examples against cuts made with a pattern over characters, and back to the original text."""

import hashlib
import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tessera.llm.infill import WideCharacters, fill_in_middle, original_text

WORD = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = [None, "", " ", "\n\t ", "one", " one", "one ", "one  two\nthree ", "été à ÑANDÚ", "日本 語　テキスト 😀 end", "a <P> b",
         "x < P> <M y", "<", "<P", "P> and S>", "a\x00b \x1f c d", "ends with <P", "é" * 5000 + " " + "word " * 5000]


def expected(doc_id, text, character=False):
    text = text or ""
    units = list(text) if character else WORD.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return text, "plain", len(units), None, None
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return f"<S>{s}<P>{p}<M>{m}", "spm", len(units), len(p), len(m)
    return f"<P>{p}<S>{s}<M>{m}", "psm", len(units), len(p), len(m)


def test_examples_match_cuts_over_characters(corpus):
    rows = [(i * 40 + j, text) for i, text in enumerate(TEXTS) for j in range(40)] + [(None, "no id here"), (5, None), (5, None)]
    docs = corpus(rows).withColumnRenamed("lang", "fim_form").withColumnRenamed("source", "a.b")
    for unit in ("word", "character"):
        made = fill_in_middle(docs, unit=unit).withColumn("back", original_text()).collect()
        want = sorted(((i, *expected(i, text, unit == "character")) for i, text in rows), key=str)
        got = sorted(((r.doc_id, r.fim_text, r.fim_form, r.fim_units, r.prefix_chars, r.middle_chars) for r in made), key=str)
        assert got == want
        assert sorted(r.back for r in made) == sorted(text or "" for _, text in rows)
        assert {r.fim_form for r in made} == {"plain", "psm", "spm"} and made[0]["a.b"] == "web"


def test_no_documents_and_other_shares(corpus):
    assert fill_in_middle(corpus([])).count() == 0
    texts = ["some words of a text"] * 50
    assert {r.fim_form for r in fill_in_middle(corpus(texts), share=100, suffix_first=0).collect()} == {"psm"}
    assert {r.fim_form for r in fill_in_middle(corpus(texts), share=0).collect()} == {"plain"}


@given(st.text(alphabet="a é語😀\n", max_size=30))
def test_cuts_between_bytes_and_characters(text):
    wide = WideCharacters(np.frombuffer(text.encode(), np.uint8))
    assert wide.length == len(text)
    for cut in range(len(text) + 1):
        assert wide.to_bytes(cut) == len(text[:cut].encode())
        assert wide.to_chars(len(text[:cut].encode())) == cut
