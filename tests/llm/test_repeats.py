"""Removed passages against a dictionary of all windows."""

import hashlib
import random

import pytest

from tessera.llm.repeats import remove_repeats


def expected(rows, window):
    words = [(i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for i, w in words:
        for p in range(len(w) - window + 1):
            key = tuple(w[p : p + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, w in words:
        gone = set()
        for p in range(len(w) - window + 1):
            if first[tuple(w[p : p + window])] < i:
                gone.update(range(p, p + window))
        kept = b" ".join(x for p, x in enumerate(w) if p not in gone)
        out.append((i, len(w), len(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("window", [12, 50])
def test_repeats_match_all_windows(corpus, window):
    rng = random.Random(window)
    words = ["the", "a", "of", "é", "x,", "y.", "Zz", "on"]
    passages = [" ".join(rng.choices(words, k=rng.randint(window - 2, 3 * window))) for _ in range(8)]
    texts = [None, "", " ", "the the", "a " * 400, "a " * 300, "a b " * 200]
    for _ in range(60):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 40))), rng.choice(passages)] * rng.randint(1, 3)
        texts.append(" \n".join(parts))
    texts += texts[7:20] + [" ".join(texts[30:60])]
    rows = [(7 * (i % 50) + i // 50, t) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    got = remove_repeats(corpus(rows), window).collect()
    assert sorted(map(tuple, got)) == expected(rows, window)


def test_rows_with_one_doc_id_keep_their_words(corpus):
    text = " ".join(map(str, range(100)))
    got = remove_repeats(corpus([(3, text), (3, text), (4, text)])).collect()
    assert sorted((r.doc_id, r.n_removed) for r in got) == [(3, 0), (3, 0), (4, 100)]


def test_very_long_texts_and_white_space(corpus):
    rng = random.Random(6)
    passage = " ".join(str(rng.random()) for _ in range(60))
    long = " ".join(map(str, range(300_000)))  # more words and bytes than are read at a time
    space = " \n" * (1 << 20)
    rows = [(1, space + "a b" + space + "c"), (2, space), (3, passage), (4, f"{long} {passage}{space}end"), (5, space + long)]
    got = remove_repeats(corpus(rows)).collect()
    want = {1: (3, 0, "a b c"), 2: (0, 0, ""), 3: (60, 0, passage), 4: (300_061, 60, f"{long} end"), 5: (300_000, 300_000, "")}
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == {
        i: (n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, (n, gone, kept) in want.items()
    }


def test_an_empty_table_gives_no_rows(corpus):
    assert remove_repeats(corpus([])).count() == 0
