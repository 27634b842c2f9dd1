"""Distances between sources and their own words against sums over every single word."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from tessera.llm import divergence
from tessera.llm.divergence import SCALE, source_divergence

COLUMNS = "lang string, source string, text string, value string, item int"
WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def expected(rows, least, top):
    rows = [tuple(x or "" for x in row[:3]) for row in rows]
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        words = [w.translate(LOWER) for w in WORD.findall(text)]
        counts[lang, source].update(words)
        documents[lang].update(set(words))
    out = []
    for lang, source in counts:
        kept = [t for t, n in documents[lang].items() if n >= least]
        of = lambda c: {t: 1 + SCALE * (c[t] + 5) // (sum(c[k] for k in kept) + 5 * len(kept)) for t in kept}
        mine = of(counts[lang, source])
        whole = of(sum((c for (l, _), c in counts.items() if l == lang), Counter()))
        pairs = [(-sum(abs(mine[t] - other[t]) for t in kept), s.encode())
                 for (l, s), c in counts.items() if l == lang and s != source for other in [of(c)]]
        terms = [(whole[t] - mine[t], t.encode()) for t in kept if counts[lang, source][t] and mine[t] > whole[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            out += [(lang, source, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(found)]
    return sorted(out)


def test_divergence_matches_sums_over_words(spark, monkeypatch):
    monkeypatch.setattr(divergence, "TILE", 3)
    monkeypatch.setattr(divergence, "BLOCK", 7)
    rng = random.Random(3)
    words = ["The", "the", "été", "ÉTÉ", "x", "日本", "a_b", "don't", "é1é", "　", *(f"w{chr(97 + i)}" for i in range(25))]
    rows = [(None, None, None, "v", 1), ("", "", "", "v", 1), ("xx", "only", "rare words here", "v", 1), ("yy", "a", None, "v", 1), ("yy", "b", "", "v", 1)]
    for i in range(300):
        picked = rng.choices(words, weights=range(1, len(words) + 1), k=rng.randint(0, 30))
        rows.append((rng.choice(["en", "fr", None]), rng.choice(["s1", "s2", "s2", "s3", "é", "z", "Z", "s4", None]), " ".join(picked), "v", i))
    rows += [("en", "hot", "the same text the", "v", 0)] * 40 + [("en", "long", "long " * 300_000, "v", 0)]
    got = source_divergence(spark.createDataFrame(rows, COLUMNS), min_documents=8, top=6).collect()
    assert sorted(map(tuple, got)) == expected(rows, 8, 6)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], COLUMNS)).count() == 0


def test_counts_beyond_64_bits():
    assert divergence.probability(10**12, 10**15, 100) == 1 + 10**9 * (10**12 + 5) // (10**15 + 500)
    counts = np.array([[3 * 10**12, 0], [1, 5]])
    p = [[divergence.probability(int(n), s, 2) for n in column] for column, s in zip(counts.T, (3 * 10**12 + 1, 5))]
    got = divergence._distances(counts, [3 * 10**12 + 1, 5], 2, 5)
    assert got.tolist() == [[0, sum(abs(a - b) for a, b in zip(*p))]] + [[sum(abs(a - b) for a, b in zip(*p)), 0]]
