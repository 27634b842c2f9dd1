"""Fingerprints and near-duplicate groups against brute force over all pairs."""

import random

import pytest
import xxhash

from tessera.llm.graph import components
from tessera.llm.simhash import fingerprint, near_duplicate_groups


def plain_fingerprint(text):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_fingerprint_of_long_and_short_texts():
    rng = random.Random(2)
    long = " ".join(rng.choices(["Ab", "cd", "É", "ef-g", "h."], k=500_000))
    for text in ("", " \n", "one", "One two three", "a b c d", "a a a a a a", long):
        assert fingerprint(text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("max_bits", [0, 3, 4])
def test_groups_match_brute_force(spark, corpus, max_bits):
    rng = random.Random(max_bits)
    base = [[rng.choice("abcdefghij") * 3 for _ in range(300)] for _ in range(6)]
    texts = [None, "", " ", "tiny", "tiny"]
    for words in base:
        for _ in range(25):
            copy = list(words)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice("klmn")
            texts.append(" ".join(copy))
    rows = [(1000 - i, t) for i, t in enumerate(texts)] + [(1000, None)]
    got = near_duplicate_groups(corpus(rows), max_bits=max_bits).collect()
    prints = {i: plain_fingerprint(t or "") for i, t in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= max_bits]
    want = roots(prints, links)
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in got) == sorted(
        (i, f"{prints[i]:016x}", want[i]) for i, _ in rows
    )


def test_an_empty_table_gives_no_rows(corpus):
    assert near_duplicate_groups(corpus([])).count() == 0


def test_components_of_chains_hubs_and_rings(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(3, 2), (2, 1), (1, 3), (5, 5)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    nodes = {n for link in links for n in link} - {5}
    assert got == roots(nodes, [link for link in links if link != (5, 5)])
