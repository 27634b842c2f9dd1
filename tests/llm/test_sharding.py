"""Shards are even, gapless and keep groups whole where they fit."""

import random
from collections import Counter, defaultdict

import pytest

from tessera.llm.sharding import balanced_shards


def check(rows, shards, got):
    assert Counter((r.doc_id, r.link) for r in got) == Counter(rows)
    slots = defaultdict(list)
    groups = defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        groups[r.link].add(r.shard)
    counts = [len(slots[s]) for s in range(shards)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return groups


@pytest.mark.parametrize("large", [0, 300, 700])
def test_groups_stay_together(spark, large):
    rng = random.Random(large)
    rows = [(i, None if i % 7 == 0 else f"alone {i}") for i in range(1000 - large)]
    for g in range(60):
        rows += [(2000 + 10 * g + i, f"group {g}") for i in range(rng.randint(2, 6))]
    rows += [(5000 + i, "large") for i in range(large)]
    got = balanced_shards(spark.createDataFrame(rows, "doc_id bigint, link string"), 8).collect()
    groups = check(rows, 8, got)
    split = [link for link, s in groups.items() if link and link.startswith("group") and len(s) > 1]
    assert len(split) <= 2
    assert len(groups.get("large", ())) <= large * 8 // len(rows) + 2


def test_only_groups_and_odd_tables(spark):
    schema = "doc_id bigint, link string"
    rows = [(i, str(i // 37)) for i in range(1000)]
    check(rows, 16, balanced_shards(spark.createDataFrame(rows, schema), 16).collect())
    rows = [(1, "a"), (1, "a"), (1, None), (None, None), (2, "b")]
    check(rows, 16, balanced_shards(spark.createDataFrame(rows, schema), 16).collect())
    assert balanced_shards(spark.createDataFrame([], schema), 16).count() == 0


def test_further_columns_are_kept_whatever_their_names(spark):
    schema = "home string, doc_id bigint, place int, link string, size int, Shard string, `a.b` int, votes int, slot int"
    rows = [(f"h{i}", i, i, str(i // 3), None, "old", 2 * i, 1, 7) for i in range(90)] + [("x", 99, 1, "large", 1, "", 1, 1, 1)] * 40
    got = balanced_shards(spark.createDataFrame(rows, schema), 8)
    assert got.columns == ["home", "doc_id", "place", "link", "size", "a.b", "votes", "shard", "slot"]
    got = got.collect()
    assert Counter(r[:7] for r in got) == Counter((*r[:5], *r[6:8]) for r in rows)
    counts = Counter(r.shard for r in got)
    assert set(counts) == set(range(8)) and max(counts.values()) - min(counts.values()) <= 1


def test_a_large_group_among_many_pairs_stays_whole(spark):
    rows = [(i, f"pair {i // 2}") for i in range(1080)] + [(i, None) for i in range(1080, 1520)]
    rows += [(2000 + i, "large") for i in range(80)]  # a shard holds 100
    groups = check(rows, 16, balanced_shards(spark.createDataFrame(rows, "doc_id bigint, link string"), 16).collect())
    assert all(len(s) == 1 for link, s in groups.items() if link)


def test_groups_that_fit_nowhere_lie_in_few_shards(spark):
    rows = [(i, str(i // 37)) for i in range(999)]  # 27 groups, and a shard holds one and two thirds
    groups = check(rows, 16, balanced_shards(spark.createDataFrame(rows, "doc_id bigint, link string"), 16).collect())
    parts = sorted(map(len, groups.values()))
    assert parts[:16] == [1] * 16 and parts[-1] <= 4
