"""Planted passages, whole and edited, are found where they are and nowhere else."""

import random
import time

import numpy as np

from tessera.llm.decontaminate import (
    EDITED_BYTES, GRAM, PassageIndex, _grams, aligned_edits, contaminated, normal_form,
)

ITEMS = "item_id bigint, text string"


def edited(rng, text, edits):
    letters = list(text)
    for _ in range(edits):
        at = rng.randrange(len(letters))
        letters[at : at + 1] = rng.choice([[], ["q"], [letters[at], "q"]])
    return "".join(letters)


def prose(rng, words):
    return " ".join("".join(rng.choices(["th", "er", "on", "an", "é", "re"], k=rng.randint(1, 4))) for _ in range(words))


def test_every_run_has_its_own_hash():
    data = bytes(random.Random(1).choices(b"ab ", k=203))
    grams = _grams(data)
    assert len(grams) == len(data) - GRAM + 1
    runs = [data[i : i + GRAM] for i in range(len(grams))]
    assert len(set(grams.tolist())) == len(set(runs))
    assert all((grams[i] == grams[0]) == (runs[i] == runs[0]) for i in range(len(runs)))


def fewest_edits(passage, text):
    """Edits to the nearest part of the text, over the whole table."""
    row = [0] * (len(text) + 1)
    for i, x in enumerate(passage, 1):
        last, row = row, [i]
        for j, y in enumerate(text, 1):
            row.append(min(last[j - 1] + (x != y), last[j] + 1, row[-1] + 1))
    return min(row)


def test_alignment_counts_edits():
    rng = random.Random(2)
    passages, regions = [], []
    for _ in range(300):
        passages.append("".join(rng.choices("abc", k=rng.randint(12, 30))))
        regions.append("xxx" + edited(rng, passages[-1], rng.randint(0, 4)) + "x" * 60)
    text = np.frombuffer("".join(regions).encode(), np.uint8)
    begins = np.cumsum([0, *map(len, regions[:-1])])
    sizes = np.array([*map(len, passages)])
    joined = np.frombuffer("".join(passages).encode(), np.uint8)
    got = aligned_edits(joined, np.cumsum(sizes) - sizes, sizes, text, begins, 3)
    assert got.tolist() == [min(fewest_edits(p, r), 4) for p, r in zip(passages, regions)]
    assert {0, 1, 2, 3, 4} == set(got.tolist())


def test_every_passage_within_the_bound_is_found(spark, corpus):
    rng = random.Random(8)
    items = [prose(rng, rng.randint(14, 30)) for _ in range(12)]
    assert min(map(len, items)) > EDITED_BYTES
    texts = []
    for i in range(60):
        item = items[i % 12]
        texts.append(f"{prose(rng, i % 7)} {edited(rng, item, i // 12 * len(item) // 50)} {prose(rng, i % 5)}")
    want = set()
    for d, text in enumerate(map(normal_form, texts)):
        for i, item in enumerate(map(normal_form, items)):
            if fewest_edits(item, text) <= min(int(0.07 * len(item)), len(item) // GRAM - 1):
                want.add((d, i))
    rows = spark.createDataFrame(list(enumerate(items)), ITEMS)
    for size in (1 << 20, 500):
        got = contaminated(corpus(texts), rows, block_bytes=size).collect()
        assert {(r.doc_id, r.item_id) for r in got} == want
        assert len(got) == len(want) > 20


def test_texts_shorter_than_the_passages():
    rng = random.Random(9)
    # The texts hold the ends of long passages, which lie far before the beginning of the text.
    items = [normal_form(prose(rng, words)) for words in (20, 30, 2000, 2500)]
    index = PassageIndex(list(enumerate(items)), 0.07)
    for text in (items[2][-300:], items[3][-150:] + items[2][-150:], items[3][-9000:]):
        assert list(index.search(text)) == []
    assert [found[:2] for found in index.search(items[2][-200:] + items[1])] == [(1, 0)]


def test_short_passages_count_where_they_stand_alone(spark, corpus):
    items = spark.createDataFrame([(1, "Who wrote it?"), (2, "blue whale"), (3, "столица Перу"), (4, "no")], ITEMS)
    texts = ["He asked:  \"WHO wrote it?\" No.", "A blue whales blue  whale", "two blue whales", "(столица перу)", "столица перуанцев", "no"]
    got = contaminated(corpus(texts), items).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in got} == {(0, 1, 0), (1, 2, 0), (3, 3, 0)}


def test_passages_with_one_opening_do_not_stall():
    rng = random.Random(5)
    questions = [f"which of the following statements best describes {prose(rng, 14)[:60]}?" for _ in range(1000)]
    index = PassageIndex([(i, normal_form(q)) for i, q in enumerate(questions)], 0.07)
    text = " ".join(questions[:50] + [f"which of the following statements best describes {prose(rng, 14)[:60]}?" for _ in range(50)])
    started = time.process_time()
    found = {item for item, _, _ in index.search(normal_form(text))}
    assert time.process_time() - started < 3
    assert found == set(range(50))


def test_planted_passages_are_found(spark, corpus):
    rng = random.Random(4)
    items = [(i, prose(rng, 30)) for i in range(40)] + [(90, None), (91, "short"), (92, "")]
    texts, want = [None, "", "short"], set()
    for d in range(3, 160):
        body = prose(rng, rng.choice([0, 5, 200]))
        if d % 2:
            i = rng.randrange(40)
            passage = items[i][1]
            if d % 3:
                passage = edited(rng, passage, int(0.05 * len(passage)))
            body = f"{body}\n {passage.upper() if d % 5 else passage} {prose(rng, 20)}"
            want.add((d, i))
        texts.append(body)
    got = contaminated(corpus(texts), spark.createDataFrame(items, ITEMS)).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want


def test_empty_tables_give_no_rows(spark, corpus):
    none = spark.createDataFrame([], ITEMS)
    assert contaminated(corpus(["text"]), none).count() == 0
    assert contaminated(corpus([]), spark.createDataFrame([(1, "passage " * 20)], ITEMS)).count() == 0
