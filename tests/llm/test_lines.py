"""Removed lines against a comparison of every line with all earlier ones."""

import random

from tessera.llm.lines import remove_repeated_lines


def without_one(parts):
    """The parts, and the parts without each of them."""
    return {tuple(parts), *(tuple(parts[:i] + parts[i + 1 :]) for i in range(len(parts)))}


def same(a, b):
    if a == b:
        return True
    long = [len(x.split(" ")) >= 9 for x in (a, b)]
    if long[0] != long[1]:
        return False
    if long[0]:
        return bool(without_one(a.split(" ")) & without_one(b.split(" ")))
    digits = [[c for c in x if c in "0123456789"] for x in (a, b)]
    return min(len(a), len(b)) >= 20 and digits[0] == digits[1] and bool(without_one(list(a)) & without_one(list(b)))


def expected(rows):
    lines = sorted((i, at, line) for i, t in rows if t is not None for at, line in enumerate(t.split("\n")))
    gone = {
        (i, at)
        for n, (i, at, line) in enumerate(lines)
        for j, place, earlier in lines[:n]
        if line.strip() and (j, place) < (i, at) and same(line, earlier)
    }
    return {
        i: None if t is None else "\n".join(x for at, x in enumerate(t.split("\n")) if (i, at) not in gone)
        for i, t in rows
    }


def test_lines_match_brute_force(corpus):
    rng = random.Random(6)
    words = ["the", "of", "é", "x,", "", "on", "A", "é."]
    base = [rng.choices(words, k=rng.randint(1, 14)) for _ in range(40)]
    base += [rng.choices(["longer", "words", "in", "page", "12", "über", "日本"], k=rng.randint(3, 8)) for _ in range(30)]
    texts = [None, "", "\n\n", "one two three four", "one two three four"]
    for _ in range(60):
        picked = []
        for _ in range(rng.randint(0, 6)):
            line = list(rng.choice(base))
            for _ in range(rng.randint(0, 2)):
                at = rng.randrange(len(line) + 1)
                line[at : at + rng.randint(0, 1)] = rng.choice([[], ["new"], [rng.choice(words)]])
            line = list(" ".join(line))
            for _ in range(rng.choice([0, 0, 1, 2])):
                at = rng.randrange(len(line) + 1)
                line[at : at + rng.randint(0, 1)] = rng.choice(["", "q", "é", "7"])
            picked.append("".join(line))
        texts.append("\n".join(picked))
    rows = [(500 - 3 * i, t) for i, t in enumerate(texts)]
    docs = corpus(rows).withColumnRenamed("lang", "at").withColumnRenamed("source", "first")
    got = remove_repeated_lines(docs).collect()
    assert {r.doc_id: r.text for r in got} == expected(rows)
    assert got[0].at == "en" and got[0]["first"] == "web"


def test_short_lines_and_lines_without_spaces(corpus):
    text = "All rights reserved.\n\n \u3000\n这是一行没有空格的文字\nEnd"
    got = {r.doc_id: (r.text, r.removed_lines) for r in remove_repeated_lines(corpus([text, text])).collect()}
    assert got == {0: (text, 0), 1: ("\n \u3000", 3)}


def test_one_doc_id_twice_and_empty_tables(corpus):
    text = "a line of some words\nanother line of some words"
    got = remove_repeated_lines(corpus([(1, text), (1, text), (2, text)])).collect()
    assert sorted((r.doc_id, r.text, r.removed_lines) for r in got) == [(1, text, 0), (1, text, 0), (2, "", 2)]
    assert remove_repeated_lines(corpus([])).count() == 0


def test_very_long_lines_and_documents(corpus):
    long = " ".join(map(str, range(60_000)))
    many = "\n".join(f"line number {i} of this long text {i * 7} {i * 3}" for i in range(30_000))
    got = {r.doc_id: r.removed_lines for r in remove_repeated_lines(corpus([long, long + " end", many, many])).collect()}
    assert got == {0: 0, 1: 1, 2: 0, 3: 30_000}


def test_largest_and_negative_doc_ids(corpus):
    line = "one two three four five six seven eight nine ten"
    rows = [(2**63 - 1, f"{line}\n{line} x"), (-5, line), (-7, f"a\n{line} y"), (None, line), (3, None)]
    got = {r.doc_id: (r.text, r.removed_lines) for r in remove_repeated_lines(corpus(rows)).collect()}
    assert got == {2**63 - 1: ("", 2), -5: ("", 1), -7: (f"a\n{line} y", 0), None: (line, 0), 3: (None, 0)}
