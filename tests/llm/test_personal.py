"""Personal data against plain patterns in Python, and words that reveal it against counts over all texts.

All addresses and numbers here are made up for the tests.
"""

import math
import random
import re
from collections import Counter, defaultdict

import regex
from pyspark.sql import functions as F

from tessera.llm.personal import KINDS, _running, personal_spans, sanitise

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def holds(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
            "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def expected(text):
    return [(kind, m.start(), m.end(), m.group()) for kind in KINDS for m in re.finditer(PATTERNS[kind], text or "") if holds(kind, m.group())]


def test_entities_match_plain_patterns(corpus):
    rng = random.Random(8)
    parts = ["a@b.co", "x.y_%+-@m-1.ex.org", "@", "..", ".", "1.2.3.4", "256.1.1.1", "001.02.3.255", "1.2.3", "4111 1111 1111 1111", "4111-1111-1111-1111",
             "378282246310005", "0", "00000000000000000", "+1 (555) 010-9999", "+49 30 1234567", "+", "+1", " ", " ", "-", "é", "😀", "\n", "word", "_", ",", "7"]
    texts = [None, "", "a@b.c_d@e.f", "a@b.c@d.e", "a@b a@b.c", "1.2.3.4.5.6.7.8", "5 4111111111111111", "é 4111 1111 1111 1111  5"]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(600)]
    texts += ["".join(rng.choices("1 -.+(@a\n", k=40)) for _ in range(400)]
    docs = corpus(texts + [None]).withColumnRenamed("lang", "row").withColumnRenamed("source", "entities")
    for r in personal_spans(docs).collect():
        text = (texts + [None])[r.doc_id]
        assert [tuple(e) for e in r.entities] == expected(text), text


def test_very_long_texts(corpus):
    texts = ["a" * 3_000_000, "1" * 1_000_000, "é b@c.de " * 20_000, "a." * 300_000 + "@" + "b." * 300_000, "1-" * 500_000, "+1" + " " * 1_000_000]
    got = {r.doc_id: len(r.entities) for r in personal_spans(corpus(texts)).collect()}
    assert got == {0: 0, 1: 0, 2: 20_000, 3: 1, 4: 0, 5: 0}


def test_running_values(spark):
    values = [[], [5], list(range(64)), [i * 7 % 50 for i in range(700)]]
    rows = spark.createDataFrame([(v,) for v in values], "v array<int>").select(
        "v", _running(F.col("v"), lambda a, b: a + b).alias("sums"), _running(F.col("v"), lambda a, b: F.greatest(a, b)).alias("highest")
    ).collect()
    for r in rows:
        assert r.sums == [sum(r.v[: i + 1]) for i in range(len(r.v))]
        assert r.highest == [max(r.v[: i + 1]) for i in range(len(r.v))]


def disclosing_texts():
    """Made-up notes: Quorvex stands near one address and nowhere else, Milo near it and in a few other texts."""
    near = [f"On day {i} we asked Quorvex and Milo via q@ex.org about {w}." for i, w in enumerate(["rain", "snow", "wind", "hail"])]
    other = [f"Milo was here {i} times and the sun shone." for i in range(8)]
    rest = [f"This is the plain text {i} about rain and the sun." for i in range(200)]
    # A passage that was copied is no new evidence.
    copied = ["Zanthor wrote to z@ex.org today."] * 20
    return [*near, *other, *rest, *copied]


def revealing(texts):
    """Words near each entity and their disclosure, from counts over all texts."""
    word = regex.compile(r"""(?<=[\s("«“])\p{L}[\p{L}'’-]*+(?=[.,;:!?)"»”]*+\s)""")
    near, mentions, passages = [], defaultdict(set), defaultdict(set)
    for i, text in enumerate(texts):
        for kind, start, end, value in expected(text):
            padded = f" {text} "
            first = max(start + 1 - 60, 0)
            passage = padded[first : end + 1 + 60]
            mentions[value].add(i)
            for m in word.finditer(passage):
                term = m.group().lower()
                near.append((i, value, term, m.start() + first - 1, m.end() + first - 1))
                passages[value, term].add(passage)
    written = Counter(t for text in texts for t in set(word.findall(f" {text} ".lower())))
    both = {(value, term): len({i for i, v, t, *_ in near if (v, t) == (value, term)}) for _, value, term, *_ in near}
    out = defaultdict(dict)
    for i, value, term, start, end in near:
        n = len(mentions[value])
        share = math.log2(len(texts) * both[value, term] / (written[term] * n)) / math.log2(len(texts) / n)
        if len(passages[value, term]) >= 3 and share >= 0.5:
            out[i][start, end] = max(share, out[i].get((start, end), 0))
    return out


def test_revealing_words_match_counts(corpus):
    texts = disclosing_texts() + [f"A long way {'on ' * i}to 1.2.3.4 and (Ünal) “O'Neill”, then r@ex.org" for i in range(30)]
    want = revealing(texts)
    assert {texts[0][a:b] for a, b in want[0]} >= {"Quorvex", "Milo"} and set(want) == {0, 1, 2, 3, *range(232, 262)}
    for r in personal_spans(corpus(texts)).collect():
        got = {(w.start, w.end): round(w.disclosure, 9) for w in r.words}
        assert got == {span: round(share, 9) for span, share in want.get(r.doc_id, {}).items()}


def test_sanitised_texts(corpus):
    texts = disclosing_texts() + [None, "", "1.2.3.4_5.6.7.8@ex.org 😀 end", "+1 (555) 010-9999"]
    docs = corpus(texts).withColumnRenamed("lang", "a.b").withColumnRenamed("source", "row")
    got = {r.doc_id: r for r in sanitise(docs).collect()}
    assert got[0].text == "  0    and [name]  [email] about rain."
    assert [got[len(texts) - i].text for i in (4, 3, 2, 1)] == [None, "", "[email] 😀 end", "[phone]"]
    assert got[5].text == texts[5] and got[5]["a.b"] == "en" and got[5].row == "web"


def test_repeated_rows_and_no_documents(corpus):
    docs = corpus([(1, "a@b.cd"), (1, "a@b.cd"), (None, "a@b.cd"), (None, None)])
    assert sorted(len(r.entities) for r in personal_spans(docs).collect()) == [0, 1, 1, 1]
    assert sorted(str(r.text) for r in sanitise(docs).collect()) == ["None", "[email]", "[email]", "[email]"]
    assert personal_spans(corpus([])).count() == 0 and sanitise(corpus([])).count() == 0
