"""Held-out accuracy on made-up documents, and defined results on odd tables."""

import random

import numpy as np

from tessera.llm.toxicity import fit_on_corpus, held_out, posterior_labels, score_documents, word_patterns

LABELS = "doc_id bigint, quality int, toxic int"


def test_patterns_of_a_word():
    assert word_patterns("Lostrabe!!".encode()) == ["lostrabe$", "lost", "lostr", "lostra", "lostrab"]
    assert word_patterns(b"a1bc") == ["a$", "bc$"]


def test_repeated_voters_count_once():
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.2
    good = truth & (rng.random(4000) < 0.9)
    noisy = rng.random(4000) < np.where(truth, 0.4, 0.2)
    votes = np.stack([good, good, good, noisy, truth ^ (rng.random(4000) < 0.05)], axis=1)
    found = posterior_labels(votes) > 0.5
    assert (found == truth).mean() > (votes[:, -1] == truth).mean()
    assert (posterior_labels(votes[:, [0, 3, 4]]) > 0.5).mean() == found.mean()


def test_held_out_documents_are_told_apart(spark, corpus):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(400)]
    rude = ["zorgla", "vexnot"]  # invented insults, with endings the labels never show
    texts, toxic = [None, "", "word " * 50_000], [0, 0, 0]
    for i in range(900):
        body = rng.choices(words, k=rng.randint(5, 120))
        toxic.append(int(rng.random() < 0.2))
        if toxic[-1]:
            body += [rng.choice(rude) + "".join(rng.choices("klmnop", k=3)) for _ in range(3)]
        texts.append(" ".join(body))
    docs = corpus(texts)
    labels = spark.createDataFrame([(i, 1, t) for i, t in enumerate(toxic)] + [(10**6, 0, None)], LABELS)
    scored = score_documents(docs, *fit_on_corpus(docs, labels)).where(held_out()).collect()
    assert len(scored) > 150
    assert sum((r.toxicity >= 0.3) == bool(toxic[r.doc_id]) for r in scored) >= 0.97 * len(scored)


def test_without_labels_the_lexicon_votes(spark, corpus):
    docs = corpus([None, "a calm text", "you pathetic IDIOT, you moron"]).withColumnRenamed("lang", "toxicity")
    got = score_documents(docs, *fit_on_corpus(docs, spark.createDataFrame([], LABELS))).collect()
    scores = {r.doc_id: r.toxicity for r in got}
    assert scores[0] == scores[1] < 0.3 < scores[2]
    none = corpus([])
    assert score_documents(none, *fit_on_corpus(none, spark.createDataFrame([], LABELS))).count() == 0
