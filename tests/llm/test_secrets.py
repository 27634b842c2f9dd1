"""Made-up credentials are told from harmless strings that the forest has not seen."""

import hashlib

from tessera.llm.secrets import candidates, find_secrets, fit_forest


def made_up(i):
    """One invented line: a credential for even numbers, something harmless for odd ones."""
    digest = hashlib.sha1(str(i).encode()).hexdigest()
    forms = [f'set token = "{digest}" now', f"commit {digest} was fine", f"password={digest[:24]} ok", f"see file /usr/lib/report_final_{i}000 for it"]
    return forms[i % 4], int(i % 2 == 0)


def test_candidates_and_their_neighbours(corpus):
    rows = candidates(corpus([None, "", "no digits inaverylongwordhere", 'a b c my "key=abcdefgh12345678XY==" d e f g'])).collect()
    assert [(r.doc_id, r.place, r.secret, r.before, r.after) for r in rows] == [
        (3, 4, "abcdefgh12345678XY==", 'b c my "key=', "d e f")
    ]


def test_every_string_of_a_word_is_a_candidate(corpus):
    # Invented strings.
    texts = ["export AWS_SECRET_ACCESS_KEY=abcdefgh12345678XY now", '{"installation_name":"prod","token":"1234567890abcdef","next":"fedcba0987654321"}']
    rows = candidates(corpus(texts)).collect()
    assert sorted((r.doc_id, r.place, r.secret, r.before, r.after) for r in rows) == [
        (0, 1, "abcdefgh12345678XY", "AWS_SECRET_ACCESS_KEY=", "now"),
        (1, 0, "1234567890abcdef", 'installation_name":"prod","token":"', "fedcba0987654321"),
        (1, 0, "fedcba0987654321", '1234567890abcdef","next":"', ""),
    ]


def test_unseen_findings(spark, corpus):
    labelled = spark.createDataFrame([made_up(i) for i in range(400)], "text string, is_secret int")
    forest = fit_forest(labelled)
    texts = [made_up(i)[0] for i in range(1000, 1100)] + [None, "", "word " * 100_000 + made_up(0)[0]]
    docs = corpus(texts).withColumnRenamed("lang", "length").withColumnRenamed("source", "place")
    got = sorted(r.doc_id for r in find_secrets(docs, forest).collect())
    assert got == [*range(0, 100, 2), 102]
    key = hashlib.sha1(b"made up").hexdigest()
    texts = [f"AWS_SECRET_ACCESS_KEY={key}", f'{{"installation_name":"prod","token":"{key}"}}', f"https://a.example/?installation_name=prod&token={key}"]
    assert sorted((r.doc_id, r.secret) for r in find_secrets(corpus(texts), forest).collect()) == [(i, key) for i in range(3)]
    assert find_secrets(corpus([]), forest).count() == 0
