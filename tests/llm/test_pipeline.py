"""The stages take effect one after the other on made-up documents."""

import random

import corpus_pipeline


def test_stages_drop_what_they_should(spark, tmp_path, corpus):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    passage = " ".join(rng.choices(words, k=40))
    body = [" ".join(rng.choices(words, k=80)) for _ in range(8)]
    texts = [None, *body, body[0], body[1] + " you idiot, moron, scum", f"{body[2][:50]}\nx {passage} y", ""]
    corpus(texts).withColumnRenamed("source", "at").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns
        docs = spark.createDataFrame(after.collect(), docs.schema)
        kept.append({r.doc_id for r in docs.collect()})
    everything = set(range(len(texts)))
    assert kept == [everything - {10}, everything - {10}, everything - {9, 10, 12}, everything - {9, 10, 11, 12}]
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == kept[-1]


def test_missing_and_repeated_ids(spark, tmp_path, corpus):
    rng = random.Random(8)
    a, b, c, passage = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(4))
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = corpus([(None, a), (None, f"x {passage} y"), (None, None), (1, b), (1, b), (2, b), (3, c), (3, c + " more")])
    single = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    rows = [(r.doc_id, r.text) for r in single.collect()]
    kept = [(None, a), (None, None), (1, b), (3, c + " more")]
    assert sorted(rows, key=str) == sorted([*kept, (None, f"x {passage} y")], key=str)
    clean = corpus_pipeline.drop_benchmark_leaks(spark, corpus(rows), str(tmp_path))
    assert sorted(((r.doc_id, r.text) for r in clean.collect()), key=str) == sorted(kept, key=str)
    pieces = corpus_pipeline.pack(spark, clean, str(tmp_path)).collect()
    assert sorted((p.doc_id for p in pieces), key=str) == [1, 3, None, None]
