"""Stream tables of names: the keyed table keeps the latest row of every key, the totals count every id once."""

import datetime as dt

from tessera.plans.name_files import national_csv_to_json
from tessera.sources.files import write_delimited
from tessera.streaming import upsert
from tessera.streaming.state_totals import read_state_totals, run_state_totals
from tessera.streaming.upsert import read_latest, run_upsert, start_upsert

SCHEMA = "id bigint, name string, year int, gender string, state string, count int, loaded_at timestamp"


def rows(first_id, names, count, day):
    at = dt.datetime(2001, 1, day)
    return [(first_id + i, n, 2000, "F", "ax", count, at) for i, n in enumerate(names)]


def counts(df):
    found = df.collect()
    assert len({r.name for r in found}) == len(found)
    return {r.name: r["count"] for r in found}


def test_second_checkpoint_other_bucket_count_and_replay(spark, tmp_path):
    names = [f"n{i}" for i in range(40)]
    for part, data in (("a", rows(0, names, 5, 1)), ("b", rows(100, names[:25], 9, 2))):
        spark.createDataFrame(data, SCHEMA).write.parquet(f"{tmp_path}/{part}")
    table, want = f"{tmp_path}/table", {n: 9 if i < 25 else 5 for i, n in enumerate(names)}
    assert counts(run_upsert(spark, f"{tmp_path}/a", table, f"{tmp_path}/c1")) == dict.fromkeys(names, 5)
    start_upsert(spark, f"{tmp_path}/b", table, f"{tmp_path}/c2", buckets=3).awaitTermination()
    assert counts(read_latest(spark, table)) == want
    assert counts(run_upsert(spark, f"{tmp_path}/a", table, f"{tmp_path}/c3")) == want


def test_no_arrivals_give_an_empty_table(spark, tmp_path):
    (tmp_path / "none").mkdir()
    assert run_upsert(spark, f"{tmp_path}/none", f"{tmp_path}/table", f"{tmp_path}/c").count() == 0
    assert run_state_totals(spark, f"{tmp_path}/none", f"{tmp_path}/totals", f"{tmp_path}/c2").count() == 0


def test_large_buckets_are_written_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upsert, "FILE_ROWS", 50)
    names = [f"n{i}" for i in range(400)]
    for part, data in (("a", rows(0, names, 5, 1)), ("b", rows(1000, names[:300], 9, 2))):
        spark.createDataFrame(data, SCHEMA).write.parquet(f"{tmp_path}/{part}")
        start_upsert(spark, f"{tmp_path}/{part}", f"{tmp_path}/table", f"{tmp_path}/c{part}", buckets=1).awaitTermination()
    assert counts(read_latest(spark, f"{tmp_path}/table")) == {n: 9 if i < 300 else 5 for i, n in enumerate(names)}
    files = list((tmp_path / "table" / "bucket=0" / "version=1").glob("*.parquet"))
    assert len(files) > 3 and max(spark.read.parquet(str(f)).count() for f in files) < 200


def test_replaced_versions_are_removed(spark, tmp_path):
    for i in range(5):
        spark.createDataFrame(rows(100 * i, ["a", "b"], i, 1 + i), SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    assert set(counts(run_upsert(spark, f"{tmp_path}/in", f"{tmp_path}/t", f"{tmp_path}/c", files_per_batch=1)).values()) == {4}
    assert all(len(list(bucket.iterdir())) == 2 for bucket in (tmp_path / "t").glob("bucket=*"))
    # Totals of an earlier run stay; this run keeps its last two.
    run_state_totals(spark, f"{tmp_path}/in", f"{tmp_path}/totals", f"{tmp_path}/c2")
    got = run_state_totals(spark, f"{tmp_path}/in", f"{tmp_path}/totals", f"{tmp_path}/c3", files_per_batch=1)
    assert [tuple(r) for r in got.collect()] == [("ax", 2000, 20, 10)]
    assert sorted(f.name for f in (tmp_path / "totals").glob("version=*")) == ["version=0", "version=4", "version=5"]
    # A version that was never finished is not read.
    (tmp_path / "totals" / "version=9").mkdir()
    assert read_state_totals(spark, f"{tmp_path}/totals").count() == 1


def test_a_column_without_values_survives_json(spark, tmp_path):
    schema = "id bigint, name string, year bigint, gender string, count bigint"
    write_delimited(spark.createDataFrame([(1, "Ann", 1950, "F", None), (2, "Bo", None, "M", None)], schema), f"{tmp_path}/csv")
    got = national_csv_to_json(spark, f"{tmp_path}/csv", f"{tmp_path}/json")
    assert sorted(map(tuple, got.collect())) == [(1, "Ann", 1950, "F", None), (2, "Bo", None, "M", None)]
