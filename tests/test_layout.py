"""Written datasets: file counts, even files, partition routing, refusing to overwrite."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import AnalysisException

from tessera.plans import ints, name_files, names

from .conftest import SF, duck


def data_files(path: str) -> list[str]:
    return glob.glob(os.path.join(path.replace("file:", ""), "**", "part-*"), recursive=True)


def test_compaction_writes_at_most_n_files(spark, tmp_path):
    out = str(tmp_path / "compact")
    df = name_files.compact_state_names(spark, SF, max_files=2, path=out)
    assert 1 <= len(data_files(out)) <= 2
    assert df.count() == duck(SF).sql("SELECT count(*) FROM state_names").fetchall()[0][0]


def test_rebalance_writes_n_even_files(spark, tmp_path):
    out = str(tmp_path / "rebalance")
    name_files.rebalance_state_names(spark, SF, files=7, path=out)
    files = data_files(out)
    assert len(files) == 7
    sizes = [spark.read.parquet(f).count() for f in files]
    mean = sum(sizes) / len(sizes)
    assert all(mean / 2 <= s <= 2 * mean for s in sizes)


def test_route_by_parity_writes_two_partitions(spark, tmp_path):
    out = str(tmp_path / "routed")
    ints.route_by_parity(spark, SF, path=out)
    parts = sorted(d for d in os.listdir(out) if d.startswith("route="))
    assert parts == ["route=0", "route=1"]
    odd = spark.read.parquet(os.path.join(out, "route=0"))
    even = spark.read.parquet(os.path.join(out, "route=1"))
    assert odd.where("pmod(value, 2) = 0").count() == 0 and even.where("pmod(value, 2) = 1").count() == 0


def test_text_and_json_sinks_refuse_existing_paths(spark, tmp_path):
    out = str(tmp_path / "ints")
    assert ints.ints_to_text(spark, SF, path=out).count() > 0
    with pytest.raises(AnalysisException):
        ints.ints_to_text(spark, SF, path=out)
    csv = str(tmp_path / "national_csv")
    from tessera.sources.files import write_delimited

    write_delimited(spark.read.parquet(f"{SF}/national_names.parquet").coalesce(1), csv)
    js = str(tmp_path / "national_json")
    first = name_files.national_csv_to_json(spark, csv, js).count()
    with pytest.raises(AnalysisException):
        name_files.national_csv_to_json(spark, csv, js)
    assert name_files.national_csv_to_json(spark, csv, js, overwrite=True).count() == first


def test_validation_splits_clean_and_quarantine(spark, tmp_path):
    rows = spark.read.parquet(f"{SF}/state_names.parquet")
    result = name_files.validate_names(spark, rows, str(tmp_path / "clean"), str(tmp_path / "bad"))
    clean = {r.id for r in result.clean.select("id").collect()}
    bad = {r.id for r in result.quarantine.select("id").collect()}
    assert clean and not clean & bad
    assert "reason" not in result.clean.columns and "reason" in result.quarantine.columns
    assert len(clean) + len(bad) == result.flags.count()


def test_command_line_runs_a_job(spark, tmp_path):
    from tessera.__main__ import main

    out = str(tmp_path / "top")
    main(["tessera.plans.names:top_name_per_state", SF, out])
    expected = duck(SF).sql(f"SELECT count(*) FROM ({names.TOP_NAME_PER_STATE_SQL})").fetchall()[0][0]
    assert spark.read.parquet(out).count() == expected
