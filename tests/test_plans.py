"""Physical plans: filters reach the scan, reads are pruned, built-in work stays in the JVM."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tessera.plans import commits, ints, names, passengers, payroll

from .conftest import SF


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_flagship_pushes_filters_and_scans_once(spark):
    text = plan_text(names.top_name_per_state(spark, SF))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 1
    assert "EqualTo(year,1945)" in text and "EqualTo(gender,F)" in text
    assert "WindowGroupLimit" in text
    assert "ReadSchema: struct<name:string,year:int,gender:string,state:string,count:int>" in text


def test_projection_reaches_the_scan(spark):
    text = plan_text(names.war_years_flag(spark, SF))
    assert "ReadSchema: struct<year:int>" in text
    text = plan_text(names.names_union_two_states(spark, SF))
    assert "In(state, [QN,VR])" in text or "In(state, [VR,QN])" in text


@pytest.mark.parametrize("query", [
    names.totals_by_year, names.births_by_state_year_filled, names.cached_name_reports,
    commits.lines_by_author, commits.author_cogroup, passengers.top_cabin,
])
def test_copies_are_dropped_by_hash_aggregation(spark, query):
    df = query(spark, SF)
    assert "SortAggregate" not in plan_text(df)


@pytest.mark.parametrize("query", [
    names.top_name_per_state, names.war_years_male_names, passengers.extract_dest_state,
    passengers.survival_by_dest_state, payroll.mean_salary_by_name, ints.sigma_filter_ints,
    ints.even_squares, commits.author_cogroup_flat,
])
def test_no_python_evaluation(spark, query):
    text = plan_text(query(spark, SF))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_statistics_are_scalar_subqueries_not_joins(spark):
    text = plan_text(ints.sigma_filter_ints(spark, SF))
    assert "Subquery" in text and "Join" not in text


def test_latest_version_is_a_hash_aggregate(spark):
    from tessera.plans.name_files import latest_versions

    text = plan_text(latest_versions(spark.read.parquet(f"{SF}/state_names.parquet")))
    assert "SortAggregate" not in text and "HashAggregate" in text and "Sort " not in text


def test_small_profile_table_is_broadcast_after_counting(spark):
    text = plan_text(commits.commits_with_language(spark, SF))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
