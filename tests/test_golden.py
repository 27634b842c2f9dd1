"""Small worked examples with known answers, run through the real jobs on a tiny data folder."""

from __future__ import annotations

import math

import pytest

from tessera.plans import commits, ints, payroll
from tessera.plans.names import names_in_either, names_new_in, names_of_both_genders


@pytest.fixture()
def folder(tmp_path):
    return str(tmp_path)


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def test_numbers_one_to_ten(spark, folder):
    write(spark, folder, "int_lines", [(i, str(i)) for i in range(1, 11)], "line_id bigint, line string")
    assert [r.square for r in ints.even_squares(spark, folder).orderBy("value").collect()] == [4, 16, 36, 64, 100]
    assert [(r.position, r.value) for r in ints.first_values(spark, folder).collect()] == [(1, 1), (2, 2)]
    assert [r.value for r in ints.top_k_ints(spark, folder).collect()] == [10, 9]
    groups = {r.parity: (r.n_values, list(r.values)) for r in ints.parity_groups(spark, folder).collect()}
    assert groups == {0: (5, [2, 4, 6, 8, 10]), 1: (5, [1, 3, 5, 7, 9])}
    exps = [r.exp_value for r in ints.exp_of_ints(spark, folder).orderBy("line_id").collect()]
    assert math.isclose(exps[0], 2.718281828459045, rel_tol=1e-15)
    assert math.isclose(exps[-1], 22026.465794806718, rel_tol=1e-15)
    routes = {r.value: r.route for r in ints.route_by_parity(spark, folder, path=f"{folder}/routed").collect()}
    assert routes == {v: (0 if v % 2 else 1) for v in range(1, 11)}


def test_outliers(spark, folder):
    values = [10, 12] * 10 + [500]
    write(spark, folder, "int_lines", [(i, str(v)) for i, v in enumerate(values)], "line_id bigint, line string")
    stats = ints.int_summary_stats(spark, folder).first()
    assert stats.n == 21 and math.isclose(stats.mean, 720 / 21)
    assert math.isclose(stats.stddev_pop, math.sqrt(252440 / 21 - (720 / 21) ** 2))
    kept = sorted(r.value for r in ints.sigma_filter_ints(spark, folder).collect())
    assert kept == [10] * 10 + [12] * 10


def test_commits_and_profiles(spark, folder):
    # Made-up commit log and profiles for the test.
    write(spark, folder, "commits", [(1, "kiwi", 12), (2, "fig", 7), (3, "kiwi", -5), (4, "plum", 0), (5, "kiwi", 30)],
          "commit_id bigint, author string, lines bigint")
    write(spark, folder, "developers", [("kiwi", "Rust"), ("fig", "Lua"), ("date", "Ada")], "author string, language string")
    assert {r.author: r.total_lines for r in commits.lines_by_author(spark, folder).collect()} == {
        "kiwi": 37, "fig": 7, "plum": 0}
    assert commits.commits_with_language(spark, folder).count() == 4
    assert {r.author: r.n_commits for r in commits.commit_counts_by_author(spark, folder).collect()} == {
        "kiwi": 3, "fig": 1}
    looked_up = commits.author_commit_lookup(spark, folder, "kiwi").collect()
    assert sorted((r.language, r.lines) for r in looked_up) == [("Rust", -5), ("Rust", 12), ("Rust", 30)]


def test_name_sets(spark):
    schema = "name string, year int, gender string, state string"
    rows = [("Uma", 1, "F", "ax"), ("Bo", 1, "F", "ax"), ("Bo", 1, "M", "by"), ("Cy", 1, "M", "by"), ("Di", 2, "F", "by")]
    df = spark.createDataFrame(rows, schema)
    assert sorted(r.name for r in names_in_either(df, "ax", "by", 1).collect()) == ["Bo", "Cy", "Uma"]
    assert [r.name for r in names_of_both_genders(df).collect()] == ["Bo"]
    assert [r.name for r in names_new_in(df, 2).collect()] == ["Di"]


def test_salaries(spark, folder):
    # Made-up payroll lines for the test.
    lines = ["Noor 700 May", "Noor 900 June", "Teo 50 May"]
    write(spark, folder, "payroll_lines", list(enumerate(lines)), "line_id bigint, line string")
    got = {r.name: r.mean_amount for r in payroll.mean_salary_by_name(spark, folder).collect()}
    assert got == {"Noor": 800.0, "Teo": 50.0}


def test_a_final_line_break_is_no_digit_and_no_valid_line_gives_no_route(spark, folder):
    write(spark, folder, "int_lines", [(1, "12\r"), (2, "13\n"), (3, "x")], "line_id bigint, line string")
    assert ints.first_values(spark, folder).count() == 0
    assert ints.route_by_parity(spark, folder, path=f"{folder}/routed").count() == 0


def test_squares_at_the_ends_of_the_64_bit_range(spark, folder):
    values = [-(2**63), 2**63 - 2, -2, 3, 2**63 - 1]
    write(spark, folder, "int_lines", [(i, str(v)) for i, v in enumerate(values)], "line_id bigint, line string")
    got = {r.value: int(r.square) for r in ints.even_squares(spark, folder).collect()}
    assert got == {v: v * v for v in values if v % 2 == 0}
    assert max(got.values()) < 10**38
    parity = {r.parity: sorted(r.values) for r in ints.parity_groups(spark, folder).collect()}
    assert parity == {0: sorted(v for v in values if v % 2 == 0), 1: sorted(v for v in values if v % 2)}
