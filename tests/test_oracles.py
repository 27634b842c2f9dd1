"""Each query against its SQL statement of the same result, run by DuckDB on the same tables.

Runs on the regular sample and on the odd sample, which has nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from tessera.ml import animals as animal_ml
from tessera.plans import commits, events, ints, name_files, name_history, name_similarity, names, orders, passengers, payroll

from .conftest import ODD, SF, assert_same_rows, duck

# (query, its SQL, whether the SQL fixes the row order)
CASES = [
    (names.top_name_per_state, names.TOP_NAME_PER_STATE_SQL, True),
    (names.max_count_by_state, names.MAX_COUNT_BY_STATE_SQL, False),
    (names.totals_by_year, names.TOTALS_BY_YEAR_SQL, True),
    (names.male_names_listing, names.MALE_NAMES_LISTING_SQL, True),
    (names.female_names_by_state_year, names.FEMALE_NAMES_BY_STATE_YEAR_SQL, True),
    (names.distinct_male_names, names.DISTINCT_MALE_NAMES_SQL, True),
    (names.war_years_flag, names.WAR_YEARS_FLAG_SQL, True),
    (names.war_years_male_names, names.WAR_YEARS_MALE_NAMES_SQL, True),
    (names.cached_name_reports, names.CACHED_NAME_REPORTS_SQL, False),
    (names.births_by_state_year_filled, names.BIRTHS_BY_STATE_YEAR_FILLED_SQL, False),
    (names.names_both_genders, names.NAMES_BOTH_GENDERS_SQL, False),
    (names.names_new_in_year, names.NAMES_NEW_IN_YEAR_SQL, False),
    (names.names_union_two_states, names.NAMES_UNION_TWO_STATES_SQL, False),
    (names.row_counts, names.ROW_COUNTS_SQL, False),
    (name_history.name_trend_by_year, name_history.NAME_TREND_BY_YEAR_SQL, False),
    (name_history.late_deliveries_by_state, name_history.LATE_DELIVERIES_BY_STATE_SQL, False),
    (name_history.state_names_history, name_history.STATE_NAMES_HISTORY_SQL, False),
    (name_history.reconcile_name_counts, name_history.RECONCILE_NAME_COUNTS_SQL, False),
    (name_history.births_as_published, name_history.BIRTHS_AS_PUBLISHED_SQL, False),
    (name_similarity.name_spelling_variants, name_similarity.NAME_SPELLING_VARIANTS_SQL, False),
    (name_similarity.region_name_similarity, name_similarity.REGION_NAME_SIMILARITY_SQL, False),
    (commits.author_retention, commits.AUTHOR_RETENTION_SQL, False),
    (name_files.name_records_filter, name_files.NAME_RECORDS_FILTER_SQL, False),
    (name_files.validate_state_names, name_files.VALIDATE_STATE_NAMES_SQL, False),
    (name_files.current_state_names, name_files.CURRENT_STATE_NAMES_SQL, False),
    (name_files.dedupe_state_names, name_files.DEDUPE_STATE_NAMES_SQL, False),
    (name_files.compact_state_names, name_files.STATE_NAMES_BAG_SQL, False),
    (name_files.rebalance_state_names, name_files.STATE_NAMES_BAG_SQL, False),
    (name_files.cached_view_report, name_files.CACHED_VIEW_REPORT_SQL, False),
    (events.purchase_last_click, events.PURCHASE_LAST_CLICK_SQL, False),
    (events.user_sessions, events.USER_SESSIONS_SQL, False),
    (orders.supplier_load_at_order, orders.SUPPLIER_LOAD_AT_ORDER_SQL, False),
    (orders.stored_order_reports, orders.STORED_ORDER_REPORTS_SQL, False),
    (orders.parts_bought_together, orders.PARTS_BOUGHT_TOGETHER_SQL, False),
    (payroll.payroll_lines_to_table, payroll.PAYROLL_LINES_TO_TABLE_SQL, False),
    (payroll.mean_salary_by_name, payroll.MEAN_SALARY_BY_NAME_SQL, False),
    (ints.int_lines_parse, ints.INT_LINES_PARSE_SQL, False),
    (ints.first_values, ints.FIRST_VALUES_SQL, True),
    (ints.top_k_ints, ints.TOP_K_INTS_SQL, True),
    (ints.even_squares, ints.EVEN_SQUARES_SQL, False),
    (ints.even_squares_product, ints.EVEN_SQUARES_PRODUCT_SQL, False),
    (ints.int_summary_stats, ints.INT_SUMMARY_STATS_SQL, False),
    (ints.sigma_filter_ints, ints.SIGMA_FILTER_INTS_SQL, False),
    (ints.parity_groups, ints.PARITY_GROUPS_SQL, False),
    (ints.route_by_parity, ints.ROUTE_BY_PARITY_SQL, False),
    (ints.exp_of_ints, ints.EXP_OF_INTS_SQL, False),
    (ints.ints_to_text, ints.INTS_TO_TEXT_SQL, False),
    (commits.lines_by_author, commits.LINES_BY_AUTHOR_SQL, False),
    (commits.commits_with_language, commits.COMMITS_WITH_LANGUAGE_SQL, False),
    (commits.commit_counts_by_author, commits.COMMIT_COUNTS_BY_AUTHOR_SQL, False),
    (commits.author_commit_lookup, commits.AUTHOR_COMMIT_LOOKUP_SQL, False),
    (commits.author_cogroup, commits.AUTHOR_COGROUP_SQL, False),
    (commits.author_keys_union, commits.AUTHOR_KEYS_UNION_SQL, False),
    (commits.author_value_counts, commits.AUTHOR_VALUE_COUNTS_SQL, False),
    (commits.monthly_language_activity, commits.MONTHLY_LANGUAGE_ACTIVITY_SQL, False),
    (passengers.passengers_typed, passengers.PASSENGERS_TYPED_SQL, False),
    (passengers.passengers_per_class, passengers.PASSENGERS_PER_CLASS_SQL, False),
    (passengers.top_cabin, passengers.TOP_CABIN_SQL, True),
    (passengers.age_profile, passengers.AGE_PROFILE_SQL, True),
    (passengers.survival_by_class, passengers.SURVIVAL_BY_CLASS_SQL, False),
    (passengers.survival_by_route, passengers.SURVIVAL_BY_ROUTE_SQL, False),
    (passengers.extract_dest_state, passengers.EXTRACT_DEST_STATE_SQL, False),
    (passengers.survival_by_dest_state, passengers.SURVIVAL_BY_DEST_STATE_SQL, False),
    (animal_ml.animals_with_class_names, animal_ml.ANIMALS_WITH_CLASS_NAMES_SQL, False),
    (animal_ml.animal_trait_vectors, animal_ml.ANIMAL_TRAIT_VECTORS_SQL, False),
]

FOLDERS = [SF] + ([ODD] if os.path.isdir(ODD) else [])


@pytest.mark.parametrize("folder", FOLDERS, ids=os.path.basename)
@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, folder, query, sql, ordered):
    got = query(spark, folder).collect()
    expected = duck(folder).sql(sql).fetchall()
    assert_same_rows(got, expected, ordered=ordered)


def test_state_share_by_year_reads_json(spark, tmp_path):
    json_path = str(tmp_path / "national_json")
    spark.read.parquet(f"{SF}/national_names.parquet").write.json(json_path)
    state_names = spark.read.parquet(f"{SF}/state_names.parquet")
    got = names.state_share_by_year(spark, state_names, json_path).collect()
    assert_same_rows(got, duck(SF).sql(names.STATE_SHARE_BY_YEAR_SQL).fetchall(), ordered=True)


def test_approx_distinct_names_within_five_percent(spark):
    got = {r.state: r.distinct_names for r in names.approx_distinct_names_by_state(spark, SF).collect()}
    exact = dict(duck(SF).sql(
        "SELECT state, count(DISTINCT name) FROM state_names WHERE state IS NOT NULL GROUP BY state").fetchall())
    assert got.keys() == exact.keys()
    for state, n in exact.items():
        assert abs(got[state] - n) <= 0.05 * n


def test_partition_profile_covers_every_row(spark):
    rows = name_files.partition_profile(spark, SF).collect()
    total, lo, hi = duck(SF).sql("SELECT count(*), min(id), max(id) FROM state_names").fetchall()[0]
    assert sum(r.n_rows for r in rows) == total
    assert min(r.min_key for r in rows) == lo and max(r.max_key for r in rows) == hi
    assert len({r.partition for r in rows}) == len(rows)


def test_name_records_match_python_split(spark):
    lines = sorted(duck(SF).sql("SELECT line_no, line FROM name_file_lines").fetchall())
    header = lines[0][1].split(",")
    want = {}
    for no, line in lines:
        fields = line.split(",")
        if fields[0] != header[0]:
            want[no] = dict(zip(header, fields))
    got = {r.line_no: dict(r.record) for r in name_files.name_records_from_lines(spark, SF).collect()}
    assert got == want


def test_flat_cogroup_matches_python(spark):
    commits_rows = duck(SF).sql("SELECT DISTINCT commit_id, author, lines FROM commits").fetchall()
    devs = duck(SF).sql("SELECT author, language FROM developers").fetchall()
    authors = {a for _, a, _ in commits_rows} | {a for a, _ in devs}
    want = []
    for a in sorted(authors, reverse=True):
        langs = [lang for d, lang in devs if d == a]
        lines = sorted((n for _, c, n in commits_rows if c == a), key=lambda v: (v is not None, v))
        want.append((a, langs + [None if n is None else str(n) for n in lines]))
    got = [(r.author, list(r.values)) for r in commits.author_cogroup_flat(spark, SF).collect()]
    assert got == want
