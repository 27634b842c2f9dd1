"""Edge cases on small rows built here: dirty text, nulls, ties, repeated keys."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from tessera.functions.charsets import decode_single_byte, encode_single_byte
from tessera.operators.grouping import cogroup
from tessera.operators.stats import sigma_filter, summary_stats
from tessera.plans.ints import parse_int_lines
from tessera.plans.name_files import latest_versions, validation_reason
from tessera.plans.passengers import dest_state, typed_passengers
from tessera.plans.payroll import parse_payroll
from tessera.sources.records import filter_records, header_records


def test_int_lines_accept_only_signed_digits_within_64_bits(spark):
    lines = [" 42 ", "+12", "-7", "", "12.0", "x12", "\t5", "9" * 21, "9223372036854775807",
             "-9223372036854775808", "9223372036854775808", "--1", "0"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")
    parsed = parse_int_lines(df)
    got = {r.line_id: r.value for r in parsed.valid.collect()}
    assert got == {0: 42, 1: 12, 2: -7, 8: 9223372036854775807, 9: -9223372036854775808, 12: 0}
    assert {r.line_id for r in parsed.rejected.collect()} == {3, 4, 5, 6, 7, 10, 11}


def test_sigma_filter_is_strict_and_drops_all_equal_values(spark):
    same = spark.createDataFrame([(i, 5) for i in range(4)], "line_id bigint, value bigint")
    assert sigma_filter(same).count() == 0
    # Mean 0 and population deviation 1 put the values 3 and -3 exactly on the bound.
    values = [3, -3] + [0] * 16
    assert sum(v * v for v in values) / len(values) == 1
    df = spark.createDataFrame(list(enumerate(values)), "line_id bigint, value bigint")
    stats = summary_stats(df).first()
    assert stats.mean == 0 and stats.stddev_pop == 1
    assert sorted(r.value for r in sigma_filter(df, k=3.0).collect()) == [0] * 16


def test_summary_stats_of_nothing(spark):
    empty = spark.createDataFrame([], "line_id bigint, value bigint")
    row = summary_stats(empty).first()
    assert row.n == 0 and row.mean is None and row.min_value is None and row.stddev_pop is None


def test_payroll_lines_split_on_every_space(spark):
    # Made-up payroll lines for the test.
    lines = ["Ann 2100 October", "Bob  1900 May", "Cy 1900,50 June", "Di n/a July", "Ed 2000",
             "", " Fay 10 March", "Gus 5 May extra", "Hal\t5 May", "Ivy +3.25 April", "Jo 1. May"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")
    got = {r.line_id: (r.name, r.amount, r.month) for r in parse_payroll(df).collect()}
    assert got == {
        0: ("Ann", 2100.0, "October"), 1: ("Bob", None, "1900"), 2: ("Cy", None, "June"),
        3: ("Di", None, "July"), 4: ("Ed", 2000.0, None), 5: ("", None, None), 6: ("", None, "10"),
        7: ("Gus", 5.0, "May"), 8: ("Hal\t5", None, None), 9: ("Ivy", 3.25, "April"), 10: ("Jo", None, "May"),
    }


def test_header_records_pair_fields_by_position(spark):
    # Made-up name file lines for the test, including a repeated header.
    lines = ["Id,Name,Year,Gender,State,Count", '1,"Smith, Ann",1950,F,QN,7', "Id,Name,Year,Gender,State,Count",
             "", "2,Bo,1951", "3,Cy,1952,M,VR,many,extra", "4,Anna,1945,F,QN,120", "5,Anna,1945,F,QN,+130"]
    df = spark.createDataFrame([(i + 1, s) for i, s in enumerate(lines)], "line_no bigint, line string")
    records = {r.line_no: r.record for r in header_records(df).collect()}
    assert set(records) == {2, 4, 5, 6, 7, 8}
    assert records[2] == {"Id": "1", "Name": '"Smith', "Year": ' Ann"', "Gender": "1950", "State": "F", "Count": "QN"}
    assert records[4] == {"Id": ""}
    assert records[5] == {"Id": "2", "Name": "Bo", "Year": "1951"}
    assert records[6]["Count"] == "many" and len(records[6]) == 6
    kept = filter_records(header_records(df), "Anna", 100)
    assert [(r.line_no, r["count"]) for r in kept.kept.collect()] == [(7, 120)]
    assert [r.line_no for r in kept.rejected.collect()] == [8]


def test_dest_state_takes_text_after_last_comma(spark):
    rows = ["Town, ST", "Town, Country / Town, ST", "Town ST", None, "Town,  ", "A, B , C  ", ","]
    df = spark.createDataFrame([(r,) for r in rows], "homedest string")
    assert [r[0] for r in df.select(dest_state(F.col("homedest"))).collect()] == ["ST", "ST", None, None, None, "C",
                                                                                 None]


def test_typed_passengers_parse_plain_decimals_only(spark):
    rows = [("29",), ("30.5",), (" 0.9167 ",), ("",), ("NA",), ("28,5",), (None,), ("-1",), ("1e3",), ("5.",)]
    df = spark.createDataFrame([(i, 1, 0, 0, 0, a, "7.25") for i, (a,) in enumerate(rows)],
                               "passenger_id bigint, pclass int, survived int, sibsp int, parch int, age string, "
                               "fare string")
    got = [r.age for r in typed_passengers(df).orderBy("passenger_id").collect()]
    assert got == [29.0, 30.5, 0.9167, None, None, None, None, -1.0, None, None]


def test_validation_reports_first_failing_rule(spark):
    df = spark.createDataFrame(
        [(1, "F", "QN", 5), (2, None, None, None), (3, "f", "QN", 5), (4, "M", None, -1), (5, "M", "QN", -1),
         (6, "M", "QN", None), (7, "M", "QN", 0)], "id bigint, gender string, state string, count int")
    got = {r.id: r.reason for r in df.select("id", validation_reason().alias("reason")).collect()}
    assert got == {1: None, 2: "gender", 3: "gender", 4: "state", 5: "count", 6: "count", 7: None}


def test_latest_version_breaks_time_ties_by_larger_id(spark):
    t = datetime.datetime(2000, 1, 1)
    later = datetime.datetime(2001, 1, 1)
    rows = [(1, "Ann", 1950, "F", "QN", 5, t), (2, "Ann", 1950, "F", "QN", 6, t), (3, "Ann", 1950, "F", "QN", 7,
                                                                                   later),
            (4, "Bo", 1950, "F", "QN", 1, later), (5, "Bo", 1950, "F", "QN", 2, t), (6, None, 1950, "F", "QN", 9, t),
            (7, "Cy", 1950, "M", "QN", None, t), (8, "Cy", 1950, "M", "QN", 3, t)]
    df = spark.createDataFrame(rows, "id bigint, name string, year int, gender string, state string, count int, "
                                     "loaded_at timestamp")
    got = {r.name: (r.id, r["count"]) for r in latest_versions(df).collect()}
    assert got == {"Ann": (3, 7), "Bo": (4, 1), "Cy": (8, 3)}


def test_cogroup_keeps_nulls_and_empty_sides(spark):
    left = spark.createDataFrame([("a", "Java"), ("b", None)], "author string, language string")
    right = spark.createDataFrame([("a", 5), ("a", None), ("a", -3), ("c", 1)], "author string, lines bigint")
    got = {r.author: (r.l, r.r) for r in cogroup(left, right, "author", "language", "lines").collect()}
    assert [x.v for x in got["a"][0]] == ["Java"]
    assert sorted(x.v for x in got["a"][1] if x.v is not None) == [-3, 5] and len(got["a"][1]) == 3
    assert [x.v for x in got["b"][0]] == [None] and got["b"][1] == []
    assert got["c"][0] == [] and [x.v for x in got["c"][1]] == [1]


def test_windows_1251_round_trip(spark):
    # Made-up Cyrillic words for the test.
    words = ["Млекопитающие", "ёж", "Ёлка", "Птицы", "plain"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    encoded = df.select(encode_single_byte(F.col("w")).alias("e"))
    assert all(ord(ch) < 256 for r in encoded.collect() for ch in r.e)
    raw = [r.e.encode("latin-1").decode("cp1251") for r in encoded.collect()]
    assert raw == words
    back = encoded.select(decode_single_byte(F.col("e")).alias("w"))
    assert [r.w for r in back.collect()] == words


def test_packed_order_round_trips_extreme_ids_and_old_times(spark):
    from tessera.operators.grouping import order_id, order_time, time_id_order

    # Made-up rows: ids at both ends of the 64-bit range, times before and after 1970.
    times = [datetime.datetime(1911, 1, 2, 21, 9, 12, 84645), datetime.datetime(1969, 12, 31, 23, 59, 59, 999999),
             datetime.datetime(1970, 1, 1), datetime.datetime(2024, 6, 1, 12, 0, 0, 1)]
    ids = [-(2**63), -1, 0, 1, 2**63 - 1, 2**63 - 2]
    rows = [(t, i) for t in times for i in ids]
    df = spark.createDataFrame(rows, "t timestamp, i bigint")
    packed = df.select("t", "i", time_id_order(F.col("t"), F.col("i")).alias("o"))
    back = packed.select("t", "i", order_time(F.col("o")).alias("t2"), order_id(F.col("o")).alias("i2")).collect()
    assert all(r.t == r.t2 and r.i == r.i2 for r in back)
    ranked = [(r.t, r.i) for r in packed.orderBy("o").collect()]
    assert ranked == sorted(rows)


def test_training_rows_give_one_forest_for_every_file_layout(spark):
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler

    from tessera.ml.stages import training_rows

    # Made-up points with a noisy label.
    points = spark.range(3000).selectExpr("id", "pmod(xxhash64(id), 97) / 97D AS x", "pmod(xxhash64(id, 1), 89) / 89D AS y")
    points = points.selectExpr("*", "CAST(x + y + pmod(xxhash64(id, 2), 10) / 10D > 1.5 AS double) AS label")
    points = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(points)
    forests = set()
    for layout in (points.repartition(3), points.orderBy("x").coalesce(1)):
        with training_rows(layout, "id", partitions=4) as rows:
            assert rows.rdd.getNumPartitions() == 4 and rows.count() == 3000
            forests.add(RandomForestClassifier(numTrees=5, maxDepth=6, seed=1).fit(rows).toDebugString.split("\n", 1)[1])
    assert len(forests) == 1


def test_integers_are_counted_from_a_folder_of_text_files(spark, tmp_path):
    from tessera.plans.ints import count_values_in_folder

    # Made-up lines: equal values in several forms, both kinds of line ends, and lines that hold no integer.
    (tmp_path / "a.txt").write_bytes(b"12\n 12 \r\n+12\n-3\rx\n\n1.0\n")
    (tmp_path / "b.txt").write_bytes(b"-3\n7")
    got = {tuple(r) for r in count_values_in_folder(spark, str(tmp_path)).collect()}
    assert got == {(0, 12, 3), (1, -3, 2), (1, 7, 1)}
