"""Set operations, bag unions and co-groups against plain Python on generated rows."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators.grouping import cogroup
from tessera.plans.commits import bag_union_counts
from tessera.plans.names import names_in_either, names_new_in, names_of_both_genders

NAMES = st.sampled_from(["Ann", "ann", "Ann ", "Bo", "Zoë", "Cy-Di"])
ROWS = st.lists(
    st.tuples(NAMES, st.sampled_from([1944, 1945, 1946]), st.sampled_from(["F", "M", None]),
              st.sampled_from(["QN", "VR", "KT", None])),
    max_size=25,
)
SCHEMA = "name string, year int, gender string, state string"
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=ROWS)
def test_set_operations_match_python_sets(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    girls = {n for n, _, g, _ in rows if g == "F"}
    boys = {n for n, _, g, _ in rows if g == "M"}
    assert {r.name for r in names_of_both_genders(df).collect()} == girls & boys
    now = {n for n, y, _, _ in rows if y == 1945}
    before = {n for n, y, _, _ in rows if y == 1944}
    got = [r.name for r in names_new_in(df, 1945).collect()]
    assert sorted(got) == sorted(now - before)
    a = {n for n, y, _, s in rows if y == 1945 and s == "QN"}
    b = {n for n, y, _, s in rows if y == 1945 and s == "VR"}
    union = {r.name: (r.in_a, r.in_b) for r in names_in_either(df, "QN", "VR", 1945).collect()}
    assert union == {n: (n in a, n in b) for n in a | b}


@SETTINGS
@given(left=st.lists(st.tuples(NAMES, st.sampled_from(["Java", "Scala", None])), max_size=12),
       right=st.lists(st.tuples(NAMES, st.one_of(st.none(), st.integers(-50, 50))), max_size=20))
def test_cogroup_and_bag_union_match_python(spark, left, right):
    ldf = spark.createDataFrame(left, "author string, language string")
    rdf = spark.createDataFrame(right, "author string, lines bigint")
    got = {r.author: (Counter(x.v for x in r.l), Counter(x.v for x in r.r))
           for r in cogroup(ldf, rdf, "author", "language", "lines").collect()}
    keys = {k for k, _ in left} | {k for k, _ in right}
    want = {k: (Counter(v for kk, v in left if kk == k), Counter(v for kk, v in right if kk == k)) for k in keys}
    assert got == want
    counts = {r.author: r.n for r in bag_union_counts(rdf, ldf, "author").collect()}
    assert counts == dict(Counter([k for k, _ in left] + [k for k, _ in right]))
