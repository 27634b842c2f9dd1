"""Reports over yearly name counts: per-region counts and national counts.

``state_names`` holds one row per (name, year, gender, region) delivery and
may repeat a delivery under the same id; ``national_names`` holds national
yearly counts.  Sums count each id once; maxima and existence tests do not
need the de-duplication, which saves a shuffle by id.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.scratch import shared_root
from tessera.sources.tables import RAW_TABLES, once_per_id, read_table

# SQL function flagging the years of the Second World War, both ends included.
WAR_YEAR_FUNCTION = (
    "CREATE OR REPLACE TEMPORARY FUNCTION is_war_year(y BIGINT) "
    "RETURNS BOOLEAN RETURN y BETWEEN 1939 AND 1945"
)


def _state_names(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "state_names")


def _national_names(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "national_names")


def top_name_per_state(spark: SparkSession, root: str, year: int = 1945, gender: str = "F") -> DataFrame:
    """Name(s) with the largest single-row count in each region; all ties kept.

    ``rank() == 1`` lets Spark cut each region to its leaders inside every
    map task (WindowGroupLimit) before the shuffle by region, so a region
    holding a large share of the rows sends only its local leaders.
    """
    kept = _state_names(spark, root).where(
        (F.col("year") == year)
        & (F.col("gender") == gender)
        & F.col("state").isNotNull()
        & F.col("count").isNotNull()
    )
    by_count = Window.partitionBy("state").orderBy(F.col("count").desc())
    leaders = (
        kept.select("state", "name", "count")
        .withColumn("pos", F.rank().over(by_count))
        .where(F.col("pos") == 1)
        .drop("pos")
        .dropDuplicates(["state", "name"])
    )
    return leaders.orderBy(F.col("state").desc(), F.col("name"))


TOP_NAME_PER_STATE_SQL = """
WITH kept AS (
  SELECT state, name, count FROM state_names
  WHERE year = 1945 AND gender = 'F' AND state IS NOT NULL AND count IS NOT NULL
), best AS (SELECT state, max(count) AS m FROM kept GROUP BY state)
SELECT DISTINCT k.state, k.name, k.count
FROM kept k JOIN best b ON k.state = b.state AND k.count = b.m
ORDER BY k.state DESC, k.name
"""


def max_count_by_state(spark: SparkSession, root: str, year: int = 1945, gender: str = "F") -> DataFrame:
    """Largest single-row count per region for one year and gender (null region is a group)."""
    return (
        _state_names(spark, root)
        .where((F.col("year") == year) & (F.col("gender") == gender))
        .groupBy("state")
        .agg(F.max("count").alias("max_count"))
    )


MAX_COUNT_BY_STATE_SQL = """
SELECT state, max(count) AS max_count FROM state_names
WHERE year = 1945 AND gender = 'F' GROUP BY state
"""


def totals_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Total national births per year, each id counted once, in year order."""
    national = once_per_id(_national_names(spark, root).select("id", "year", "count"), "id")
    return (
        national.groupBy("year")
        .agg(F.sum("count").cast("bigint").alias("total"))
        .orderBy("year")
    )


TOTALS_BY_YEAR_SQL = """
SELECT year, CAST(sum(count) AS BIGINT) AS total
FROM (SELECT DISTINCT id, year, count FROM national_names)
GROUP BY year ORDER BY year
"""

# One region's births against national births per year, over two named views.
STATE_SHARE_BY_YEAR_SPARK_SQL = """
SELECT r.year, try_divide(r.state_births, n.national_births) AS proportion,
       r.state_births, n.national_births
FROM (SELECT CAST(year AS BIGINT) AS year, CAST(sum(count) AS BIGINT) AS state_births
      FROM region_names WHERE state = :state GROUP BY year) r
JOIN (SELECT year, CAST(sum(count) AS BIGINT) AS national_births
      FROM national_counts GROUP BY year) n
  ON r.year = n.year
ORDER BY r.year
"""


def state_share_by_year(
    spark: SparkSession,
    state_names: DataFrame,
    national_json_path: str,
    state: str = "QN",
) -> DataFrame:
    """One region's births as a share of national births, per year in both inputs.

    The national counts are read from JSON lines; both inputs are registered
    as named SQL views (each id once) and joined in SQL after aggregation,
    so only one row per year crosses the join.
    """
    national = spark.read.schema("id BIGINT, name STRING, year BIGINT, gender STRING, count BIGINT").json(
        national_json_path
    )
    once_per_id(state_names.where(F.col("state") == state).select("id", "year", "state", "count"), "id") \
        .createOrReplaceTempView("region_names")
    once_per_id(national.select("id", "year", "count"), "id").createOrReplaceTempView("national_counts")
    return spark.sql(STATE_SHARE_BY_YEAR_SPARK_SQL, args={"state": state})


STATE_SHARE_BY_YEAR_SQL = """
WITH r AS (SELECT CAST(year AS BIGINT) AS year, CAST(sum(count) AS BIGINT) AS state_births
           FROM (SELECT DISTINCT id, year, state, count FROM state_names) WHERE state = 'QN' GROUP BY year),
     n AS (SELECT year, CAST(sum(count) AS BIGINT) AS national_births
           FROM (SELECT DISTINCT id, year, count FROM national_names) GROUP BY year)
SELECT r.year, CASE WHEN n.national_births = 0 THEN NULL
                    ELSE r.state_births / n.national_births END AS proportion,
       r.state_births, n.national_births
FROM r JOIN n ON r.year = n.year ORDER BY r.year
"""


def male_names_listing(spark: SparkSession, root: str) -> DataFrame:
    """Every male national row once, by name (binary order), year and id."""
    male = _national_names(spark, root).where(F.col("gender") == "M").select("id", "name", "year", "count")
    return once_per_id(male, "id").orderBy("name", "year", "id")


MALE_NAMES_LISTING_SQL = """
SELECT DISTINCT id, name, year, count FROM national_names WHERE gender = 'M'
ORDER BY name, year, id
"""


def female_names_by_state_year(spark: SparkSession, root: str, year: int = 1945) -> DataFrame:
    """One year's female region rows by region and count, both descending, nulls last."""
    rows = (
        _state_names(spark, root)
        .where((F.col("year") == year) & (F.col("gender") == "F"))
        .select("id", "name", "state", "count")
    )
    return once_per_id(rows, "id").orderBy(
        F.col("state").desc_nulls_last(), F.col("count").desc_nulls_last(), F.col("id")
    )


FEMALE_NAMES_BY_STATE_YEAR_SQL = """
SELECT DISTINCT id, name, state, count FROM state_names WHERE year = 1945 AND gender = 'F'
ORDER BY state DESC NULLS LAST, count DESC NULLS LAST, id
"""


def distinct_male_names(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct male names, through a named SQL view."""
    _state_names(spark, root).createOrReplaceTempView("state_names")
    return spark.sql("SELECT DISTINCT name FROM state_names WHERE gender = 'M' ORDER BY name")


DISTINCT_MALE_NAMES_SQL = "SELECT DISTINCT name FROM state_names WHERE gender = 'M' ORDER BY name"


def war_years_flag(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct year with a flag for 1939-1945 inclusive, latest year first."""
    years = _state_names(spark, root).select("year").distinct()
    return years.withColumn("is_war_year", F.col("year").between(1939, 1945)).orderBy(F.col("year").desc())


WAR_YEARS_FLAG_SQL = """
SELECT DISTINCT year, year BETWEEN 1939 AND 1945 AS is_war_year FROM state_names ORDER BY year DESC
"""


def register_war_year_function(spark: SparkSession) -> None:
    """Register ``is_war_year(year)`` as a SQL function; Catalyst inlines its body."""
    spark.sql(WAR_YEAR_FUNCTION)


def war_years_male_names(spark: SparkSession, root: str) -> DataFrame:
    """Distinct male names of 1939-1945, filtered by the named SQL function, descending."""
    register_war_year_function(spark)
    _state_names(spark, root).createOrReplaceTempView("state_names")
    return spark.sql(
        "SELECT DISTINCT name FROM state_names WHERE gender = 'M' AND is_war_year(year) ORDER BY name DESC"
    )


WAR_YEARS_MALE_NAMES_SQL = """
SELECT DISTINCT name FROM state_names WHERE gender = 'M' AND year BETWEEN 1939 AND 1945 ORDER BY name DESC
"""


def cached_name_reports(
    spark: SparkSession,
    root: str,
    gender: str = "F",
    level: StorageLevel = StorageLevel.MEMORY_AND_DISK,
) -> DataFrame:
    """Rows per year for one gender and rows per region, over one cached table.

    The de-duplicated, pruned table is persisted, both reports are computed
    from it and written to the checkpoint folder, and the cache is released
    only after that write, so the returned frame no longer needs it.
    """
    base = once_per_id(_state_names(spark, root).select("id", "gender", "year", "state"), "id")
    base.persist(level)
    try:
        by_year = (
            base.where(F.col("gender") == gender)
            .groupBy("year")
            .agg(F.count("id").alias("n_rows"))
            .select(F.lit("by_year").alias("report"), F.col("year").cast("string").alias("group_key"), "n_rows")
        )
        by_state = (
            base.groupBy("state")
            .agg(F.count("id").alias("n_rows"))
            .select(F.lit("by_state").alias("report"), F.col("state").alias("group_key"), "n_rows")
        )
        shared_root(spark)
        return by_year.unionByName(by_state).checkpoint(eager=True)
    finally:
        base.unpersist()


CACHED_NAME_REPORTS_SQL = """
WITH base AS (SELECT DISTINCT id, gender, year, state FROM state_names)
SELECT 'by_year' AS report, CAST(year AS VARCHAR) AS group_key, count(id) AS n_rows
FROM base WHERE gender = 'F' GROUP BY year
UNION ALL
SELECT 'by_state' AS report, state AS group_key, count(id) AS n_rows FROM base GROUP BY state
"""


def births_by_state_year_filled(spark: SparkSession, root: str) -> DataFrame:
    """Births for every (region, year) pair, zero where a region has no rows that year.

    Only the sums need each id once.  The distinct regions and the sorted
    list of distinct years need no de-duplication: the years are a scalar
    subquery (one small array, computed once) that each region row
    explodes, so the grid is built without a join between regions and
    years.  The sums are then joined to the grid on (state, year).
    """
    rows = _state_names(spark, root)
    sums = (
        once_per_id(rows.select("id", "state", "year", "count"), "id")
        .where(F.col("state").isNotNull())
        .groupBy("state", "year")
        .agg(F.sum("count").alias("births"))
    )
    all_years = rows.select(F.array_sort(F.collect_set("year"))).scalar()
    states = rows.where(F.col("state").isNotNull()).select("state").distinct()
    grid = states.select("state", F.explode(all_years).alias("year"))
    return grid.join(sums, ["state", "year"], "left").select(
        "state", "year", F.coalesce(F.col("births"), F.lit(0)).cast("bigint").alias("births")
    )


BIRTHS_BY_STATE_YEAR_FILLED_SQL = """
WITH base AS (SELECT DISTINCT id, state, year, count FROM state_names),
     s AS (SELECT DISTINCT state FROM base WHERE state IS NOT NULL),
     y AS (SELECT DISTINCT year FROM base),
     b AS (SELECT state, year, sum(count) AS births FROM base WHERE state IS NOT NULL GROUP BY state, year)
SELECT s.state, y.year, CAST(coalesce(b.births, 0) AS BIGINT) AS births
FROM s CROSS JOIN y LEFT JOIN b ON b.state = s.state AND b.year = y.year
"""


def names_of_both_genders(rows: DataFrame) -> DataFrame:
    """Names with at least one 'F' row and one 'M' row: an intersection in one grouped pass."""
    return (
        rows.where(F.col("gender").isin("F", "M"))
        .groupBy("name")
        .agg(F.bool_or(F.col("gender") == "F").alias("f"), F.bool_or(F.col("gender") == "M").alias("m"))
        .where(F.col("f") & F.col("m"))
        .select("name")
    )


def names_both_genders(spark: SparkSession, root: str) -> DataFrame:
    """Names given to both girls and boys, in any year and region."""
    return names_of_both_genders(_state_names(spark, root))


NAMES_BOTH_GENDERS_SQL = """
SELECT name FROM state_names GROUP BY name
HAVING bool_or(gender = 'F') AND bool_or(gender = 'M')
"""


def names_new_in(rows: DataFrame, year: int) -> DataFrame:
    """Names with a row in ``year`` and none in the year before: a set difference in one grouped pass."""
    return (
        rows.where(F.col("year").isin(year - 1, year))
        .groupBy("name")
        .agg(
            F.bool_or(F.col("year") == year).alias("now"),
            F.bool_or(F.col("year") == year - 1).alias("before"),
        )
        .where(F.col("now") & ~F.col("before"))
        .select("name")
    )


def names_new_in_year(spark: SparkSession, root: str, year: int = 1945) -> DataFrame:
    """Names that appear in ``year`` but not in the year before."""
    return names_new_in(_state_names(spark, root), year)


NAMES_NEW_IN_YEAR_SQL = """
SELECT DISTINCT name FROM state_names WHERE year = 1945
EXCEPT SELECT name FROM state_names WHERE year = 1944
"""


def names_in_either(rows: DataFrame, state_a: str, state_b: str, year: int) -> DataFrame:
    """Distinct names of one year in either of two regions, flagged by region: a set union."""
    return (
        rows.where((F.col("year") == year) & F.col("state").isin(state_a, state_b))
        .groupBy("name")
        .agg(
            F.bool_or(F.col("state") == state_a).alias("in_a"),
            F.bool_or(F.col("state") == state_b).alias("in_b"),
        )
    )


def names_union_two_states(
    spark: SparkSession, root: str, state_a: str = "QN", state_b: str = "VR", year: int = 1945
) -> DataFrame:
    """Distinct names used in either of two regions in one year."""
    return names_in_either(_state_names(spark, root), state_a, state_b, year)


NAMES_UNION_TWO_STATES_SQL = """
SELECT name, bool_or(state = 'QN') AS in_a, bool_or(state = 'VR') AS in_b
FROM state_names WHERE year = 1945 AND state IN ('QN', 'VR') GROUP BY name
"""


def approx_distinct_names_by_state(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct names per region (relative error about ``rsd``)."""
    return (
        _state_names(spark, root)
        .where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(F.approx_count_distinct("name", rsd).cast("double").alias("distinct_names"))
    )


def row_counts(spark: SparkSession, root: str, tables: tuple[str, ...] = RAW_TABLES) -> DataFrame:
    """Row count of every raw table; Parquet answers these from its footers."""
    counts = [
        read_table(spark, root, name).agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(name).alias("table_name"), "n_rows")
        for name in tables
    ]
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out


ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM {name}" for name in RAW_TABLES
)
