"""Name counts over time: trends, corrections, late deliveries, and regions against the nation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import utc_date
from tessera.operators.grouping import time_id_order
from tessera.sources.tables import once_per_id, read_table


def name_trend_by_year(spark: SparkSession, root: str) -> DataFrame:
    """National births per name and year, and their change from the calendar year before.

    The change is null where the name has no row in that year: a gap is
    neither taken as 0 nor bridged.
    """
    rows = once_per_id(read_table(spark, root, "national_names").select("id", "name", "year", "count"), "id")
    births = rows.groupBy("name", F.col("year").cast("bigint").alias("year")).agg(
        F.sum("count").cast("bigint").alias("births")
    )
    before = Window.partitionBy("name").orderBy("year")
    change = F.when(F.lag("year").over(before) == F.col("year") - 1, F.col("births") - F.lag("births").over(before))
    return births.withColumn("change", change)


NAME_TREND_BY_YEAR_SQL = """
WITH b AS (SELECT name, CAST(year AS BIGINT) AS year, CAST(sum(count) AS BIGINT) AS births
           FROM (SELECT DISTINCT id, name, year, count FROM national_names) GROUP BY name, year)
SELECT b.name, b.year, b.births, b.births - p.births AS change
FROM b LEFT JOIN b p ON p.name IS NOT DISTINCT FROM b.name AND p.year = b.year - 1
"""


def late_deliveries_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Region rows that arrived later than the calendar year after their birth year, and their share."""
    rows = once_per_id(read_table(spark, root, "state_names").select("id", "state", "year", "loaded_at"), "id")
    late = F.year(utc_date(F.col("loaded_at"))) > F.col("year") + 1
    return rows.groupBy("state").agg(F.count("*").alias("n_rows"), F.count_if(late).alias("n_late")).withColumn(
        "late_share", F.col("n_late") / F.col("n_rows")
    )


LATE_DELIVERIES_BY_STATE_SQL = """
SELECT state, count(*) AS n_rows, count(*) FILTER (WHERE year(loaded_at) > year + 1) AS n_late,
       count(*) FILTER (WHERE year(loaded_at) > year + 1) / count(*) AS late_share
FROM (SELECT DISTINCT id, state, year, loaded_at FROM state_names) GROUP BY state
"""


def state_names_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of a regional count with the time span in which it was the valid one."""
    key = ["name", "year", "gender", "state"]
    rows = once_per_id(read_table(spark, root, "state_names").select("id", *key, "count", "loaded_at"), "id")
    versions = Window.partitionBy(*key).orderBy("loaded_at", "id")
    return rows.dropna(subset=key).select(
        "id", *key, "count", F.row_number().over(versions).alias("version"), F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(versions).alias("valid_to"),
    )


STATE_NAMES_HISTORY_SQL = """
SELECT id, name, year, gender, state, count,
       CAST(row_number() OVER w AS INTEGER) AS version, loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to
FROM (SELECT DISTINCT id, name, year, gender, state, count, loaded_at FROM state_names)
WHERE name IS NOT NULL AND year IS NOT NULL AND gender IS NOT NULL AND state IS NOT NULL
WINDOW w AS (PARTITION BY name, year, gender, state ORDER BY loaded_at NULLS FIRST, id)
"""


def reconcile_name_counts(spark: SparkSession, root: str) -> DataFrame:
    """Regional against national births per name, year and gender, with a status for what does not add up.

    Both tables are summed first and meet in one grouping, which also pairs
    null names and years.  Only the latest correction of a region's count is
    taken.
    """
    name = F.trim("name").alias("name")
    regional = once_per_id(
        read_table(spark, root, "state_names").where("gender IS NOT NULL AND state IS NOT NULL")
        .select("id", name, "year", "gender", "state", "count", "loaded_at"), "id",
    )
    latest = regional.groupBy("name", "year", "gender", "state").agg(
        F.max_by("count", time_id_order(F.col("loaded_at"), F.col("id"))).alias("count")
    )
    national = once_per_id(read_table(spark, root, "national_names").select("id", name, "year", "gender", "count"), "id")
    columns = ["name", F.col("year").cast("bigint").alias("year"), "gender", F.col("count").cast("bigint").alias("count")]
    both = latest.select(*columns, F.lit(True).alias("regional")).union(
        national.select(*columns, F.lit(False).alias("regional"))
    )
    sums = both.groupBy("name", "year", "gender").agg(
        F.sum(F.when(F.col("regional"), F.col("count"))).alias("state_births"),
        F.sum(F.when(~F.col("regional"), F.col("count"))).alias("national_births"),
        F.bool_or("regional").alias("in_regions"), F.bool_and("regional").alias("only_regions"),
    )
    status = (
        F.when(~F.col("in_regions"), "national_only").when(F.col("only_regions"), "regional_only")
        .when(F.col("state_births").isNull() | F.col("national_births").isNull(), "unknown")
        .when(F.col("state_births") > F.col("national_births"), "regional_higher").otherwise("ok")
    )
    return sums.select("name", "year", "gender", "state_births", "national_births", status.alias("status"))


RECONCILE_NAME_COUNTS_SQL = """
WITH s AS (SELECT trim(name, ' ') AS name, year, gender, state, count FROM
             (SELECT DISTINCT id, name, year, gender, state, count, loaded_at FROM state_names)
           WHERE gender IS NOT NULL AND state IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY trim(name, ' '), year, gender, state
                                      ORDER BY loaded_at DESC, id DESC) = 1),
     r AS (SELECT name, year, gender, CAST(sum(count) AS BIGINT) AS births FROM s GROUP BY ALL),
     n AS (SELECT trim(name, ' ') AS name, year, gender, CAST(sum(count) AS BIGINT) AS births
           FROM (SELECT DISTINCT id, name, year, gender, count FROM national_names) GROUP BY ALL)
SELECT coalesce(r.name, n.name) AS name, CAST(coalesce(r.year, n.year) AS BIGINT) AS year,
       coalesce(r.gender, n.gender) AS gender, r.births AS state_births, n.births AS national_births,
       CASE WHEN r.found IS NULL THEN 'national_only' WHEN n.found IS NULL THEN 'regional_only'
            WHEN r.births IS NULL OR n.births IS NULL THEN 'unknown'
            WHEN r.births > n.births THEN 'regional_higher' ELSE 'ok' END AS status
FROM (SELECT *, 1 AS found FROM r) r FULL JOIN (SELECT *, 1 AS found FROM n) n
  ON r.name IS NOT DISTINCT FROM n.name AND r.year IS NOT DISTINCT FROM n.year AND r.gender IS NOT DISTINCT FROM n.gender
"""


def births_as_published(spark: SparkSession, root: str) -> DataFrame:
    """Births per region and year as they were known at the end of each year in which rows of them arrived.

    A correction adds its difference to the version it replaces, so every
    figure is a running sum of differences and no row is counted again for
    later years.  ``change`` is the difference to the figure known before.
    """
    key = ["name", "year", "gender", "state"]
    rows = read_table(spark, root, "state_names").select("id", *key, "count", "loaded_at").dropna(subset=key)
    versions = rows.groupBy(*key, F.year(utc_date(F.col("loaded_at"))).alias("known_in")).agg(
        F.max_by("count", time_id_order(F.col("loaded_at"), F.col("id"))).alias("count")
    )
    replaced = F.lag("count").over(Window.partitionBy(*key).orderBy("known_in"))
    known = F.col("count").isNotNull().cast("int") - replaced.isNotNull().cast("int")
    added = versions.select(
        "state", "year", "known_in", known.alias("known"),
        (F.coalesce("count", F.lit(0)) - F.coalesce(replaced, F.lit(0))).cast("bigint").alias("births"),
    ).groupBy("state", "year", "known_in").agg(F.sum("known").alias("known"), F.sum("births").alias("births"))
    so_far = Window.partitionBy("state", "year").orderBy("known_in")
    published = added.withColumn("births", F.when(F.sum("known").over(so_far) > 0, F.sum("births").over(so_far)))
    change = F.col("births") - F.lag("births").over(so_far)
    return published.select("state", "year", "known_in", "births", change.alias("change"))


BIRTHS_AS_PUBLISHED_SQL = """
WITH s AS (SELECT DISTINCT id, name, year, gender, state, count, loaded_at, CAST(year(loaded_at) AS INTEGER) AS arrived
           FROM state_names WHERE name IS NOT NULL AND year IS NOT NULL AND gender IS NOT NULL AND state IS NOT NULL),
     y AS (SELECT DISTINCT state, year, arrived AS known_in FROM s),
     v AS (SELECT y.state, y.year, y.known_in, s.count FROM y JOIN s ON s.state = y.state AND s.year = y.year
             AND s.arrived <= y.known_in
           QUALIFY row_number() OVER (PARTITION BY y.state, y.year, y.known_in, s.name, s.gender
                                      ORDER BY s.loaded_at DESC, s.id DESC) = 1),
     b AS (SELECT state, year, known_in, CAST(sum(count) AS BIGINT) AS births FROM v GROUP BY ALL)
SELECT *, births - lag(births) OVER (PARTITION BY state, year ORDER BY known_in) AS change FROM b
"""
