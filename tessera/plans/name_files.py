"""Maintenance jobs on the region name file and its raw text form.

Validation with quarantine, latest-version selection, de-duplication,
compaction and rebalancing all write a dataset and return it read back,
so callers see exactly what was stored.  Output paths are arguments; when
omitted, a fresh folder under the shared checkpoint folder is used.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.ml.stages import materialize
from tessera.operators.grouping import latest_per_key
from tessera.operators.layout import compact_files, profile_partitions, rebalance_files
from tessera.scratch import fresh_path
from tessera.sources.files import cast_columns, convert_format, read_delimited
from tessera.sources.records import filter_records, header_records
from tessera.sources.tables import once_per_id, read_table

NAME_KEY = ("name", "year", "gender", "state")


def _state_names(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "state_names")


def name_records_from_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw comma-separated name lines as header-keyed records, header repeats dropped."""
    return header_records(read_table(spark, root, "name_file_lines"))


def name_records_filter(spark: SparkSession, root: str, name: str = "Dorirtul", min_count: int = 100) -> DataFrame:
    """Records of one exact name whose Count exceeds ``min_count``."""
    return filter_records(name_records_from_lines(spark, root), name, min_count).kept


NAME_RECORDS_FILTER_SQL = """
SELECT line_no, 'Dorirtul' AS name, CAST(split_part(line, ',', 6) AS BIGINT) AS count
FROM name_file_lines
WHERE split_part(line, ',', 1) <> 'Id' AND split_part(line, ',', 2) = 'Dorirtul'
  AND regexp_matches(split_part(line, ',', 6), '^-?[0-9]+$')
  AND try_cast(split_part(line, ',', 6) AS BIGINT) > 100
"""

# The converted and re-read files hold exactly the source rows.
NAMES_CSV_TO_PARQUET_SQL = "SELECT id, name, year, gender, state, count FROM state_names"
NATIONAL_CSV_TO_JSON_SQL = "SELECT id, name, year, gender, count FROM national_names"
PASSENGERS_CSV_READ_SQL = """
SELECT passenger_id, pclass, survived, nullif(name, '') AS name, nullif(sex, '') AS sex, nullif(age, '') AS age,
  sibsp, parch, nullif(ticket, '') AS ticket, nullif(fare, '') AS fare, nullif(cabin, '') AS cabin,
  nullif(embarked, '') AS embarked, nullif(homedest, '') AS homedest
FROM passengers
"""
STREAM_STATE_TOTALS_SQL = """
SELECT state, year, CAST(sum(count) AS BIGINT) AS births, count(id) AS n_rows
FROM (SELECT DISTINCT id, state, year, count FROM state_names) WHERE state IS NOT NULL GROUP BY state, year
"""


class Validated(NamedTuple):
    flags: DataFrame
    clean: DataFrame
    quarantine: DataFrame


def validation_reason():
    """Name of the first failing rule, or null when the row is valid."""
    return (
        F.when(~F.coalesce(F.col("gender").isin("F", "M"), F.lit(False)), "gender")
        .when(F.col("state").isNull(), "state")
        .when(F.col("count").isNull() | (F.col("count") < 0), "count")
    )


def validate_names(
    spark: SparkSession, rows: DataFrame, clean_path: str, quarantine_path: str, mode: str = "errorifexists"
) -> Validated:
    """Check each id once; write good rows to ``clean_path`` and failing rows with their reason
    to ``quarantine_path``.  The checked rows are computed once (checkpointed) and both writes
    read from that copy, so no id can land on both sides.  ``mode`` is Spark's save mode; by
    default existing tables are left alone and the write fails."""
    checked = materialize(once_per_id(rows, "id").withColumn("reason", validation_reason()))
    checked.where(F.col("reason").isNull()).drop("reason").write.mode(mode).parquet(clean_path)
    checked.where(F.col("reason").isNotNull()).write.mode(mode).parquet(quarantine_path)
    flags = checked.select("id", F.col("reason").isNull().alias("valid"), "reason")
    return Validated(flags, spark.read.parquet(clean_path), spark.read.parquet(quarantine_path))


def validate_state_names(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_path(spark, "validate_state_names")
    return validate_names(spark, _state_names(spark, root), f"{base}/clean", f"{base}/quarantine").flags


VALIDATE_STATE_NAMES_SQL = """
SELECT id, reason IS NULL AS valid, reason FROM (
  SELECT DISTINCT id, CASE WHEN gender IS NULL OR gender NOT IN ('F', 'M') THEN 'gender'
                      WHEN state IS NULL THEN 'state'
                      WHEN count IS NULL OR count < 0 THEN 'count' END AS reason
  FROM state_names)
"""


def latest_versions(rows: DataFrame, key=NAME_KEY, order=("loaded_at", "id")) -> DataFrame:
    """The row with the greatest (loaded_at, id) per key, rows with a null key column left out.

    A hash aggregate over a packed (loaded_at, id) order: each task keeps one
    candidate per key before the shuffle, so a key with many corrections
    costs no more than one with a single row, and nothing is sorted.
    """
    time_col, id_col = order
    values = tuple(c for c in rows.columns if c not in key and c not in order)
    return latest_per_key(rows, tuple(key), time_col, id_col, values)


def current_state_names(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Latest version per (name, year, gender, state), written as a table (overwrite) and read back."""
    out = path or fresh_path(spark, "current_state_names")
    latest_versions(_state_names(spark, root)).select(*STATE_NAMES_DDL_COLUMNS).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


STATE_NAMES_DDL = "id BIGINT, name STRING, year INT, gender STRING, state STRING, count INT, loaded_at TIMESTAMP"
STATE_NAMES_DDL_COLUMNS = ("id", "name", "year", "gender", "state", "count", "loaded_at")

CURRENT_STATE_NAMES_SQL = """
SELECT id, name, year, gender, state, count, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY name, year, gender, state ORDER BY loaded_at DESC, id DESC) AS rn
  FROM state_names
  WHERE name IS NOT NULL AND year IS NOT NULL AND gender IS NOT NULL AND state IS NOT NULL)
WHERE rn = 1
"""


def dedupe_state_names(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Distinct rows of the region file, saved as Parquet (overwrite) and read back."""
    out = path or fresh_path(spark, "dedupe_state_names")
    _state_names(spark, root).distinct().write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


DEDUPE_STATE_NAMES_SQL = "SELECT DISTINCT * FROM state_names"


def compact_state_names(spark: SparkSession, root: str, max_files: int = 2, path: str | None = None) -> DataFrame:
    out = path or fresh_path(spark, "compact_state_names")
    compact_files(_state_names(spark, root), out, max_files)
    return spark.read.parquet(out)


def rebalance_state_names(spark: SparkSession, root: str, files: int = 7, path: str | None = None) -> DataFrame:
    out = path or fresh_path(spark, "rebalance_state_names")
    rebalance_files(_state_names(spark, root), out, files)
    return spark.read.parquet(out)


STATE_NAMES_BAG_SQL = "SELECT * FROM state_names"


def names_csv_to_parquet(spark: SparkSession, csv_path: str, out_path: str) -> DataFrame:
    """Convert a region names CSV (header, inferred types) to Parquet, replacing earlier output.

    Returns the Parquet dataset read back, with the declared column types.
    """
    convert_format(spark, csv_path, out_path, target="parquet", mode="overwrite",
                   columns="id BIGINT, name STRING, year INT, gender STRING, state STRING, count INT")
    return spark.read.parquet(out_path)


def national_csv_to_json(spark: SparkSession, csv_path: str, out_path: str, overwrite: bool = False) -> DataFrame:
    """Convert a national names CSV to JSON lines (failing if the output exists unless
    ``overwrite``) and read the JSON back.

    The JSON is read with its declared columns: nulls are left out of JSON
    lines, so a column without any value would otherwise be missing.
    """
    columns = "id BIGINT, name STRING, year BIGINT, gender STRING, count BIGINT"
    convert_format(spark, csv_path, out_path, target="json", mode="overwrite" if overwrite else "errorifexists", columns=columns)
    return spark.read.schema(columns).json(out_path)


PASSENGER_CSV_DDL = (
    "passenger_id BIGINT, pclass INT, survived INT, name STRING, sex STRING, age STRING, sibsp INT, parch INT, "
    "ticket STRING, fare STRING, cabin STRING, embarked STRING, homedest STRING"
)


def read_passengers_csv(spark: SparkSession, path: str) -> DataFrame:
    """Passenger manifest from ';'-separated text with a header and inferred types.

    Age and fare stay text whatever the inference finds, so values like
    '28,5' or 'NA' survive for the typed step to parse.
    """
    df = read_delimited(spark, path, sep=";", text_columns=("age", "fare", "name", "ticket", "cabin", "homedest"))
    return cast_columns(df, PASSENGER_CSV_DDL)


def partition_profile(spark: SparkSession, root: str, table: str = "state_names", key: str = "id") -> DataFrame:
    """Rows and key range of every input partition of a table, to spot skewed splits."""
    return profile_partitions(read_table(spark, root, table), key)


def cached_view_report(spark: SparkSession, root: str, gender: str = "F") -> DataFrame:
    """Rows per year for one gender and rows per region over a cached SQL view, each delivered id once.

    The view is cached with CACHE TABLE, both reports are computed from it
    and checkpointed, and UNCACHE TABLE releases it afterwards.
    """
    rows = once_per_id(_state_names(spark, root).select("id", "gender", "year", "state"), "id")
    rows.createOrReplaceTempView("region_rows")
    spark.sql("CACHE TABLE region_rows")
    try:
        report = spark.sql(
            "SELECT 'by_year' AS report, CAST(year AS STRING) AS group_key, count(*) AS n_rows "
            "FROM region_rows WHERE gender = :gender GROUP BY year "
            "UNION ALL SELECT 'by_state', state, count(*) FROM region_rows GROUP BY state",
            args={"gender": gender},
        )
        return materialize(report)
    finally:
        spark.sql("UNCACHE TABLE IF EXISTS region_rows")


CACHED_VIEW_REPORT_SQL = """
SELECT 'by_year' AS report, CAST(year AS VARCHAR) AS group_key, count(*) AS n_rows
FROM (SELECT DISTINCT * FROM state_names) WHERE gender = 'F' GROUP BY year
UNION ALL SELECT 'by_state', state, count(*) FROM (SELECT DISTINCT * FROM state_names) GROUP BY state
"""
