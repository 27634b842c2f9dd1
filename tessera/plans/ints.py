"""Jobs over raw integer text: parsing, statistics, outliers, parity, sinks.

All of them start from :func:`parse_int_lines`, which keeps the lines that
hold exactly one signed 64-bit integer and routes the rest to a rejected
output.  Every step is a column expression or a built-in aggregate; the
only values the driver sees are the two scalar statistics of the outlier
filter.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.parsing import parse_long
from tessera.operators.stats import sigma_filter, summary_stats
from tessera.scratch import fresh_path
from tessera.sources.files import read_text, write_text
from tessera.sources.tables import read_table


class ParsedLines(NamedTuple):
    valid: DataFrame
    rejected: DataFrame


def parse_int_lines(lines: DataFrame) -> ParsedLines:
    """Split (line_id, line) rows into parsed values and rejected lines.

    A line is valid when, stripped of surrounding spaces, it is an optional
    sign and ASCII digits whose value fits 64 bits.
    """
    parsed = lines.withColumn("value", parse_long(F.trim(F.col("line"))))
    return ParsedLines(
        valid=parsed.where(F.col("value").isNotNull()).select("line_id", "value"),
        rejected=parsed.where(F.col("value").isNull()).select("line_id", "line"),
    )


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return parse_int_lines(read_table(spark, root, "int_lines")).valid


def int_lines_parse(spark: SparkSession, root: str) -> DataFrame:
    """The valid (line_id, value) rows of the integer lines."""
    return _valid(spark, root)


INT_LINES_PARSE_SQL = """
SELECT line_id, try_cast(trim(line, ' ') AS BIGINT) AS value FROM int_lines
WHERE regexp_matches(trim(line, ' '), '^[+-]?[0-9]+$') AND try_cast(trim(line, ' ') AS BIGINT) IS NOT NULL
"""

_VALID_CTE = "WITH v AS (" + INT_LINES_PARSE_SQL + ")\n"


def first_values(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """The first ``n`` valid values in line order, numbered from 1.

    ``orderBy().limit()`` is a per-partition top-n merged once, so only
    ``n`` rows reach the final numbering window.
    """
    head = _valid(spark, root).orderBy("line_id").limit(n)
    return head.select(
        F.row_number().over(Window.orderBy("line_id")).cast("int").alias("position"), "line_id", "value"
    )


FIRST_VALUES_SQL = _VALID_CTE + """
SELECT CAST(row_number() OVER (ORDER BY line_id) AS INTEGER) AS position, line_id, value
FROM v ORDER BY line_id LIMIT 2
"""


def top_k_ints(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """The ``k`` largest values, ties by smaller line_id, ranked from 1."""
    order = [F.col("value").desc(), F.col("line_id")]
    top = _valid(spark, root).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "line_id", "value")


TOP_K_INTS_SQL = _VALID_CTE + """
SELECT CAST(row_number() OVER (ORDER BY value DESC, line_id) AS INTEGER) AS rank, line_id, value
FROM v ORDER BY value DESC, line_id LIMIT 2
"""


def even_squares(spark: SparkSession, root: str) -> DataFrame:
    """Exact squares (decimal(38,0)) of the even values; a square is even iff its root is."""
    wide = F.col("value").cast("decimal(19,0)")
    return (
        _valid(spark, root)
        .where(F.pmod(F.col("value"), F.lit(2)) == 0)
        .select("line_id", "value", (wide * wide).cast("decimal(38,0)").alias("square"))
    )


EVEN_SQUARES_SQL = _VALID_CTE + """
SELECT line_id, value, CAST(CAST(value AS HUGEINT) * CAST(value AS HUGEINT) AS DECIMAL(38,0)) AS square
FROM v WHERE value % 2 = 0
"""


def int_summary_stats(spark: SparkSession, root: str) -> DataFrame:
    return summary_stats(_valid(spark, root))


INT_SUMMARY_STATS_SQL = _VALID_CTE + """
SELECT count(value) AS n, avg(value) AS mean, min(value) AS min_value, max(value) AS max_value,
       stddev_pop(value) AS stddev_pop FROM v
"""


def sigma_filter_ints(spark: SparkSession, root: str) -> DataFrame:
    return sigma_filter(_valid(spark, root))


SIGMA_FILTER_INTS_SQL = _VALID_CTE + """
SELECT line_id, value FROM v
WHERE abs(value - (SELECT avg(value) FROM v)) < 3 * (SELECT stddev_pop(value) FROM v)
"""


def parity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Values grouped by non-negative parity with counts and ascending value lists.

    Lists are built with partial aggregation (each task merges its own
    values first); the output itself holds every value of a parity in one
    row, so its size grows with the input.
    """
    return (
        _valid(spark, root)
        .withColumn("parity", F.pmod(F.col("value"), F.lit(2)).cast("int"))
        .groupBy("parity")
        .agg(F.count("value").alias("n_values"), F.sort_array(F.collect_list("value")).alias("values"))
    )


PARITY_GROUPS_SQL = _VALID_CTE + """
SELECT CAST(((value % 2) + 2) % 2 AS INTEGER) AS parity, count(value) AS n_values,
       list_sort(list(value)) AS values
FROM v GROUP BY 1
"""


def route_by_parity(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write values into two partitions by parity (odd to 0, even to 1) and read them back.

    The dataset is partitioned on disk by ``route``; every task writes its
    own rows to both partitions, so no single task receives half the data.
    """
    routed = _valid(spark, root).withColumn(
        "route", F.when(F.pmod(F.col("value"), F.lit(2)) == 1, 0).otherwise(1).cast("int")
    )
    out = path or fresh_path(spark, "route_by_parity")
    routed.write.mode("errorifexists").partitionBy("route").parquet(out)
    written = spark.read.schema(routed.select("line_id", "value", "route").schema).parquet(out)
    return written.select("line_id", "value", "route")


ROUTE_BY_PARITY_SQL = _VALID_CTE + """
SELECT line_id, value, CASE WHEN ((value % 2) + 2) % 2 = 1 THEN 0 ELSE 1 END AS route FROM v
"""


def exp_of_ints(spark: SparkSession, root: str) -> DataFrame:
    """e to the power of each value as a double (overflow gives +Infinity)."""
    return _valid(spark, root).select("line_id", F.exp(F.col("value")).alias("exp_value"))


EXP_OF_INTS_SQL = _VALID_CTE + """
SELECT line_id, CASE WHEN value > 709.78 THEN 'Infinity'::DOUBLE ELSE exp(value) END AS exp_value FROM v
"""


def ints_to_text(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the values as a text folder, one decimal per line (fails if it exists), and read it back."""
    out = path or fresh_path(spark, "ints_to_text")
    write_text(F.col("value"), _valid(spark, root), out)
    return read_text(spark, out)


INTS_TO_TEXT_SQL = _VALID_CTE + "SELECT CAST(value AS VARCHAR) AS line FROM v"


def even_squares_product(spark: SparkSession, root: str) -> DataFrame:
    """Number of even squares and the base-10 logarithm of their product, which no size overflows."""
    size = F.abs(F.col("value").cast("double"))
    digits = F.when(size == 0, float("-inf")).otherwise(2 * F.log10(size))
    return even_squares(spark, root).agg(
        F.count("*").alias("n_squares"), F.coalesce(F.sum(digits), F.lit(0.0)).alias("log10_product")
    )


EVEN_SQUARES_PRODUCT_SQL = _VALID_CTE + """
SELECT count(*) AS n_squares, coalesce(sum(CASE WHEN value = 0 THEN '-Infinity'::DOUBLE
                                           ELSE 2 * log10(abs(CAST(value AS DOUBLE))) END), 0) AS log10_product
FROM v WHERE value % 2 = 0
"""


def count_values_in_folder(spark: SparkSession, path: str) -> DataFrame:
    """Occurrences of every distinct integer in a folder of text files with one integer per line, with its parity.

    Lines that hold anything else are left out, as in :func:`parse_int_lines`.
    """
    value = parse_long(F.trim(F.col("line"))).alias("value")
    counts = read_text(spark, path).select(value).where("value IS NOT NULL").groupBy("value").agg(F.count("*").alias("n"))
    return counts.select(F.pmod("value", F.lit(2)).cast("int").alias("parity"), "value", "n")
