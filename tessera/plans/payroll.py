"""Payroll text lines ``Name Amount Month`` turned into typed columns and averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parsing import literal_pattern, parse_decimal
from tessera.sources.tables import read_table


def split_records(lines: DataFrame, names: tuple[str, ...], sep: str = " ") -> DataFrame:
    """Split each line at every ``sep`` and name the leading fields; missing fields are null.

    No trimming: two separators in a row give an empty field.
    """
    parts = F.split(F.col("line"), literal_pattern(sep), -1)
    return lines.select(
        "*", *[F.get(parts, i).alias(name) for i, name in enumerate(names)]
    )


def parse_payroll(lines: DataFrame) -> DataFrame:
    """(line_id, line) rows as line_id, name, amount (double or null), month."""
    fields = split_records(lines, ("name", "amount_text", "month"))
    return fields.select("line_id", "name", parse_decimal(F.col("amount_text")).alias("amount"), "month")


def payroll_lines_to_table(spark: SparkSession, root: str) -> DataFrame:
    return parse_payroll(read_table(spark, root, "payroll_lines"))


PAYROLL_LINES_TO_TABLE_SQL = """
WITH f AS (SELECT line_id, string_split(line, ' ') AS p FROM payroll_lines)
SELECT line_id, p[1] AS name,
       CASE WHEN regexp_matches(p[2], '^[+-]?[0-9]+(\\.[0-9]+)?$') THEN CAST(p[2] AS DOUBLE) END AS amount,
       p[3] AS month
FROM f
"""


def mean_salary_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the readable amounts per exact name, with their number."""
    return (
        payroll_lines_to_table(spark, root)
        .where(F.col("amount").isNotNull())
        .groupBy("name")
        .agg(F.avg("amount").alias("mean_amount"), F.count("amount").alias("n_payments"))
    )


MEAN_SALARY_BY_NAME_SQL = """
WITH t AS (""" + PAYROLL_LINES_TO_TABLE_SQL + """)
SELECT name, avg(amount) AS mean_amount, count(amount) AS n_payments
FROM t WHERE amount IS NOT NULL GROUP BY name
"""
