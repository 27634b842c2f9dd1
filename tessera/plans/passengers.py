"""Passenger manifest reports: typing, counts, survival shares, destinations.

Every report counts each passenger once (repeated deliveries share the
passenger id).  Survival shares are SQL over a named view, as analysts
write them; the destination-region extraction is a SQL function that both
SQL and DataFrame code call.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parsing import to_double
from tessera.sources.tables import once_per_id, read_table

# Numeric passenger columns converted to doubles, in manifest order.
NUMERIC_COLUMNS = ("pclass", "survived", "sibsp", "parch", "age", "fare")
TEXT_COLUMNS = ("name", "sex", "cabin", "embarked", "homedest")

# SQL function: the region or country after the last comma of a home or
# destination, white space stripped; null when there is no comma or nothing after it.
DEST_STATE_FUNCTION = (
    "CREATE OR REPLACE TEMPORARY FUNCTION dest_state(homedest STRING) RETURNS STRING RETURN "
    "nullif(regexp_replace(regexp_extract(homedest, ',([^,]*)$', 1), '^\\\\s+|\\\\s+$', ''), '')"
)


def passengers(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Each passenger once, with passenger_id and ``columns``: only those are read and shuffled."""
    return once_per_id(read_table(spark, root, "passengers").select("passenger_id", *columns), "passenger_id")


def typed_passengers(df: DataFrame) -> DataFrame:
    """Numeric columns as doubles; text that is not a plain decimal number becomes null."""
    kinds = dict(df.dtypes)
    return df.withColumns({c: to_double(F.col(c), kinds[c] == "string") for c in NUMERIC_COLUMNS})


def passengers_typed(spark: SparkSession, root: str) -> DataFrame:
    return typed_passengers(passengers(spark, root, *NUMERIC_COLUMNS)).select("passenger_id", *NUMERIC_COLUMNS)


_NUM = r"'^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$'"
_ONCE = "(SELECT DISTINCT * FROM passengers)"

PASSENGERS_TYPED_SQL = f"""
SELECT passenger_id, CAST(pclass AS DOUBLE) AS pclass, CAST(survived AS DOUBLE) AS survived,
  CAST(sibsp AS DOUBLE) AS sibsp, CAST(parch AS DOUBLE) AS parch,
  CASE WHEN regexp_matches(age, {_NUM}) THEN CAST(trim(age) AS DOUBLE) END AS age,
  CASE WHEN regexp_matches(fare, {_NUM}) THEN CAST(trim(fare) AS DOUBLE) END AS fare
FROM {_ONCE}
"""


def passengers_per_class(spark: SparkSession, root: str) -> DataFrame:
    return passengers(spark, root, "pclass").groupBy("pclass").agg(F.count(F.lit(1)).alias("n_passengers"))


PASSENGERS_PER_CLASS_SQL = f"SELECT pclass, count(*) AS n_passengers FROM {_ONCE} GROUP BY pclass"


def top_cabin(spark: SparkSession, root: str) -> DataFrame:
    """The cabin with the most survivors; ties to the smallest cabin text."""
    return (
        passengers(spark, root, "cabin", "survived")
        .where(F.col("cabin").isNotNull())
        .groupBy("cabin")
        .agg(F.sum("survived").cast("bigint").alias("survivors"))
        .orderBy(F.col("survivors").desc(), F.col("cabin"))
        .limit(1)
    )


TOP_CABIN_SQL = f"""
SELECT cabin, CAST(sum(survived) AS BIGINT) AS survivors FROM {_ONCE} WHERE cabin IS NOT NULL
GROUP BY cabin ORDER BY survivors DESC, cabin LIMIT 1
"""


def age_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean and number of readable ages per sex, class and outcome, by mean age."""
    typed = passengers(spark, root, "sex", "pclass", "survived", "age").withColumn("age", to_double(F.col("age"), True))
    return (
        typed.groupBy("sex", "pclass", "survived")
        .agg(F.avg("age").alias("mean_age"), F.count("age").alias("n_ages"))
        .orderBy(F.col("mean_age").asc_nulls_first(), "sex", "pclass", "survived")
    )


AGE_PROFILE_SQL = f"""
SELECT sex, pclass, survived,
  avg(CASE WHEN regexp_matches(age, {_NUM}) THEN CAST(trim(age) AS DOUBLE) END) AS mean_age,
  count(CASE WHEN regexp_matches(age, {_NUM}) THEN CAST(trim(age) AS DOUBLE) END) AS n_ages
FROM {_ONCE} GROUP BY sex, pclass, survived ORDER BY mean_age NULLS FIRST, sex, pclass, survived
"""


def _rate_sql(keys: str, source: str) -> str:
    return (
        f"SELECT {keys}, count(*) AS n_passengers, count_if(survived = 1) AS n_survived, "
        f"count_if(survived = 1) / count(*) AS survival_rate FROM {source} GROUP BY {keys}"
    )


def survival_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Share of survivors per class, in SQL over the named view ``passengers``."""
    passengers(spark, root, "pclass", "survived").createOrReplaceTempView("passengers")
    return spark.sql(_rate_sql("pclass", "passengers"))


SURVIVAL_BY_CLASS_SQL = _rate_sql("pclass", _ONCE)


def survival_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Share of survivors per port and home or destination, in SQL over a named view."""
    passengers(spark, root, "embarked", "homedest", "survived").createOrReplaceTempView("passengers")
    return spark.sql(_rate_sql("embarked, homedest", "passengers"))


SURVIVAL_BY_ROUTE_SQL = _rate_sql("embarked, homedest", _ONCE)


def register_dest_state(spark: SparkSession) -> None:
    """Register ``dest_state(homedest)`` as a SQL function (inlined by Catalyst)."""
    spark.sql(DEST_STATE_FUNCTION)


def dest_state(homedest: Column) -> Column:
    """Column form of the ``dest_state`` SQL function."""
    tail = F.regexp_extract(homedest, ",([^,]*)$", 1)
    return F.nullif(F.regexp_replace(tail, r"^\s+|\s+$", ""), F.lit(""))


def extract_dest_state(spark: SparkSession, root: str) -> DataFrame:
    """homedest and its region or country part, through the registered SQL function."""
    register_dest_state(spark)
    return passengers(spark, root, "homedest").selectExpr("passenger_id", "homedest", "dest_state(homedest) AS dest_state")


_DEST = "nullif(trim(regexp_extract(homedest, ',([^,]*)$', 1)), '')"
EXTRACT_DEST_STATE_SQL = f"SELECT passenger_id, homedest, {_DEST} AS dest_state FROM {_ONCE}"


def survival_by_dest_state(spark: SparkSession, root: str) -> DataFrame:
    """Share of survivors per port and destination region."""
    with_dest = passengers(spark, root, "embarked", "homedest", "survived").withColumn("dest_state", dest_state(F.col("homedest")))
    return with_dest.groupBy("embarked", "dest_state").agg(
        F.count(F.lit(1)).alias("n_passengers"),
        F.count_if(F.col("survived") == 1).alias("n_survived"),
        (F.count_if(F.col("survived") == 1) / F.count(F.lit(1))).alias("survival_rate"),
    )


SURVIVAL_BY_DEST_STATE_SQL = _rate_sql(
    "embarked, dest_state", f"(SELECT *, {_DEST} AS dest_state FROM {_ONCE})"
)
