"""Names that are nearly spelt alike, and regions that give nearly the same names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.name_files import latest_versions
from tessera.sources.tables import read_table


def _births_by(spark: SparkSession, root: str, *key: str) -> DataFrame:
    """Births in the valid version of the region table; 0 where no count is known."""
    rows = read_table(spark, root, "state_names").select("id", "name", "year", "gender", "state", "count", "loaded_at")
    return latest_versions(rows).groupBy(*key).agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("births"))


def one_letter_apart(names: DataFrame) -> DataFrame:
    """(a, b) for every two distinct values of ``names.name`` that differ in one inserted, deleted or replaced letter.

    Each name is sent out once per letter, without that letter.  Two names
    that lose a letter at the same place and are then equal differ in that
    letter; a name equal to what is left of another lacks a letter of it.
    Both are equality joins that only bring true pairs together.  Each pair
    comes once, in either order.
    """
    cut = names.where("name != ''").select("name", F.posexplode(F.expr(
        "transform(sequence(1, length(name)), i -> concat(left(name, i - 1), substring(name, i + 1)))"
    )).alias("place", "rest"))
    other = cut.select(F.col("name").alias("b"), "place", "rest")
    replaced = cut.join(other, ["place", "rest"]).where("name < b").select(F.col("name").alias("a"), "b")
    # A repeated letter can be left out at several places with the same result.
    shorter = cut.select(F.col("name").alias("a"), F.col("rest").alias("b")).distinct()
    return replaced.union(shorter.join(names.select(F.col("name").alias("b")), "b").select("a", "b"))


def name_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of names that differ in a single character, the rarer one first, to find misspelt names.

    Of equally frequent names the later one in code point order comes first.
    """
    births = _births_by(spark, root, "name")
    one = births.select(F.col("name").alias("a"), F.col("births").alias("a_births"))
    two = births.select(F.col("name").alias("b"), F.col("births").alias("b_births"))
    pairs = one_letter_apart(births.select("name")).join(one, "a").join(two, "b")
    a, b = (F.struct(F.col(f"{c}_births").alias("births"), F.col(c).alias("name")) for c in "ab")
    a_first = (F.col("a_births") < F.col("b_births")) | ((F.col("a_births") == F.col("b_births")) & (F.col("a") > F.col("b")))
    return pairs.select(F.when(a_first, a).otherwise(b).alias("rare"), F.when(a_first, b).otherwise(a).alias("usual")).select(
        F.col("rare.name").alias("variant"), F.col("usual.name").alias("name"),
        F.col("rare.births").alias("variant_births"), F.col("usual.births").alias("name_births"),
    )


NAME_SPELLING_VARIANTS_SQL = """
WITH c AS (SELECT * FROM state_names
           WHERE name IS NOT NULL AND year IS NOT NULL AND gender IS NOT NULL AND state IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY name, year, gender, state ORDER BY loaded_at DESC, id DESC) = 1),
     n AS (SELECT name, CAST(coalesce(sum(count), 0) AS BIGINT) AS births FROM c GROUP BY name),
     d AS (SELECT name, births, i, left(name, i - 1) || substr(name, i + 1) AS rest
           FROM n, unnest(range(1, length(name) + 1)) AS t(i)),
     p AS (SELECT x.name AS a, x.births AS na, y.name AS b, y.births AS nb
           FROM d x JOIN d y ON x.i = y.i AND x.rest = y.rest AND x.name < y.name
           UNION SELECT d.name, d.births, n.name, n.births FROM d JOIN n ON n.name = d.rest)
SELECT CASE WHEN f THEN a ELSE b END AS variant, CASE WHEN f THEN b ELSE a END AS name,
       CASE WHEN f THEN na ELSE nb END AS variant_births, CASE WHEN f THEN nb ELSE na END AS name_births
FROM (SELECT *, na < nb OR (na = nb AND a > b) AS f FROM p)
"""


def region_name_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Cosine similarity of every two regions' births by name, and the number of names they share.

    Births are summed per region and name first, so a name meets itself once
    per region, however many rows it has.  Regions without any name in
    common are listed with 0; the list of regions is short by nature.
    """
    births = _births_by(spark, root, "state", "name").where("births != 0").withColumn("births", F.col("births").cast("double"))
    a = births.select("name", F.col("state").alias("state_a"), F.col("births").alias("births_a"))
    b = births.select("name", F.col("state").alias("state_b"), F.col("births").alias("births_b"))
    shared = a.join(b, "name").where("state_a < state_b").groupBy("state_a", "state_b").agg(
        F.count("*").alias("common_names"), F.sum(F.col("births_a") * F.col("births_b")).alias("product")
    )
    sizes = births.groupBy("state").agg(F.sum(F.col("births") * F.col("births")).alias("size"))
    regions = sizes.agg(F.sort_array(F.collect_list(F.struct("state", "size"))).alias("regions"))
    pairs = regions.select("regions", F.posexplode("regions").alias("place", "a")).select(
        "a", F.explode(F.expr("slice(regions, place + 2, size(regions))")).alias("b")
    ).select(F.col("a.state").alias("state_a"), F.col("b.state").alias("state_b"), F.sqrt(F.col("a.size")).alias("length_a"),
             F.sqrt(F.col("b.size")).alias("length_b"))
    similarity = F.col("product") / (F.col("length_a") * F.col("length_b"))
    return pairs.join(shared, ["state_a", "state_b"], "left").select(
        "state_a", "state_b", F.coalesce("common_names", F.lit(0)).alias("common_names"),
        F.coalesce(similarity, F.lit(0.0)).alias("similarity"),
    )


REGION_NAME_SIMILARITY_SQL = """
WITH c AS (SELECT * FROM state_names
           WHERE name IS NOT NULL AND year IS NOT NULL AND gender IS NOT NULL AND state IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY name, year, gender, state ORDER BY loaded_at DESC, id DESC) = 1),
     n AS (SELECT state, name, CAST(sum(count) AS DOUBLE) AS births FROM c GROUP BY ALL HAVING sum(count) <> 0),
     z AS (SELECT state, sum(births * births) AS size FROM n GROUP BY state),
     p AS (SELECT a.state AS state_a, b.state AS state_b, count(*) AS common, sum(a.births * b.births) AS product
           FROM n a JOIN n b ON a.name = b.name AND a.state < b.state GROUP BY ALL)
SELECT a.state AS state_a, b.state AS state_b, coalesce(common, 0) AS common_names,
       coalesce(product / sqrt(a.size * b.size), 0) AS similarity
FROM z a JOIN z b ON a.state < b.state LEFT JOIN p ON p.state_a = a.state AND p.state_b = b.state
"""
