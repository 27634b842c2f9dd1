"""Reports over orders and their lines."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.timeline import open_at_start
from tessera.scratch import fresh_path
from tessera.sources.tables import read_table


def supplier_load_at_order(spark: SparkSession, root: str) -> DataFrame:
    """How many earlier order lines a supplier still has to ship whenever new lines are ordered from it.

    A line shipped at that very instant is no longer open.  Lines without a
    ship date, or with one that is not after the order, are new but never open.
    """
    orders = read_table(spark, root, "orders").where("o_orderdate IS NOT NULL").select("o_orderkey", "o_orderdate")
    lines = read_table(spark, root, "lineitem").where("l_suppkey IS NOT NULL").select("l_orderkey", "l_suppkey", "l_shipdate")
    ordered = lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
    load = open_at_start(ordered, "l_suppkey", "o_orderdate", "l_shipdate")
    return load.toDF("suppkey", "ordered_at", "new_lines", "open_lines")


SUPPLIER_LOAD_AT_ORDER_SQL = """
WITH l AS (SELECT l_suppkey AS suppkey, o_orderdate AS ordered_at, l_shipdate AS shipped_at
           FROM lineitem JOIN orders ON l_orderkey = o_orderkey WHERE l_suppkey IS NOT NULL AND o_orderdate IS NOT NULL),
     n AS (SELECT suppkey, ordered_at, count(*) AS new_lines FROM l GROUP BY suppkey, ordered_at)
SELECT n.suppkey, n.ordered_at, any_value(n.new_lines) AS new_lines, count(l.suppkey) AS open_lines
FROM n LEFT JOIN l ON l.suppkey = n.suppkey AND l.ordered_at < n.ordered_at AND l.shipped_at > n.ordered_at
GROUP BY n.suppkey, n.ordered_at
"""


def store_by_order(orders: DataFrame, lines: DataFrame, buckets: int = 32) -> tuple[str, str]:
    """Save both tables in the warehouse, cut and sorted by order key, and return their names.

    Joins on that key then read matching buckets side by side, so neither
    table is redistributed again.  Large tables want more buckets: one should
    fit into a task.
    """
    names = []
    for label, rows, key in (("orders", orders, "o_orderkey"), ("order_lines", lines, "l_orderkey")):
        names.append(f"{label}_{uuid.uuid4().hex}")
        # One task writes each bucket, so that it is one sorted file.
        rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).saveAsTable(names[-1])
    return names[0], names[1]


def joined_orders(spark: SparkSession, orders: str, lines: str) -> DataFrame:
    """Every line with its order, from tables of ``store_by_order``."""
    return spark.table(lines).join(spark.table(orders).hint("merge"), F.col("l_orderkey") == F.col("o_orderkey"))


def stored_order_reports(spark: SparkSession, root: str) -> DataFrame:
    """Orders, lines and revenue by priority, by status and by year, from tables stored once by order key."""
    orders = read_table(spark, root, "orders").select("o_orderkey", "o_orderpriority", "o_orderstatus", "o_orderdate")
    lines = read_table(spark, root, "lineitem").select("l_orderkey", "l_extendedprice", "l_discount")
    tables = store_by_order(orders, lines)
    groups = {"priority": F.col("o_orderpriority"), "status": F.col("o_orderstatus"), "year": F.date_format("o_orderdate", "yyyy")}

    def report(name: str) -> DataFrame:
        # Lines are summed per order where they lie; only these sums travel to their group.
        per_order = joined_orders(spark, *tables).groupBy("o_orderkey", groups[name].alias("group_key")).agg(
            F.count("*").alias("n_lines"), F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("revenue")
        )
        return per_order.groupBy("group_key").agg(
            F.count("*").alias("n_orders"), F.sum("n_lines").alias("n_lines"), F.sum("revenue").alias("revenue")
        ).select(F.lit(name).alias("report"), "*")

    return report("priority").union(report("status")).union(report("year"))


STORED_ORDER_REPORTS_SQL = """
WITH l AS (SELECT o_orderkey, o_orderpriority, o_orderstatus, CAST(year(o_orderdate) AS VARCHAR) AS o_year,
                  l_extendedprice * (1 - l_discount) AS revenue FROM lineitem JOIN orders ON l_orderkey = o_orderkey)
SELECT 'priority' AS report, o_orderpriority AS group_key, count(DISTINCT o_orderkey) AS n_orders, count(*) AS n_lines, sum(revenue) AS revenue
FROM l GROUP BY o_orderpriority
UNION ALL SELECT 'status', o_orderstatus, count(DISTINCT o_orderkey), count(*), sum(revenue) FROM l GROUP BY o_orderstatus
UNION ALL SELECT 'year', o_year, count(DISTINCT o_orderkey), count(*), sum(revenue) FROM l GROUP BY o_year
"""

# Orders that must hold two parts together.
MIN_ORDERS = 2
# Order lines whose pairs one task makes and counts.
PAIRING_ROWS = 250_000


def pairs_bought_together(lines: DataFrame, min_orders: int = MIN_ORDERS) -> DataFrame:
    """part_a, part_b, n_orders and lift of all pairs of parts that at least ``min_orders`` orders hold together.

    A part in fewer orders can't be in such a pair and is left out before
    pairs are made; what is left of an order gives one row per pair.
    """
    path = fresh_path(lines.sparkSession, "baskets")
    lines.where("l_partkey IS NOT NULL").select(F.col("l_orderkey").alias("basket"), F.col("l_partkey").alias("part")).distinct().write.parquet(path)
    baskets = lines.sparkSession.read.parquet(path)
    size = baskets.select("basket").distinct().count()
    often = baskets.groupBy("part").agg(F.count("*").alias("n")).where(F.col("n") >= min_orders)
    # Pairs are many more than the lines they come from, so tasks are sized by lines, not left to be merged by their bytes.
    tasks = max(math.ceil(baskets.count() / PAIRING_ROWS), lines.sparkSession.sparkContext.defaultParallelism)
    held = baskets.join(often, "part").repartition(tasks, "basket")
    a, b = (held.select("basket", F.col("part").alias(f"part_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    pairs = a.join(b, "basket").where("part_a < part_b").groupBy("part_a", "part_b", "n_a", "n_b").agg(F.count("*").alias("n_orders"))
    lift = F.col("n_orders") * F.lit(float(size)) / (F.col("n_a") * F.col("n_b"))
    return pairs.where(F.col("n_orders") >= min_orders).select("part_a", "part_b", "n_orders", lift.alias("lift"))


def parts_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Parts that are often bought together, with how much more often than chance."""
    return pairs_bought_together(read_table(spark, root, "lineitem").select("l_orderkey", "l_partkey"))


PARTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT l_orderkey AS o, l_partkey AS p FROM lineitem WHERE l_partkey IS NOT NULL),
     n AS (SELECT p, count(*) AS n FROM b GROUP BY p)
SELECT x.p AS part_a, y.p AS part_b, count(*) AS n_orders,
       count(*) * (SELECT count(DISTINCT o) FROM b) / (any_value(nx.n) * any_value(ny.n)) AS lift
FROM b x JOIN b y ON x.o = y.o AND x.p < y.p JOIN n nx ON nx.p = x.p JOIN n ny ON ny.p = y.p
GROUP BY x.p, y.p HAVING count(*) >= 2
"""
