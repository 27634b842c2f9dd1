"""Per-key selection and co-grouping, written for hash aggregation.

Aggregates whose buffers are fixed-width numbers run as hash aggregates
with a map-side combine; buffers holding structs or strings make Spark
fall back to sorting every row on both sides of the shuffle.  The helpers
here keep the buffers numeric.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def _power_of_two(n: int) -> Column:
    return F.lit(Decimal(2**n)).cast("decimal(20,0)")


def time_id_order(ts: Column, row_id: Column) -> Column:
    """One decimal(38,0) that orders rows as (timestamp, id) does.

    The timestamp in microseconds fills the high part and the id, shifted
    to be non-negative, the low 64 bits, so ``max`` of this number picks the
    latest timestamp and, among equal ones, the larger id.  Both can be read
    back with :func:`order_time` and :func:`order_id`.
    """
    micros = F.unix_micros(ts).cast("decimal(18,0)")
    return (micros * _power_of_two(64) + (row_id.cast("decimal(20,0)") + _power_of_two(63))).cast("decimal(38,0)")


def order_time(order: Column) -> Column:
    """The timestamp packed into a :func:`time_id_order` value."""
    # Subtract the low part first so the division is exact (decimal division rounds).
    high = order - F.pmod(order, _power_of_two(64))
    return F.timestamp_micros((high / _power_of_two(64)).cast("bigint"))


def order_id(order: Column) -> Column:
    """The id packed into a :func:`time_id_order` value."""
    return (F.pmod(order, _power_of_two(64)) - _power_of_two(63)).cast("bigint")


def latest_per_key(
    rows: DataFrame, key: tuple[str, ...], time_col: str, id_col: str, value_cols: tuple[str, ...]
) -> DataFrame:
    """For each key, the row with the latest ``time_col``, ties to the larger ``id_col``.

    Rows with a null key column are left out.  The winner's values come from
    ``max_by`` over the packed order; with numeric value columns every
    buffer is fixed-width, so this is a hash aggregate that keeps one
    candidate per key in each task before the shuffle.
    """
    kept = rows
    for k in key:
        kept = kept.where(F.col(k).isNotNull())
    order = time_id_order(F.col(time_col), F.col(id_col))
    best = kept.select(*key, *value_cols, order.alias("_order")).groupBy(*key).agg(
        F.max("_order").alias("_order"), *[F.max_by(v, "_order").alias(v) for v in value_cols]
    )
    return best.select(
        *key,
        order_id(F.col("_order")).alias(id_col),
        order_time(F.col("_order")).alias(time_col),
        *value_cols,
    )


def cogroup(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str) -> DataFrame:
    """For every key on either side, the list of left values and the list of right values.

    Both sides are tagged and unioned, then grouped once.  Values are
    wrapped in a struct so nulls stay as null elements; a side without
    rows for a key gives an empty list.
    """
    tagged = left.select(
        key, F.struct(F.col(left_value).alias("v")).alias("l"), F.lit(None).cast(
            f"struct<v:{dict(right.dtypes)[right_value]}>").alias("r")
    ).unionByName(
        right.select(
            key,
            F.lit(None).cast(f"struct<v:{dict(left.dtypes)[left_value]}>").alias("l"),
            F.struct(F.col(right_value).alias("v")).alias("r"),
        )
    )
    return tagged.groupBy(key).agg(
        F.collect_list("l").alias("l"), F.collect_list("r").alias("r")
    )
