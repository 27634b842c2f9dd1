"""Work along the time of each key, for keys whose history is too long for one task.

A key's rows are cut into slices of time, and each slice is a group of its
own.  What a slice needs from the ones before it is carried over in one small
row per slice.  Both kinds of timestamps work; nothing depends on the
session's time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_slice(time: str, unit: str) -> Column:
    """The hour, day or month of a timestamp column, in an order that follows the time."""
    day = F.col(time).cast("date")
    if unit == "hour":
        return F.struct(day.alias("day"), F.hour(time).alias("hour"))
    if unit not in ("day", "month"):
        raise ValueError(f"a slice is an hour, day or month, not {unit!r}")
    return day if unit == "day" else F.trunc(day, "month")


def latest_before(
    left: DataFrame, right: DataFrame, key: str, time: str, order: str, taken: dict[str, str], slices: str = "day"
) -> DataFrame:
    """Every row of ``left`` with the latest row of ``right`` that has the same key and an earlier time.

    ``taken`` names the columns of ``right`` to add and their new names.  Of
    rows at the same latest time the one with the largest ``order`` is taken.
    The added columns are null if there is no such row, or if key or time is
    null.  Both tables are sorted together once; rows are never paired.
    """
    dated = f"{key} IS NOT NULL AND {time} IS NOT NULL"
    found = F.struct(*(F.col(c).alias(new) for c, new in taken.items()))
    later = left.where(dated).select(
        F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(False).alias("_right"), F.struct(*left.columns).alias("_row")
    )
    earlier = right.where(dated).select(
        F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(True).alias("_right"), F.col(order).alias("_order"), found.alias("_found")
    )
    both = later.unionByName(earlier, allowMissingColumns=True).withColumn("_slice", time_slice("_time", slices))
    # At one instant the left rows come first, so that they don't see the right ones.
    so_far = Window.partitionBy("_key", "_slice").orderBy("_time", "_right", "_order").rowsBetween(Window.unboundedPreceding, 0)
    within = both.withColumn("_latest", F.last("_found", ignorenulls=True).over(so_far)).where("NOT _right")
    last_of_slice = both.groupBy("_key", "_slice").agg(
        F.max(F.when(F.col("_right"), F.struct("_time", "_order", "_found"))).alias("_last")
    )
    before = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = last_of_slice.select("_key", "_slice", F.last("_last", ignorenulls=True).over(before)["_found"].alias("_carried"))
    matched = within.join(carried, ["_key", "_slice"]).select("_row.*", F.coalesce("_latest", "_carried").alias("_latest"))
    added = [F.col("_latest")[new].alias(new) for new in taken.values()]
    # Rows without key or time go round the sort, where they would all meet in one group.
    undated = left.where(f"{key} IS NULL OR {time} IS NULL").select(
        *left.columns, *(F.lit(None).cast(right.schema[c].dataType).alias(new) for c, new in taken.items())
    )
    return matched.select(*left.columns, *added).unionByName(undated)


def sessions(rows: DataFrame, key: str, time: str, idle_minutes: int, sums: dict[str, Column], slices: str = "day") -> DataFrame:
    """(key, session_start, session_end, sums): rows of a key with at most ``idle_minutes`` between neighbours in time.

    Each of ``sums`` is a number per row that is added up.  Rows without key
    or time belong to no session.  Sessions are first formed within each
    slice; those of neighbouring slices merge where no pause divides them.
    """
    idle = F.make_dt_interval(mins=F.lit(idle_minutes))
    dated = rows.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        F.col(key), F.col(time).alias("session_start"), F.col(time).alias("session_end"), *(v.alias(n) for n, v in sums.items())
    )

    def merged(parts: DataFrame, group: list[str]) -> DataFrame:
        in_order = Window.partitionBy(*group).orderBy("session_start")
        starts = F.col("session_start") - F.lag("session_end").over(in_order) > idle
        numbered = parts.withColumn("_starts", F.coalesce(starts.cast("int"), F.lit(1)))
        numbered = numbered.withColumn("_number", F.sum("_starts").over(in_order))
        return numbered.groupBy(*group, "_number").agg(
            F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
            *(F.sum(n).alias(n) for n in sums),
        ).drop("_number")

    sliced = merged(dated.withColumn("_slice", time_slice("session_start", slices)), [key, "_slice"])
    return merged(sliced.drop("_slice"), [key])


def open_at_start(rows: DataFrame, key: str, start: str, end: str, slices: str = "month") -> DataFrame:
    """(key, start, begun, open): spans that begin at each start of a key, and earlier ones that last beyond it.

    A span that ends at that instant is no longer open.  One without an end,
    or with an end that is not after its start, begins but is never open.  The
    numbers come from running totals of starts and ends; spans are never
    joined with each other.
    """
    lasting = F.coalesce(F.col(end) > F.col(start), F.lit(False))
    begins = F.struct(F.col(start).alias("at"), F.lit(1).alias("begun"), lasting.cast("int").alias("opened"), F.lit(0).alias("ended"))
    ends = F.struct(F.col(end).alias("at"), F.lit(0).alias("begun"), F.lit(0).alias("opened"), F.lit(1).alias("ended"))
    changes = rows.where(F.col(key).isNotNull() & F.col(start).isNotNull()).select(
        key, F.inline(F.when(lasting, F.array(begins, ends)).otherwise(F.array(begins)))
    )
    totals = changes.groupBy(key, "at").agg(*(F.sum(c).alias(c) for c in ("begun", "opened", "ended")))
    totals = totals.withColumn("_slice", time_slice("at", slices))
    change = F.col("opened") - F.col("ended")
    so_far = Window.partitionBy(key, "_slice").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.groupBy(key, "_slice").agg(F.sum(change).alias("_change")).select(
        key, "_slice", F.coalesce(F.sum("_change").over(before), F.lit(0)).alias("_carried")
    )
    return totals.withColumn("_within", F.sum(change).over(so_far)).join(carried, [key, "_slice"]).where("begun > 0").select(
        key, F.col("at").alias(start), "begun", (F.col("_carried") + F.col("_within") - F.col("opened")).alias("open")
    )
