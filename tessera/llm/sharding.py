"""Even shards that keep linked documents together, by balanced label propagation.

Every document starts in a shard chosen by its id.  In each round the members
of a link group vote with their shards, and whole groups, large ones first,
move to the shard with room for them that most of their members are in.  A
group that fits nowhere is laid into as few shards as possible.  Documents
without links then fill the shards to exactly even counts.  Groups vote as
groups, so linked documents are never joined in pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.store import stored
from tessera.sources.tables import read_table

SHARDS = 16
# Parts in which rows of one key are numbered side by side.
_BUCKETS = 256


def numbered(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``rows`` with a gapless number from 0 within ``keys``, in ``name``.

    Rows are numbered within hashed buckets and shifted by the sizes of the
    buckets before, so that no task holds all rows of a key.  Needs ``rows``
    to be a stored table; its rows take part with all their columns, so equal
    rows are the only ties.
    """
    columns = rows.columns
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", F.lit(name)), F.lit(_BUCKETS)))
    sizes = rows.groupBy(*keys, "_bucket").count()
    before = Window.partitionBy(*keys).orderBy("_bucket")
    shifts = sizes.select(*keys, "_bucket", (F.sum("count").over(before) - F.col("count")).alias("_shift"))
    within = Window.partitionBy(*keys, "_bucket").orderBy(*[c for c in columns if c not in keys])
    return rows.join(shifts, [*keys, "_bucket"]).select(
        *columns, (F.col("_shift") + F.row_number().over(within) - 1).alias(name)
    )


def _by_bounds(position: Column, rooms: list[int]) -> Column:
    """The shard in whose room a position lies when the rooms stand in a row."""
    bounds = [sum(rooms[: s + 1]) for s in range(len(rooms))]
    return F.size(F.filter(F.array(*(F.lit(b).cast("bigint") for b in bounds)), lambda b: b <= position))


def _favourite(room: list[int]) -> Column:
    """Of the shards with room for a whole group, the one with most of its members; a hashed one if no member is in any."""
    rooms = F.array(*(F.lit(r).cast("bigint") for r in room))
    allowed = F.filter(F.array(*map(F.lit, range(len(room)))), lambda s: F.get(rooms, s) >= F.col("size"))
    voted = F.filter("votes", lambda v: F.get(rooms, v["home"]) >= F.col("size"))
    other = F.get(allowed, F.pmod(F.xxhash64("link"), F.size(allowed)).cast("int"))
    return F.coalesce(F.array_max(F.transform(voted, lambda v: F.struct(v["n"], -v["home"])))["col2"] * -1, other)


def balanced_shards(items: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``items`` with ``shard`` and ``slot``: counts at most one apart, linked rows together where they fit.

    ``items`` has ``doc_id`` and ``link``; rows with equal links belong
    together, a null link stands alone.  A group that no shard has room
    for fills the emptiest shards first.  ``slot`` numbers the rows of a shard from 0 without
    gaps.  Repeated rows are placed once each; an empty table gives no rows.
    Further columns are kept whatever their names, but for ``shard`` and
    ``slot``, which give way to the new ones.
    """
    given = [c for c in items.columns if c.lower() not in ("shard", "slot")]
    others = [c for c in given if c not in ("doc_id", "link")]
    items = items.select("doc_id", "link", (F.struct(*(F.col(f"`{c}`") for c in others)) if others else F.lit(0)).alias("others"))
    columns = items.columns
    rows = stored(items.withColumn("home", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")), "items-to-shard")
    total = rows.count()
    room = [total // shards + (s < total % shards) for s in range(shards)]
    groups = stored(
        rows.where("link IS NOT NULL").groupBy("link", "home").agg(F.count("*").alias("n"))
        .groupBy("link").agg(F.sum("n").alias("size"), F.collect_list(F.struct("n", "home")).alias("votes"))
        .where("size > 1"),
        "link-groups",
    )
    largest = groups.agg(F.max("size")).first()[0]
    waiting, settled, ranges = groups, [], []
    while largest:
        if largest > max(room):
            # Fewer groups than shards can be larger than the largest room, as all of them fit into all rooms.
            split = waiting.where(F.col("size") > max(room))
            waiting = waiting.where(F.col("size") <= max(room))
            for group in split.orderBy(F.desc("size"), "link").collect():
                left = group["size"]
                votes = {v.home: v.n for v in group.votes}
                for s in sorted(range(shards), key=lambda s: (-room[s], -votes.get(s, 0), s)):
                    taken = min(left, room[s])
                    if taken:
                        ranges.append((group.link, group["size"] - left, group["size"] - left + taken, s))
                        room[s] -= taken
                        left -= taken
            # These groups may have taken the room that others were to have.
            largest = waiting.agg(F.max("size")).first()[0]
            continue
        # Large groups first; the running size within a shard decides who still fits, at least its first group.
        order = [F.floor(-F.log2("size")).alias("class"), F.pmod(F.xxhash64("link"), F.lit(_BUCKETS)).alias("part")]
        moves = waiting.select("link", "size", "votes", _favourite(room).cast("int").alias("shard"), *order)
        sums = moves.groupBy("shard", "class", "part").agg(F.sum("size").alias("all"))
        before = F.sum("all").over(Window.partitionBy("shard").orderBy("class", "part")) - F.col("all")
        running = F.sum("size").over(
            Window.partitionBy("shard", "class", "part").orderBy("link").rowsBetween(Window.unboundedPreceding, 0)
        )
        quota = F.element_at(F.array(*(F.lit(r).cast("bigint") for r in room)), F.col("shard") + 1)
        moves = stored(
            moves.join(sums.select("shard", "class", "part", before.alias("before")), ["shard", "class", "part"])
            .withColumn("fits", F.col("before") + running <= quota),
            "group-moves",
        )
        counts = moves.groupBy("shard", "fits").agg(F.sum("size").alias("n"), F.max("size").alias("largest")).collect()
        for row in counts:  # two rows a shard
            if row.fits:
                room[row.shard] -= row.n
        settled.append(moves.where("fits").select("link", "shard"))
        waiting = moves.where("NOT fits").select("link", "size", "votes")
        largest = max((row.largest for row in counts if not row.fits), default=None)

    placed = []
    if settled:
        placed.append(rows.join(reduce(DataFrame.union, settled), "link").select(*columns, "shard"))
    if ranges:
        schema = groups.select("link", F.col("size").alias("low"), F.col("size").alias("high"), F.lit(0).alias("shard")).schema
        parts = items.sparkSession.createDataFrame(ranges, schema)
        members = stored(rows.join(parts.select("link").distinct(), "link", "left_semi"), "members-of-split-groups")
        members = numbered(members, ["link"], "place").join(parts, "link").where("place >= low AND place < high")
        placed.append(members.select(*columns, "shard"))

    # Documents without links fill what is left.
    loose = rows.join(groups.select("link"), "link", "left_anti")
    loose = numbered(stored(loose, "loose-items"), [], "place")
    placed.append(loose.select(*columns, _by_bounds(F.col("place"), room).alias("shard")))
    sharded = numbered(stored(reduce(DataFrame.union, placed), "sharded-items"), ["shard"], "slot")
    return sharded.select(*((F.col("others")[c] if c in others else F.col(c)).alias(c) for c in given), "shard", "slot")


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of equal row counts, copies of a text together."""
    docs = read_table(spark, root, "documents")
    text = F.coalesce("text", F.lit(""))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1
    crc = F.crc32(text.cast("binary"))
    items = docs.select(
        "doc_id", size.alias("size"), crc.alias("text_crc32"),
        F.struct(F.xxhash64(text).alias("hash"), crc.alias("crc"), size.alias("size")).alias("link"),
    )
    return balanced_shards(items).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
