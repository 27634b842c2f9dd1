"""Header-keyed records from raw comma-separated lines, without a CSV parser.

Lines are split on every comma (quotes have no meaning).  The header is the
line with the smallest line number; every line whose first field equals the
header's first field is a header repeat and is dropped.  Each remaining line
becomes a map from header name to field, paired position by position up to
the shorter of the two lists.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.parsing import MINUS_INTEGER_PATTERN, literal_pattern, parse_long


def first_line(lines: DataFrame, order: str = "line_no", text: str = "line") -> str | None:
    """The text of the first line in ``order``: an ordered top-1, one short string to the driver."""
    row = lines.orderBy(order).select(text).first()
    return None if row is None else row[0]


def header_records(lines: DataFrame, sep: str = ",", header: list[str] | None = None) -> DataFrame:
    """(line_no, line) rows as (line_no, record map<string,string>).

    The header (taken from the first line unless given) becomes literal map
    keys, so every line is converted in place: no join and no shuffle.
    A header name listed twice keeps its last field, as a dict built from
    pairs would; fields beyond the header are ignored and missing ones are
    absent from the map.
    """
    if header is None:
        text = first_line(lines)
        if text is None:
            return lines.select("line_no", F.create_map().cast("map<string,string>").alias("record")).limit(0)
        header = text.split(sep)
    fields = F.split(F.col("line"), literal_pattern(sep), -1)
    last_position = {name: i for i, name in enumerate(header)}
    entries = []
    for name, i in sorted(last_position.items(), key=lambda kv: kv[1]):
        entries += [F.lit(name), F.get(fields, i)]
    record = F.map_filter(F.create_map(*entries), lambda k, v: v.isNotNull())
    return lines.where(F.get(fields, 0) != F.lit(header[0])).select("line_no", record.alias("record"))


class FilteredRecords(NamedTuple):
    kept: DataFrame
    rejected: DataFrame


def filter_records(records: DataFrame, name: str, min_count: int) -> FilteredRecords:
    """Records of one exact Name whose Count, as an integer, exceeds ``min_count``.

    Records of that name whose Count is missing or unreadable are returned
    as the rejected output with their line_no.
    """
    of_name = records.where(F.try_element_at(F.col("record"), F.lit("Name")) == name).select(
        "line_no",
        F.lit(name).alias("name"),
        parse_long(F.try_element_at(F.col("record"), F.lit("Count")), MINUS_INTEGER_PATTERN).alias("count"),
    )
    return FilteredRecords(
        kept=of_name.where(F.col("count") > min_count),
        rejected=of_name.where(F.col("count").isNull()).select("line_no"),
    )
