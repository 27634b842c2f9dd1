"""Calendar dates that do not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(instant: Column) -> Column:
    """The date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def utc_instant(local: Column) -> Column:
    """The instant of a timestamp without time zone that is meant as UTC."""
    return F.concat(local.cast("string"), F.lit("+00:00")).cast("timestamp")
