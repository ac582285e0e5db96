"""Calendar values of timestamps, computed in UTC whatever the session time zone is."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts="changed_at") -> Column:
    """The UTC calendar date of a timestamp (from its microseconds since the epoch)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / 86_400_000_000).cast("int"))


def utc_month(ts="changed_at") -> Column:
    """The first day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")
