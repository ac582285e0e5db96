"""Per-key ordered scans (next value, previous value, minimum of later rows) that tolerate hot keys.

A window partitioned by key sends all rows of one key to one task, so a key
holding a large share of the rows becomes a straggler. Here a key's rows are
cut into time buckets (the ordering timestamp rounded down to a bucket
width) and every scan runs in two levels:

1. inside each (key, bucket) partition - these spread over all tasks even
   for a hot key;
2. across the buckets of a key, over one summary row per (key, bucket),
   which is small: a key has at most (time span / bucket width) buckets.

Results are joined back on (key, bucket). Buckets are monotone in the
ordering, so "later in the bucket, else a later bucket" is exact.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
HOUR_MICROS = 3_600_000_000


def with_buckets(rows: DataFrame, ts: str, width_micros: int = HOUR_MICROS) -> DataFrame:
    """Add the time bucket of ``ts`` (microseconds since the epoch, floored to the width)."""
    return rows.withColumn(BUCKET, F.expr(f"floor(unix_micros({ts}) / {width_micros})"))


def in_bucket(key: str, order: list) -> Window:
    return Window.partitionBy(key, BUCKET).orderBy(*order)


def across_buckets(key: str) -> Window:
    return Window.partitionBy(key).orderBy(BUCKET)


def next_value(rows: DataFrame, key: str, order: list, value: str, alias: str) -> DataFrame:
    """``alias`` = ``value`` of the next row of the same key in ``order`` (NULL for the last).

    ``rows`` must carry the bucket column; the first element of ``order`` is
    the bucketed timestamp and determines the bucket's first row together
    with the rest of ``order``.
    """
    first_of_bucket = rows.groupBy(key, BUCKET).agg(
        F.min_by(F.col(value), F.struct(*order)).alias("_first")
    )
    next_bucket_first = first_of_bucket.select(
        key, BUCKET, F.lead("_first").over(across_buckets(key)).alias("_next_bucket")
    )
    local = rows.withColumn("_next_local", F.lead(value).over(in_bucket(key, order)))
    has_local = F.lead(F.lit(1)).over(in_bucket(key, order)).isNotNull()
    local = local.withColumn("_has_local", has_local)
    joined = local.join(next_bucket_first, on=[key, BUCKET], how="left")
    result = F.when(F.col("_has_local"), F.col("_next_local")).otherwise(F.col("_next_bucket"))
    return joined.withColumn(alias, result).drop("_next_local", "_next_bucket", "_has_local")


def previous_row(rows: DataFrame, key: str, order: list, fields: list, alias: str) -> DataFrame:
    """``alias`` = struct of ``fields`` of the previous row of the same key (NULL for the first)."""
    last_of_bucket = rows.groupBy(key, BUCKET).agg(
        F.max_by(F.struct(*fields), F.struct(*order)).alias("_last")
    )
    prev_bucket_last = last_of_bucket.select(
        key, BUCKET, F.lag("_last").over(across_buckets(key)).alias("_prev_bucket")
    )
    w = in_bucket(key, order)
    local = rows.withColumn("_prev_local", F.lag(F.struct(*fields)).over(w)).withColumn(
        "_has_local", F.lag(F.lit(1)).over(w).isNotNull()
    )
    joined = local.join(prev_bucket_last, on=[key, BUCKET], how="left")
    result = F.when(F.col("_has_local"), F.col("_prev_local")).otherwise(F.col("_prev_bucket"))
    return joined.withColumn(alias, result).drop("_prev_local", "_prev_bucket", "_has_local")


def min_of_later(rows: DataFrame, key: str, order: list, value: str, alias: str) -> DataFrame:
    """``alias`` = minimum of ``value`` over the later rows of the same key (NULL if none).

    Rows are scanned from last to first, so that each minimum extends the one before it.
    """
    before = (Window.unboundedPreceding, -1)
    from_last = Window.partitionBy(key, BUCKET).orderBy(*[F.col(c).desc() for c in order]).rowsBetween(*before)
    from_last_bucket = Window.partitionBy(key).orderBy(F.col(BUCKET).desc()).rowsBetween(*before)
    later_buckets = rows.groupBy(key, BUCKET).agg(F.min(value).alias("_bmin")).select(
        key, BUCKET, F.min("_bmin").over(from_last_bucket).alias("_later_buckets")
    )
    local = rows.withColumn("_later_local", F.min(value).over(from_last))
    joined = local.join(later_buckets, on=[key, BUCKET], how="left")
    return joined.withColumn(alias, F.least(F.col("_later_local"), F.col("_later_buckets"))).drop(
        "_later_local", "_later_buckets"
    )
