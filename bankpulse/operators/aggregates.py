"""Grouped counts, exact grouped means, ranges and ratios.

All of these aggregate with partial (map-side) aggregation, so a hot key is
reduced to one row per task before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankpulse.functions.stats import rounded_mean, scaled_sum


def count_by(df: DataFrame, key: str, alias: str = "count") -> DataFrame:
    """Number of rows per distinct key value; a NULL key is its own group."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(alias))


def rounded_means_by(df: DataFrame, key: str, column: str, alias: str, decimals: int = 0, digits: int = 2) -> DataFrame:
    """Exact mean of ``column`` per key, rounded half up to ``digits`` places."""
    return (
        df.groupBy(key)
        .agg(scaled_sum(column, decimals).alias("_sum"), F.count(column).alias("_n"))
        .select(key, rounded_mean("_sum", "_n", decimals, digits).alias(alias))
    )


def range_of(df: DataFrame, column: str, low_alias: str, high_alias: str) -> DataFrame:
    """One row: the smallest and largest non-NULL value (NULLs for no values)."""
    return df.agg(F.min(column).alias(low_alias), F.max(column).alias(high_alias))


def spread_ratio(df: DataFrame, column: str, alias: str = "value") -> DataFrame:
    """One row: max / min of ``column`` as a 32-bit float; NULL if min is 0 or absent."""
    return df.agg(F.try_divide(F.max(column), F.min(column)).cast("float").alias(alias))
