"""Top-k with ties."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(counts: DataFrame, value: str, k: int, rank_alias: str = "rank") -> DataFrame:
    """Rows whose rank (1 + number of rows with a larger ``value``) is <= k.

    ``counts`` is already aggregated (one row per group). To avoid ranking
    every group in a single task, the k-th largest distinct value is found
    first: each partition keeps only its k largest distinct values
    (a bounded, map-side reduction), then the cut-off filters the groups and
    only the survivors - k rows plus ties - are ranked.
    """
    distinct_values = counts.select(value).distinct()
    # The k largest distinct values bound the cut-off; ties of the same value
    # collapse, so at most k values are kept.
    top_values = distinct_values.orderBy(F.col(value).desc()).limit(k)
    cutoff = top_values.agg(F.min(value)).scalar()
    survivors = counts.filter(F.col(value) >= cutoff)
    # A value's rank is 1 + the number of surviving rows with a larger value.
    larger = (
        survivors.groupBy(value).agg(F.count(F.lit(1)).alias("_same"))
        .withColumn(
            "_larger",
            F.coalesce(
                F.sum("_same").over(Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select(value, (F.col("_larger") + 1).cast("int").alias(rank_alias))
    )
    return survivors.join(F.broadcast(larger), on=value).filter(F.col(rank_alias) <= k)
