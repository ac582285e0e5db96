"""Customer activity over any range of days, answered from one stored summary per day.

A day's summary holds two mergeable sketches: one of the customers that changed, one of the balances
reported. Their size doesn't follow the number of events, so a range costs the same on any feed.
Redelivered events count once, and a late event changes only the summary of its own day.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankpulse.functions.time import utc_date
from bankpulse.plans.changes import distinct_events
from bankpulse.sources import tables

#: Sizes of the sketches: about 0.8 % standard error for customers and 0.3 % of rank for balances.
CUSTOMER_BITS = 14
BALANCE_ITEMS = 1600
RANGES = (7, 30, 90)


def day_summaries(updates: DataFrame) -> DataFrame:
    """Per UTC day of changed_at: number of events, and the sketches customers and balances (NULL without a balance)."""
    return distinct_events(updates).groupBy(utc_date("changed_at").alias("day")).agg(
        F.count("*").alias("events"),
        F.hll_sketch_agg("CustomerId", CUSTOMER_BITS).alias("customers"),
        F.when(F.count("Balance") > 0, F.kll_sketch_agg_double("Balance", BALANCE_ITEMS)).alias("balances"),
    )


def read_summaries(spark, path: str) -> DataFrame:
    """The newest summary of each day. A day's events only grow, so it is the one with most events."""
    newest = F.max_by(F.struct("events", "customers", "balances"), "events")
    return tables.read(spark, path).groupBy("day").agg(newest.alias("_newest")).select("day", "_newest.*")


def store_summaries(updates: DataFrame, path: str, batch: str) -> None:
    """Bring the stored summaries up to date with the feed: only days that have gained events are summarised, once for each `batch`."""
    spark = updates.sparkSession
    if tables.exists(spark, path):
        counts = distinct_events(updates).groupBy(utc_date("changed_at").alias("day")).agg(F.count("*").alias("events"))
        gained = counts.join(read_summaries(spark, path).select("day", "events"), ["day", "events"], "left_anti").select("day")
        updates = updates.withColumn("day", utc_date("changed_at")).join(F.broadcast(gained), "day", "left_semi")
    tables.add(day_summaries(updates), path, batch)


def _merged(window) -> list:
    """Running merges of both sketches; NULL where there is none yet, since an empty sketch would bring its own, smaller size."""
    merges = {"customers": F.hll_union_agg("customers"), "balances": F.kll_merge_agg_double("balances", BALANCE_ITEMS)}
    return [F.when(F.count(name).over(window) > 0, merge.over(window)).alias(name) for name, merge in merges.items()]


def activity(summaries: DataFrame, ranges: Iterable[int] = RANGES) -> DataFrame:
    """Changed customers and balance quartiles of the `days` dates up to each last_day, from the first to the last day summarised.

    The days are cut into blocks as long as the range. Every range then consists of the end of one
    block and the beginning of the next, so it merges two running sketches, not one for each day.
    """
    return reduce(DataFrame.unionByName, [_activity(summaries, length) for length in ranges])


def _activity(summaries: DataFrame, length: int) -> DataFrame:
    span = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    # The first ranges begin before the first day.
    calendar = span.select("first", F.explode(F.sequence(F.date_sub("first", length - 1), "last")).alias("day"))
    blocks = calendar.join(summaries, "day", "left").withColumn("n", F.unix_date("day")).withColumn("block", F.floor(F.col("n") / length))
    beginning = blocks.select("first", "day", "n", *_merged(Window.partitionBy("block").orderBy("n"))).where("day >= first")
    # The end of the block before, for the day on which it completes a range; a whole block is a range by itself.
    end = blocks.where(F.col("n") % length != 0).select((F.col("n") + length - 1).alias("n"), *_merged(Window.partitionBy("block").orderBy(F.col("n").desc())))
    both = beginning.alias("b").join(end.alias("e"), "n", "left")
    customers = F.coalesce(F.hll_union("b.customers", "e.customers"), "b.customers", "e.customers")
    balances = F.coalesce(F.kll_sketch_merge_double("b.balances", "e.balances"), "b.balances", "e.balances")
    ranges = both.select("day", customers.alias("customers"), balances.alias("balances"))
    filled = F.kll_sketch_get_n_double("balances") > 0
    quartile = lambda q: F.when(filled, F.kll_sketch_get_quantile_double("balances", F.lit(q)))
    return ranges.select(
        F.col("day").alias("last_day"),
        F.lit(length).alias("days"),
        F.coalesce(F.hll_sketch_estimate("customers"), F.lit(0)).cast("long").alias("customers"),
        quartile(0.25).alias("p25"),
        quartile(0.5).alias("p50"),
        quartile(0.75).alias("p75"),
    )
