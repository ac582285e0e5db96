"""Connected groups of rows that pairwise links hold together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankpulse.session import work_dir
from bankpulse.sources import tables


def connected_groups(links: DataFrame) -> DataFrame:
    """For every number in `links` (columns a and b): member, and group, the smallest number it is connected to.

    Each round gives a member the smallest group around it and then that group's own group, so the
    rounds follow the logarithm of the longest chain. Every round is a written table: a checkpoint would keep
    what Spark has inferred about the columns, and planning would slow down from round to round.
    """
    spark, path = links.sparkSession, work_dir(links.sparkSession, "groups")
    written = lambda rows: spark.read.parquet(tables.overwrite(rows, path))
    links = links.select("a", "b").where("a != b")
    ways = written(links.union(links.select("b", "a")).distinct())
    groups = written(ways.groupBy(F.col("a").alias("member")).agg(F.min("b").alias("b")).select("member", F.least("member", "b").alias("group")))
    while True:
        around = ways.join(groups, ways.b == groups.member).groupBy("a").agg(F.min("group").alias("near"))
        nearer = groups.join(around, groups.member == around.a).select("member", F.col("group").alias("old"), F.least("group", "near").alias("via"))
        own = groups.select(F.col("member").alias("via"), F.col("group").alias("next"))
        moved = written(nearer.join(own, "via").select("member", "old", F.least("via", "next").alias("group")))
        groups = moved.select("member", "group")
        if moved.where("old != group").isEmpty():
            return groups
