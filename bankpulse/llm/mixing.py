"""Mixing sources to target weights with weighted fair queueing.

Every source gets a target number of words. Its documents, in a shuffled order that depends
only on their ids, are served one after the other and, where the target exceeds the source,
a second time. A served document finishes at the virtual time (words of its source served so
far) / (target of its source). Sorted by that time, the sources are interleaved in proportion
to their targets, and since the targets add up to the total budget, the budget is spent
exactly at time 1: there the queue is cut, within a document if need be.

Only DataFrame functions are used. Running sums are taken in two steps, over slices of a
source and within each slice, so that no source has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankpulse.llm.frames import WORD, boxed, read_table, stored, unboxed

ADDED = ("size", "source_size", "target", "taken", "finish_time")
SLICES = 1024


def source_targets(sizes: DataFrame, weights: Sequence[float], budget_share: float, most_passes: int) -> DataFrame:
    """Source, its size and its target, one row per source.

    `sizes` has `source` and `size` (several rows a source are added up). The sources in order
    of their names' code points, NULL last, take the weights in turn. They share `budget_share`
    times all words by weight; a target stops at `most_passes` times its source, and what is
    above goes to the others by weight. The ordered windows see one row per source only.
    """
    if budget_share > most_passes:
        raise ValueError("the budget exceeds what all sources give in the allowed passes")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight)
        .withColumn("most", (F.col("source_size") * most_passes).cast("double"))
    )
    # Sources fill up in order of most/weight. With the first k full, the others' common level is what
    # is left over their weights; the first source that this level does not fill ends the search.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("place"))
    everything = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * budget_share - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = sources.withColumn("level", left / weight_left).withColumn("open", F.col("level") * F.col("weight") < F.col("most"))
    level = F.min(F.when(F.col("open"), F.struct(F.col("most") / F.col("weight"), "place", "level"))).over(everything)["level"]
    target = F.least(F.col("most"), F.coalesce(level * F.col("weight"), F.col("most")))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), budget_share: float = 1.5, most_passes: int = 2, seed: int = 42
) -> DataFrame:
    """Every document with the number of its words that the mix takes, in the order of the mix.

    `docs` needs doc_id, source and size (words); other columns stay, but for those named like an
    added one. Adds source_size, target, taken (words, repeats counted) and finish_time, the
    virtual time at which the document's first service ends (NULL if the source has no target).
    A source's taken words add up to its target without the fraction. Documents of size 0 or NULL
    are taken with 0 words; NULL sources are one source; repeated rows are separate documents.
    """
    shuffle = F.xxhash64(F.col("doc_id"), F.lit(seed))
    rows = boxed(docs, "doc_id", "source", "size").select(
        "row",
        "doc_id",
        "source",
        F.coalesce(F.col("size").cast("long"), F.lit(0)).alias("size"),
        shuffle.alias("_shuffle"),
        F.pmod(shuffle, F.lit(SLICES)).alias("_slice"),
    )
    slices = stored(rows.groupBy("source", "_slice").agg(F.sum("size").alias("size")))
    targets = source_targets(slices, weights, budget_share, most_passes)
    earlier = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(
        F.col("source").alias("_source"), F.col("_slice").alias("_of"), F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("_offset")
    ).join(targets, F.col("_source").eqNullSafe(F.col("source"))).drop("source")
    within = Window.partitionBy("source", "_slice").orderBy("_shuffle", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    served = rows.withColumn("_within", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("_of"))
    )
    begin = F.col("_offset") + F.col("_within")
    taken = sum(
        F.least(F.greatest(F.floor("target") - begin - F.col("source_size") * k, F.lit(0)), F.col("size")) for k in range(most_passes)
    )
    finish = (begin + F.col("size")) / F.when(F.col("target") > 0, F.col("target"))
    mixed = served.select("row", "size", "source_size", "target", taken.cast("long").alias("taken"), finish.alias("finish_time"))
    return unboxed(mixed, *ADDED).orderBy("finish_time", "doc_id")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of all documents takes from each: sources weighted 3, 1, 2 in turn, 150 % of all words."""
    docs = read_table(spark, data_dir, "documents")
    sizes = stored(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    return mix_sources(sizes).select("doc_id", "size", "source_size", "target", "taken", "finish_time")
