"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankpulse.llm.frames import stored

#: Edges that one task can hold with ease (16 bytes each).
SMALL_GRAPH = 1_000_000


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours (the larger ones, or the smaller ones and itself) to the smallest of them all."""
    down = edges.select("u", "v")
    ways = down.unionByName(down.select(F.col("v").alias("u"), F.col("u").alias("v"))) if larger else down
    least = ways.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    met = ways.join(least, "u")
    if larger:
        out = met.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        out = met.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(least.select("u", F.col("m").alias("v")))
    return out.where("u > v") if larger else out.where("u > v").distinct()


def _label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Components of a small graph: every node takes the smallest label around until none changes."""
    table = pa.Table.from_batches(batches, pa.schema([("u", pa.int64()), ("v", pa.int64())]))
    nodes, ends = np.unique(np.concatenate([table["u"].to_numpy(), table["v"].to_numpy()]), return_inverse=True)
    u, v = np.split(ends, 2)
    labels, before = np.arange(len(nodes)), None
    while before is None or (labels != before).any():
        before = labels
        labels = before.copy()
        least = np.minimum(before[u], before[v])
        for place in (u, v, before[u], before[v]):
            np.minimum.at(labels, place, least)
        labels = labels[labels]
    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[labels])], ["node", "component"])


def components(edges: DataFrame, small: int = SMALL_GRAPH) -> DataFrame:
    """For every node that has an edge to another one: node and component, the smallest node it reaches.

    `edges` has the longs x and y. A graph of at most `small` edges is solved by one task. In a larger
    one, alternating star operations lead to one star per component in a logarithmic number of
    rounds; every round is a pair of joins and is stored. Both give the same result.
    """
    now = stored(edges.select(F.greatest("x", "y").alias("u"), F.least("x", "y").alias("v")).where("u > v").distinct())
    state = F.struct(F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("sum"))
    before, after = None, now.select(state.alias("s")).first()["s"]
    if after["n"] <= small:
        return now.coalesce(1).mapInArrow(_label, "node long, component long")
    while before != after:
        now = stored(_star(_star(now, larger=True), larger=False))
        before, after = after, now.select(state.alias("s")).first()["s"]
    links = now.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return links.unionByName(links.select(F.col("component").alias("node"), "component").distinct())
