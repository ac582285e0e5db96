"""Streaming jobs over the customer change feed.

* :func:`start_updates_per_day` keeps daily event counts. Redelivered events
  are dropped by a stateful de-duplication on update_id; the daily counts are
  a stateful aggregation without a watermark, so a late event still updates
  its own day. Changed days are added to the result table per batch.
* :func:`start_customer_state` applies the feed to a stored current-state
  table (keyed by CustomerId, with tombstones for deletes) and keeps live
  per-country counts of current and exited customers. Per batch, each
  customer's winning event is merged only if it is newer than the stored one,
  so late events never overwrite newer state; the country counts receive
  +1/-1 deltas for each customer that enters, leaves or changes group.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankpulse.functions.time import utc_date
from bankpulse.plans.changes import (
    BUCKET,
    CUSTOMER_CURRENT_STATE_SQL,
    base_state_rows,
    buckets_for,
    distinct_events,
    fold_state,
    latest_events,
    newer_than_stored,
    newest_rows,
    read_state,
    state_buckets,
    state_rows,
    stored_buckets_of,
    visible,
    with_state_bucket,
)
from bankpulse.sources import tables

# Compact the stored state every this many batches, so reads fold few commits.
COMPACT_EVERY = 20

LATE_AFTER = "INTERVAL 24 HOURS"


def daily_counts(events: DataFrame) -> DataFrame:
    """Per UTC day of changed_at: events, upserts, deletes and late events (landed >= 24h later)."""
    late = F.col("landed_at") >= F.col("changed_at") + F.expr(LATE_AFTER)
    return events.groupBy(utc_date("changed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("op") == "upsert", 1)).alias("upserts"),
        F.count(F.when(F.col("op") == "delete", 1)).alias("deletes"),
        F.count(F.when(late, 1)).alias("late_events"),
    )


def start_updates_per_day(events_stream: DataFrame, result_path: str, checkpoint: str, trigger: dict = None):
    """Start the daily-count stream; returns the StreamingQuery."""
    counts = daily_counts(distinct_events(events_stream))

    def commit(batch: DataFrame, batch_id: int):
        tables.add(batch, result_path, f"{checkpoint}#{batch_id}")
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            tables.overwrite(read_updates_per_day(batch.sparkSession, result_path), result_path)

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(commit)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_updates_per_day(spark, result_path: str) -> DataFrame:
    """The counts stored so far; no rows before the first events.

    A day's counts only grow, so the row with most events is its newest.
    """
    if not tables.exists(spark, result_path):
        return spark.createDataFrame([], "day date, events long, upserts long, deletes long, late_events long")
    counts = F.struct("events", "upserts", "deletes", "late_events")
    return tables.read(spark, result_path).groupBy("day").agg(F.max(counts).alias("_newest")).select("day", "_newest.*")


def _country_deltas(rows: DataFrame, sign: int) -> DataFrame:
    return rows.groupBy("Geography").agg(
        (F.count(F.lit(1)) * sign).alias("customers"),
        (F.count(F.when(F.col("Exited") == 1, 1)) * sign).alias("exited"),
    )


def init_customer_state(extract: DataFrame, state_path: str, counts_path: str, buckets: int = None) -> None:
    """Store the extract's latest records as the base state and its country counts (first run only)."""
    spark = extract.sparkSession
    if not tables.exists(spark, state_path):
        base = with_state_bucket(base_state_rows(extract), buckets or buckets_for(extract))
        tables.overwrite(base, state_path, partitioned_by=BUCKET)
    if not tables.exists(spark, counts_path):
        tables.overwrite(_country_deltas(visible(read_state(spark, state_path)), 1), counts_path)


def apply_batch(batch: DataFrame, batch_id: int, state_path: str, counts_path: str, stream: str = "") -> None:
    """Merge one batch of events into the state and the country counts, at most once.

    Additions are named for ``stream`` (the checkpoint location) and the batch
    id, so a replay of the same batch by the same stream is skipped.
    """
    spark = batch.sparkSession
    rows = tables.read(spark, state_path)
    candidates = with_state_bucket(state_rows(latest_events(batch)), state_buckets(rows)).persist()
    stored = stored_buckets_of(rows, candidates)
    changed = newer_than_stored(candidates, stored).persist()
    try:
        before = visible(newest_rows(stored.join(changed.select("CustomerId"), on="CustomerId", how="left_semi").select(*stored.columns)))
        after = visible(changed)
        deltas = _country_deltas(before, -1).unionByName(_country_deltas(after, 1))
        tables.add(deltas, counts_path, f"{stream}#counts-{batch_id}")
        tables.add(changed, state_path, f"{stream}#state-{batch_id}", partitioned_by=BUCKET)
    finally:
        changed.unpersist()
        candidates.unpersist()
    if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
        fold_state(spark, state_path)
        tables.compact(spark, counts_path)


def start_customer_state(extract: DataFrame, events_stream: DataFrame, state_path: str, counts_path: str,
                         checkpoint: str, trigger: dict = None):
    """Start applying the feed to the stored state; returns the StreamingQuery."""
    init_customer_state(extract, state_path, counts_path)
    return (
        events_stream.writeStream.foreachBatch(lambda b, i: apply_batch(b, i, state_path, counts_path, checkpoint))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_current_customers(spark, state_path: str) -> DataFrame:
    """Current customers from the stored state (tombstones removed)."""
    return visible(read_state(spark, state_path))


def read_country_counts(spark, counts_path: str) -> DataFrame:
    """Current and exited customers per country, summed from the stored deltas."""
    return (
        tables.read(spark, counts_path)
        .groupBy("Geography")
        .agg(F.sum("customers").cast("long").alias("customers"), F.sum("exited").cast("long").alias("exited"))
        .filter(F.col("customers") != 0)
    )


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

STREAM_UPDATES_PER_DAY_SQL = """WITH u AS (SELECT DISTINCT * FROM customer_updates)
SELECT CAST(changed_at AS DATE) AS day, count(*) AS events,
       count(*) FILTER (WHERE op = 'upsert') AS upserts, count(*) FILTER (WHERE op = 'delete') AS deletes,
       count(*) FILTER (WHERE landed_at >= changed_at + INTERVAL 24 HOURS) AS late_events
FROM u GROUP BY 1"""


def _by_country_sql():
    return f"""WITH c AS ({CUSTOMER_CURRENT_STATE_SQL})
SELECT Geography, count(*) AS customers, count(*) FILTER (WHERE Exited = 1) AS exited FROM c GROUP BY Geography"""


STREAM_CURRENT_CUSTOMERS_BY_COUNTRY_SQL = _by_country_sql()
