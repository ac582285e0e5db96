"""Incremental gold refresh driven by the change feed.

Each batch merges the changed customers into a stored current-state table
(cleaned like silver, tombstones for deletes) and appends the grouped-KPI
deltas of those customers (old row -1, new row +1). After the stream has
caught up, :func:`publish_gold` writes the 34 gold tables: grouped KPIs from
the summed deltas, row KPIs and whole-table statistics from the state table.
"""

from pyspark.sql import DataFrame

from bankpulse.functions.banding import age_group
from bankpulse.functions.text import clean_surname
from bankpulse.plans import incremental
from bankpulse.plans.changes import (
    BUCKET,
    base_state_rows,
    buckets_for,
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
from bankpulse.plans.gold_rows import ROW_KPIS
from bankpulse.plans.kpis import ORDERED_KPIS, gold_table_name
from bankpulse.plans.pipeline import sized_for_writing, write_lists, write_release
from bankpulse.sources import tables

COMPACT_EVERY = 20


def _silver_shaped(state: DataFrame) -> DataFrame:
    return state.withColumn("Surname", clean_surname("Surname")).withColumn("Age_Group", age_group("Age"))


def _current(state: DataFrame) -> DataFrame:
    return visible(state).drop("last_update_id", "last_changed_at")


def init_gold_state(extract: DataFrame, state_path: str, deltas_path: str) -> None:
    spark = extract.sparkSession
    if not tables.exists(spark, state_path):
        base = with_state_bucket(_silver_shaped(base_state_rows(extract)), buckets_for(extract))
        tables.overwrite(base, state_path, partitioned_by=BUCKET)
    if not tables.exists(spark, deltas_path):
        tables.overwrite(incremental.kpi_deltas(_current(read_state(spark, state_path)), 1), deltas_path)


def apply_batch(batch: DataFrame, batch_id: int, state_path: str, deltas_path: str, stream: str = "") -> None:
    """Merge one batch into the state and append its KPI deltas, each at most once.

    Additions are named for ``stream`` (the checkpoint location) and the batch id.
    """
    spark = batch.sparkSession
    rows = tables.read(spark, state_path)
    candidates = with_state_bucket(_silver_shaped(state_rows(latest_events(batch))), state_buckets(rows)).persist()
    stored = stored_buckets_of(rows, candidates)
    changed = newer_than_stored(candidates, stored).persist()
    try:
        before = _current(newest_rows(stored.join(changed.select("CustomerId"), on="CustomerId", how="left_semi").select(*stored.columns)))
        deltas = incremental.kpi_deltas(before, -1).unionByName(incremental.kpi_deltas(_current(changed), 1))
        tables.add(deltas, deltas_path, f"{stream}#deltas-{batch_id}")
        tables.add(changed, state_path, f"{stream}#state-{batch_id}", partitioned_by=BUCKET)
    finally:
        changed.unpersist()
        candidates.unpersist()
    if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
        fold_state(spark, state_path)
        tables.compact(spark, deltas_path)


def start_gold_refresh(extract: DataFrame, events_stream: DataFrame, state_path: str, deltas_path: str,
                       checkpoint: str, trigger: dict = None):
    """Start the stream that keeps state and deltas current; returns the StreamingQuery."""
    init_gold_state(extract, state_path, deltas_path)
    return (
        events_stream.writeStream.foreachBatch(lambda b, i: apply_batch(b, i, state_path, deltas_path, checkpoint))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def publish_gold(spark, state_path: str, deltas_path: str, gold_root: str, parallelism: int = 8) -> DataFrame:
    """Write the 34 gold tables from the current state and deltas; returns (table_name, row_count).

    Changes merged since the last fold are applied once, into a copy of the state that all tables are
    read from. The KPIs that list customers in no particular order come from one pass over it.
    """
    state = _current(read_state(spark, state_path))
    if len(tables.current_folders(spark, state_path)) > 1:
        copy = f"{state_path}-published"
        tables.overwrite(state, copy)
        tables.remove_superseded(spark, copy)
        state = tables.read(spark, copy)
    release = tables.new_folder(gold_root)
    unordered = [name for name in ROW_KPIS if name not in ORDERED_KPIS]
    results = write_lists(state, release, unordered)
    for n, (name, df) in enumerate(incremental.gold_from_state(state, tables.read(spark, deltas_path)), start=1):
        if name not in unordered:
            results[gold_table_name(n)] = sized_for_writing(df, name in ORDERED_KPIS)
    return write_release(spark, release, results, parallelism)
