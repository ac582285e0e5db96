"""Merging into the stored state, folding it and publishing from it move its rows no more than needed."""

import pytest
from pyspark.sql import functions as F

from bankpulse.plans import changes, incremental
from bankpulse.session import work_dir
from bankpulse.sources import tables
from bankpulse.sources.inputs import read_customers, read_updates
from bankpulse.streaming import gold_refresh
from tests.compare import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def feed(spark, small_dir):
    return read_customers(spark, small_dir), read_updates(spark, small_dir)


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_merges_compare_with_stored_rows_as_they_are(spark, feed, monkeypatch):
    extract, updates = feed
    path = f"{work_dir(spark, 't-merge')}/state"
    compared = []
    newer = changes.newer_than_stored
    monkeypatch.setattr(changes, "newer_than_stored", lambda rows, stored: compared.append(stored) or newer(rows, stored))
    for part in (1, 0, 1):
        changes.upsert_state_table(extract, updates.filter(F.col("update_id") % 2 == part), path)
    assert all("Aggregate" not in _plan(stored) for stored in compared)
    got = changes.visible(changes.read_state(spark, path))
    assert_same_rows(spark_rows(got), spark_rows(changes.current_state(extract, updates)))


def test_fold_moves_rows_once_and_buckets_grow_with_the_state(spark, feed, monkeypatch):
    extract, updates = feed
    path = f"{work_dir(spark, 't-fold')}/state"
    want = spark_rows(changes.upsert_state_table(extract, updates, path, buckets=2))
    written = []
    overwrite = tables.overwrite
    monkeypatch.setattr(tables, "overwrite", lambda df, *args, **how: written.append((df, how)) or overwrite(df, *args, **how))
    monkeypatch.setattr(changes, "ROWS_PER_BUCKET", tables.read(spark, path).count() // 4)
    assert changes.fold_state(spark, path) and not changes.fold_state(spark, path)
    [(rows, how)] = written
    assert how["gathered"] and rows._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    folded = changes.read_state(spark, path)
    assert changes.state_buckets(folded) == 5
    assert len(folded.inputFiles()) == 5
    assert_same_rows(spark_rows(changes.visible(folded)), want)


def test_gold_tables_are_read_from_a_state_with_its_changes_applied(spark, feed, monkeypatch):
    extract, updates = feed
    root = work_dir(spark, "t-publish-state")
    paths = f"{root}/state", f"{root}/deltas"
    gold_refresh.init_gold_state(extract, *paths)
    gold_refresh.apply_batch(updates, 0, *paths)
    states = []
    build = incremental.gold_from_state
    monkeypatch.setattr(incremental, "gold_from_state", lambda state, deltas: states.append(state) or build(state, deltas))
    assert gold_refresh.publish_gold(spark, *paths, f"{root}/gold").count() == 34
    assert "Aggregate" not in _plan(states[0])
    assert states[0].count() == changes.current_state(extract, updates).count()
