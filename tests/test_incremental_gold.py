"""Incremental gold refresh: KPIs kept by deltas equal a full recomputation over the final state."""

import os

import pyarrow.parquet as pq
import pytest

from bankpulse.plans import changes, incremental, kpis, pipeline
from bankpulse.session import work_dir
from bankpulse.sources.inputs import read_customers, read_updates
from bankpulse.streaming import gold_refresh
from bankpulse.streaming.sources import updates_stream
from tests.compare import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def refreshed(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    feed = pq.read_table(os.path.join(data_dir, "customer_updates.parquet"))
    order = sorted(range(feed.num_rows), key=lambda i: feed.column("landed_at")[i].as_py())
    root = work_dir(spark, "t-incremental")
    landing = f"{root}/landing".replace("file:", "")
    os.makedirs(landing, exist_ok=True)
    size = -(-len(order) // 4)
    for n, start in enumerate(range(0, len(order), size)):
        pq.write_table(feed.take(order[start : start + size]), os.path.join(landing, f"part-{n}.parquet"))
        os.utime(os.path.join(landing, f"part-{n}.parquet"), (1_700_000_000 + n,) * 2)
    extract = read_customers(spark, data_dir)
    query = gold_refresh.start_gold_refresh(
        extract, updates_stream(spark, landing, max_files_per_trigger=1), f"{root}/state", f"{root}/deltas", f"{root}/ckpt"
    )
    query.awaitTermination()
    assert query.exception() is None
    manifest = {r["table_name"]: r["row_count"] for r in
                gold_refresh.publish_gold(spark, f"{root}/state", f"{root}/deltas", f"{root}/gold").collect()}
    expected_state = changes.silver_state(changes.current_state(extract, read_updates(spark, data_dir)))
    return root, manifest, expected_state


def test_state_equals_batch_current_state(spark, refreshed):
    root, _, expected_state = refreshed
    stored = gold_refresh._current(changes.read_state(spark, f"{root}/state")).select(*expected_state.columns)
    assert_same_rows(spark_rows(stored), spark_rows(expected_state))


@pytest.mark.parametrize("n,name", list(enumerate([n for n, _ in kpis.KPIS], start=1)))
def test_gold_table_equals_recomputation(spark, refreshed, n, name):
    root, manifest, expected_state = refreshed
    if name in incremental.COUNTS or name in incremental.MEANS or name == "overall_means":
        # The delta-maintained table must equal the plain KPI over the final state.
        direct = getattr(kpis, name)(expected_state)
    else:
        direct = dict(incremental.gold_from_state(expected_state, incremental.kpi_deltas(expected_state, 1)))[name]
    stored = pipeline.read_released(spark, f"{root}/gold", f"gold_kpi_{n}")
    assert manifest[f"gold_kpi_{n}"] == stored.count()
    assert_same_rows(spark_rows(stored.select(*direct.columns)), spark_rows(direct))
