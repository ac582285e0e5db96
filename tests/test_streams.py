"""Streaming jobs: the final state is independent of batch sizes, stops and restarts."""

import contextlib
import io
import os

import pyarrow.parquet as pq
import pytest

from bankpulse import jobs
from bankpulse.plans import changes
from bankpulse.plans.ingest import csv_scan
from bankpulse.session import work_dir
from bankpulse.sources.inputs import read_csv_lines, read_customers, read_updates
from bankpulse.streaming import csv_ingest, updates
from bankpulse.streaming.sources import csv_lines_stream, updates_stream
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows


def _drop_files(table, folder, parts, start, stop):
    """Write slices [start, stop) of ``parts`` (lists of row indices) as Parquet files, in order."""
    os.makedirs(folder, exist_ok=True)
    for i in range(start, stop):
        pq.write_table(table.take(parts[i]), os.path.join(folder, f"part-{i:04d}.parquet"))
        mtime = 1_700_000_000 + i
        os.utime(os.path.join(folder, f"part-{i:04d}.parquet"), (mtime, mtime))


def _feed_parts(data_dir, pieces):
    table = pq.read_table(os.path.join(data_dir, "customer_updates.parquet"))
    order = sorted(range(table.num_rows), key=lambda i: table.column("landed_at")[i].as_py())
    size = -(-len(order) // pieces)
    return table, [order[i : i + size] for i in range(0, len(order), size)]


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


@pytest.fixture(scope="module")
def feed(data_root):
    return f"{data_root}/sf0.001"


def test_updates_per_day_with_restart(spark, feed):
    table, parts = _feed_parts(feed, 6)
    root = work_dir(spark, "t-per-day")
    source = f"{root}/landing"
    _drop_files(table, source, parts, 0, 3)
    _run(updates.start_updates_per_day(updates_stream(spark, source, max_files_per_trigger=1), f"{root}/out", f"{root}/ckpt"))
    _drop_files(table, source, parts, 3, len(parts))
    _run(updates.start_updates_per_day(updates_stream(spark, source, max_files_per_trigger=2), f"{root}/out", f"{root}/ckpt"))
    got = spark_rows(updates.read_updates_per_day(spark, f"{root}/out"))
    want = duck_rows(duck(feed), updates.STREAM_UPDATES_PER_DAY_SQL)
    assert_same_rows(got, want)


def test_customer_state_stream_with_restart(spark, feed):
    table, parts = _feed_parts(feed, 5)
    root = work_dir(spark, "t-state")
    source = f"{root}/landing"
    extract = read_customers(spark, feed)
    _drop_files(table, source, parts, 0, 2)
    args = (f"{root}/state", f"{root}/counts", f"{root}/ckpt")
    _run(updates.start_customer_state(extract, updates_stream(spark, source, max_files_per_trigger=1), *args))
    _drop_files(table, source, parts, 2, len(parts))
    _run(updates.start_customer_state(extract, updates_stream(spark, source, max_files_per_trigger=1), *args))
    # Replaying a batch changes nothing: under its own token it is skipped, and
    # under a fresh one its events are no newer than the stored state.
    last = spark.read.parquet(f"{source}/part-{len(parts) - 1:04d}.parquet")
    updates.apply_batch(last, 1, f"{root}/state", f"{root}/counts", f"{root}/ckpt")
    updates.apply_batch(last, 10_000, f"{root}/state", f"{root}/counts", "another-stream")
    con = duck(feed)
    state = updates.read_current_customers(spark, f"{root}/state").select(*changes.STATE_COLUMNS)
    assert_same_rows(spark_rows(state), duck_rows(con, changes.CUSTOMER_CURRENT_STATE_SQL))
    counts = updates.read_country_counts(spark, f"{root}/counts")
    assert_same_rows(spark_rows(counts), duck_rows(con, updates.STREAM_CURRENT_CUSTOMERS_BY_COUNTRY_SQL))
    batch_state = changes.current_state(extract, read_updates(spark, feed))
    assert state.count() == batch_state.count()


def test_csv_stream_ingest_reads_each_file_once(spark, feed):
    table = pq.read_table(os.path.join(feed, "customer_csv_lines.parquet"))
    names = table.column("file_name").to_pylist()
    files = sorted(set(names))
    by_file = [[i for i, n in enumerate(names) if n == f] for f in files]
    # The second file is delivered again at the end, as a re-delivery would be.
    parts = by_file + [by_file[1]]
    root = work_dir(spark, "t-csv")
    source = f"{root}/landing"
    paths = (f"{root}/bronze", f"{root}/quarantine", f"{root}/log", f"{root}/ckpt")
    _drop_files(table, source, parts, 0, 2)
    _run(csv_ingest.start_csv_ingest(csv_lines_stream(spark, source, max_files_per_trigger=1), *paths))
    _drop_files(table, source, parts, 2, len(parts))
    _run(csv_ingest.start_csv_ingest(csv_lines_stream(spark, source, max_files_per_trigger=2), *paths))
    got = spark_rows(csv_ingest.read_bronze(spark, f"{root}/bronze"))
    want = spark_rows(csv_scan(read_csv_lines(spark, feed)))
    assert_same_rows(got, want)


def test_batch_reads_only_its_customers_buckets(spark, feed):
    root = work_dir(spark, "t-buckets")
    extract = read_customers(spark, feed)
    state = changes.upsert_state_table(extract, read_updates(spark, feed), f"{root}/state", buckets=64)
    assert state.count() > 0
    one_customer = changes.with_state_bucket(extract.limit(1).select("CustomerId"), 64)
    stored = changes.stored_buckets_of(changes.read_state(spark, f"{root}/state"), one_customer)
    printed = io.StringIO()
    with contextlib.redirect_stdout(printed):
        stored.explain("formatted")
    pruned = [line for line in printed.getvalue().splitlines() if line.startswith("PartitionFilters: [isnotnull(_bucket")]
    assert pruned and all(" IN (" in line or " = " in line for line in pruned)
    read_buckets = {r[0] for r in stored.select(changes.BUCKET).distinct().collect()}
    assert len(read_buckets) == 1


def test_state_keeps_the_bucket_count_it_was_written_with(spark, feed):
    root = work_dir(spark, "t-bucket-count")
    extract, feed_rows = read_customers(spark, feed), read_updates(spark, feed)
    changes.upsert_state_table(extract, feed_rows, f"{root}/state", buckets=8)
    assert changes.state_buckets(changes.read_state(spark, f"{root}/state")) == 8
    # A later run with the default count still buckets by the stored count.
    state = changes.upsert_state_table(extract, feed_rows, f"{root}/state")
    assert_same_rows(spark_rows(state.select(*changes.STATE_COLUMNS)),
                     duck_rows(duck(feed), changes.CUSTOMER_CURRENT_STATE_SQL))
    stored = changes.read_state(spark, f"{root}/state")
    assert {r[0] for r in stored.select(changes.BUCKET).distinct().collect()} <= set(range(8))


def test_stream_jobs_read_tables_stored_as_folders(spark, feed, tmp_path):
    for name in ("bank_customers", "customer_updates", "customer_csv_lines"):
        spark.read.parquet(f"{feed}/{name}.parquet").repartition(4).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (jobs.stream_updates_per_day, jobs.stream_customer_upsert, jobs.stream_bronze_ingest):
        assert_same_rows(spark_rows(job(spark, str(tmp_path))), spark_rows(job(spark, feed)))


def test_csv_stream_ingest_takes_files_that_span_batches(spark, feed):
    table = pq.read_table(os.path.join(feed, "customer_csv_lines.parquet"))
    parts = [list(range(k, table.num_rows, 4)) for k in range(4)]
    root = work_dir(spark, "t-csv-span")
    paths = (f"{root}/bronze", f"{root}/quarantine", f"{root}/log", f"{root}/ckpt")
    _drop_files(table, f"{root}/landing", parts + [parts[0]], 0, 2)
    _run(csv_ingest.start_csv_ingest(csv_lines_stream(spark, f"{root}/landing", max_files_per_trigger=1), *paths))
    _drop_files(table, f"{root}/landing", parts + [parts[0]], 2, 5)
    _run(csv_ingest.start_csv_ingest(csv_lines_stream(spark, f"{root}/landing", max_files_per_trigger=1), *paths))
    assert_same_rows(spark_rows(csv_ingest.read_bronze(spark, f"{root}/bronze")), spark_rows(csv_scan(read_csv_lines(spark, feed))))


def test_an_empty_feed_gives_no_days(spark, feed, tmp_path):
    spark.read.parquet(f"{feed}/customer_updates.parquet").limit(0).write.parquet(f"{tmp_path}/customer_updates.parquet")
    assert jobs.stream_updates_per_day(spark, str(tmp_path)).count() == 0
