"""Readers: CSV files with a declared schema, and raw landed text files as a stream."""

import os

import pyarrow.parquet as pq

from bankpulse.plans.ingest import csv_scan
from bankpulse.session import work_dir
from bankpulse.sources.inputs import read_csv_lines, read_customer_csv, read_customers, write_customer_csv
from bankpulse.streaming import csv_ingest
from bankpulse.streaming.sources import landed_text_stream
from tests.compare import assert_same_rows, spark_rows


def test_csv_round_trip_equals_extract(spark, small_dir):
    extract = read_customers(spark, small_dir)
    path = f"{work_dir(spark, 't-csv-file')}/extract"
    write_customer_csv(extract, path)
    back = read_customer_csv(spark, path)
    assert back.dtypes == extract.dtypes
    # An empty text field reads back as NULL, as the CSV rules define.
    empty_as_null = [tuple(None if v == "" else v for v in r) for r in spark_rows(extract)]
    assert_same_rows(spark_rows(back), empty_as_null)


def test_landed_text_files_stream_into_bronze(spark, small_dir):
    table = pq.read_table(os.path.join(small_dir, "customer_csv_lines.parquet")).to_pylist()
    root = work_dir(spark, "t-landed-text")
    landing = f"{root}/landing".replace("file:", "")
    os.makedirs(landing, exist_ok=True)
    files = {}
    for row in sorted(table, key=lambda r: (r["file_name"], r["line_no"])):
        files.setdefault(row["file_name"], []).append(row["line"])
    for n, (name, lines) in enumerate(sorted(files.items())):
        with open(os.path.join(landing, name), "w", encoding="utf-8", newline="") as handle:
            handle.write("\n".join(lines) + ("\n" if n % 2 else ""))
    query = csv_ingest.start_csv_ingest(
        landed_text_stream(spark, landing, max_files_per_trigger=2),
        f"{root}/bronze", f"{root}/quarantine", f"{root}/log", f"{root}/ckpt",
    )
    query.awaitTermination()
    assert query.exception() is None
    got = spark_rows(csv_ingest.read_bronze(spark, f"{root}/bronze"))
    want = spark_rows(csv_scan(read_csv_lines(spark, small_dir)))
    assert_same_rows(got, want)
