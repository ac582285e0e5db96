"""Change-feed jobs on a made-up feed where one customer holds most events.

The hot customer's events span several hourly buckets with many events per
bucket, ties on changed_at, deletes and redelivered copies, so both levels of
the bucketed scans are exercised. Results are compared with the reference SQL
run on DuckDB over the same rows.
"""

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bankpulse import jobs
from bankpulse.plans import changes
from bankpulse.schema import EXTRACT_COLUMNS
from bankpulse.session import work_dir
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows

UTC = dt.timezone.utc


def _record(rng):
    return {
        "Surname": rng.choice(["Varnholt", "M?ller", None, "Lee"]),
        "CreditScore": rng.randint(350, 850),
        "Geography": rng.choice(["France", "Spain", None]),
        "Gender": rng.choice(["Male", "Female"]),
        "Age": rng.randint(18, 90),
        "Tenure": rng.randint(0, 10),
        "Balance": round(rng.random() * 1000, 2),
        "NumOfProducts": rng.randint(1, 4),
        "HasCrCard": rng.randint(0, 1),
        "IsActiveMember": rng.randint(0, 1),
        "EstimatedSalary": round(rng.random() * 100000 + 1, 2),
        "Exited": rng.choice([0, 1, None]),
    }


@pytest.fixture(scope="module")
def feed_dir(spark):
    rng = random.Random(7)
    start = dt.datetime(2025, 3, 1, tzinfo=UTC)
    events, update_id = [], 0
    for customer, count in ((1, 400), (2, 5), (3, 3)):
        for _ in range(count):
            update_id += 1
            changed = start + dt.timedelta(seconds=rng.randint(0, 5 * 3600) // 30 * 30)
            landed = changed + dt.timedelta(seconds=rng.randint(0, 7200))
            op = "delete" if rng.random() < 0.1 else "upsert"
            attrs = _record(rng) if op == "upsert" else {k: None for k in _record(rng)}
            events.append({"update_id": update_id, "CustomerId": customer, "op": op, "changed_at": changed,
                           "landed_at": landed, **attrs})
    events += [dict(e) for e in rng.sample(events, 20)]
    extract = []
    for row_number, customer in enumerate([1, 1, 2, 4], start=1):
        extract.append({"RowNumber": row_number, "CustomerId": customer, **_record(rng)})
    folder = work_dir(spark, "t-hot").replace("file:", "")
    os.makedirs(folder, exist_ok=True)
    ts = pa.timestamp("us", tz="UTC")
    feed_schema = pa.schema(
        [("update_id", pa.int64()), ("CustomerId", pa.int64()), ("op", pa.string()), ("changed_at", ts),
         ("landed_at", ts), ("Surname", pa.string()), ("CreditScore", pa.int32()), ("Geography", pa.string()),
         ("Gender", pa.string()), ("Age", pa.int32()), ("Tenure", pa.int32()), ("Balance", pa.float64()),
         ("NumOfProducts", pa.int32()), ("HasCrCard", pa.int32()), ("IsActiveMember", pa.int32()),
         ("EstimatedSalary", pa.float64()), ("Exited", pa.int32())]
    )
    pq.write_table(pa.Table.from_pylist(events, feed_schema), os.path.join(folder, "customer_updates.parquet"))
    extract_schema = pa.schema([("RowNumber", pa.int64()), ("CustomerId", pa.int64())] + [
        feed_schema.field(c) for c in EXTRACT_COLUMNS[2:]
    ])
    pq.write_table(pa.Table.from_pylist(extract, extract_schema), os.path.join(folder, "bank_customers.parquet"))
    return folder


@pytest.mark.parametrize(
    "name,sql",
    [
        ("customer_history", changes.CUSTOMER_HISTORY_SQL),
        ("late_updates", changes.LATE_UPDATES_SQL),
        ("churn_events", changes.CHURN_EVENTS_SQL),
        ("customer_current_state", changes.CUSTOMER_CURRENT_STATE_SQL),
        ("redelivered_updates", changes.REDELIVERED_UPDATES_SQL),
    ],
)
def test_hot_customer_matches_reference_sql(spark, feed_dir, name, sql):
    got = spark_rows(getattr(jobs, name)(spark, feed_dir))
    want = duck_rows(duck(feed_dir), sql)
    assert want
    assert_same_rows(got, want)
