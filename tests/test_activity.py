"""Activity of day ranges against counting the events themselves."""

from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from bankpulse.plans.activity import activity, read_summaries, store_summaries
from bankpulse.sources import tables
from bankpulse.sources.inputs import read_updates


def check(rows, events):
    """`events`: distinct (day, CustomerId, Balance)."""
    by_day = defaultdict(list)
    for day, customer, balance in events:
        by_day[day].append((customer, balance))
    first, last = min(by_day), max(by_day)
    assert len(rows) == 3 * ((last - first).days + 1) == len({(r["last_day"], r["days"]) for r in rows})
    for row in rows:
        own = [e for k in range(row["days"]) for e in by_day.get(row["last_day"] - timedelta(days=k), [])]
        customers = len({c for c, _ in own})
        assert abs(row["customers"] - customers) <= max(1, 0.05 * customers)
        balances = [b for _, b in own if b is not None]
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            if not balances:
                assert row[name] is None
                continue
            assert row[name] in balances
            assert sum(b < row[name] for b in balances) <= (q + 0.01) * len(balances)
            assert sum(b <= row[name] for b in balances) >= (q - 0.01) * len(balances)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_ranges_match_the_events_and_late_ones_change_only_their_day(spark, data_root, tmp_path, scale):
    updates = read_updates(spark, f"{data_root}/{scale}")
    middle = updates.agg(F.expr("timestamp_micros(CAST(avg(unix_micros(landed_at)) AS LONG))")).first()[0]
    path = str(tmp_path / "summaries")
    store_summaries(updates.where(F.col("landed_at") < middle), path, "first")
    before = {r["day"]: r["events"] for r in read_summaries(spark, path).collect()}
    for _ in range(2):
        store_summaries(updates, path, "second")
    now = {r["day"]: r["events"] for r in read_summaries(spark, path).collect()}
    assert tables.read(spark, path).count() == len(before) + sum(before.get(day) != n for day, n in now.items())
    events = updates.dropDuplicates(["update_id"]).selectExpr("date(changed_at) AS day", "CustomerId", "Balance").collect()
    check(activity(read_summaries(spark, path)).collect(), events)


def test_gaps_and_an_empty_feed(spark, tmp_path):
    rows = "update_id long, CustomerId long, changed_at string, Balance double"
    feed = spark.createDataFrame([(1, 1, "2025-01-01", None), (2, 2, "2025-01-20", 5.0), (2, 2, "2025-01-20", 5.0)], rows).withColumn("changed_at", F.to_timestamp("changed_at"))
    store_summaries(feed, f"{tmp_path}/gap", "all")
    found = {(r["last_day"].day, r["days"]): tuple(r)[2:] for r in activity(read_summaries(spark, f"{tmp_path}/gap")).collect()}
    assert len(found) == 60
    assert found[7, 7] == (1, None, None, None) and found[8, 7] == (0, None, None, None) and found[20, 30] == (2, 5.0, 5.0, 5.0)
    store_summaries(feed.limit(0), f"{tmp_path}/none", "all")
    assert activity(read_summaries(spark, f"{tmp_path}/none")).count() == 0
