"""The history on two time axes against replaying what was known at every instant."""

import random
from datetime import UTC, datetime, timedelta

from pyspark.sql import functions as F

from bankpulse.plans.known_history import history_as_known
from bankpulse.schema import UPDATES_SCHEMA


def test_every_instant_shows_the_last_event_known_by_then(spark):
    pick, start = random.Random(7), datetime(2025, 1, 1, tzinfo=UTC)
    events = []
    for i in range(120):  # made-up events with many late ones and ties
        changed = pick.randrange(25)
        events.append((i, i % 6 if i < 60 else 9, "upsert", changed, changed + pick.choice([0, 0, 0, 1, 4, 15])))
    rows = [(i, c, op, start + timedelta(hours=at), start + timedelta(hours=landed)) for i, c, op, at, landed in events]
    feed = spark.createDataFrame(rows + rows[:30], "update_id long, CustomerId long, op string, changed_at timestamp, landed_at timestamp")
    feed = feed.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in UPDATES_SCHEMA.fields if f.name not in feed.columns])
    hours = lambda c: F.expr(f"CAST((unix_micros({c}) - {int(start.timestamp()) * 1_000_000}L) / 3600000000 AS INT)").alias(c)
    got = history_as_known(feed).select("CustomerId", "update_id", *[hours(c) for c in ("valid_from", "valid_to", "known_from", "known_to")]).collect()
    covers = lambda first, end, at: first <= at and (end is None or at < end)
    for customer in {e[1] for e in events}:
        own = [r for r in got if r["CustomerId"] == customer]
        for valid in range(-1, 27):
            for known in range(-1, 42):
                found = [r["update_id"] for r in own if covers(r["valid_from"], r["valid_to"], valid) and covers(r["known_from"], r["known_to"], known)]
                want = max(((at, i) for i, c, _, at, landed in events if c == customer and at <= valid and landed <= known), default=None)
                assert found == ([want[1]] if want else [])
    keys = [(r["update_id"], r["known_from"]) for r in got]
    assert len(keys) == len(set(keys)) and all(r["valid_to"] is None or r["valid_to"] > r["valid_from"] for r in got)
