"""Change-feed jobs on a few made-up customers, with the expected rows written out.

Hours are counted from a fixed start. The rows have ties on changed_at, a redelivered event,
deletes before and after other events, and an event that arrives a day late.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bankpulse.plans import changes, quality
from bankpulse.schema import ATTRIBUTE_COLUMNS
from bankpulse.session import work_dir

START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
ATTRIBUTE_TYPES = {"Surname": "string", "Geography": "string", "Gender": "string", "Balance": "double", "EstimatedSalary": "double"}


def _with_attributes(rows):
    """Fill the record columns that the small rows leave out with NULL."""
    given = rows.columns
    return rows.select(*given, *[F.lit(None).cast(ATTRIBUTE_TYPES.get(c, "int")).alias(c) for c in ATTRIBUTE_COLUMNS if c not in given])


@pytest.fixture(scope="module")
def extract(spark):
    rows = [(1, 1, 29, 1), (2, 1, 30, 0), (3, 2, 40, 0), (4, 3, 50, None)]
    return _with_attributes(spark.createDataFrame(rows, "RowNumber long, CustomerId long, Age int, Exited int"))


@pytest.fixture(scope="module")
def feed(spark):
    rows = [  # update_id, customer, op, changed, landed, Age, Exited
        (1, 1, "upsert", 1, 1, 31, 0),
        (2, 1, "upsert", 2, 5, 32, 1),
        (2, 1, "upsert", 2, 5, 32, 1),
        (3, 1, "upsert", 2, 3, 33, 1),
        (4, 2, "delete", 4, 4, None, None),
        (5, 2, "upsert", 3, 30, 41, 1),
        (6, 4, "delete", 1, 1, None, None),
        (7, 4, "upsert", 2, 2, 60, 1),
    ]
    events = spark.createDataFrame(rows, "update_id long, CustomerId long, op string, changed int, landed int, Age int, Exited int")
    at = lambda hours: F.timestamp_seconds(F.lit(int(START.timestamp())) + F.col(hours) * 3600)
    return _with_attributes(events.select("update_id", "CustomerId", "op", at("changed").alias("changed_at"), at("landed").alias("landed_at"), "Age", "Exited"))


def _hours(column):
    return ((F.unix_seconds(column) - int(START.timestamp())) / 3600).cast("int")


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=lambda r: [(v is not None, v) for v in r])


CURRENT = [(1, 33, 1, 3), (3, 50, None, None), (4, 60, 1, 7)]


def test_current_state(extract, feed):
    assert _rows(changes.current_state(extract, feed), "CustomerId", "Age", "Exited", "last_update_id") == CURRENT


def test_stored_state_does_not_change_when_the_feed_comes_again(spark, extract, feed):
    path = f"{work_dir(spark, 't-stored-state')}/state"
    for _ in range(2):
        state = changes.upsert_state_table(extract, feed, path)
        assert _rows(state, "CustomerId", "Age", "Exited", "last_update_id") == CURRENT


@pytest.mark.parametrize(
    "hour,expected",
    [
        (1, [(1, 31, 1), (2, 40, None), (3, 50, None)]),
        (3, [(1, 33, 3), (2, 41, 5), (3, 50, None), (4, 60, 7)]),
    ],
)
def test_state_as_of_an_hour_counts_events_that_landed_later(extract, feed, hour, expected):
    as_of = F.timestamp_seconds(F.lit(int(START.timestamp()) + hour * 3600))
    assert _rows(changes.current_state(extract, feed, as_of), "CustomerId", "Age", "last_update_id") == expected


def test_history(feed):
    got = _rows(changes.history(feed), "CustomerId", "update_id", _hours("valid_from"), _hours("valid_to"), "is_current", "Age")
    assert got == [
        (1, 1, 1, 2, False, 31),
        (1, 2, 2, 2, False, 32),
        (1, 3, 2, None, True, 33),
        (2, 4, 4, None, False, None),
        (2, 5, 3, 4, False, 41),
        (4, 6, 1, 2, False, None),
        (4, 7, 2, None, True, 60),
    ]


def test_late_updates(feed):
    assert _rows(changes.late_updates(feed), "update_id", "CustomerId", "lag_seconds") == [(2, 1, 3 * 3600), (5, 2, 27 * 3600)]


def test_redelivered_updates(feed):
    assert _rows(changes.redelivered_updates(feed), "update_id", "CustomerId", "deliveries") == [(2, 1, 2)]


def test_churn_events(extract, feed):
    assert _rows(changes.churn_events(extract, feed), "CustomerId", "update_id", "Age") == [(1, 2, 32), (2, 5, 41)]


def test_conflicting_customer_ids_and_repeated_rows(extract):
    repeated = extract.unionByName(extract.where("RowNumber IN (2, 3)"))
    assert _rows(quality.conflicting_customer_ids(repeated), "CustomerId", "records", "row_numbers") == [(1, 2, [1, 2])]
    assert _rows(quality.duplicate_rows(repeated), "RowNumber", "copies") == [(2, 2), (3, 2)]
