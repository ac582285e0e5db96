"""The customer change feed: current state, history, lateness, redeliveries and churn.

The feed carries one event per change: an ``upsert`` with the customer's
whole record as of ``changed_at``, or a ``delete``. It may deliver an event
twice (same ``update_id``, identical row) and may deliver events late, so
arrival order (``landed_at``) is not change order. A customer's events are
ordered by (changed_at, update_id).

Per-customer winners are found with ``max_by`` aggregates rather than
sorted windows: they combine partially inside each task, so a customer with
a very large number of events never lands in one task, and a redelivered
copy (identical row) cannot change the winner. Per-event neighbours (next
event, previous event, later arrivals) use the bucketed two-level scans of
:mod:`bankpulse.operators.ordered` for the same reason.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankpulse.functions.banding import age_group
from bankpulse.functions.text import clean_surname
from bankpulse.functions.time import utc_month
from bankpulse.operators.ordered import BUCKET as BUCKET_OF_TIME
from bankpulse.operators.ordered import min_of_later, next_value, previous_row, with_buckets
from bankpulse.schema import ATTRIBUTE_COLUMNS
from bankpulse.sources import tables

STATE_COLUMNS = ["CustomerId", *ATTRIBUTE_COLUMNS, "last_update_id", "last_changed_at"]

# Tombstone flag of the stored state: a deleted customer keeps its last event
# so that an older event arriving later cannot bring it back.
DELETED = "deleted"

# The stored state is partitioned by a hash bucket of CustomerId, so that a
# batch of changes reads only the buckets of its own customers. The bucket count
# follows the number of customers, also when changes are folded, up to a number
# of folders that a listing can bear. The count is kept in the
# bucket column's metadata, so a stored state is always read with the count it
# was written with.
BUCKET = "_bucket"
ROWS_PER_BUCKET = 2_000_000
MOST_BUCKETS = 8192


def buckets_for(records: DataFrame) -> int:
    """Bucket count for a state that holds the customers of ``records``."""
    return min(MOST_BUCKETS, 1 + records.count() // ROWS_PER_BUCKET)


def with_state_bucket(rows: DataFrame, buckets: int) -> DataFrame:
    bucket = F.pmod(F.xxhash64("CustomerId"), F.lit(buckets)).cast("int")
    return rows.withColumn(BUCKET, bucket.alias(BUCKET, metadata={"buckets": buckets}))


def state_buckets(stored: DataFrame) -> int:
    """The bucket count a stored state was written with."""
    return int(stored.schema[BUCKET].metadata["buckets"])


def distinct_events(updates: DataFrame) -> DataFrame:
    """The feed with each update_id once (copies are identical rows)."""
    return updates.dropDuplicates(["update_id"])


def latest_extract_records(extract: DataFrame) -> DataFrame:
    """Per CustomerId, the extract record with the highest RowNumber."""
    return (
        extract.groupBy("CustomerId")
        .agg(F.max_by(F.struct(*ATTRIBUTE_COLUMNS), F.col("RowNumber")).alias("_rec"))
        .select("CustomerId", "_rec.*")
    )


def latest_events(updates: DataFrame, as_of: Column = None) -> DataFrame:
    """Per CustomerId, its winning event: latest changed_at, ties to the larger update_id.

    With ``as_of``, only events that happened at or before it count, whenever
    they landed.
    """
    events = updates if as_of is None else updates.filter(F.col("changed_at") <= as_of)
    return (
        events.groupBy("CustomerId")
        .agg(
            F.max_by(
                F.struct("op", "update_id", "changed_at", *ATTRIBUTE_COLUMNS),
                F.struct("changed_at", "update_id"),
            ).alias("_ev")
        )
        .select("CustomerId", "_ev.*")
    )


def current_state(extract: DataFrame, updates: DataFrame, as_of: Column = None) -> DataFrame:
    """Every surviving customer's current record.

    The extract record (highest RowNumber) is superseded by the customer's
    winning event; a winning delete removes the customer. Both sides are
    already aggregated by CustomerId, so the join reuses their partitioning.
    """
    base = latest_extract_records(extract)
    events = latest_events(updates, as_of)
    b = base.alias("b")
    e = events.alias("e")
    joined = b.join(e, on="CustomerId", how="full_outer")
    has_event = F.col("e.update_id").isNotNull()
    kept = joined.filter(~has_event | (F.col("e.op") != "delete"))
    return kept.select(
        "CustomerId",
        *[F.when(has_event, F.col(f"e.{c}")).otherwise(F.col(f"b.{c}")).alias(c) for c in ATTRIBUTE_COLUMNS],
        F.col("e.update_id").alias("last_update_id"),
        F.col("e.changed_at").alias("last_changed_at"),
    )


def silver_state(state: DataFrame) -> DataFrame:
    """Current state cleaned like silver: '?' removed from Surname, Age_Group appended."""
    return state.select(
        "CustomerId",
        *[clean_surname("Surname").alias("Surname") if c == "Surname" else F.col(c) for c in ATTRIBUTE_COLUMNS],
        age_group("Age").alias("Age_Group"),
    )


def state_rows(events: DataFrame) -> DataFrame:
    """Winning events as stored state rows (attributes NULL and ``deleted`` set for deletes)."""
    is_delete = F.col("op") == "delete"
    return events.select(
        "CustomerId",
        *[F.col(c) for c in ATTRIBUTE_COLUMNS],
        F.col("update_id").alias("last_update_id"),
        F.col("changed_at").alias("last_changed_at"),
        is_delete.alias(DELETED),
    )


def base_state_rows(extract: DataFrame) -> DataFrame:
    """Extract records (highest RowNumber per customer) as stored state rows."""
    return latest_extract_records(extract).select(
        "CustomerId",
        *ATTRIBUTE_COLUMNS,
        F.lit(None).cast("long").alias("last_update_id"),
        F.lit(None).cast("timestamp").alias("last_changed_at"),
        F.lit(False).alias(DELETED),
    )


def newer_than_stored(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Candidate state rows that beat every stored row of their customer.

    An event wins over a stored one if it has a later changed_at, or the same
    changed_at and a larger update_id; extract rows (no event) always lose.
    ``stored`` may hold several rows of a customer (base and changes), and only
    their key and event columns are read; pass it through
    :func:`stored_buckets_of` first to read only the candidates' buckets.
    """
    s = stored.filter(F.col("last_update_id").isNotNull()).select(
        F.col("CustomerId").alias("_s_customer"), F.col("last_changed_at").alias("_s_at"), F.col("last_update_id").alias("_s_id")
    )
    newer = (F.col("last_changed_at") > F.col("_s_at")) | (
        (F.col("last_changed_at") == F.col("_s_at")) & (F.col("last_update_id") > F.col("_s_id"))
    )
    beaten = (F.col("CustomerId") == F.col("_s_customer")) & ~F.coalesce(newer, F.lit(False))
    return candidates.join(s, on=beaten, how="left_anti")


def stored_buckets_of(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """The stored state restricted to the buckets the candidates fall in.

    The bucket ids (at most the bucket count, whatever the data size) are
    gathered first, so the filter is a literal list and prunes the state's
    bucket folders at the scan.
    """
    if BUCKET not in stored.columns or BUCKET not in candidates.columns:
        return stored
    touched = [r[0] for r in candidates.select(BUCKET).distinct().collect()]
    return stored.filter(F.col(BUCKET).isin(touched))


def visible(state: DataFrame) -> DataFrame:
    """Current customers: stored state without tombstones (and without the bucket column)."""
    return state.filter(~F.col(DELETED)).drop(DELETED, BUCKET)


def _stored_order():
    return F.struct("last_changed_at", "last_update_id")


def newest_rows(rows: DataFrame) -> DataFrame:
    """One row for each customer: the newest of its base row and its changes.

    An extract row has no event and is older than every event.
    """
    keys = [BUCKET, "CustomerId"]
    newest = F.max_by(F.struct(*[c for c in rows.columns if c not in keys]), _stored_order()).alias("_newest")
    return rows.groupBy(*keys).agg(newest).select(*keys, "_newest.*").select(*rows.columns)


def read_state(spark, path: str) -> DataFrame:
    """The stored state at ``path``, one row for each customer. A filter on the bucket reaches the scan."""
    rows = tables.read(spark, path)
    return rows if len(tables.current_folders(spark, path)) == 1 else newest_rows(rows)


def fold_state(spark, path: str) -> bool:
    """Make base and changes of the stored state one new base; returns whether there were changes.

    Rows are moved once: each bucket goes to one task, which finds the newest rows and writes them. The
    bucket count grows with the state, so that a bucket stays small enough for that.
    """
    if len(tables.current_folders(spark, path)) == 1:
        return False
    rows = tables.read(spark, path)
    buckets = max(state_buckets(rows), buckets_for(rows))
    gathered = with_state_bucket(rows, buckets).repartition(BUCKET)
    tables.overwrite(newest_rows(gathered), path, partitioned_by=BUCKET, gathered=True)
    return True


def upsert_state_table(extract: DataFrame, updates: DataFrame, path: str, shape=None,
                       buckets: int = None) -> DataFrame:
    """Maintain the stored current state at ``path`` and return the current customers.

    On first use the extract's latest records are stored as the base. The
    feed's winning events are then merged by CustomerId - only customers
    whose event is newer than what is stored are written - so a rerun or a
    repeated feed changes nothing. ``shape`` maps state rows to the stored
    form (for example, cleaned like silver); it must keep the key, the
    event ordering columns and the tombstone flag. ``buckets`` (by default chosen
    by the size of the extract) applies when the state is first stored; later
    runs use the stored count.
    """
    spark = extract.sparkSession
    shape = shape or (lambda df: df)
    if not tables.exists(spark, path):
        base = with_state_bucket(shape(base_state_rows(extract)), buckets or buckets_for(extract))
        tables.overwrite(base, path, partitioned_by=BUCKET)
    rows = tables.read(spark, path)
    winners = with_state_bucket(shape(state_rows(latest_events(updates))), state_buckets(rows)).persist()
    try:
        stored = stored_buckets_of(rows, winners)
        tables.add(newer_than_stored(winners, stored), path, tables.new_version(), partitioned_by=BUCKET)
    finally:
        winners.unpersist()
    return visible(read_state(spark, path))


def _silver_shaped(state: DataFrame) -> DataFrame:
    return state.withColumn("Surname", clean_surname("Surname")).withColumn("Age_Group", age_group("Age"))


def upsert_silver_state_table(extract: DataFrame, updates: DataFrame, path: str) -> DataFrame:
    """Maintain the current state cleaned like silver at ``path``; returns current customers.

    Rows are stored already cleaned, and only changed customers are merged.
    """
    current = upsert_state_table(extract, updates, path, shape=_silver_shaped)
    return current.select("CustomerId", *ATTRIBUTE_COLUMNS, "Age_Group")


ORDER = ["changed_at", "update_id"]


def bucketed_events(updates: DataFrame, columns: list) -> DataFrame:
    """Distinct events clustered by (CustomerId, hour bucket of changed_at).

    One shuffle places the events; the de-duplication (a copy shares its
    customer and bucket), the in-bucket windows and the bucket summaries all
    reuse that placement instead of shuffling the events again.
    """
    events = with_buckets(updates.select(*columns), "changed_at")
    clustered = events.repartition("CustomerId", BUCKET_OF_TIME)
    return clustered.dropDuplicates(["CustomerId", BUCKET_OF_TIME, "update_id"])


def history(updates: DataFrame) -> DataFrame:
    """Versioned history (SCD type 2): one row per distinct event with its validity interval.

    valid_to is the changed_at of the customer's next event; is_current marks
    the last event when it is an upsert. The next event is found with a
    bucketed two-level scan, so a customer with a huge number of events is
    spread over many tasks.
    """
    columns = ["CustomerId", "update_id", "op", "changed_at", *ATTRIBUTE_COLUMNS]
    nxt = next_value(bucketed_events(updates, columns), "CustomerId", ORDER, "changed_at", "valid_to")
    return nxt.select(
        "CustomerId",
        "update_id",
        "op",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        (F.col("valid_to").isNull() & (F.col("op") == "upsert")).alias("is_current"),
        *ATTRIBUTE_COLUMNS,
    )


def late_updates(updates: DataFrame) -> DataFrame:
    """Events overtaken on arrival: a later event of the same customer landed strictly earlier.

    For each event, the minimum landed_at over the customer's later events
    (in change order) is compared with its own landed_at.
    """
    events = bucketed_events(updates, ["update_id", "CustomerId", "changed_at", "landed_at"])
    scanned = min_of_later(events, "CustomerId", ORDER, "landed_at", "_later_min")
    return scanned.filter(F.col("_later_min") < F.col("landed_at")).select(
        "update_id",
        "CustomerId",
        "changed_at",
        "landed_at",
        F.expr("(unix_micros(landed_at) - unix_micros(changed_at)) div 1000000").alias("lag_seconds"),
    )


def redelivered_updates(updates: DataFrame) -> DataFrame:
    """update_ids delivered two or more times, with the number of deliveries."""
    return (
        updates.groupBy("update_id")
        .agg(F.first("CustomerId").alias("CustomerId"), F.count(F.lit(1)).alias("deliveries"))
        .filter(F.col("deliveries") >= 2)
    )


def churn_events(extract: DataFrame, updates: DataFrame) -> DataFrame:
    """Upserts that turn a customer from retained (Exited = 0) to exited (Exited = 1).

    The state before an event is the previous event (a delete clears it) or,
    for a customer's first event, the extract record with the highest
    RowNumber. The previous event comes from a bucketed two-level scan; the
    extract record is joined only where an event is a customer's first.
    """
    events = bucketed_events(updates, ["CustomerId", "update_id", "op", "changed_at", "Geography", "Age", "Exited"])
    scanned = previous_row(events, "CustomerId", ORDER, ["op", "Exited"], "_prev")
    candidates = scanned.filter((F.col("op") == "upsert") & (F.col("Exited") == 1))
    base = latest_extract_records(extract).select("CustomerId", F.col("Exited").alias("_base_exited"))
    with_base = candidates.join(base, on="CustomerId", how="left")
    before = F.when(F.col("_prev").isNull(), F.col("_base_exited")).when(
        F.col("_prev.op") == "upsert", F.col("_prev.Exited")
    )
    return with_base.filter(before == 0).select("CustomerId", "update_id", "changed_at", "Geography", "Age")


def churn_events_by_month(extract: DataFrame, updates: DataFrame) -> DataFrame:
    """Churn transitions per calendar month (UTC) of the change and per country of the exiting record."""
    events = churn_events(extract, updates)
    return events.groupBy(utc_month("changed_at").alias("month"), "Geography").agg(
        F.count(F.lit(1)).alias("churned")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_ATTRS = ", ".join(ATTRIBUTE_COLUMNS)

_LATEST_EXTRACT_SQL = """SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY CustomerId ORDER BY RowNumber DESC) AS _rn FROM bank_customers)
WHERE _rn = 1"""


def _state_sql(event_filter: str) -> str:
    picks = ",\n  ".join(
        f"CASE WHEN e.update_id IS NOT NULL THEN e.{c} ELSE b.{c} END AS {c}" for c in ATTRIBUTE_COLUMNS
    )
    return f"""WITH b AS ({_LATEST_EXTRACT_SQL}),
u AS (SELECT DISTINCT * FROM customer_updates WHERE {event_filter}),
e AS (SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY CustomerId ORDER BY changed_at DESC, update_id DESC) AS _rn FROM u)
  WHERE _rn = 1)
SELECT coalesce(e.CustomerId, b.CustomerId) AS CustomerId,
  {picks},
  e.update_id AS last_update_id, e.changed_at AS last_changed_at
FROM b FULL OUTER JOIN e ON b.CustomerId = e.CustomerId
WHERE e.update_id IS NULL OR e.op <> 'delete'"""


CUSTOMER_CURRENT_STATE_SQL = _state_sql("TRUE")
CUSTOMER_AS_OF_SQL = _state_sql("changed_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'")

SILVER_CURRENT_STATE_SQL = f"""WITH c AS ({CUSTOMER_CURRENT_STATE_SQL})
SELECT CustomerId, replace(Surname, '?', '') AS Surname, CreditScore, Geography, Gender, Age, Tenure, Balance,
       NumOfProducts, HasCrCard, IsActiveMember, EstimatedSalary, Exited,
       CASE WHEN Age < 20 THEN '10s' WHEN Age >= 100 THEN '100+'
            WHEN Age >= 20 THEN CAST(Age - Age % 10 AS VARCHAR) || 's' END AS Age_Group
FROM c"""

CUSTOMER_HISTORY_SQL = f"""WITH u AS (SELECT DISTINCT * FROM customer_updates)
SELECT CustomerId, update_id, op, changed_at AS valid_from, lead(changed_at) OVER w AS valid_to,
       (lead(changed_at) OVER w IS NULL AND op = 'upsert') AS is_current, {_ATTRS}
FROM u WINDOW w AS (PARTITION BY CustomerId ORDER BY changed_at, update_id)"""

LATE_UPDATES_SQL = """WITH u AS (SELECT DISTINCT * FROM customer_updates)
SELECT e.update_id, e.CustomerId, e.changed_at, e.landed_at,
       (epoch_us(e.landed_at) - epoch_us(e.changed_at)) // 1000000 AS lag_seconds
FROM u e
WHERE EXISTS (SELECT 1 FROM u f WHERE f.CustomerId = e.CustomerId
              AND (f.changed_at > e.changed_at OR (f.changed_at = e.changed_at AND f.update_id > e.update_id))
              AND f.landed_at < e.landed_at)"""

REDELIVERED_UPDATES_SQL = """SELECT update_id, any_value(CustomerId) AS CustomerId, count(*) AS deliveries
FROM customer_updates GROUP BY update_id HAVING count(*) >= 2"""

CHURN_EVENTS_SQL = f"""WITH u AS (SELECT DISTINCT * FROM customer_updates),
b AS ({_LATEST_EXTRACT_SQL}),
o AS (SELECT u.*, lag(op) OVER w AS prev_op, lag(Exited) OVER w AS prev_exited
      FROM u WINDOW w AS (PARTITION BY CustomerId ORDER BY changed_at, update_id))
SELECT o.CustomerId, o.update_id, o.changed_at, o.Geography, o.Age
FROM o LEFT JOIN b ON o.CustomerId = b.CustomerId
WHERE o.op = 'upsert' AND o.Exited = 1
  AND (CASE WHEN o.prev_op IS NULL THEN b.Exited WHEN o.prev_op = 'upsert' THEN o.prev_exited END) = 0"""

CHURN_EVENTS_BY_MONTH_SQL = f"""WITH c AS ({CHURN_EVENTS_SQL})
SELECT CAST(date_trunc('month', changed_at) AS DATE) AS month, Geography, count(*) AS churned
FROM c GROUP BY 1, 2"""
