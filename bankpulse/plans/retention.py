"""How long customers stay: the share still with the bank by months since they were first seen.

Customers who have not left yet count for as long as they have been watched (the product-limit
estimate), so a young customer base does not look disloyal. The number at risk at each moment is
a sum over all longer times; it is taken over hours first and then within each hour, so no task
sorts all customers.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankpulse.operators.extremes import whole
from bankpulse.plans.changes import latest_extract_records

HOUR = 3_600_000_000
#: A month counts 30 days; times are in microseconds.
MONTH = 30 * 24 * HOUR


def customer_times(extract: DataFrame, updates: DataFrame) -> DataFrame:
    """CustomerId, time (microseconds from first seen to departure, or to the end of the feed) and left.

    The extract record counts as the state at the feed's beginning. A customer is first seen in the
    first state with Exited = 0 and leaves with the first later one that is a delete or has Exited = 1.
    Customers never seen as present, and all of them if the feed is empty, have no row.
    """
    known = latest_extract_records(extract).select(
        "CustomerId", whole(updates, F.min("changed_at")).alias("_at"), F.lit(None).cast("long").alias("_id"), "Exited", F.lit("upsert").alias("op")
    )
    changed = updates.select("CustomerId", F.col("changed_at").alias("_at"), F.col("update_id").alias("_id"), "Exited", "op")
    # In a struct, the extract's missing event id comes before every id.
    states = known.filter(F.col("_at").isNotNull()).unionByName(changed).select("CustomerId", F.struct("_at", "_id").alias("_state"), "Exited", "op")
    seen = states.filter("op != 'delete' AND Exited = 0").groupBy("CustomerId").agg(F.min("_state").alias("_first"))
    ends = states.filter("op = 'delete' OR Exited = 1").join(seen, "CustomerId").filter("_state > _first")
    left = ends.groupBy("CustomerId").agg(F.min("_state").alias("_left"))
    until = F.coalesce("_left._at", whole(updates, F.max("changed_at")))
    time = F.unix_micros(until) - F.unix_micros("_first._at")
    return seen.join(left, "CustomerId", "left").select("CustomerId", time.alias("time"), F.col("_left").isNotNull().alias("left"))


def retention_curve(times: DataFrame) -> DataFrame:
    """months, at_risk (customers watched that long), departed (by then) and share_present, from months 0 to the longest time."""
    moments = times.groupBy("time").agg(F.count("*").alias("n"), F.count_if("left").alias("gone")).withColumn("_hour", F.floor(F.col("time") / HOUR))
    later_hours = Window.orderBy(F.col("_hour").desc()).rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy("_hour").agg(F.sum("n").alias("n")).select("_hour", F.coalesce(F.sum("n").over(later_hours), F.lit(0)).alias("_later"))
    within = Window.partitionBy("_hour").orderBy(F.col("time").desc())
    at_risk = F.col("_later") + F.sum("n").over(within)
    terms = moments.join(hours, "_hour").select("time", "n", "gone", (1 - F.col("gone") / at_risk).alias("stay"))
    # A time counts as watched up to its last full month, and a departure from the next full month on.
    watched = terms.select(F.floor(F.col("time") / MONTH).alias("months"), "n", F.lit(0).alias("gone"), F.lit(1.0).alias("stay"), F.lit(True).alias("_shown"))
    departed = terms.filter("gone > 0").select(F.ceil(F.col("time") / MONTH).alias("months"), F.lit(0).alias("n"), "gone", "stay", F.lit(False).alias("_shown"))
    by_month = watched.unionByName(departed).groupBy("months").agg(
        F.sum("n").alias("n"), F.sum("gone").alias("gone"), F.product("stay").alias("stay"), F.max("_shown").alias("_shown")
    )
    longest = by_month.filter("_shown").agg(F.max("months").alias("_last")).filter("_last IS NOT NULL")
    months = longest.select(F.explode(F.sequence(F.lit(0).cast("long"), "_last")).alias("months"))
    filled = months.join(by_month, "months", "left")
    # One row for each month.
    so_far, onwards = Window.orderBy("months"), Window.orderBy(F.col("months").desc())
    return filled.select(
        F.col("months").cast("int").alias("months"),
        F.sum(F.coalesce("n", F.lit(0))).over(onwards).alias("at_risk"),
        F.sum(F.coalesce("gone", F.lit(0))).over(so_far).alias("departed"),
        F.product(F.coalesce("stay", F.lit(1.0))).over(so_far).alias("share_present"),
    )


CUSTOMER_RETENTION_CURVE_SQL = f"""WITH u AS (SELECT DISTINCT * FROM customer_updates),
span AS (SELECT min(changed_at) AS a, max(changed_at) AS b FROM u),
s AS (SELECT CustomerId, a AS since, -1 AS id, 'upsert' AS op, Exited FROM bank_customers, span WHERE a IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY CustomerId ORDER BY RowNumber DESC) = 1
      UNION ALL SELECT CustomerId, changed_at, update_id, op, Exited FROM u),
q AS (SELECT *, row_number() OVER (PARTITION BY CustomerId ORDER BY since, id) AS r FROM s),
f AS (SELECT CustomerId, min(r) AS r, min(since) AS since FROM q WHERE Exited = 0 GROUP BY CustomerId),
l AS (SELECT q.CustomerId, min(q.since) AS since FROM q JOIN f ON q.CustomerId = f.CustomerId AND q.r > f.r WHERE q.op = 'delete' OR q.Exited = 1 GROUP BY q.CustomerId),
t AS (SELECT epoch_us(coalesce(l.since, b)) - epoch_us(f.since) AS t, l.since IS NOT NULL AS gone FROM f LEFT JOIN l ON f.CustomerId = l.CustomerId, span),
k AS (SELECT t, count(*) FILTER (WHERE gone) AS d, sum(count(*)) OVER (ORDER BY t DESC) AS n FROM t GROUP BY t),
m AS (SELECT CAST(unnest(range((SELECT max(t) // {MONTH} + 1 FROM t))) AS INTEGER) AS months)
SELECT months, (SELECT count(*) FROM t WHERE t >= months * {MONTH}) AS at_risk,
       (SELECT count(*) FROM t WHERE gone AND t <= months * {MONTH}) AS departed,
       coalesce((SELECT product(1 - d / n) FROM k WHERE t <= months * {MONTH}), 1) AS share_present
FROM m"""
