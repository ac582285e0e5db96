"""Monthly churn rates per country: who left during a month, over those present when it began.

A customer's state at the start of a month is the last event of the months before, or else the
extract record. So events are first reduced to the last one per customer and month, which combines
partially in each task; what follows sees at most one row per customer and month, however many
events a customer has. Customers are counted by where they begin and end, not once for every month.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankpulse.functions.time import utc_month
from bankpulse.operators.extremes import whole
from bankpulse.plans.changes import CHURN_EVENTS_SQL, ORDER, churn_events, latest_extract_records


def month_start_spells(extract: DataFrame, updates: DataFrame) -> DataFrame:
    """CustomerId, Geography, begins, ends: present with this Geography at the start of each month from begins to before ends.

    Months run from the feed's earliest changed_at to its latest.
    """
    last_events = updates.groupBy("CustomerId", utc_month("changed_at").alias("_month")).agg(
        F.max_by(F.struct("op", "Geography"), F.struct(*ORDER)).alias("_event")
    )
    changed = last_events.select(
        "CustomerId", "_event.Geography", F.add_months("_month", 1).alias("begins"), (F.col("_event.op") != "delete").alias("_present")
    )
    known = latest_extract_records(extract).select(
        "CustomerId", "Geography", whole(updates, utc_month(F.min("changed_at"))).alias("begins"), F.lit(True).alias("_present")
    )
    after_last = F.add_months(whole(updates, utc_month(F.max("changed_at"))), 1)
    next_begin = F.lead("begins").over(Window.partitionBy("CustomerId").orderBy("begins"))
    spells = known.unionByName(changed).withColumn("_next", next_begin).withColumn("ends", F.coalesce("_next", after_last))
    return spells.filter(F.col("_present") & (F.col("begins") < F.col("ends"))).select("CustomerId", "Geography", "begins", "ends")


def churn_rate_by_country_over_time(extract: DataFrame, updates: DataFrame) -> DataFrame:
    """month, Geography, customers, churned, churn_rate for every month and Geography with customers at its start."""
    spells = month_start_spells(extract, updates)
    ends = F.array(F.struct(F.col("begins").alias("month"), F.lit(1).alias("n")), F.struct(F.col("ends").alias("month"), F.lit(-1).alias("n")))
    steps = spells.select("Geography", F.inline(ends)).groupBy("Geography", "month").agg(F.sum("n").alias("n"))
    by_month = Window.partitionBy("Geography").orderBy("month")
    levels = steps.select("Geography", "month", F.sum("n").over(by_month).alias("customers"), F.lead("month").over(by_month).alias("_next"))
    months = F.sequence("month", F.add_months("_next", -1), F.expr("INTERVAL 1 MONTH"))
    present = levels.filter("customers > 0").select("Geography", "customers", F.explode(months).alias("month"))

    leavers = churn_events(extract, updates).select("CustomerId", utc_month("changed_at").alias("month")).distinct()
    began = leavers.join(spells, "CustomerId").filter((F.col("month") >= F.col("begins")) & (F.col("month") < F.col("ends")))
    churned = began.groupBy(F.col("month").alias("_month"), F.col("Geography").alias("_country")).agg(F.count(F.lit(1)).alias("_churned"))
    matched = present.join(churned, (F.col("month") == F.col("_month")) & F.col("Geography").eqNullSafe(F.col("_country")), "left")
    left = F.coalesce("_churned", F.lit(0)).cast("long")
    return matched.select("month", "Geography", "customers", left.alias("churned"), (left / F.col("customers")).alias("churn_rate"))


CHURN_RATE_BY_COUNTRY_OVER_TIME_SQL = f"""WITH u AS (SELECT DISTINCT * FROM customer_updates),
m AS (SELECT unnest(generate_series(date_trunc('month', min(changed_at)), date_trunc('month', max(changed_at)), INTERVAL 1 MONTH)) AS month FROM u),
e AS (SELECT m.month, u.CustomerId, u.op, u.Geography FROM m JOIN u ON u.changed_at < m.month
      QUALIFY row_number() OVER (PARTITION BY m.month, u.CustomerId ORDER BY u.changed_at DESC, u.update_id DESC) = 1),
b AS (SELECT CustomerId, Geography FROM bank_customers QUALIFY row_number() OVER (PARTITION BY CustomerId ORDER BY RowNumber DESC) = 1),
s AS (SELECT month, CustomerId, Geography FROM e WHERE op <> 'delete'
      UNION ALL SELECT m.month, b.CustomerId, b.Geography FROM m CROSS JOIN b
      WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.month = m.month AND e.CustomerId = b.CustomerId)),
c AS (SELECT DISTINCT CustomerId, date_trunc('month', changed_at) AS month, 1 AS gone FROM ({CHURN_EVENTS_SQL}))
SELECT CAST(s.month AS DATE) AS month, s.Geography, count(*) AS customers, count(c.gone) AS churned, count(c.gone) / count(*) AS churn_rate
FROM s LEFT JOIN c ON s.CustomerId = c.CustomerId AND s.month = c.month GROUP BY s.month, s.Geography"""
