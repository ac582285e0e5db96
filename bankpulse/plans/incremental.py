"""Gold KPIs over the current customer state, maintained incrementally.

The current state (one row per customer, cleaned like silver) changes a few
customers at a time. The grouped KPIs - counts and means per key - are sums,
so they are kept as signed deltas: when a customer changes, its old row
contributes -1 and its new row +1 to each group it belongs to. Gold tables
for those KPIs are then small aggregations of the delta table, independent of
the customer count.

The remaining KPIs return customer rows or depend on whole-table extremes
and means; they are re-derived from the stored state table (never from the
extract), where Parquet pushdown and column pruning keep the scan narrow.

Ordering inside the state uses CustomerId where the extract used RowNumber.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bankpulse.functions.stats import exact_mean, rounded_mean
from bankpulse.plans import kpis

DELTA_SCHEMA = T.StructType(
    [
        T.StructField("kpi", T.StringType()),
        T.StructField("group_value", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("value_sum", T.LongType()),
        T.StructField("value_count", T.LongType()),
    ]
)

# Grouped counts: KPI name -> (group column, row filter or None, count column name).
COUNTS = {
    "count_by_gender": ("Gender", None, "number_of_FM_cust"),
    "count_by_surname": ("Surname", None, "no_of_cust_same_surname"),
    "count_by_country": ("Geography", None, "number_of_customers"),
    "high_balance_by_gender": ("Gender", lambda: F.col("Balance") > 2000, "count_having_bal_gt_2k"),
    "zero_balance_count": ("Balance", lambda: F.col("Balance") == 0, "number_of_custs_with_bal_0"),
    "cardholders_by_age_group": ("Age_Group", lambda: F.col("HasCrCard") == 1, "count"),
    "active_by_age_group": ("Age_Group", lambda: F.col("IsActiveMember") == 1, "count"),
    "active_by_gender": (
        "Gender",
        lambda: (F.col("IsActiveMember") == 1) & F.col("Gender").isin("Male", "Female"),
        "count",
    ),
    "long_tenure_by_country": ("Geography", lambda: F.col("Tenure") > 5, "count"),
    "zero_balance_by_country": ("Geography", lambda: F.col("Balance") == 0, "count"),
}

# Grouped means: KPI name -> (group column, averaged column, result column name).
MEANS = {
    "mean_score_by_age_group": ("Age_Group", "CreditScore", "Average_Credit_Score"),
    "mean_balance_by_age_group": ("Age_Group", "Balance", "Average_Balance"),
    "mean_tenure_by_age_group": ("Age_Group", "Tenure", "Average_Tenure"),
    "mean_salary_by_age_group": ("Age_Group", "EstimatedSalary", "Avg_Est_Salary"),
}

# Whole-table means of overall_means: averaged column -> result column name.
OVERALL = {"Age": "avg", "Balance": "Bal", "EstimatedSalary": "EstSal"}

ORDERED = {"cardholders_by_age_group", "active_by_age_group", *MEANS}


def kpi_deltas(rows: DataFrame, sign: int) -> DataFrame:
    """Signed contributions of ``rows`` (silver-shaped customers) to every grouped KPI.

    Each row is expanded into one contribution per KPI it takes part in, and
    a single aggregation (partial in every task) sums them per (KPI, group).
    """
    def item(name, group, value_sum, value_count):
        return F.struct(
            F.lit(name).alias("kpi"),
            group.cast("string").alias("group_value"),
            value_sum.cast("long").alias("value_sum"),
            value_count.cast("long").alias("value_count"),
        )

    zero = F.lit(0)
    items = []
    for name, (key, condition, _) in COUNTS.items():
        contribution = item(name, F.col(key), zero, zero)
        items.append(contribution if condition is None else F.when(condition(), contribution))
    for name, (key, column, _) in MEANS.items():
        d = kpis.DECIMALS[column]
        scaled = F.col(column).cast("long") if d == 0 else F.rint(F.col(column) * float(10**d)).cast("long")
        items.append(item(name, F.col(key), F.coalesce(scaled, zero), F.col(column).isNotNull().cast("long")))
    for column in OVERALL:
        d = kpis.DECIMALS[column]
        scaled = F.col(column).cast("long") if d == 0 else F.rint(F.col(column) * float(10**d)).cast("long")
        items.append(
            item(f"overall_means:{column}", F.lit(None), F.coalesce(scaled, zero), F.col(column).isNotNull().cast("long"))
        )
    exploded = rows.select(F.explode(F.array(*items)).alias("c")).filter(F.col("c").isNotNull()).select("c.*")
    return exploded.groupBy("kpi", "group_value").agg(
        (F.count(F.lit(1)) * sign).alias("rows"),
        (F.sum("value_sum") * sign).alias("value_sum"),
        (F.sum("value_count") * sign).alias("value_count"),
    )


def _totals(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("kpi", "group_value").agg(
        F.sum("rows").alias("rows"), F.sum("value_sum").alias("value_sum"), F.sum("value_count").alias("value_count")
    )


def grouped_kpi(deltas: DataFrame, name: str, key_type) -> DataFrame:
    """The gold table of a grouped KPI, from the summed deltas."""
    totals = _totals(deltas.filter(F.col("kpi") == name)).filter(F.col("rows") > 0)
    if name in COUNTS:
        key, _, alias = COUNTS[name]
        out = totals.select(F.col("group_value").cast(key_type).alias(key), F.col("rows").alias(alias))
    else:
        key, column, alias = MEANS[name]
        out = totals.select(
            F.col("group_value").cast(key_type).alias(key),
            rounded_mean("value_sum", "value_count", kpis.DECIMALS[column]).alias(alias),
        )
    return out.orderBy(F.col(key).asc_nulls_first()) if name in ORDERED else out


def overall_means(deltas: DataFrame) -> DataFrame:
    """overall_means from the summed deltas (one row, NULL means over no values)."""
    totals = _totals(deltas.filter(F.col("kpi").startswith("overall_means:")))
    aggs = [
        exact_mean(
            F.sum(F.when(F.col("kpi") == f"overall_means:{c}", F.col("value_sum"))),
            F.sum(F.when(F.col("kpi") == f"overall_means:{c}", F.col("value_count"))),
            kpis.DECIMALS[c],
        ).alias(alias)
        for c, alias in OVERALL.items()
    ]
    return totals.agg(*aggs)


def gold_from_state(state: DataFrame, deltas: DataFrame) -> list:
    """(name, DataFrame) of all 34 KPIs: grouped ones from deltas, the rest from ``state``."""
    types = dict(state.dtypes)
    out = []
    for name, kpi in kpis.KPIS:
        if name in COUNTS or name in MEANS:
            key = (COUNTS.get(name) or MEANS.get(name))[0]
            out.append((name, grouped_kpi(deltas, name, types[key])))
        elif name == "overall_means":
            out.append((name, overall_means(deltas)))
        elif name == "exited_by_age_group":
            out.append((name, kpi(state, tie_breaker="CustomerId")))
        elif name == "active_under_40":
            out.append((name, kpi(state, order_by="CustomerId")))
        else:
            out.append((name, kpi(state)))
    return out
