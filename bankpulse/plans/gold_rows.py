"""The row-returning KPIs computed in one pass over silver.

Sixteen KPIs return customer rows (filters, rows above means, rows at
extremes). Computed one by one they would scan every silver column sixteen
times. Here each silver row is tagged with the numbers of all row KPIs it
belongs to - twice for a KPI that is a union of two sets and matches both -
and the tagged rows are written once, partitioned by KPI number. Each
KPI's table is then its folder. The whole-table statistics the tags need
(extremes and exact means) come from one aggregate over silver.

The conditions restate the row KPIs of :mod:`bankpulse.plans.kpis` with
their default parameters; tests check that each folder equals its KPI.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankpulse.functions.stats import exact_mean, scaled_sum
from bankpulse.operators.extremes import whole
from bankpulse.plans.kpis import DECIMALS, KPIS

KPI_COLUMN = "kpi"


def _statistics(s: DataFrame) -> Column:
    def mean(c):
        return exact_mean(scaled_sum(c, DECIMALS[c]), F.count(c), DECIMALS[c])

    return whole(
        s,
        F.struct(
            F.max("CreditScore").alias("score_max"),
            F.min("CreditScore").alias("score_min"),
            F.max("Balance").alias("balance_max"),
            F.min("Balance").alias("balance_min"),
            F.max("Age").alias("age_max"),
            F.min("Age").alias("age_min"),
            F.max("Tenure").alias("tenure_max"),
            mean("CreditScore").alias("score_mean"),
            mean("Tenure").alias("tenure_mean"),
            mean("Balance").alias("balance_mean"),
        ),
    )


def memberships(s: DataFrame) -> list:
    """(KPI name, condition) pairs; a KPI listed twice is a union of two row sets."""
    c = F.col
    st = _statistics(s)
    active = c("IsActiveMember") == 1
    no_card, card = c("HasCrCard") == 0, c("HasCrCard") == 1
    at_top = (c("Tenure") == st["tenure_max"]) & (c("CreditScore") == st["score_max"])
    return [
        ("credit_score_extremes", c("CreditScore") == st["score_max"]),
        ("credit_score_extremes", c("CreditScore") == st["score_min"]),
        ("aged_20_to_60", c("Age").between(20, 60)),
        ("high_balance_customers", c("Balance") > 2000),
        ("loyal_active_funded", (c("Tenure") >= 8) & active & (c("Balance") > 0)),
        ("above_mean_balance", c("Balance") > st["balance_mean"]),
        ("above_mean_credit_score", c("CreditScore") > st["score_mean"]),
        ("exited_but_engaged", (c("Exited") == 1) & (card | active)),
        ("zero_balance_retained", (c("Balance") == 0) & (c("Exited") == 0)),
        (
            "card_prospects",
            no_card
            & (c("CreditScore") > st["score_mean"])
            & (c("Tenure") > st["tenure_mean"])
            & (c("Balance") > st["balance_mean"]),
        ),
        ("exited_by_age_group", c("Exited") == 1),
        ("multi_product_customers", c("NumOfProducts") > 2),
        ("active_under_40", (c("Age") < 40) & active),
        ("balance_extremes", c("Balance") == st["balance_max"]),
        ("balance_extremes", c("Balance") == st["balance_min"]),
        ("top_customers_without_card", no_card & at_top),
        ("top_customers_with_card", card & at_top),
        ("age_extreme_cardholders", card & (c("Age") == st["age_min"])),
        ("age_extreme_cardholders", card & (c("Age") == st["age_max"])),
    ]


KPI_NUMBERS = {name: n for n, (name, _) in enumerate(KPIS, start=1)}
# The row-returning KPIs, in catalogue order.
ROW_KPIS = [
    "credit_score_extremes", "aged_20_to_60", "high_balance_customers", "loyal_active_funded",
    "above_mean_balance", "above_mean_credit_score", "exited_but_engaged", "zero_balance_retained",
    "card_prospects", "exited_by_age_group", "multi_product_customers", "active_under_40",
    "balance_extremes", "top_customers_without_card", "top_customers_with_card", "age_extreme_cardholders",
]


def tagged_rows(s: DataFrame, spread: bool = False) -> DataFrame:
    """Silver rows, one per (row, KPI it belongs to), with the KPI number in ``kpi``.

    ``spread`` deals the rows evenly over the tasks before they are multiplied.
    """
    tags = F.array(*[F.when(cond, F.lit(KPI_NUMBERS[name])) for name, cond in memberships(s)])
    rows = s.hint("rebalance") if spread else s
    return rows.withColumn(KPI_COLUMN, F.explode(F.array_compact(tags)))


def list_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """Customers who entered or left each KPI that lists customers, between two silver states.

    One row per table_name and CustomerId listed in exactly one of the states; change is 'entered'
    or 'left'. Each state's lists use its own means and extremes.
    """
    listed = lambda state, is_now: tagged_rows(state).select(KPI_COLUMN, "CustomerId", F.lit(is_now).alias("_now"))
    both = listed(before, False).unionByName(listed(now, True)).groupBy(KPI_COLUMN, "CustomerId")
    moved = both.agg(F.min("_now").alias("_only_now"), F.max("_now").alias("_now")).filter(F.col("_only_now") == F.col("_now"))
    return moved.select(
        F.concat(F.lit("gold_kpi_"), KPI_COLUMN).alias("table_name"),
        "CustomerId",
        F.when(F.col("_now"), "entered").otherwise("left").alias("change"),
    )
