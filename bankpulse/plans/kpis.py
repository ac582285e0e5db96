"""The 34 customer KPIs.

Each KPI is a lazy ``silver DataFrame -> DataFrame`` function; building one
runs no Spark job. Thresholds are keyword parameters whose defaults are the
published KPI definitions. Statistics over the whole table (means, extremes)
stay inside the plan as scalar subqueries or two-row broadcast relations.

Each KPI also has a reference statement in SQL (``*_SQL``), written
independently against a ``bank_customers`` view, which the tests run on
DuckDB and compare with the Spark result.

Numbering follows the gold catalogue: KPI n is stored as ``gold_kpi_<n>``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankpulse.functions.stats import exact_mean, scaled_sum
from bankpulse.operators import (
    count_by,
    range_of,
    rounded_means_by,
    rows_above_means,
    rows_at_extremes,
    rows_at_maxima,
    spread_ratio,
)

# Decimal places of each numeric column, used by the exact means.
MONEY_DECIMALS = 2
DECIMALS = {"Age": 0, "CreditScore": 0, "Tenure": 0, "Balance": MONEY_DECIMALS, "EstimatedSalary": MONEY_DECIMALS}


# ---------------------------------------------------------------- row KPIs

def credit_score_extremes(s: DataFrame) -> DataFrame:
    """Customers with the highest or the lowest credit score, ties kept.

    The union of both sets: when max equals min, each such row appears twice.
    """
    return rows_at_extremes(s, "CreditScore")


def aged_20_to_60(s: DataFrame, low: int = 20, high: int = 60) -> DataFrame:
    """Customers aged ``low`` to ``high``, both ends included."""
    return s.filter(F.col("Age").between(low, high))


def high_balance_customers(s: DataFrame, threshold: float = 2000) -> DataFrame:
    """Customers with a balance strictly over ``threshold``."""
    return s.filter(F.col("Balance") > threshold)


def loyal_active_funded(s: DataFrame, min_tenure: int = 8, max_tenure: int = None) -> DataFrame:
    """Active customers with a positive balance and tenure of ``min_tenure`` or more.

    ``max_tenure`` is an optional inclusive upper bound; by default there is none.
    """
    cond = (F.col("Tenure") >= min_tenure) & (F.col("IsActiveMember") == 1) & (F.col("Balance") > 0)
    if max_tenure is not None:
        cond = cond & (F.col("Tenure") <= max_tenure)
    return s.filter(cond)


def above_mean_balance(s: DataFrame) -> DataFrame:
    """Customers whose balance is above the mean balance (compared as numbers)."""
    return rows_above_means(s, {"Balance": DECIMALS["Balance"]})


def above_mean_credit_score(s: DataFrame) -> DataFrame:
    """Customers whose credit score is above the mean credit score."""
    return rows_above_means(s, {"CreditScore": DECIMALS["CreditScore"]})


def exited_but_engaged(s: DataFrame) -> DataFrame:
    """Exited customers who held a card or were active."""
    return s.filter((F.col("Exited") == 1) & ((F.col("HasCrCard") == 1) | (F.col("IsActiveMember") == 1)))


def zero_balance_retained(s: DataFrame) -> DataFrame:
    """Zero-balance customers who have not exited."""
    return s.filter((F.col("Balance") == 0) & (F.col("Exited") == 0))


def card_prospects(s: DataFrame) -> DataFrame:
    """Customers without a card whose score, tenure and balance all exceed their means.

    The means are taken over all customers, cardholders included.
    """
    return rows_above_means(
        s,
        {c: DECIMALS[c] for c in ("CreditScore", "Tenure", "Balance")},
        condition=F.col("HasCrCard") == 0,
    )


def exited_by_age_group(s: DataFrame, tie_breaker: str = "RowNumber") -> DataFrame:
    """Exited customers in age-group order (text order, NULL first).

    ``tie_breaker`` is a second sort key: the order within a group is free,
    and the extra key lets the range partitioner split a large group across
    tasks instead of sorting a whole age group in one.
    """
    return s.filter(F.col("Exited") == 1).orderBy(F.col("Age_Group").asc_nulls_first(), tie_breaker)


def multi_product_customers(s: DataFrame, more_than: int = 2) -> DataFrame:
    """Customers holding more than ``more_than`` products."""
    return s.filter(F.col("NumOfProducts") > more_than)


def active_under_40(s: DataFrame, below_age: int = 40, order_by: str = "RowNumber") -> DataFrame:
    """Active members younger than ``below_age``, in row-number (``order_by``) order."""
    return s.filter((F.col("Age") < below_age) & (F.col("IsActiveMember") == 1)).orderBy(order_by)


def balance_extremes(s: DataFrame) -> DataFrame:
    """Customers with the highest or the lowest balance, ties kept (union semantics)."""
    return rows_at_extremes(s, "Balance")


def top_customers_without_card(s: DataFrame) -> DataFrame:
    """Customers without a card at both the top tenure and the top credit score.

    Both maxima are taken over all customers before the card filter.
    """
    return rows_at_maxima(s, ["Tenure", "CreditScore"], condition=F.col("HasCrCard") == 0)


def top_customers_with_card(s: DataFrame) -> DataFrame:
    """Cardholders at both the top tenure and the top credit score of all customers."""
    return rows_at_maxima(s, ["Tenure", "CreditScore"], condition=F.col("HasCrCard") == 1)


def age_extreme_cardholders(s: DataFrame) -> DataFrame:
    """Cardholders at the lowest or the highest age of all customers (union semantics)."""
    return rows_at_extremes(s, "Age", condition=F.col("HasCrCard") == 1)


# ---------------------------------------------------------------- counts

def count_by_gender(s: DataFrame) -> DataFrame:
    """Number of customers per Gender value (exact text, NULL its own group)."""
    return count_by(s, "Gender", "number_of_FM_cust")


def count_by_surname(s: DataFrame) -> DataFrame:
    """Number of customers per cleaned surname, unique surnames included."""
    return count_by(s, "Surname", "no_of_cust_same_surname")


def count_by_country(s: DataFrame) -> DataFrame:
    """Number of customers per Geography value."""
    return count_by(s, "Geography", "number_of_customers")


def high_balance_by_gender(s: DataFrame, threshold: float = 2000) -> DataFrame:
    """Per Gender value, customers with a balance over ``threshold``."""
    return count_by(s.filter(F.col("Balance") > threshold), "Gender", "count_having_bal_gt_2k")


def zero_balance_count(s: DataFrame) -> DataFrame:
    """Number of zero balances, grouped by Balance: no row (not a 0) when there are none."""
    return count_by(s.filter(F.col("Balance") == 0), "Balance", "number_of_custs_with_bal_0")


def cardholders_by_age_group(s: DataFrame) -> DataFrame:
    """Credit-card holders per age group, in age-group order."""
    return count_by(s.filter(F.col("HasCrCard") == 1), "Age_Group").orderBy(F.col("Age_Group").asc_nulls_first())


def active_by_age_group(s: DataFrame) -> DataFrame:
    """Active members per age group, in age-group order."""
    return count_by(s.filter(F.col("IsActiveMember") == 1), "Age_Group").orderBy(F.col("Age_Group").asc_nulls_first())


def active_by_gender(s: DataFrame, genders=("Male", "Female")) -> DataFrame:
    """Active members recorded exactly as one of ``genders`` (other spellings not counted)."""
    return count_by(s.filter((F.col("IsActiveMember") == 1) & F.col("Gender").isin(*genders)), "Gender")


def long_tenure_by_country(s: DataFrame, more_than: int = 5) -> DataFrame:
    """Per country, customers with tenure over ``more_than`` years."""
    return count_by(s.filter(F.col("Tenure") > more_than), "Geography")


def zero_balance_by_country(s: DataFrame) -> DataFrame:
    """Per country, customers with a zero balance."""
    return count_by(s.filter(F.col("Balance") == 0), "Geography")


# ---------------------------------------------------------------- other aggregates

def overall_means(s: DataFrame) -> DataFrame:
    """One row: unrounded exact mean age, balance and salary (NULL over no values)."""
    return s.agg(
        *[
            exact_mean(scaled_sum(c, DECIMALS[c]), F.count(c), DECIMALS[c]).alias(a)
            for c, a in (("Age", "avg"), ("Balance", "Bal"), ("EstimatedSalary", "EstSal"))
        ]
    )


def tenure_range(s: DataFrame) -> DataFrame:
    """One row: lowest and highest tenure."""
    return range_of(s, "Tenure", "minTen", "maxTen")


def product_count_range(s: DataFrame) -> DataFrame:
    """One row: fewest and most products held."""
    return range_of(s, "NumOfProducts", "cust_lowest_prodct", "cust_highest_prodct")


def _mean_by_age_group(s: DataFrame, column: str, alias: str) -> DataFrame:
    return rounded_means_by(s, "Age_Group", column, alias, DECIMALS[column]).orderBy(
        F.col("Age_Group").asc_nulls_first()
    )


def mean_score_by_age_group(s: DataFrame) -> DataFrame:
    """Mean credit score per age group, rounded half up to 2 places, in age-group order."""
    return _mean_by_age_group(s, "CreditScore", "Average_Credit_Score")


def mean_balance_by_age_group(s: DataFrame) -> DataFrame:
    """Mean balance per age group, rounded half up to 2 places."""
    return _mean_by_age_group(s, "Balance", "Average_Balance")


def mean_tenure_by_age_group(s: DataFrame) -> DataFrame:
    """Mean tenure per age group, rounded half up to 2 places."""
    return _mean_by_age_group(s, "Tenure", "Average_Tenure")


def mean_salary_by_age_group(s: DataFrame) -> DataFrame:
    """Mean estimated salary per age group, rounded half up to 2 places."""
    return _mean_by_age_group(s, "EstimatedSalary", "Avg_Est_Salary")


def salary_spread_ratio(s: DataFrame) -> DataFrame:
    """One row: highest salary / lowest salary as FLOAT; NULL if the lowest is 0 or absent."""
    return spread_ratio(s, "EstimatedSalary", "value")


# The gold catalogue: KPI n is stored as gold_kpi_<n>, in this order.
KPIS = [
    ("credit_score_extremes", credit_score_extremes),
    ("aged_20_to_60", aged_20_to_60),
    ("count_by_gender", count_by_gender),
    ("count_by_surname", count_by_surname),
    ("count_by_country", count_by_country),
    ("overall_means", overall_means),
    ("high_balance_by_gender", high_balance_by_gender),
    ("high_balance_customers", high_balance_customers),
    ("loyal_active_funded", loyal_active_funded),
    ("above_mean_balance", above_mean_balance),
    ("above_mean_credit_score", above_mean_credit_score),
    ("tenure_range", tenure_range),
    ("product_count_range", product_count_range),
    ("exited_but_engaged", exited_but_engaged),
    ("zero_balance_count", zero_balance_count),
    ("zero_balance_retained", zero_balance_retained),
    ("card_prospects", card_prospects),
    ("mean_score_by_age_group", mean_score_by_age_group),
    ("exited_by_age_group", exited_by_age_group),
    ("cardholders_by_age_group", cardholders_by_age_group),
    ("active_by_age_group", active_by_age_group),
    ("mean_balance_by_age_group", mean_balance_by_age_group),
    ("mean_tenure_by_age_group", mean_tenure_by_age_group),
    ("mean_salary_by_age_group", mean_salary_by_age_group),
    ("multi_product_customers", multi_product_customers),
    ("active_by_gender", active_by_gender),
    ("long_tenure_by_country", long_tenure_by_country),
    ("active_under_40", active_under_40),
    ("zero_balance_by_country", zero_balance_by_country),
    ("balance_extremes", balance_extremes),
    ("salary_spread_ratio", salary_spread_ratio),
    ("top_customers_without_card", top_customers_without_card),
    ("top_customers_with_card", top_customers_with_card),
    ("age_extreme_cardholders", age_extreme_cardholders),
]


# KPIs whose result is returned sorted.
ORDERED_KPIS = {
    "mean_score_by_age_group",
    "exited_by_age_group",
    "cardholders_by_age_group",
    "active_by_age_group",
    "mean_balance_by_age_group",
    "mean_tenure_by_age_group",
    "mean_salary_by_age_group",
    "active_under_40",
}


def gold_table_name(n: int) -> str:
    return f"gold_kpi_{n}"


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

SILVER_SQL = """SELECT RowNumber, CustomerId, replace(Surname, '?', '') AS Surname, CreditScore, Geography, Gender,
       Age, Tenure, Balance, NumOfProducts, HasCrCard, IsActiveMember, EstimatedSalary, Exited,
       CASE WHEN Age < 20 THEN '10s' WHEN Age >= 100 THEN '100+'
            WHEN Age >= 20 THEN CAST(Age - Age % 10 AS VARCHAR) || 's' END AS Age_Group
FROM bank_customers"""

WITH_SILVER = f"WITH s AS ({SILVER_SQL})\n"


def _scaled_sum_sql(c, d):
    return f"sum(CAST(round({c} * {10 ** d}) AS HUGEINT))" if d else f"sum(CAST({c} AS HUGEINT))"


def _mean_sql(c):
    d = DECIMALS[c]
    return f"(CAST({_scaled_sum_sql(c, d)} AS DOUBLE) / (count({c}) * {10 ** d}))"


def _rounded_mean_sql(c):
    d = DECIMALS[c]
    num, n = f"({_scaled_sum_sql(c, d)} * {10 ** (2 - d)})", f"count({c})"
    q = f"((2 * abs({num}) + {n}) // (2 * {n}))"
    return f"CASE WHEN {n} > 0 THEN CAST(CASE WHEN {num} < 0 THEN -{q} ELSE {q} END AS DOUBLE) / 100 END"


CREDIT_SCORE_EXTREMES_SQL = WITH_SILVER + """SELECT * FROM s WHERE CreditScore = (SELECT max(CreditScore) FROM s)
UNION ALL SELECT * FROM s WHERE CreditScore = (SELECT min(CreditScore) FROM s)"""
AGED_20_TO_60_SQL = WITH_SILVER + "SELECT * FROM s WHERE Age BETWEEN 20 AND 60"
COUNT_BY_GENDER_SQL = WITH_SILVER + "SELECT Gender, count(*) AS number_of_FM_cust FROM s GROUP BY Gender"
COUNT_BY_SURNAME_SQL = WITH_SILVER + "SELECT Surname, count(*) AS no_of_cust_same_surname FROM s GROUP BY Surname"
COUNT_BY_COUNTRY_SQL = WITH_SILVER + "SELECT Geography, count(*) AS number_of_customers FROM s GROUP BY Geography"
OVERALL_MEANS_SQL = WITH_SILVER + (
    f"SELECT {_mean_sql('Age')} AS \"avg\", {_mean_sql('Balance')} AS Bal, "
    f"{_mean_sql('EstimatedSalary')} AS EstSal FROM s"
)
HIGH_BALANCE_BY_GENDER_SQL = WITH_SILVER + (
    "SELECT Gender, count(*) AS count_having_bal_gt_2k FROM s WHERE Balance > 2000 GROUP BY Gender"
)
HIGH_BALANCE_CUSTOMERS_SQL = WITH_SILVER + "SELECT * FROM s WHERE Balance > 2000"
LOYAL_ACTIVE_FUNDED_SQL = WITH_SILVER + "SELECT * FROM s WHERE Tenure >= 8 AND IsActiveMember = 1 AND Balance > 0"
ABOVE_MEAN_BALANCE_SQL = WITH_SILVER + f"SELECT * FROM s WHERE Balance > (SELECT {_mean_sql('Balance')} FROM s)"
ABOVE_MEAN_CREDIT_SCORE_SQL = WITH_SILVER + (
    f"SELECT * FROM s WHERE CreditScore > (SELECT {_mean_sql('CreditScore')} FROM s)"
)
TENURE_RANGE_SQL = WITH_SILVER + "SELECT min(Tenure) AS minTen, max(Tenure) AS maxTen FROM s"
PRODUCT_COUNT_RANGE_SQL = WITH_SILVER + (
    "SELECT min(NumOfProducts) AS cust_lowest_prodct, max(NumOfProducts) AS cust_highest_prodct FROM s"
)
EXITED_BUT_ENGAGED_SQL = WITH_SILVER + "SELECT * FROM s WHERE Exited = 1 AND (HasCrCard = 1 OR IsActiveMember = 1)"
ZERO_BALANCE_COUNT_SQL = WITH_SILVER + (
    "SELECT Balance, count(*) AS number_of_custs_with_bal_0 FROM s WHERE Balance = 0 GROUP BY Balance"
)
ZERO_BALANCE_RETAINED_SQL = WITH_SILVER + "SELECT * FROM s WHERE Balance = 0 AND Exited = 0"
CARD_PROSPECTS_SQL = WITH_SILVER + (
    f"SELECT * FROM s WHERE HasCrCard = 0 AND CreditScore > (SELECT {_mean_sql('CreditScore')} FROM s) "
    f"AND Tenure > (SELECT {_mean_sql('Tenure')} FROM s) AND Balance > (SELECT {_mean_sql('Balance')} FROM s)"
)
MEAN_SCORE_BY_AGE_GROUP_SQL = WITH_SILVER + (
    f"SELECT Age_Group, {_rounded_mean_sql('CreditScore')} AS Average_Credit_Score FROM s "
    "GROUP BY Age_Group ORDER BY Age_Group NULLS FIRST"
)
EXITED_BY_AGE_GROUP_SQL = WITH_SILVER + "SELECT * FROM s WHERE Exited = 1 ORDER BY Age_Group NULLS FIRST"
CARDHOLDERS_BY_AGE_GROUP_SQL = WITH_SILVER + (
    "SELECT Age_Group, count(*) AS \"count\" FROM s WHERE HasCrCard = 1 GROUP BY Age_Group ORDER BY Age_Group NULLS FIRST"
)
ACTIVE_BY_AGE_GROUP_SQL = WITH_SILVER + (
    "SELECT Age_Group, count(*) AS \"count\" FROM s WHERE IsActiveMember = 1 GROUP BY Age_Group "
    "ORDER BY Age_Group NULLS FIRST"
)
MEAN_BALANCE_BY_AGE_GROUP_SQL = WITH_SILVER + (
    f"SELECT Age_Group, {_rounded_mean_sql('Balance')} AS Average_Balance FROM s "
    "GROUP BY Age_Group ORDER BY Age_Group NULLS FIRST"
)
MEAN_TENURE_BY_AGE_GROUP_SQL = WITH_SILVER + (
    f"SELECT Age_Group, {_rounded_mean_sql('Tenure')} AS Average_Tenure FROM s "
    "GROUP BY Age_Group ORDER BY Age_Group NULLS FIRST"
)
MEAN_SALARY_BY_AGE_GROUP_SQL = WITH_SILVER + (
    f"SELECT Age_Group, {_rounded_mean_sql('EstimatedSalary')} AS Avg_Est_Salary FROM s "
    "GROUP BY Age_Group ORDER BY Age_Group NULLS FIRST"
)
MULTI_PRODUCT_CUSTOMERS_SQL = WITH_SILVER + "SELECT * FROM s WHERE NumOfProducts > 2"
ACTIVE_BY_GENDER_SQL = WITH_SILVER + (
    "SELECT Gender, count(*) AS \"count\" FROM s WHERE IsActiveMember = 1 AND Gender IN ('Male', 'Female') "
    "GROUP BY Gender"
)
LONG_TENURE_BY_COUNTRY_SQL = WITH_SILVER + "SELECT Geography, count(*) AS \"count\" FROM s WHERE Tenure > 5 GROUP BY Geography"
ACTIVE_UNDER_40_SQL = WITH_SILVER + "SELECT * FROM s WHERE Age < 40 AND IsActiveMember = 1 ORDER BY RowNumber"
ZERO_BALANCE_BY_COUNTRY_SQL = WITH_SILVER + "SELECT Geography, count(*) AS \"count\" FROM s WHERE Balance = 0 GROUP BY Geography"
BALANCE_EXTREMES_SQL = WITH_SILVER + """SELECT * FROM s WHERE Balance = (SELECT max(Balance) FROM s)
UNION ALL SELECT * FROM s WHERE Balance = (SELECT min(Balance) FROM s)"""
SALARY_SPREAD_RATIO_SQL = WITH_SILVER + (
    "SELECT CAST(max(EstimatedSalary) / nullif(min(EstimatedSalary), 0) AS FLOAT) AS \"value\" FROM s"
)
TOP_CUSTOMERS_WITHOUT_CARD_SQL = WITH_SILVER + (
    "SELECT * FROM s WHERE HasCrCard = 0 AND Tenure = (SELECT max(Tenure) FROM s) "
    "AND CreditScore = (SELECT max(CreditScore) FROM s)"
)
TOP_CUSTOMERS_WITH_CARD_SQL = WITH_SILVER + (
    "SELECT * FROM s WHERE HasCrCard = 1 AND Tenure = (SELECT max(Tenure) FROM s) "
    "AND CreditScore = (SELECT max(CreditScore) FROM s)"
)
AGE_EXTREME_CARDHOLDERS_SQL = WITH_SILVER + """SELECT * FROM s WHERE HasCrCard = 1 AND Age = (SELECT min(Age) FROM s)
UNION ALL SELECT * FROM s WHERE HasCrCard = 1 AND Age = (SELECT max(Age) FROM s)"""

CLEAN_SURNAME_SQL = "SELECT RowNumber, replace(Surname, '?', '') AS Surname FROM bank_customers"
AGE_GROUP_SQL = """SELECT RowNumber, Age,
       CASE WHEN Age < 20 THEN '10s' WHEN Age >= 100 THEN '100+'
            WHEN Age >= 20 THEN CAST(Age - Age % 10 AS VARCHAR) || 's' END AS Age_Group
FROM bank_customers"""
SILVER_BUILD_SQL = SILVER_SQL
