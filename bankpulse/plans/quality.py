"""Data-quality jobs over the customer extract: repeats, conflicts and a column profile.

A repeated line is an identical row (every column equal, NULLs equal). All of
these are aggregations with partial aggregation, so a hot key or a large
group of copies is reduced inside each task before the shuffle.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicated(customers: DataFrame) -> DataFrame:
    """One row per distinct extract row; same CustomerId on different records both stay."""
    return customers.distinct()


def duplicate_rows(customers: DataFrame) -> DataFrame:
    """Rows that occur more than once: their RowNumber and number of copies."""
    return (
        customers.groupBy(*customers.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .select("RowNumber", "copies")
    )


def conflicting_customer_ids(customers: DataFrame) -> DataFrame:
    """Customer numbers held by two or more distinct RowNumbers, with those numbers ascending.

    Customers whose lowest and highest RowNumber differ are found first, with two numbers a
    customer; only they gather their row numbers.
    """
    spread = customers.groupBy("CustomerId").agg(F.min("RowNumber").alias("low"), F.max("RowNumber").alias("high"))
    held = customers.select("CustomerId", "RowNumber").join(spread.filter("low < high"), on="CustomerId", how="left_semi")
    numbers = held.groupBy("CustomerId").agg(F.sort_array(F.collect_set("RowNumber")).alias("row_numbers"))
    return numbers.select("CustomerId", F.size("row_numbers").cast("long").alias("records"), "row_numbers")


def column_profile(table: DataFrame) -> DataFrame:
    """Per column: total rows, NULL rows and distinct non-NULL values.

    Each column is profiled by a two-level aggregation over that column
    alone: rows are first grouped by value (partially in every task, so the
    shuffle carries each task's distinct values, not its rows), then the
    value groups are summed. The branches are unioned into one row per
    column; each reads a single column of the columnar input.
    """
    parts = []
    for c in table.columns:
        values = table.groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            values.agg(
                F.sum("_n").alias("rows"),
                F.coalesce(F.sum(F.when(F.col(c).isNull(), F.col("_n"))), F.lit(0)).alias("nulls"),
                F.count(c).alias("distinct_values"),
            ).select(
                F.lit(c).alias("column_name"),
                F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                F.col("nulls").cast("long").alias("nulls"),
                "distinct_values",
            )
        )
    return reduce(DataFrame.unionByName, parts)


DEDUPLICATED_CUSTOMERS_SQL = "SELECT DISTINCT * FROM bank_customers"

DUPLICATE_ROWS_SQL = """SELECT RowNumber, count(*) AS copies FROM bank_customers
GROUP BY RowNumber, CustomerId, Surname, CreditScore, Geography, Gender, Age, Tenure, Balance,
         NumOfProducts, HasCrCard, IsActiveMember, EstimatedSalary, Exited
HAVING count(*) > 1"""

CONFLICTING_CUSTOMER_IDS_SQL = """WITH d AS (SELECT DISTINCT CustomerId, RowNumber FROM bank_customers)
SELECT CustomerId, count(*) AS records, list_sort(list(RowNumber)) AS row_numbers
FROM d GROUP BY CustomerId HAVING count(*) >= 2"""

_PROFILED = ["RowNumber", "CustomerId", "Surname", "CreditScore", "Geography", "Gender", "Age", "Tenure",
             "Balance", "NumOfProducts", "HasCrCard", "IsActiveMember", "EstimatedSalary", "Exited"]

COLUMN_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS \"rows\", count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS distinct_values FROM bank_customers"
    for c in _PROFILED
)
