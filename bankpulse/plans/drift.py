"""How far each customer attribute's distribution has moved between two states of the customers.

All attributes are counted by value in one pass. For text, the distance is half the summed
difference of the values' shares; for numbers, the largest difference of the shares at or below
any value. The running shares are taken over bands of values first and then within each band, so
no task sorts all values of a column.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankpulse.plans.changes import CUSTOMER_CURRENT_STATE_SQL
from bankpulse.schema import ATTRIBUTE_COLUMNS

TEXT_COLUMNS = ["Surname", "Geography", "Gender"]
#: Bands of equal width that a column's range is cut into.
BANDS = 4096


def value_counts(before: DataFrame, now: DataFrame) -> DataFrame:
    """column_name, text, number, before and now: how many customers of each state have a value (both NULL: none)."""

    def cells(state, is_now):
        cell = lambda c: F.struct(
            F.lit(c).alias("column_name"),
            (F.col(c) if c in TEXT_COLUMNS else F.lit(None).cast("string")).alias("text"),
            (F.lit(None).cast("double") if c in TEXT_COLUMNS else F.col(c).cast("double")).alias("number"),
        )
        return state.select(F.inline(F.array(*[cell(c) for c in ATTRIBUTE_COLUMNS])), F.lit(is_now).alias("_now"))

    both = cells(before, False).unionByName(cells(now, True))
    return both.groupBy("column_name", "text", "number").agg(F.count_if(~F.col("_now")).alias("before"), F.count_if("_now").alias("now"))


def attribute_drift(before: DataFrame, now: DataFrame) -> DataFrame:
    """column_name, nulls_before, nulls_now and distance (0 to 1) for each of the 12 attributes.

    Shares of NULLs are NULL for a state without customers, and the distance is NULL if either
    state has no value in the column.
    """
    counts = value_counts(before, now)
    filled = F.col("text").isNotNull() | F.col("number").isNotNull()
    total = lambda c: F.sum(F.when(filled, F.col(c)).otherwise(0))
    sizes = counts.groupBy(F.col("column_name").alias("_of")).agg(
        total("before").alias("_before"), total("now").alias("_now"), F.sum("before").alias("_all_before"), F.sum("now").alias("_all_now"),
        F.min("number").alias("_low"), F.max("number").alias("_high"),
    )
    # Twelve rows.
    shares = counts.filter(filled).join(F.broadcast(sizes), F.col("column_name") == F.col("_of")).select(
        "column_name", "text", "number",
        (F.try_divide("before", "_before") - F.try_divide("now", "_now")).alias("gap"),
        F.floor(F.coalesce(F.try_divide((F.col("number") - F.col("_low")) * BANDS, F.col("_high") - F.col("_low")), F.lit(0.0))).alias("band"),
    )
    in_order = Window.partitionBy("column_name").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = shares.filter("number IS NOT NULL").groupBy("column_name", "band").agg(F.sum("gap").alias("gap"))
    bands = bands.select("column_name", "band", F.coalesce(F.sum("gap").over(in_order), F.lit(0.0)).alias("_below"))
    within = Window.partitionBy("column_name", "band").orderBy("number")
    numbers = shares.filter("number IS NOT NULL").join(bands, ["column_name", "band"])
    numbers = numbers.select("column_name", F.abs(F.col("_below") + F.sum("gap").over(within)).alias("gap")).groupBy("column_name").agg(F.max("gap").alias("distance"))
    texts = shares.filter("text IS NOT NULL").groupBy("column_name").agg((F.sum(F.abs("gap")) / 2).alias("distance"))
    names = before.sparkSession.createDataFrame([(c,) for c in ATTRIBUTE_COLUMNS], "column_name string")
    nulls = lambda filled_rows, rows: 1 - F.try_divide(filled_rows, rows)
    return (
        names.join(sizes, F.col("column_name") == F.col("_of"), "left")
        .join(numbers.unionByName(texts), "column_name", "left")
        .select("column_name", nulls("_before", "_all_before").alias("nulls_before"), nulls("_now", "_all_now").alias("nulls_now"), "distance")
    )


def _sql() -> str:
    before = "SELECT * FROM bank_customers QUALIFY row_number() OVER (PARTITION BY CustomerId ORDER BY RowNumber DESC) = 1"

    def one(c):
        shares = f"""(SELECT {c} AS v, count(*) FILTER (WHERE s = 0) / nullif((SELECT count({c}) FROM b), 0) - count(*) FILTER (WHERE s = 1) / nullif((SELECT count({c}) FROM n), 0) AS d
      FROM (SELECT {c}, 0 AS s FROM b UNION ALL SELECT {c}, 1 FROM n) WHERE {c} IS NOT NULL GROUP BY {c})"""
        distance = f"SELECT sum(abs(d)) / 2 FROM {shares}" if c in TEXT_COLUMNS else f"SELECT max(abs(d)) FROM (SELECT sum(d) OVER (ORDER BY v) AS d FROM {shares})"
        return f"SELECT '{c}' AS column_name, (SELECT avg(CAST({c} IS NULL AS INTEGER)) FROM b) AS nulls_before, (SELECT avg(CAST({c} IS NULL AS INTEGER)) FROM n) AS nulls_now, ({distance}) AS distance"

    return f"WITH b AS ({before}), n AS ({CUSTOMER_CURRENT_STATE_SQL})\n" + "\nUNION ALL ".join(one(c) for c in ATTRIBUTE_COLUMNS)


ATTRIBUTE_DRIFT_SQL = _sql()
