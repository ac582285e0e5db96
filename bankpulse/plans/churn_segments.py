"""Combinations of customer attributes with more churn than every broader group that they belong to.

A segment with enough customers can only have values that are frequent by themselves. So the rare
values, of which there may be any number, are blanked first; what is left has few distinct
combinations, and all segments are counted from those instead of from the customers.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankpulse.plans.kpis import SILVER_SQL

ATTRIBUTES = ["Geography", "Gender", "Age_Group", "Tenure", "NumOfProducts", "HasCrCard", "IsActiveMember"]
LEAST_SHARE = 0.01


def segment_counts(silver: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Customers and exited customers of every segment with at least that share of all customers whose exit flag is known.

    Adds `fixed`, a bit for each attribute with a value; the row of all customers has none.
    """
    known = silver.filter(F.col("Exited").isNotNull())
    total = known.count()
    values = F.explode(F.array(*[F.struct(F.lit(a).alias("of"), F.col(a).cast("string").alias("value")) for a in ATTRIBUTES])).alias("v")
    often = known.select(values).filter("v.value IS NOT NULL").groupBy("v.of", "v.value").count().filter(F.col("count") / total >= least_share)
    # At most 1 / least_share values for each attribute.
    frequent = [(row["of"], row["value"]) for row in often.collect()]
    kept = [F.when(F.col(a).cast("string").isin([v for of, v in frequent if of == a]), F.col(a)).alias(a) for a in ATTRIBUTES]
    combinations = known.select(*kept, "Exited").groupBy(*ATTRIBUTES).agg(F.count("*").alias("customers"), F.count_if(F.col("Exited") == 1).alias("exited"))
    fixed = sum((1 - F.grouping(a)).cast("int") * (1 << i) for i, a in enumerate(ATTRIBUTES))
    counted = combinations.cube(*ATTRIBUTES).agg(F.sum("customers").alias("customers"), F.sum("exited").alias("exited"), fixed.alias("fixed"))
    # A NULL where an attribute is fixed stands for missing and rare values.
    has_values = reduce(lambda x, y: x & y, [F.col(a).isNotNull() | (F.col("fixed").bitwiseAND(1 << i) == 0) for i, a in enumerate(ATTRIBUTES)])
    return counted.filter(has_values & (F.col("customers") / total >= least_share))


def high_churn_segments(silver: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """The segments whose churn rate exceeds that of all customers and of every segment with only some of their values.

    Columns: the attributes (NULL where open), customers, exited, churn_rate and lift (over all customers' rate).
    """
    segments = segment_counts(silver, least_share).withColumn("churn_rate", F.col("exited") / F.col("customers"))
    # What a segment fixes, as text; an open attribute is empty, an empty value is not.
    value = lambda a: F.coalesce(F.concat(F.lit("="), F.col(a).cast("string")), F.lit(""))
    inside = (F.col("part").bitwiseAND(F.col("fixed")) == F.col("part")) & (F.col("part") != F.col("fixed"))
    parts = segments.filter("fixed > 0").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit((1 << len(ATTRIBUTES)) - 1)))).filter(inside)
    broader_key = F.array(*[F.when(F.col("part").bitwiseAND(1 << i) != 0, value(a)).otherwise("") for i, a in enumerate(ATTRIBUTES)])
    broader = segments.select(F.array(*[value(a) for a in ATTRIBUTES]).alias("_key"), F.col("churn_rate").alias("_rate"))
    compared = parts.withColumn("_key", broader_key).join(broader, "_key")
    best = compared.groupBy(*ATTRIBUTES, "customers", "exited", "churn_rate").agg(
        F.max("_rate").alias("_most"), F.max(F.when(F.col("part") == 0, F.col("_rate"))).alias("_all")
    )
    return best.filter("churn_rate > _most").select(*ATTRIBUTES, "customers", "exited", "churn_rate", (F.col("churn_rate") / F.col("_all")).alias("lift"))


def _sql(silver: str) -> str:
    names = ", ".join(ATTRIBUTES)
    valid = " AND ".join(f"(grouping({a}) = 1 OR {a} IS NOT NULL)" for a in ATTRIBUTES)
    broader = " AND ".join(f"(p.{a} IS NULL OR p.{a} = k.{a})" for a in ATTRIBUTES)
    return f"""WITH s AS (SELECT * FROM ({silver}) WHERE Exited IS NOT NULL),
k AS (SELECT {names}, grouping({names}) AS g, count(*) AS n, count(*) FILTER (WHERE Exited = 1) AS x FROM s GROUP BY CUBE ({names})
      HAVING {valid} AND count(*) / (SELECT count(*) FROM s) >= {LEAST_SHARE})
SELECT {names}, n AS customers, x AS exited, x / n AS churn_rate, (x / n) / (SELECT count(*) FILTER (WHERE Exited = 1) / count(*) FROM s) AS lift
FROM k WHERE NOT EXISTS (SELECT 1 FROM k AS p WHERE p.g <> k.g AND {broader} AND p.x / p.n >= k.x / k.n) AND g <> {(1 << len(ATTRIBUTES)) - 1}"""


HIGH_CHURN_SEGMENTS_SQL = _sql(SILVER_SQL)
