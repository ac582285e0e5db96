"""Customer insights beyond the gold catalogue: rankings, churn rates and sketches.

All take the silver table. Approximate answers use Spark's mergeable
sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles), which aggregate partially in every task, so their cost stays a
single pass with a tiny shuffle whatever the data size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankpulse.functions.text import normalized_surname
from bankpulse.operators.ranking import top_k_with_ties
from bankpulse.plans.kpis import WITH_SILVER


def top_surnames(s: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most common cleaned surnames (NULL excluded), ties at rank k all kept."""
    counts = s.filter(F.col("Surname").isNotNull()).groupBy("Surname").agg(F.count(F.lit(1)).alias("customers"))
    return top_k_with_ties(counts, "customers", k, "rank").select("Surname", "customers", "rank")


def churn_rate_by(s: DataFrame, key: str) -> DataFrame:
    """Per key value: rows, exited rows and exited / rows with a known exit flag."""
    return s.groupBy(key).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("Exited") == 1, 1)).alias("exited"),
        F.try_divide(F.count(F.when(F.col("Exited") == 1, 1)).cast("double"), F.count("Exited")).alias("churn_rate"),
    )


def churn_rate_by_age_group(s: DataFrame) -> DataFrame:
    """Churn rate per age group."""
    return churn_rate_by(s, "Age_Group")


def churn_rate_by_country(s: DataFrame) -> DataFrame:
    """Churn rate per country."""
    return churn_rate_by(s, "Geography")


def churn_rate_by_product_count(s: DataFrame) -> DataFrame:
    """Churn rate per number of products held."""
    return churn_rate_by(s, "NumOfProducts")


def churn_rate_by_tenure(s: DataFrame) -> DataFrame:
    """Churn rate per whole year of tenure."""
    return churn_rate_by(s, "Tenure")


def approx_distinct_surnames(s: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """One row: estimated number of distinct non-NULL cleaned surnames ('' counts)."""
    return s.agg(F.approx_count_distinct("Surname", rsd=relative_sd).cast("long").alias("distinct_surnames"))


def balance_quantiles_by_age_group(s: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of Balance per age group (values taken from the data).

    The rank error is at most 1/accuracy of the group size.
    """
    q = F.percentile_approx("Balance", [0.25, 0.5, 0.75], accuracy)
    return s.groupBy("Age_Group").agg(q.alias("_q")).select(
        "Age_Group", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")
    )


def surname_spelling_variants(s: DataFrame) -> DataFrame:
    """Normalised surnames (trimmed, lower-cased) written in two or more distinct ways.

    Rows are first counted per exact spelling with partial aggregation, so
    the second grouping sees one row per spelling, never one per customer.
    """
    spellings = (
        s.filter(F.col("Surname").isNotNull())
        .groupBy("Surname")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("norm_surname", normalized_surname("Surname"))
    )
    return (
        spellings.groupBy("norm_surname")
        .agg(
            F.array_sort(F.collect_list("Surname")).alias("spellings"),
            F.sum("_n").alias("customers"),
        )
        .filter(F.size("spellings") >= 2)
    )


TOP_SURNAMES_SQL = WITH_SILVER + """, c AS (SELECT Surname, count(*) AS customers FROM s WHERE Surname IS NOT NULL GROUP BY Surname),
r AS (SELECT Surname, customers, CAST(rank() OVER (ORDER BY customers DESC) AS INTEGER) AS "rank" FROM c)
SELECT * FROM r WHERE "rank" <= 10"""


def _churn_sql(key):
    return WITH_SILVER + (
        f"SELECT {key}, count(*) AS customers, count(*) FILTER (WHERE Exited = 1) AS exited, "
        f"CASE WHEN count(Exited) > 0 THEN (count(*) FILTER (WHERE Exited = 1)) / count(Exited) END AS churn_rate "
        f"FROM s GROUP BY {key}"
    )


CHURN_RATE_BY_AGE_GROUP_SQL = _churn_sql("Age_Group")
CHURN_RATE_BY_COUNTRY_SQL = _churn_sql("Geography")
CHURN_RATE_BY_PRODUCT_COUNT_SQL = _churn_sql("NumOfProducts")
CHURN_RATE_BY_TENURE_SQL = _churn_sql("Tenure")

SURNAME_SPELLING_VARIANTS_SQL = WITH_SILVER + """, v AS (
  SELECT lower(trim(Surname, ' ')) AS norm_surname, Surname FROM s WHERE Surname IS NOT NULL)
SELECT norm_surname, list_sort(list(DISTINCT Surname)) AS spellings, count(*) AS customers
FROM v GROUP BY norm_surname HAVING count(DISTINCT Surname) >= 2"""
