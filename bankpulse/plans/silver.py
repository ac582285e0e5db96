"""Silver: the cleaned, enriched customer table.

One output row per input row, nothing dropped or merged. ``Surname`` loses
every '?', and ``Age_Group`` is appended as the last column. Both are native
expressions in a single projection, so the scan, the cleaning and whatever
KPI follows run in one whole-stage-codegen pipeline, and filters on the
original columns still push down to the Parquet scan.
"""

from pyspark.sql import DataFrame

from bankpulse.functions import age_group, clean_surname


def to_silver(bronze: DataFrame) -> DataFrame:
    """Bronze (or any customer table) -> silver."""
    return bronze.withColumns({"Surname": clean_surname("Surname")}).withColumn(
        "Age_Group", age_group("Age")
    )


def surnames_cleaned(customers: DataFrame) -> DataFrame:
    """RowNumber and the cleaned Surname of every row."""
    return customers.select("RowNumber", clean_surname("Surname").alias("Surname"))


def ages_banded(customers: DataFrame) -> DataFrame:
    """RowNumber, Age and its decade band for every row."""
    return customers.select("RowNumber", "Age", age_group("Age").alias("Age_Group"))
