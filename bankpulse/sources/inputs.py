"""Readers for the delivered input tables.

A data folder holds one Parquet table per input, named ``<table>.parquet``.
Parquet carries its own schema, so no inference pass is needed; required
columns are cast to their declared types only where a delivery differs, and
any extra column passes through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.schema import (
    CSV_LINES_SCHEMA,
    EXTRACT_SCHEMA,
    EXTRACT_TYPES,
    LANDED_FILES_SCHEMA,
    UPDATES_SCHEMA,
    check_columns,
)


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def conform(df: DataFrame, types: dict) -> DataFrame:
    """Cast the declared columns to their types where they differ; keep the rest."""
    exprs = []
    for f in df.schema.fields:
        want = types.get(f.name)
        if want is not None and f.dataType != want:
            exprs.append(F.col(f.name).cast(want).alias(f.name))
        else:
            exprs.append(F.col(f.name))
    return df.select(*exprs)


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer extract (``bank_customers``) with the declared column types."""
    df = spark.read.parquet(table_path(data_dir, "bank_customers"))
    return conform(check_columns(df), EXTRACT_TYPES)


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer change feed (``customer_updates``)."""
    df = spark.read.parquet(table_path(data_dir, "customer_updates"))
    return conform(df, {f.name: f.dataType for f in UPDATES_SCHEMA.fields})


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of landed CSV files (``customer_csv_lines``)."""
    df = spark.read.parquet(table_path(data_dir, "customer_csv_lines"))
    return conform(df, {f.name: f.dataType for f in CSV_LINES_SCHEMA.fields})


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery control records (``landed_files``)."""
    df = spark.read.parquet(table_path(data_dir, "landed_files"))
    return conform(df, {f.name: f.dataType for f in LANDED_FILES_SCHEMA.fields})


# RFC 4180 files: a doubled quote escapes a quote, text fields keep their
# blanks, and an empty field (quoted or not) reads as NULL, as in the line parser.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_customer_csv(spark: SparkSession, path: str, schema=EXTRACT_SCHEMA, infer_types: bool = False) -> DataFrame:
    """Headed customer CSV files as a typed table.

    With a declared schema (the default) no inference pass is made and the
    header is checked against the schema's column names. ``infer_types``
    instead samples the data to guess types, as ad-hoc exploration would.
    """
    reader = spark.read.options(**CSV_OPTIONS)
    if infer_types:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema).option("enforceSchema", "false")
    return reader.csv(path)


def write_customer_csv(df: DataFrame, path: str) -> None:
    """Write a customer table as headed CSV files (text fields kept verbatim)."""
    df.write.options(**CSV_OPTIONS).mode("errorifexists").csv(path)
