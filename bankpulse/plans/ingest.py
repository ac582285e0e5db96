"""Landed CSV files: typed scan, validation with quarantine, and delivery reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankpulse.sources import tables
from bankpulse.sources.csv_lines import parse_lines, record_line_counts, rejected_lines, typed_records


def csv_scan(lines: DataFrame) -> DataFrame:
    """Valid records of every file as typed rows (file_name, line_no, 14 columns)."""
    return typed_records(parse_lines(lines))


def csv_validate(lines: DataFrame, bronze_path: str, quarantine_path: str) -> DataFrame:
    """Append valid records to bronze and rejected lines to the quarantine table.

    The lines are parsed once; both outputs are written from the cached parse
    result, then the quarantine is returned (file_name, line_no, line, reason).
    """
    parsed, load = parse_lines(lines).persist(), tables.new_version()
    try:
        tables.add(typed_records(parsed), bronze_path, load)
        tables.add(rejected_lines(parsed), quarantine_path, load)
    finally:
        parsed.unpersist()
    return tables.read(lines.sparkSession, quarantine_path)


def landed_file_reconcile(landed: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per file named in deliveries or lines, with a delivery status.

    status, first that applies: missing (no lines), unannounced (no
    delivery), undeclared (no declared count), short, long, else ok.
    """
    deliveries = landed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"), F.max("declared_rows").alias("declared_rows")
    )
    content = record_line_counts(lines)
    joined = deliveries.join(content, on="file_name", how="full_outer")
    record_lines = F.coalesce(F.col("record_lines"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("_lines").isNull(), "missing")
        .when(F.col("deliveries").isNull(), "unannounced")
        .when(F.col("declared_rows").isNull(), "undeclared")
        .when(record_lines < F.col("declared_rows"), "short")
        .when(record_lines > F.col("declared_rows"), "long")
        .otherwise("ok")
    )
    return joined.select(
        "file_name",
        F.coalesce(F.col("deliveries"), F.lit(0)).cast("long").alias("deliveries"),
        F.col("declared_rows").cast("long").alias("declared_rows"),
        record_lines.alias("record_lines"),
        status.alias("status"),
    )


_STRIPPED_SQL = "regexp_replace(regexp_replace(line, '^' || chr(65279), ''), chr(13) || '$', '')"

LANDED_FILE_RECONCILE_SQL = f"""WITH d AS (
  SELECT file_name, count(*) AS deliveries, max(declared_rows) AS declared_rows FROM landed_files GROUP BY file_name),
l AS (
  SELECT file_name, count(*) AS n_lines,
         count(*) FILTER (WHERE NOT (line_no = 1 OR {_STRIPPED_SQL} = ''
             OR {_STRIPPED_SQL} = 'RowNumber,CustomerId,Surname,CreditScore,Geography,Gender,Age,Tenure,Balance,NumOfProducts,HasCrCard,IsActiveMember,EstimatedSalary,Exited')) AS record_lines
  FROM customer_csv_lines GROUP BY file_name)
SELECT coalesce(d.file_name, l.file_name) AS file_name, coalesce(d.deliveries, 0) AS deliveries, d.declared_rows,
       coalesce(l.record_lines, 0) AS record_lines,
       CASE WHEN l.file_name IS NULL THEN 'missing' WHEN d.file_name IS NULL THEN 'unannounced'
            WHEN d.declared_rows IS NULL THEN 'undeclared'
            WHEN coalesce(l.record_lines, 0) < d.declared_rows THEN 'short'
            WHEN coalesce(l.record_lines, 0) > d.declared_rows THEN 'long' ELSE 'ok' END AS status
FROM d FULL OUTER JOIN l ON d.file_name = l.file_name"""
