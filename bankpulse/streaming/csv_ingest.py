"""Continuous ingestion of landed CSV files into bronze.

A file's lines may arrive over several batches, and a file may be delivered
again. Per batch: lines that repeat a (file_name, line_no) of the batch or of
the load log are ignored, valid records are appended to bronze and rejected
lines to the quarantine, and the new line numbers are appended to the log,
of which a batch reads only its own files' part. Every addition is named for its batch, so a replayed batch is skipped.
"""

from pyspark.sql import DataFrame

from bankpulse.sources import tables
from bankpulse.sources.csv_lines import parse_lines, rejected_lines, typed_records


def _loaded_lines(spark, log_path: str):
    if not tables.exists(spark, log_path):
        return None
    return tables.read(spark, log_path)


def ingest_batch(batch: DataFrame, batch_id: int, bronze_path: str, quarantine_path: str, log_path: str,
                 stream: str = "") -> None:
    """Load one batch of lines; additions are named for ``stream`` and the batch id."""
    spark = batch.sparkSession
    lines = batch.dropDuplicates(["file_name", "line_no"])
    loaded = _loaded_lines(spark, log_path)
    if loaded is not None:
        seen = loaded.join(lines.select("file_name").distinct(), on="file_name", how="left_semi")
        lines = lines.join(seen, on=["file_name", "line_no"], how="left_anti")
    parsed = parse_lines(lines).persist()
    try:
        token = f"{stream}#{batch_id}"
        tables.add(typed_records(parsed), bronze_path, token)
        tables.add(rejected_lines(parsed), quarantine_path, token)
        tables.add(lines.select("file_name", "line_no"), log_path, token)
    finally:
        parsed.unpersist()


def start_csv_ingest(lines_stream: DataFrame, bronze_path: str, quarantine_path: str, log_path: str,
                     checkpoint: str, trigger: dict = None):
    """Start the ingestion stream; returns the StreamingQuery."""
    return (
        lines_stream.writeStream.foreachBatch(
            lambda b, i: ingest_batch(b, i, bronze_path, quarantine_path, log_path, checkpoint)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_bronze(spark, bronze_path: str) -> DataFrame:
    return tables.read(spark, bronze_path)
