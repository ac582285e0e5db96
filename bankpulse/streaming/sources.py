"""Streaming sources: Parquet drops of the change feed or CSV lines, and raw landed text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.schema import CSV_LINES_SCHEMA, UPDATES_SCHEMA
from bankpulse.sources.inputs import table_path


def whole_table(data_dir: str, table: str) -> str:
    """Path of a table for a stream, whether it is one Parquet file or a folder of them.

    File streams take folders and patterns only, so the path ends in a pattern that matches itself.
    """
    path = table_path(data_dir, table)
    return f"{path[:-1]}[{path[-1]}]"


def parquet_stream(spark: SparkSession, folder: str, schema, file_glob: str = None, max_files_per_trigger: int = None) -> DataFrame:
    """New Parquet files in ``folder`` as a stream (optionally only names matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def updates_stream(spark: SparkSession, folder: str, file_glob: str = None, max_files_per_trigger: int = None) -> DataFrame:
    """Change-feed events landing as Parquet files."""
    return parquet_stream(spark, folder, UPDATES_SCHEMA, file_glob, max_files_per_trigger)


def csv_lines_stream(spark: SparkSession, folder: str, file_glob: str = None, max_files_per_trigger: int = None) -> DataFrame:
    """Lines of landed CSV files already split into (file_name, line_no, line) Parquet drops."""
    return parquet_stream(spark, folder, CSV_LINES_SCHEMA, file_glob, max_files_per_trigger)


def landed_text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = None) -> DataFrame:
    """Raw CSV files landing in ``folder``, as (file_name, line_no, line).

    Each file is read whole and split on line feeds, so line numbers are
    exact; a trailing carriage return stays on its line for the parser.
    """
    reader = spark.readStream.format("text").option("wholetext", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(folder).select(
        F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1).alias("file_name"), "value"
    )
    lines = files.select(
        "file_name", F.posexplode(F.split(F.regexp_replace("value", "\n$", ""), "\n")).alias("pos", "line")
    )
    return lines.select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line")
