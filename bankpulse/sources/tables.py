"""Stored tables: every write is a new folder of Parquet files below the table's path.

A reader takes the newest folder in which Spark has left its ``_SUCCESS`` file, so a write that
fails or is under way changes nothing for readers, and a rerun simply writes the next folder.
Streams add folders to the content instead of replacing it; each is named for its batch, which
makes a repeated batch show. Folders stay until :func:`remove_superseded` deletes those that this
process has written; those of earlier runs are left to the operator's retention rules.

A table has one writer at a time and any number of readers.
"""

import hashlib
import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

DONE = "_SUCCESS"
# Names: <time>-<random> for a content, <time>-<random>.add-<batch> for an addition to it, and
# <folder>.schema for an empty file with the columns of a folder that is partitioned.
ADDED = ".add-"
SCHEMA = ".schema"

# Target size of a data file after compaction.
TARGET_FILE_BYTES = 128 * 1024 * 1024

# How data files are written: closely packed, and in row groups small enough that several tasks share
# the reading of a file and a task can write many tables at once.
FILE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "PARQUET_2_0", "parquet.block.size": str(16 * 1024 * 1024)}

# Folders that this process has written, the only ones it may delete.
_WRITTEN = set()


def new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def new_folder(path: str, suffix: str = "") -> str:
    """The folder of the next write below ``path``."""
    folder = f"{path}/{new_version()}{suffix}"
    _WRITTEN.add(folder)
    return folder


def matching(spark: SparkSession, pattern: str) -> list:
    """Files and folders whose path matches the pattern (``*`` stands for any name), in order."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(place)
    return sorted(status.getPath().toString() for status in found or [])


def complete(spark: SparkSession, path: str, done: str = DONE) -> list:
    """Folders below ``path`` that hold the file ``done``, oldest first."""
    names = [found.removesuffix(f"/{done}").rsplit("/", 1)[1] for found in matching(spark, f"{path}/*/{done}")]
    return [f"{path}/{name}" for name in names if not name.endswith(SCHEMA)]


def current_folders(spark: SparkSession, path: str) -> list:
    """The newest content and what was added since."""
    folders = complete(spark, path)
    contents = [i for i, folder in enumerate(folders) if ADDED not in folder]
    return folders[contents[-1] :] if contents else folders


def exists(spark: SparkSession, path: str) -> bool:
    return bool(complete(spark, path))


def _write(df: DataFrame, folder: str, partitioned_by: str = None, gathered: bool = False) -> None:
    if partitioned_by is None:
        df.write.options(**FILE_OPTIONS).parquet(folder)
        return
    # An empty partitioned write leaves no file that tells the columns.
    df.limit(0).coalesce(1).write.parquet(f"{folder}{SCHEMA}")
    # Each partition's rows are gathered; adaptive execution cuts large partitions into several files.
    rows = df if gathered else df.hint("rebalance", partitioned_by)
    rows.write.options(**FILE_OPTIONS).partitionBy(partitioned_by).parquet(folder)


def overwrite(df: DataFrame, path: str, partitioned_by: str = None, gathered: bool = False) -> str:
    """Replace the table's content with ``df``; returns its folder.

    ``partitioned_by`` names a column written as folders, so that filters on it skip files. With
    ``gathered``, equal values of it are in one task already and the rows are not moved again.
    """
    folder = new_folder(path)
    _write(df, folder, partitioned_by, gathered)
    return folder


def add(df: DataFrame, path: str, batch: str, partitioned_by: str = None) -> bool:
    """Add ``df``'s rows to the content, once for each ``batch``; returns whether they were added."""
    suffix = f"{ADDED}{hashlib.sha256(batch.encode()).hexdigest()[:20]}"
    if any(folder.endswith(suffix) for folder in complete(df.sparkSession, path)):
        return False
    _write(df, new_folder(path, suffix), partitioned_by)
    return True


def read(spark: SparkSession, path: str) -> DataFrame:
    """The table's current rows: its content and all additions."""
    folders = current_folders(spark, path)
    if not folders:
        raise FileNotFoundError(f"no complete table at {path}")
    if not matching(spark, f"{folders[0]}{SCHEMA}/{DONE}"):
        return spark.read.parquet(*folders)
    schema = spark.read.parquet(f"{folders[0]}{SCHEMA}").schema
    # Folders with partitions can't be read together.
    rows = reduce(DataFrame.unionByName, [spark.read.schema(schema).parquet(folder) for folder in folders])
    for field in schema.fields:
        if field.metadata:  # not kept for the partition column
            rows = rows.withMetadata(field.name, field.metadata)
    return rows


def compact(spark: SparkSession, path: str, target_file_bytes: int = TARGET_FILE_BYTES) -> bool:
    """Rewrite the current rows into files of about ``target_file_bytes``; returns whether that was needed.

    Nothing is done for a single content whose files average at least half that size.
    """
    folders = current_folders(spark, path)
    rows = read(spark, path)
    files = len(rows.inputFiles())
    wanted = max(1, -(-stored_bytes(spark, folders) // target_file_bytes))
    if len(folders) == 1 and (files <= 1 or files <= 2 * wanted):
        return False
    overwrite(rows.coalesce(wanted), path)
    return True


def in_whole_files(df: DataFrame, places: list, target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """``df``, which holds the rows of the files or folders ``places``, in as many tasks as they have target sizes.

    Written so, a table seldom needs to be compacted, which would write it a second time.
    """
    return df.coalesce(max(1, -(-stored_bytes(df.sparkSession, places) // target_file_bytes))) if places else df


def stored_bytes(spark: SparkSession, folders: list) -> int:
    places = [spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder) for folder in folders]
    return sum(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(p).getLength() for p in places)


def register(spark: SparkSession, name: str, folder: str) -> None:
    """Bind a catalog name to a folder, replacing an earlier binding; dropping an external table keeps its files."""
    if spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        spark.sql(f"DROP VIEW {name}" if kind == "VIEW" else f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=folder, source="parquet")


def remove_superseded(spark: SparkSession, path: str, done: str = DONE) -> int:
    """Delete what this process wrote below ``path`` before the newest complete folder; returns the number of folders.

    Additions stay, since their names keep a repeated batch from being added twice.
    """
    newest = [folder for folder in complete(spark, path, done) if ADDED not in folder][-1:]
    old = sorted(f for f in _WRITTEN if f.rsplit("/", 1)[0] == path and ADDED not in f and newest and f < newest[0])
    for folder in old:
        place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
        _WRITTEN.discard(folder)
    return len(old)
