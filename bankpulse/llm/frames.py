"""Small helpers shared by the corpus operations."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankpulse.session import checkpoint_root
from bankpulse.sources.inputs import table_path

#: A word: a run of characters other than space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def others(df: DataFrame, names: Iterable[str]) -> list[str]:
    """The columns of `df` except those called like one of `names` (in any case)."""
    taken = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in taken]


def boxed(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Every row as one struct `row`, next to the columns that an operation needs: what it adds can't clash with the caller's columns."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), *columns)


def unboxed(df: DataFrame, *added: str) -> DataFrame:
    """The columns in `row`, then the `added` ones, which replace columns of the same name."""
    kept = [c for c in df.schema["row"].dataType.names if c.lower() not in {a.lower() for a in added}]
    return df.select(*[F.col("row").getField(c).alias(c) for c in kept], *added)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once per row, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the key as text falls into the fold; false for a NULL key."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == fold, F.lit(False))


def sample_of_each(df: DataFrame, group: str, value: str, most: int, slices: int = 256) -> DataFrame:
    """Up to `most` rows of each group with their `place`: those whose value has the smallest hash, the same on every run.

    The tasks of the input first agree in `slices` sets, so that the last step sees at most
    `slices` * `most` rows of a group, however many tasks there are.
    """
    by_hash = (F.xxhash64(value), F.col(value))
    rows = df.withColumn("_slice", F.spark_partition_id() % slices)
    for keys in ([group, "_slice"], [group]):
        rows = rows.withColumn("place", F.row_number().over(Window.partitionBy(*keys).orderBy(*by_hash))).where(F.col("place") <= most)
    return rows.drop("_slice")


def stored(df: DataFrame) -> DataFrame:
    """The rows written once to the shared checkpoint folder, so that later steps and lost executors reread them."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
