"""Stored tables: overwrite, failure safety, additions, compaction and catalog names."""

import os

import pytest
from pyspark.sql import functions as F

from bankpulse.session import work_dir
from bankpulse.sources import tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_second_overwrite_replaces_first(spark):
    path = work_dir(spark, "t-overwrite")
    tables.overwrite(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), path)
    tables.overwrite(spark.createDataFrame([(3, "c")], "k int, v string"), path)
    assert _rows(tables.read(spark, path)) == [(3, "c")]


def test_failed_overwrite_leaves_previous_content(spark):
    path = work_dir(spark, "t-failure")
    tables.overwrite(spark.createDataFrame([(1, 1)], "k int, v int"), path)
    failing = spark.createDataFrame([(2, 0)], "k int, v int").select("k", (F.lit(1) / F.col("v")).alias("v"))
    with pytest.raises(Exception):
        tables.overwrite(failing, path)
    assert _rows(tables.read(spark, path)) == [(1, 1)]


def test_a_repeated_batch_is_added_once(spark):
    path = work_dir(spark, "t-add")
    df = spark.createDataFrame([(1,)], "k int")
    tables.overwrite(df, path)
    assert tables.add(df, path, "batch-0")
    tables.compact(spark, path)
    assert not tables.add(df, path, "batch-0")
    assert _rows(tables.read(spark, path)) == [(1,), (1,)]


def test_empty_partitioned_table_keeps_its_columns(spark):
    path = work_dir(spark, "t-empty")
    rows = spark.createDataFrame([(1, 2)], "k int, part int")
    tables.overwrite(rows.limit(0), path, partitioned_by="part")
    assert tables.read(spark, path).collect() == []
    tables.add(rows, path, "batch-0", partitioned_by="part")
    assert _rows(tables.read(spark, path).select("k", "part")) == [(1, 2)]


def test_compaction_reduces_files_and_keeps_rows(spark):
    path = work_dir(spark, "t-compact")
    df = spark.range(1000).select((F.col("id") % 7).alias("k"))
    tables.overwrite(df.repartition(12), path)
    before_files = len(tables.read(spark, path).inputFiles())
    assert tables.compact(spark, path)
    after_files = len(tables.read(spark, path).inputFiles())
    assert before_files == 12 and after_files == 1
    assert _rows(tables.read(spark, path)) == _rows(df)
    assert not tables.compact(spark, path)


def test_files_of_at_least_half_the_target_size_are_left_alone(spark):
    path = work_dir(spark, "t-fresh")
    tables.overwrite(spark.range(40_000).repartition(4), path)
    size = tables.stored_bytes(spark, tables.current_folders(spark, path))
    assert not tables.compact(spark, path, target_file_bytes=size // 3)
    assert tables.compact(spark, path, target_file_bytes=size)


def test_large_folder_is_written_by_several_tasks(spark):
    path = work_dir(spark, "t-large-folder")
    rows = spark.range(0, 200_000, 1, 8).select("id", F.when(F.col("id") < 190_000, 0).otherwise(F.col("id") % 3).alias("part"))
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200KB")
    try:
        tables.overwrite(rows, path, partitioned_by="part")
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    files = tables.read(spark, path).inputFiles()
    assert len([f for f in files if "part=0/" in f]) > 1
    assert len([f for f in files if "part=1/" in f]) == 1
    assert tables.read(spark, path).count() == 200_000


def test_register_twice_and_drop_keeps_files(spark):
    path = work_dir(spark, "t-register")
    tables.overwrite(spark.createDataFrame([(1,), (1,)], "k int"), path)
    tables.register(spark, "t_register_probe", tables.current_folders(spark, path)[0])
    tables.register(spark, "t_register_probe", tables.current_folders(spark, path)[0])
    assert _rows(spark.table("t_register_probe")) == [(1,), (1,)]
    spark.sql("DROP TABLE t_register_probe")
    assert _rows(tables.read(spark, path)) == [(1,), (1,)]
    assert os.listdir(tables.current_folders(spark, path)[0].replace("file:", ""))


def test_scan_pushes_filter_and_prunes_columns(spark):
    path = work_dir(spark, "t-scan")
    tables.overwrite(spark.createDataFrame([(1, 2.5, "x")], "k int, b double, s string"), path)
    plan = tables.read(spark, path).filter(F.col("b") > 2000).select("k", "b")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(b), GreaterThan(b,2000.0)]" in plan
    assert "ReadSchema: struct<k:int,b:double>" in plan
