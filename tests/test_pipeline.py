"""The full refresh: bronze, silver, gold and export."""

import pytest
from pyspark.sql import functions as F

from bankpulse.plans import kpis, pipeline
from bankpulse.plans.silver import to_silver
from bankpulse.session import work_dir
from bankpulse.sources import tables
from bankpulse.sources.inputs import read_customers
from tests.compare import assert_same_rows, spark_rows


def test_refresh_twice_gives_identical_tables(spark, small_dir):
    extract = read_customers(spark, small_dir)
    root = work_dir(spark, "t-refresh")
    first = {r["table_name"]: (r["layer"], r["row_count"]) for r in pipeline.full_refresh(extract, root, f"{root}/export").collect()}
    second = {r["table_name"]: (r["layer"], r["row_count"]) for r in pipeline.full_refresh(extract, root, f"{root}/export").collect()}
    assert first == second
    assert len(first) == 36
    assert first["bronze_credit_card_data"][1] == first["silver_credit_card_data"][1] == extract.count()
    silver = to_silver(extract)
    for n, (name, kpi) in enumerate(kpis.KPIS, start=1):
        assert first[f"gold_kpi_{n}"][1] == kpi(silver).count(), name
        stored = spark.table(f"gold_kpi_{n}")
        assert stored.count() == first[f"gold_kpi_{n}"][1]
        assert stored.columns == kpi(silver).columns, name
        assert_same_rows(spark_rows(stored), spark_rows(kpi(silver)))
    assert sorted(tuple(r) for r in tables.read(spark, f"{root}/bronze").collect()) == sorted(
        tuple(r) for r in extract.collect()
    )


def test_bronze_and_silver_are_written_once(spark, small_dir, tmp_path):
    place = f"{tmp_path}/many small files"
    read_customers(spark, small_dir).repartition(12).write.parquet(place)
    root = work_dir(spark, "t-once")
    bronze = pipeline.bronze_ingest(spark.read.parquet(place), root)
    silver = pipeline.silver_build(spark, root)
    for layer, rows in (("bronze", bronze), ("silver", silver)):
        assert len(tables.complete(spark, f"{root}/{layer}")) == 1
        assert len(rows.inputFiles()) == 1 and rows.count() == spark.read.parquet(place).count()


def test_publish_replaces_export_contents(spark, small_dir):
    extract = read_customers(spark, small_dir)
    root = work_dir(spark, "t-publish")
    destination = f"{root}/export"
    # An earlier export, by another process, with a table that is no longer produced.
    earlier = f"{destination}/{tables.new_version()}"
    pipeline.write_release(spark, earlier, {"gold_kpi_99": spark.range(1), "gold_kpi_1": spark.range(1)})
    assert {r["table_name"] for r in pipeline.read_export(spark, destination).collect()} == {"gold_kpi_99", "gold_kpi_1"}
    pipeline.bronze_ingest(extract, root)
    pipeline.silver_build(spark, root)
    manifest = {r["table_name"]: r["row_count"] for r in pipeline.gold_build(spark, root).collect()}
    exported = {r["table_name"]: r["row_count"] for r in pipeline.gold_publish(spark, root, destination).collect()}
    assert exported == manifest
    assert len(exported) == 34 and "gold_kpi_99" not in exported
    assert tables.matching(spark, earlier), "only what this process wrote may be deleted"


def test_an_export_that_stops_leaves_the_previous_one(spark):
    destination = f"{work_dir(spark, 't-stop')}/export"
    pipeline.write_release(spark, tables.new_folder(destination), {"gold_kpi_1": spark.range(3)})
    failing = spark.range(5).select(F.raise_error(F.lit("stopped")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        pipeline.write_release(spark, tables.new_folder(destination), {"gold_kpi_1": spark.range(9), "gold_kpi_2": failing})
    assert [tuple(r) for r in pipeline.read_export(spark, destination).collect()] == [("gold_kpi_1", 3)]


@pytest.mark.parametrize("suffix", ["/gold", "/gold/gold_kpi_1", ""])
def test_publish_rejects_a_destination_overlapping_gold(spark, suffix):
    root = work_dir(spark, "t-overlap")
    with pytest.raises(ValueError):
        pipeline.gold_publish(spark, root, root + suffix)


def test_disjoint_paths_are_accepted():
    pipeline.check_disjoint("s3a://bank/refresh/gold", "s3a://bank/export")
    pipeline.check_disjoint("/data/refresh/gold", "/data/refresh/gold_export")
