"""Removing superseded data, loading landed files, and what moved between the KPI lists."""

from pyspark.sql import functions as F

from bankpulse import jobs
from bankpulse.plans import churn_trend, gold_rows, kpis, pipeline
from bankpulse.plans.silver import to_silver
from bankpulse.session import work_dir
from bankpulse.sources import tables
from bankpulse.sources.inputs import read_customers, read_landed_files
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows


def test_removal_leaves_only_current_tables(spark, small_dir):
    extract = read_customers(spark, small_dir)
    root = work_dir(spark, "t-removal")
    for rows in (extract.where("Exited = 0"), extract):
        pipeline.full_refresh(rows, root, f"{root}/export")
    before = {(r.layer, r.table_name): r for r in pipeline.stored_tables(spark, root, f"{root}/export").collect()}
    assert before["bronze", "bronze_credit_card_data"].stored_rows > extract.count()
    assert pipeline.remove_superseded(spark, root, f"{root}/export") > 0
    assert pipeline.remove_superseded(spark, root, f"{root}/export") == 0
    got = spark_rows(pipeline.stored_tables(spark, root, f"{root}/export"))
    assert_same_rows(got, duck_rows(duck(small_dir), pipeline.STORED_TABLES_SQL))
    assert spark.table("gold_kpi_2").count() == kpis.aged_20_to_60(to_silver(extract)).count()


def test_removal_spares_versions_written_elsewhere(spark):
    path = f"{work_dir(spark, 't-elsewhere')}/table"
    spark.range(1).write.parquet(f"{path}/{tables.new_version()}")  # as another process would
    own = [tables.overwrite(spark.range(n), path) for n in (2, 3)]
    assert tables.remove_superseded(spark, path) == 1 and tables.remove_superseded(spark, path) == 0
    left = tables.complete(spark, path)
    assert len(left) == 2 and own[0] not in left and tables.read(spark, path).count() == 3


def test_newest_record_of_each_customer(spark):
    types = "file_name string, line_no long, RowNumber long, CustomerId long, Surname string"
    rows = [("a", 2, 1, 1, "old"), ("b", 2, 1, 1, None), ("b", 3, 2, 2, "x"), ("b", 4, 3, 2, "y"), ("c", 2, 1, 1, "none"), ("c", 3, 1, 3, "only"), ("a", 9, 9, None, "z")]
    records = spark.createDataFrame(rows, types)
    records = records.select("*", *[F.lit(None).cast("int").alias(c) for c in pipeline.EXTRACT_COLUMNS if c not in records.columns])
    landed = spark.createDataFrame([("a", 1), ("b", 2), ("a", 9)], "file_name string, at long").select("file_name", F.timestamp_seconds("at").alias("landed_at"))
    got = {(r.CustomerId, r.RowNumber, r.Surname) for r in pipeline.newest_records(records, landed).collect()}
    assert got == {(1, 1, None), (2, 3, "y"), (3, 1, "only")}


def test_landed_records_are_dealt_to_tasks_before_they_are_sorted(spark, small_dir):
    newest = pipeline.newest_records(jobs.csv_scan(spark, small_dir).withColumns({"file_name": F.lit("a"), "line_no": F.lit(1)}), read_landed_files(spark, small_dir))
    plan = newest._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate [CustomerId") < plan.index("RebalancePartitions") < plan.index("Join")


def test_landed_files_reach_gold(spark, small_dir):
    got = {r.table_name: r.row_count for r in jobs.landed_files_to_gold(spark, small_dir).collect()}
    valid = jobs.csv_scan(spark, small_dir)
    assert len(got) == 36
    assert got["bronze_credit_card_data"] == valid.count()
    assert got["silver_credit_card_data"] == valid.where("CustomerId IS NOT NULL").select("CustomerId").distinct().count()


def test_list_changes_match_the_lists_themselves(spark, small_dir):
    # One of the lists is sorted by RowNumber, which a state does not have.
    states = [jobs.changes.silver_state(s).withColumn("RowNumber", F.lit(0)).cache() for s in (jobs.customer_as_of(spark, small_dir), jobs.customer_current_state(spark, small_dir))]
    want = set()
    for name in gold_rows.ROW_KPIS:
        before, now = [{r.CustomerId for r in getattr(kpis, name)(s).select("CustomerId").collect()} for s in states]
        table = f"gold_kpi_{gold_rows.KPI_NUMBERS[name]}"
        want |= {(table, c, "entered") for c in now - before} | {(table, c, "left") for c in before - now}
    assert want
    got = [tuple(r) for r in jobs.kpi_list_changes(spark, small_dir).collect()]
    assert sorted(got) == sorted(want)


def test_monthly_churn_rates(spark, data_root):
    for scale in ("sf0.001", "sf0.01"):
        got = spark_rows(jobs.churn_rate_by_country_over_time(spark, f"{data_root}/{scale}"))
        assert_same_rows(got, duck_rows(duck(f"{data_root}/{scale}"), churn_trend.CHURN_RATE_BY_COUNTRY_OVER_TIME_SQL))


def test_folding_the_state_changes_no_row(spark, small_dir):
    assert_same_rows(spark_rows(jobs.customer_state_compaction(spark, small_dir)), spark_rows(jobs.customer_current_state(spark, small_dir)))
