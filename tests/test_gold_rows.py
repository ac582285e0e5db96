"""The one-pass row KPIs equal the KPIs computed one by one."""

import pytest
from pyspark.sql import functions as F

from bankpulse import jobs
from bankpulse.plans import gold_rows, kpis, pipeline
from bankpulse.plans.silver import to_silver
from bankpulse.session import work_dir
from bankpulse.sources import tables
from bankpulse.sources.inputs import read_customers
from tests.compare import assert_same_rows, spark_rows
from tests.test_kpi_edges import EDGE_ROWS, SCHEMA


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "edges", "single", "empty"])
def test_tagged_rows_match_each_row_kpi(spark, data_root, scale):
    if scale == "edges":
        silver = to_silver(spark.createDataFrame(EDGE_ROWS, SCHEMA))
    elif scale == "single":
        silver = to_silver(spark.createDataFrame(EDGE_ROWS[:1], SCHEMA))
    elif scale == "empty":
        silver = to_silver(spark.createDataFrame([], SCHEMA))
    else:
        silver = jobs.silver_of(spark, f"{data_root}/{scale}")
    tagged = gold_rows.tagged_rows(silver).persist()
    for name in gold_rows.ROW_KPIS:
        n = gold_rows.KPI_NUMBERS[name]
        got = spark_rows(tagged.filter(F.col("kpi") == n).drop("kpi"))
        want = spark_rows(getattr(kpis, name)(silver))
        assert_same_rows(got, want)
    tagged.unpersist()


def test_row_kpis_cover_every_row_returning_kpi():
    aggregates = {"count_by_gender", "count_by_surname", "count_by_country", "overall_means",
                  "high_balance_by_gender", "tenure_range", "product_count_range", "zero_balance_count",
                  "mean_score_by_age_group", "cardholders_by_age_group", "active_by_age_group",
                  "mean_balance_by_age_group", "mean_tenure_by_age_group", "mean_salary_by_age_group",
                  "active_by_gender", "long_tenure_by_country", "zero_balance_by_country", "salary_spread_ratio"}
    assert set(gold_rows.ROW_KPIS) | aggregates == {n for n, _ in kpis.KPIS}
    assert not set(gold_rows.ROW_KPIS) & aggregates


def test_rows_are_dealt_to_tasks_before_they_are_multiplied(spark, small_dir):
    silver = to_silver(read_customers(spark, small_dir))
    dealt = gold_rows.tagged_rows(silver, spread=True)
    plan = dealt._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("RebalancePartitions")
    plain = gold_rows.tagged_rows(silver)
    assert dealt.exceptAll(plain).isEmpty() and plain.exceptAll(dealt).isEmpty()


def test_lists_are_written_without_moving_or_sorting_customers(spark, data_root):
    root = work_dir(spark, "t-lists")
    silver = to_silver(read_customers(spark, f"{data_root}/sf0.01")).orderBy(F.desc("RowNumber")).coalesce(1)
    tables.overwrite(silver, f"{root}/silver")
    release = tables.new_folder(f"{root}/gold")
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    pipeline.write_lists(tables.read(spark, f"{root}/silver"), release)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
    listed = spark.read.parquet(f"{release}/table=gold_kpi_2")
    assert len(listed.inputFiles()) == 1
    numbers = [r.RowNumber for r in listed.select("RowNumber").collect()]
    assert len(numbers) > 1000 and numbers == sorted(numbers, reverse=True)
