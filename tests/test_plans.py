"""Plan properties and invariants of the KPI catalogue."""

import pytest
from pyspark.sql import functions as F

from bankpulse import jobs
from bankpulse.plans import kpis
from tests.compare import spark_rows


def _physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [n for n, _ in kpis.KPIS])
def test_building_a_kpi_runs_no_job_and_plans_no_python(spark, small_dir, name):
    silver = jobs.silver_of(spark, small_dir)
    tracker = spark.sparkContext.statusTracker()
    group = f"build-{name}"
    spark.sparkContext.setJobGroup(group, group)
    df = getattr(kpis, name)(silver)
    assert tracker.getJobIdsForGroup(group) == []
    plan = _physical(df)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "Window" not in plan


def test_filters_reach_the_scan(spark, small_dir):
    plan = _physical(jobs.high_balance_customers(spark, small_dir))
    assert "GreaterThan(Balance,2000.0)" in plan
    plan = _physical(jobs.mean_score_by_age_group(spark, small_dir))
    assert "ReadSchema: struct<CreditScore:int,Age:int>" in plan


def test_grouped_counts_sum_to_their_row_sets(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    silver = jobs.silver_of(spark, data_dir)
    total = silver.count()
    for name, column in (("count_by_gender", "number_of_FM_cust"), ("count_by_surname", "no_of_cust_same_surname"),
                         ("count_by_country", "number_of_customers")):
        assert getattr(jobs, name)(spark, data_dir).agg(F.sum(column)).first()[0] == total
    assert (jobs.high_balance_by_gender(spark, data_dir).agg(F.sum("count_having_bal_gt_2k")).first()[0]
            == jobs.high_balance_customers(spark, data_dir).count())
    assert (jobs.zero_balance_by_country(spark, data_dir).agg(F.sum("count")).first()[0]
            == jobs.zero_balance_count(spark, data_dir).first()["number_of_custs_with_bal_0"])


@pytest.mark.parametrize("name", ["count_by_surname", "mean_balance_by_age_group", "card_prospects", "overall_means"])
def test_repartitioning_changes_no_result(spark, data_root, name):
    silver = jobs.silver_of(spark, f"{data_root}/sf0.01")
    kpi = getattr(kpis, name)
    one = spark_rows(kpi(silver.coalesce(1)))
    many = spark_rows(kpi(silver.repartition(13, "RowNumber")))
    assert sorted(one, key=repr) == sorted(many, key=repr)
