"""Every KPI against its independent SQL statement, run on DuckDB over the same tables."""

import pytest

from bankpulse import jobs
from bankpulse.plans import kpis
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows

ORDERED_BY_GROUP = {
    "mean_score_by_age_group",
    "cardholders_by_age_group",
    "active_by_age_group",
    "mean_balance_by_age_group",
    "mean_tenure_by_age_group",
    "mean_salary_by_age_group",
}


@pytest.mark.parametrize("name", [n for n, _ in kpis.KPIS])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_kpi_matches_reference_sql(spark, data_root, name, scale):
    data_dir = f"{data_root}/{scale}"
    got_df = getattr(jobs, name)(spark, data_dir)
    got = spark_rows(got_df)
    want = duck_rows(duck(data_dir), getattr(kpis, name.upper() + "_SQL"))
    assert_same_rows(got, want, ordered=name in ORDERED_BY_GROUP)
    if name == "exited_by_age_group":
        groups = [r[-1] for r in got]
        assert groups == sorted(groups, key=lambda g: (g is not None, g or ""))
    if name == "active_under_40":
        numbers = [r[0] for r in got]
        assert numbers == sorted(numbers)


def test_silver_matches_reference_sql(spark, small_dir):
    got = spark_rows(jobs.silver_of(spark, small_dir))
    want = duck_rows(duck(small_dir), kpis.SILVER_SQL)
    assert_same_rows(got, want)


@pytest.mark.parametrize("name", ["clean_surname", "age_group"])
def test_row_transforms_match_reference_sql(spark, small_dir, name):
    got = spark_rows(getattr(jobs, name)(spark, small_dir))
    want = duck_rows(duck(small_dir), getattr(kpis, name.upper() + "_SQL"))
    assert_same_rows(got, want)
