"""Data-quality, insight and change-feed jobs against independent SQL run on DuckDB."""

import pytest

from bankpulse import jobs
from bankpulse.plans import changes, churn_segments, drift, ingest, insights, known_history, quality, retention
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows

CASES = {
    "deduplicated_customers": quality.DEDUPLICATED_CUSTOMERS_SQL,
    "duplicate_rows": quality.DUPLICATE_ROWS_SQL,
    "conflicting_customer_ids": quality.CONFLICTING_CUSTOMER_IDS_SQL,
    "column_profile": quality.COLUMN_PROFILE_SQL,
    "top_surnames": insights.TOP_SURNAMES_SQL,
    "churn_rate_by_age_group": insights.CHURN_RATE_BY_AGE_GROUP_SQL,
    "churn_rate_by_country": insights.CHURN_RATE_BY_COUNTRY_SQL,
    "churn_rate_by_product_count": insights.CHURN_RATE_BY_PRODUCT_COUNT_SQL,
    "churn_rate_by_tenure": insights.CHURN_RATE_BY_TENURE_SQL,
    "surname_spelling_variants": insights.SURNAME_SPELLING_VARIANTS_SQL,
    "customer_current_state": changes.CUSTOMER_CURRENT_STATE_SQL,
    "customer_as_of": changes.CUSTOMER_AS_OF_SQL,
    "silver_current_state": changes.SILVER_CURRENT_STATE_SQL,
    "customer_history": changes.CUSTOMER_HISTORY_SQL,
    "late_updates": changes.LATE_UPDATES_SQL,
    "redelivered_updates": changes.REDELIVERED_UPDATES_SQL,
    "churn_events": changes.CHURN_EVENTS_SQL,
    "churn_events_by_month": changes.CHURN_EVENTS_BY_MONTH_SQL,
    "customer_history_as_known": known_history.CUSTOMER_HISTORY_AS_KNOWN_SQL,
    "customer_retention_curve": retention.CUSTOMER_RETENTION_CURVE_SQL,
    "high_churn_segments": churn_segments.HIGH_CHURN_SEGMENTS_SQL,
    "attribute_drift": drift.ATTRIBUTE_DRIFT_SQL,
    "landed_file_reconcile": ingest.LANDED_FILE_RECONCILE_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, scale):
    data_dir = f"{data_root}/{scale}"
    got = spark_rows(getattr(jobs, name)(spark, data_dir))
    want = duck_rows(duck(data_dir), CASES[name])
    assert want, "reference result is empty; the comparison would be vacuous"
    assert_same_rows(got, want)


def test_approx_distinct_surnames_within_five_percent(spark, small_dir):
    got = jobs.approx_distinct_surnames(spark, small_dir).collect()[0]["distinct_surnames"]
    exact = duck(small_dir).execute(
        "SELECT count(DISTINCT replace(Surname, '?', '')) FROM bank_customers"
    ).fetchone()[0]
    assert abs(got - exact) <= 0.05 * exact


def test_balance_quantiles_are_data_values_within_rank_error(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = {r["Age_Group"]: r for r in jobs.balance_quantiles_by_age_group(spark, data_dir).collect()}
    silver = jobs.silver_of(spark, data_dir).select("Age_Group", "Balance").toPandas()
    assert set(got) == set(silver["Age_Group"].where(silver["Age_Group"].notna(), None))
    for group, frame in silver.groupby(silver["Age_Group"].fillna("<null>")):
        values = frame["Balance"].dropna().sort_values().to_numpy()
        row = got[None if group == "<null>" else group]
        if len(values) == 0:
            assert row["p25"] is None and row["p50"] is None and row["p75"] is None
            continue
        assert row["p25"] <= row["p50"] <= row["p75"]
        for q, v in ((0.25, row["p25"]), (0.5, row["p50"]), (0.75, row["p75"])):
            assert v in set(values)
            below = (values < v).mean()
            at_most = (values <= v).mean()
            assert below <= q + 0.01 and at_most >= q - 0.01
