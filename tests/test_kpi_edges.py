"""KPI edge cases on small made-up customer tables: thresholds, ties, NULLs and empty input."""

import pytest

from bankpulse.plans import kpis
from bankpulse.plans.silver import to_silver

SCHEMA = (
    "RowNumber bigint, CustomerId bigint, Surname string, CreditScore int, Geography string, Gender string, "
    "Age int, Tenure int, Balance double, NumOfProducts int, HasCrCard int, IsActiveMember int, "
    "EstimatedSalary double, Exited int, Segment string"
)

# Made-up customers; row 8 is entirely NULL apart from its numbers.
EDGE_ROWS = [
    (1, 1001, "Ab?el", 850, "North", "Female", 19, 10, 2000.00, 1, 1, 1, 50000.00, 0, "a"),
    (2, 1002, "Abel", 850, "North", "Male", 20, 10, 2000.01, 2, 0, 1, 100000.00, 1, "a"),
    (3, 1003, "O'Hara", 350, "South", "Male", 39, 8, 0.00, 3, 1, 1, 25000.00, 0, "b"),
    (4, 1004, "??", 600, "South", "Female", 40, 5, 0.00, 4, 0, 0, 75000.00, 1, "b"),
    (5, 1005, "Young", 700, "East", "Other", 60, 11, 9000.00, 1, 0, 1, 200000.00, 0, "a"),
    (6, 1006, "Zhou", 650, "East", "Female", 61, 0, 500.00, 2, 1, 0, 10000.00, 1, "b"),
    (7, 1007, "Elder", 500, "North", "Male", 100, 6, 100.00, 1, 0, 0, 30000.00, 0, "a"),
    (8, 1008, None, None, None, None, None, None, None, None, None, None, None, None, None),
]

EXPECTED_ROWS = {
    "credit_score_extremes": [1, 2, 3],
    "aged_20_to_60": [2, 3, 4, 5],
    "high_balance_customers": [2, 5],
    "loyal_active_funded": [1, 2, 5],
    "above_mean_balance": [1, 2, 5],
    "above_mean_credit_score": [1, 2, 5, 6],
    "exited_but_engaged": [2, 6],
    "zero_balance_retained": [3],
    "card_prospects": [2, 5],
    "exited_by_age_group": [2, 4, 6],
    "multi_product_customers": [3, 4],
    "active_under_40": [1, 2, 3],
    "balance_extremes": [3, 4, 5],
    "top_customers_without_card": [],
    "top_customers_with_card": [],
    "age_extreme_cardholders": [1],
}


@pytest.fixture(scope="module")
def silver(spark):
    return to_silver(spark.createDataFrame(EDGE_ROWS, SCHEMA))


@pytest.mark.parametrize("name", sorted(EXPECTED_ROWS))
def test_row_kpis_pin_thresholds(silver, name):
    got = sorted(r["RowNumber"] for r in getattr(kpis, name)(silver).collect())
    assert got == EXPECTED_ROWS[name]


def test_extra_columns_pass_through(silver):
    assert kpis.high_balance_customers(silver).columns[-2:] == ["Segment", "Age_Group"]


def test_age_groups_and_cleaning(silver):
    rows = silver.orderBy("RowNumber").collect()
    assert [r["Age_Group"] for r in rows] == ["10s", "20s", "30s", "40s", "60s", "60s", "100+", None]
    assert [r["Surname"] for r in rows][:4] == ["Abel", "Abel", "O'Hara", ""]


def test_surname_counts_keep_empty_apart_from_null(silver):
    counts = {r["Surname"]: r["no_of_cust_same_surname"] for r in kpis.count_by_surname(silver).collect()}
    assert counts["Abel"] == 2 and counts[""] == 1 and counts[None] == 1


def test_active_by_gender_counts_exact_values_only(silver):
    assert {r["Gender"]: r["count"] for r in kpis.active_by_gender(silver).collect()} == {"Female": 1, "Male": 2}


def test_salary_ratio(silver):
    assert kpis.salary_spread_ratio(silver).collect()[0]["value"] == pytest.approx(20.0)


def test_empty_input(spark):
    empty = to_silver(spark.createDataFrame([], SCHEMA))
    one_row = {"overall_means", "tenure_range", "product_count_range", "salary_spread_ratio"}
    for name, kpi in kpis.KPIS:
        rows = kpi(empty).collect()
        if name in one_row:
            assert len(rows) == 1 and all(v is None for v in rows[0]), name
        else:
            assert rows == [], name


def test_single_row_extremes_appear_twice(spark):
    single = to_silver(spark.createDataFrame(EDGE_ROWS[:1], SCHEMA))
    for name in ("credit_score_extremes", "balance_extremes", "age_extreme_cardholders"):
        assert [r["RowNumber"] for r in getattr(kpis, name)(single).collect()] == [1, 1], name
    assert kpis.zero_balance_count(single).collect() == []


def test_zero_lowest_salary_gives_null_ratio(spark):
    rows = [r if r[0] != 6 else r[:12] + (0.0,) + r[13:] for r in EDGE_ROWS]
    silver = to_silver(spark.createDataFrame(rows, SCHEMA))
    assert kpis.salary_spread_ratio(silver).collect()[0]["value"] is None


def test_half_up_rounding_of_exact_mean(spark):
    rows = [(i, i, "A", 600, "X", "Male", 30, 1, 0.0, 1, 1, 1, 1000.0, 0, None) for i in range(199)]
    rows.append((199, 199, "A", 600, "X", "Male", 30, 2, 0.0, 1, 1, 1, 1000.0, 0, None))
    silver = to_silver(spark.createDataFrame(rows, SCHEMA))
    assert kpis.mean_tenure_by_age_group(silver).collect()[0]["Average_Tenure"] == 1.01


def test_negative_mean_rounds_away_from_zero(spark):
    rows = [(1, 1, "A", 600, "X", "Male", 30, 1, -1.0, 1, 1, 1, 1000.0, 0, None),
            (2, 2, "A", 600, "X", "Male", 30, 1, -1.01, 1, 1, 1, 1000.0, 0, None)]
    silver = to_silver(spark.createDataFrame(rows, SCHEMA))
    assert kpis.mean_balance_by_age_group(silver).collect()[0]["Average_Balance"] == -1.01
