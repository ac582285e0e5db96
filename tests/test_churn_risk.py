"""Churn risk: no worse than simple rates on held-out customers, and blind to their flags."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from bankpulse import jobs
from bankpulse.plans.changes import silver_state
from bankpulse.plans.churn_risk import churn_risk_scores


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_held_out_loss_is_near_the_best_simple_rate(spark, data_root, scale):
    state = silver_state(jobs.customer_as_of(spark, f"{data_root}/{scale}", "2030-01-01 00:00:00")).cache()
    rows = churn_risk_scores(state).join(state.drop("Exited"), "CustomerId").toPandas()
    assert len(rows) == state.count() and rows["churn_risk"].between(0, 1, inclusive="neither").all()
    assert (rows["held_out"] == (rows["CustomerId"] % 5 == 0)).all()
    rows = rows[rows["Exited"].isin([0, 1])]
    learned, held = rows[~rows["held_out"]], rows[rows["held_out"]]
    loss = lambda p: -np.mean(np.log(np.where(held["Exited"] == 1, p, 1 - p).clip(1e-15)))
    overall = learned["Exited"].mean()
    losses = [loss(np.full(len(held), overall))]
    for column in ("Age_Group", "NumOfProducts"):
        key = lambda part, column=column: part[column].astype(str)
        losses.append(loss(key(held).map(learned.groupby(key(learned))["Exited"].mean()).fillna(overall)))
    assert loss(held["churn_risk"]) <= 1.05 * min(losses)


def test_flags_of_held_out_customers_do_not_matter(spark, small_dir):
    state = silver_state(jobs.customer_as_of(spark, small_dir)).cache()
    other = state.withColumn("Exited", F.when(F.col("CustomerId") % 5 == 0, 1 - F.col("Exited")).otherwise(F.col("Exited")))
    one, two = ({r.CustomerId: r.churn_risk for r in churn_risk_scores(s).collect()} for s in (state, other))
    assert one.keys() == two.keys() and all(abs(one[c] - two[c]) < 1e-9 for c in one)


@pytest.mark.parametrize("flags,risk", [([], 0.5), ([0], 1e-6), ([1], 1 - 1e-6)])
def test_too_few_flags_to_learn_from(spark, flags, risk):
    types = "CustomerId long, Exited int, Age_Group string, NumOfProducts int, Gender string, IsActiveMember int"
    rows = [(5, 1, None, None, None, None), (6, None, "20s", 1, "M", 1), *[(7, f, "30s", 2, None, 0) for f in flags]]
    assert {r.churn_risk for r in churn_risk_scores(spark.createDataFrame(rows, types)).collect()} == {risk}


def test_the_state_is_computed_once(spark, small_dir):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    state = silver_state(jobs.customer_as_of(spark, small_dir))
    scores = churn_risk_scores(state.mapInArrow(count, state.schema))
    assert scores.count() == seen.value > 0
