"""Each customer's risk of leaving the bank: a logistic regression on categories of the silver state.

Every attribute is used as a category with NULL as one of its own, so no attribute has to be filled
in. The customers are first counted per combination of categories, and the model is trained on these
weighted combinations: its cost follows their number, not the number of customers. The state is
computed once; training and scoring read the few columns kept of it.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankpulse.session import saved

CATEGORIES = ["Age_Group", "NumOfProducts", "Gender", "IsActiveMember"]
#: Customers whose CustomerId is a multiple of this are never learned from.
HELD_OUT = 5
#: Weight of the penalty on large coefficients; keeps rare categories near the overall rate.
PENALTY = 0.001
LEAST_RISK = 1e-6


def churn_risk_scores(state: DataFrame) -> DataFrame:
    """CustomerId, Exited, held_out and churn_risk, the estimated probability that Exited is 1.

    Learned from the customers not held out whose Exited is 0 or 1. If only one of the flags occurs
    among them the risk is close to 0 or 1, and without any such customer it is one half.
    """
    held_out = F.pmod("CustomerId", F.lit(HELD_OUT)) == 0
    as_text = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("unknown")).alias(c) for c in CATEGORIES]
    rows = saved(state.select("CustomerId", "Exited", held_out.alias("held_out"), *as_text))
    known = rows.filter(~F.col("held_out") & F.col("Exited").isin(0, 1))
    counted = known.groupBy("Exited", *CATEGORIES).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    counted = counted.withColumn("label", F.col("Exited").cast("double"))
    flags = [r["Exited"] for r in known.select("Exited").distinct().collect()]
    if len(flags) < 2:
        risk = F.lit({(): 0.5, (0,): LEAST_RISK, (1,): 1 - LEAST_RISK}[tuple(flags)])
        return rows.select("CustomerId", "Exited", "held_out", risk.alias("churn_risk"))
    steps = [
        StringIndexer(inputCols=CATEGORIES, outputCols=[f"{c}_index" for c in CATEGORIES], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_index" for c in CATEGORIES], outputCols=[f"{c}_flags" for c in CATEGORIES], dropLast=False),
        VectorAssembler(inputCols=[f"{c}_flags" for c in CATEGORIES], outputCol="features"),
        LogisticRegression(weightCol="weight", regParam=PENALTY, standardization=False),
    ]
    model = Pipeline(stages=steps).fit(counted)
    combinations = model.transform(rows.select(*CATEGORIES).distinct())
    risk = F.greatest(F.lit(LEAST_RISK), F.least(F.lit(1 - LEAST_RISK), vector_to_array("probability")[1]))
    return rows.join(F.broadcast(combinations.select(*CATEGORIES, risk.alias("churn_risk"))), CATEGORIES).select(
        "CustomerId", "Exited", "held_out", "churn_risk"
    )
