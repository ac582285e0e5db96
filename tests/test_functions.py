"""Column functions against plain-Python statements of the same rules (property-based)."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bankpulse.functions import age_group, clean_surname, rounded_mean, scaled_sum


def python_age_group(age):
    if age is None:
        return None
    if age < 20:
        return "10s"
    if age >= 100:
        return "100+"
    return f"{age - age % 10}s"


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-5, 130)), min_size=1, max_size=60))
def test_age_group(spark, ages):
    df = spark.createDataFrame([(a,) for a in ages], "Age int")
    got = [r[0] for r in df.select(age_group("Age")).collect()]
    assert got == [python_age_group(a) for a in ages]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab? ,'é-", max_size=8)), min_size=1, max_size=40))
def test_clean_surname_removes_question_marks_only_and_is_idempotent(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "Surname string")
    once = df.select(clean_surname("Surname").alias("Surname"))
    twice = once.select(clean_surname("Surname"))
    got = [r[0] for r in once.collect()]
    assert got == [None if n is None else n.replace("?", "") for n in names]
    assert [r[0] for r in twice.collect()] == got


cents = st.integers(-10_000_000, 10_000_000)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.none(), cents), min_size=1, max_size=50))
def test_rounded_mean_of_money_is_exact_half_up(spark, values):
    df = spark.createDataFrame([(None if v is None else v / 100,) for v in values], "Balance double")
    got = (
        df.agg(scaled_sum("Balance", 2).alias("s"), F.count("Balance").alias("n"))
        .select(rounded_mean("s", "n", 2, 2))
        .first()[0]
    )
    known = [Decimal(v) / 100 for v in values if v is not None]
    if not known:
        assert got is None
        return
    mean = sum(known) / len(known)
    quantized = abs(mean).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    want = float(quantized if mean >= 0 else -quantized)
    assert got == want


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(0, 15), min_size=1, max_size=400))
def test_rounded_mean_of_integers_is_exact_half_up(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "Tenure int")
    got = (
        df.agg(scaled_sum("Tenure", 0).alias("s"), F.count("Tenure").alias("n"))
        .select(rounded_mean("s", "n", 0, 2))
        .first()[0]
    )
    mean = Decimal(sum(values)) / len(values)
    assert got == float(mean.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_money_sums_beyond_64_bits(spark):
    df = spark.createDataFrame([(9e16,), (9e16,), (6e16,), (None,)], "Balance double")
    sums = df.agg(scaled_sum("Balance", 2).alias("s"), F.count("Balance").alias("n"))
    assert sums.select(rounded_mean("s", "n", 2)).first()[0] == 8e16
