"""Extra columns with the names that operations use themselves come back unchanged."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bankpulse.llm import mixing, quality

NAMES = "_shuffle _source _slice _within _of _offset _words _lines words lines _text _found _edits _kept _again kept_id again leaks secrets row _row ids digest finish".split()


@pytest.fixture(scope="module")
def docs(spark):
    texts = ["one two three four five six seven", "some other words that are written here for a test", None, "", "one two three four five six seven"]
    rows = spark.createDataFrame([(i, t, "en", "ab"[i % 2], 1) for i, t in enumerate(texts)] + [(1, "a second text under the same number", "en", "b", 1)], "doc_id long, text string, lang string, source string, n_chars long")
    return rows.select("*", *[F.concat(F.lit(f"{n} of "), F.col("doc_id")).alias(n) for n in NAMES])


def unchanged(rows):
    found = rows.collect()
    return found and all(r[n] == f"{n} of {r['doc_id']}" for r in found for n in NAMES)


def test_operations_keep_extra_columns(docs):
    assert unchanged(mixing.mix_sources(docs.withColumn("size", F.lit(5))))
    assert unchanged(quality.ledger(docs))


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_keep_extra_columns(spark, docs, tmp_path, name, stage):
    spark.createDataFrame([(1, "which bridge crosses the river near the market? the silver bridge")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = stage(spark, docs, str(tmp_path))
    assert unchanged(out)
    if name == "near_duplicates":
        assert sorted(r["doc_id"] for r in out.collect()) == [0, 1, 1, 2, 3]
