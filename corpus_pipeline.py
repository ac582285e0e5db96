"""Raw documents to a training mix, in five stages.

Each stage reads all that the one before kept and returns a DataFrame, which `run` writes as
Parquet to the shared checkpoint folder and reads again. All but the last return the columns of
the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankpulse.llm.decontamination import find_leaks
from bankpulse.llm.frames import WORD, boxed, read_table, unboxed
from bankpulse.llm.language import NO_LANGUAGE, identify_languages, labelled_samples
from bankpulse.llm.mixing import mix_sources
from bankpulse.llm.near_duplicates import link_documents
from bankpulse.llm.secrets import find_secrets, labelled_examples, mask_secrets
from bankpulse.session import work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language (NULL texts and texts without a letter); lang becomes the one found.

    A document that has a label keeps it.
    """
    rows = docs.withColumn("_row", F.struct(*docs.columns))
    found = identify_languages(rows.select("_row", "text"), labelled_samples(docs), key="_row").where(F.col("lang_pred") != NO_LANGUAGE)
    label = F.coalesce("_row.lang", "lang_pred").alias("lang")
    return found.select(*[label if c == "lang" else F.col(f"_row.`{c}`") for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id.

    Rows that share a doc_id, or have none, stay once for each text.
    """
    kept = link_documents(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    rows = boxed(docs, "doc_id", "text")
    found = rows.join(kept, F.col("doc_id") == F.col("kept_id"), "left_semi")
    again = F.row_number().over(Window.partitionBy("doc_id", "text").orderBy("doc_id"))
    once = found.withColumn("again", again).where("again = 1").select("row")
    return unboxed(once.unionByName(rows.where("doc_id IS NULL").dropDuplicates(["text"]).select("row")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return unboxed(find_leaks(boxed(docs, "text"), read_table(spark, sf_dir, "benchmark")).where(F.size("leaks") == 0))


def mask_found_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    found = find_secrets(boxed(docs, "text"), labelled_examples(docs))
    clean = found.select("row", mask_secrets(F.col("text"), F.col("secrets")).alias("text"))
    return unboxed(clean.withColumn("n_chars", F.length("text").cast("long")), "text", "n_chars").select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, in its order, with the words taken from each."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return mix_sources(docs.withColumn("size", words)).where(F.col("taken") > 0)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", mask_found_secrets),
    ("source_mix", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; returns the mix."""
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
