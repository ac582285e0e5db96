"""Exact histogram of document lengths in tokens, and what it says about every context limit.

Encoding is the only pass over the texts. The histogram has one row for each length that
occurs; sums over all longer documents then answer how many documents and tokens any limit
keeps, cuts or loses.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankpulse.llm.frames import read_table, stored

#: How the vocabulary's tokenizer splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
BAND = 1024


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    """Built once in each Python worker."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def _count(ranks: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(ranks).encode_ordinary
        for batch in batches:
            lengths = [len(encode(text)) if (text := value.as_py()) else 0 for value in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], ["length"])

    return count


def length_histogram(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Tokens and number of documents for each length that occurs; NULL and empty texts have length 0.

    `ranks` is the content of a byte-pair rank file; it travels with the job.
    """
    return docs.select("text").mapInArrow(_count(ranks), "length long").groupBy("length").agg(F.count("*").alias("documents"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """The histogram with the answers for a context limit equal to each length.

    longer_documents and longer_tokens are what lies above the limit, kept_tokens is what stays of
    all documents when each is cut at the limit, and share is the part of the documents that fit
    (so the first length with share >= q is the q-quantile). Sums run over bands of lengths first,
    so that no task sees them all.
    """
    rows = stored(histogram.select("length", "documents", F.floor(F.col("length") / BAND).alias("band")))
    above = Window.orderBy(F.col("band").desc()).rowsBetween(Window.unboundedPreceding, -1)
    total = Window.orderBy("band").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bands = rows.groupBy("band").agg(F.sum("documents").alias("n"), F.sum(F.col("documents") * F.col("length")).alias("t"))
    bands = bands.select(
        "band",
        F.coalesce(F.sum("n").over(above), F.lit(0)).alias("n_above"),
        F.coalesce(F.sum("t").over(above), F.lit(0)).alias("t_above"),
        F.sum("n").over(total).alias("n_all"),
        F.sum("t").over(total).alias("t_all"),
    )
    longer = Window.partitionBy("band").orderBy(F.col("length").desc()).rowsBetween(Window.unboundedPreceding, -1)
    over = lambda column: F.coalesce(F.sum(column).over(longer), F.lit(0))
    out = rows.join(bands, "band").select(
        "length",
        "documents",
        (F.col("n_above") + over(F.col("documents"))).alias("longer_documents"),
        (F.col("t_above") + over(F.col("documents") * F.col("length"))).alias("longer_tokens"),
        "n_all",
        "t_all",
    )
    return out.select(
        "length",
        "documents",
        "longer_documents",
        "longer_tokens",
        (F.col("t_all") - F.col("longer_tokens") + F.col("length") * F.col("longer_documents")).alias("kept_tokens"),
        (1 - F.col("longer_documents") / F.col("n_all")).alias("share"),
    )


def totals_at(totals: DataFrame, limit: int) -> DataFrame:
    """One row for any context limit: documents that are longer, and tokens kept when cut there (NULL without documents)."""
    below = F.max(F.when(F.col("length") <= limit, F.struct("length", "longer_documents", "kept_tokens")))
    all_documents = F.sum("documents")
    longer = F.coalesce(below["longer_documents"], all_documents)
    kept = F.coalesce(below["kept_tokens"], F.lit(0)) + (limit - F.coalesce(below["length"], F.lit(0))) * longer
    return totals.agg(longer.alias("longer_documents"), kept.alias("kept_tokens"))


def count_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Length histogram of all documents with the totals for every context limit.

    `vocabulary` is the path of a rank file; by default one in the folder named by TOKENIZER_DIR.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        ranks = file.read()
    return context_totals(length_histogram(read_table(spark, data_dir, "documents"), ranks))
