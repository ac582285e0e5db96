"""How a set of filters interacts: what each one removes at every step of every order.

The filters that have run form a state in the lattice of all subsets, and running one more is an
edge. What an edge removes depends only on the state, not on the order in which the state was
reached, so n filters need n * 2**(n-1) edges instead of n! * n steps. Counting the paths into a
state and out of it gives the number of orders that use an edge, and with it the Shapley value of
each filter. The steps of single orders are read from the same edges.

Documents are first counted by the set of filters that they fail, so that everything after the one
pass over the texts works on at most 2**n counts for each part.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankpulse.llm.frames import WORD, bind, read_table

#: Filters that judge a text by itself: each is a condition of failure over the columns of `text_measures`.
TEXT_FILTERS = {
    "A": "n_words < 100",
    "B": "100 * n_distinct < 80 * n_words",
    "C": "100 * n_capitals > 10 * n_chars",
    "D": "has_symbol",
}
#: The filter that removes a text which a document with a smaller id has.
REPEATS = "E"


def text_measures(text: Column) -> list[Column]:
    """What the filters look at; NULL counts as an empty text."""
    text = F.coalesce(text, F.lit(""))
    words = bind(
        F.regexp_extract_all(text, F.lit(WORD), 0),
        lambda w: F.struct(F.size(w).alias("n_words"), F.size(F.array_distinct(w)).alias("n_distinct")),
    )
    return [
        words["n_words"].alias("n_words"),
        words["n_distinct"].alias("n_distinct"),
        F.regexp_count(text, F.lit("[A-Z]")).alias("n_capitals"),
        F.length(text).alias("n_chars"),
        text.rlike("[#$%&*|]").alias("has_symbol"),
    ]


def lattice_edges(n: int) -> list[tuple[int, int, int]]:
    """For each state without a filter: the state, the filter's bit, and the number of orders that run it there."""
    states = sorted(range(1 << n), key=int.bit_count)
    forward, backward = {0: 1}, {(1 << n) - 1: 1}
    for state in states[1:]:
        forward[state] = sum(forward[state ^ 1 << i] for i in range(n) if state >> i & 1)
    for state in reversed(states[:-1]):
        backward[state] = sum(backward[state | 1 << i] for i in range(n) if not state >> i & 1)
    return [(s, 1 << i, forward[s] * backward[s | 1 << i]) for s in states for i in range(n) if not s >> i & 1]


def _table(rows: list[tuple], names: tuple[str, ...]) -> Column:
    """A few constant rows, one output row for each."""
    return F.explode(F.array(*[F.struct(*[F.lit(x).alias(n) for x, n in zip(row, names, strict=True)]) for row in rows]))


def failure_counts(docs: DataFrame, labels: DataFrame, filters: Mapping[str, str]) -> DataFrame:
    """Number of documents for each part, set of failed filters (`failed`, a bit each, REPEATS last) and label.

    Equal texts fail the same filters, so they are counted together before their smallest id is sought.
    """
    bits = sum((F.when(F.expr(condition), F.lit(1 << i)).otherwise(0) for i, condition in enumerate(filters.values())), F.lit(0))
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    judged = docs.select(F.col("doc_id"), F.coalesce("lang", F.lit("")).alias("part"), digest.alias("digest"), *text_measures(F.col("text")))
    judged = judged.select("doc_id", "part", "digest", bits.alias("failed"))
    flag = lambda name: F.coalesce(F.max(F.col(name) == 1), F.lit(False)).alias(name)
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(flag("quality"), flag("toxic"))
    kind = ["digest", "failed", "part", "quality", "toxic"]
    marked = judged.join(marks, "doc_id", "left").fillna(False, ["quality", "toxic"]).groupBy("doc_id", *kind).agg(F.count("*").alias("n"))
    alike = marked.groupBy(*kind).agg(
        F.sum("n").alias("n"),
        F.coalesce(F.sum(F.when(F.col("doc_id").isNotNull(), F.col("n"))), F.lit(0)).alias("with_id"),
        F.min("doc_id").alias("first_id"),
        F.min_by("n", "doc_id").alias("n_first"),
    )
    # A digest has one row here for each part and label.
    is_first = F.col("first_id") == F.min("first_id").over(Window.partitionBy("digest"))
    repeated = alike.withColumn("again", F.col("with_id") - F.when(is_first, F.col("n_first")).otherwise(0))
    both = F.explode(F.array(*[F.struct(f.alias("failed"), n.alias("n")) for f, n in ((F.col("failed"), F.col("n") - F.col("again")), (F.col("failed") + (1 << len(filters)), F.col("again")))]))
    return repeated.select("part", "quality", "toxic", both.alias("c")).groupBy("part", "quality", "toxic", "c.failed").agg(F.sum("c.n").alias("n"))


def audit_filters(docs: DataFrame, labels: DataFrame, filters: Mapping[str, str] = TEXT_FILTERS) -> DataFrame:
    """One row for each part (language), order of the filters and step, with counts of the part's documents.

    `docs` needs doc_id, text and lang, `labels` doc_id, quality and toxic; other columns are left out.
    `filters` maps one letter to a condition over `text_measures`; REPEATS is added. Columns: part (NULL
    lang: empty), filter_order, step, kept, removed, redundant (fail this filter, removed before),
    unique_fails (fail no other filter), good_lost and toxic_lost (removed here with quality or toxic
    1), and shapley, the filter's removals summed over all orders. A NULL text is empty. Rows that
    share a doc_id and text do not repeat each other; a row without doc_id repeats nothing; of
    several labels of a document a 1 wins. An empty table gives no rows.
    """
    letters = [*filters, REPEATS]
    edges = lattice_edges(len(letters))
    counts = failure_counts(docs, labels, filters).select("*", _table(edges, ("state", "bit", "paths")).alias("e"))
    fails, open_ = F.col("failed").bitwiseAND(F.col("e.bit")) != 0, F.col("failed").bitwiseAND(F.col("e.state")) == 0
    total = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    removals = counts.groupBy("part", "e.state", "e.bit", "e.paths").agg(
        total(open_ & ~fails).alias("kept"),
        total(open_ & fails).alias("removed"),
        total(~open_ & fails).alias("redundant"),
        total(F.col("failed") == F.col("e.bit")).alias("unique_fails"),
        total(open_ & fails & F.col("quality")).alias("good_lost"),
        total(open_ & fails & F.col("toxic")).alias("toxic_lost"),
    )
    shapley = F.sum(F.col("paths") * F.col("removed")).over(Window.partitionBy("part", "bit")).alias("shapley")
    uses = {}
    for order in permutations(range(len(letters))):
        for step, i in enumerate(order):
            uses.setdefault((sum(1 << j for j in order[:step]), 1 << i), []).append(("".join(letters[j] for j in order), step + 1))
    steps = docs.sparkSession.createDataFrame([(s, b, o, k) for (s, b), at in uses.items() for o, k in at], "state int, bit int, filter_order string, step int")
    measured = removals.select("*", shapley)
    # As many rows as there are steps in all orders.
    return measured.join(F.broadcast(steps), ["state", "bit"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def audit_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of five filters over all documents."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
