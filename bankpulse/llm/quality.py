"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document and leaves a measurement and a bit. Policies are
sets of rules (a bit mask with a version); which documents a policy drops, and what each rule
contributes to that, are bitwise operations on the ledger, without reading a text again.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.llm.frames import WORD, bind, boxed, read_table, unboxed

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Words in a window that must not come back within a text.
WINDOW = 5

#: The rules in the order of their bits: name and condition of failure over the measurements.
RULES = (
    ("too_few_words", "n_words < 10"),
    ("repeated_windows", "100 * n_repeat_words > 20 * n_words"),
    ("symbols", "n_words > 0 AND n_symbols > 0.1 * n_words"),
    ("repeated_lines", "n_dup_lines > 0.5 * n_lines"),
    ("word_length", "n_words > 0 AND (word_chars < 2 * n_words OR word_chars > 40 * n_words)"),
)

#: The rules that each policy version applies.
POLICIES = {
    1: ("too_few_words", "repeated_windows"),
    2: ("too_few_words", "repeated_windows", "symbols", "repeated_lines", "word_length"),
}


def _repeat_words(words: Column) -> Column:
    """Words that lie in a window found twice or more, for an array of words."""

    def covered(windows: Column) -> Column:
        """Windows as structs of hash h and place p, sorted: those with an equal neighbour, back in text order."""
        same = lambda x, i, step: F.coalesce(F.get(windows, i + step)["h"] == x["h"], F.lit(False))
        again = F.transform(windows, lambda x, i: F.when(same(x, i, F.lit(-1)) | same(x, i, F.lit(1)), x["p"]))
        return bind(
            F.array_sort(F.filter(again, lambda p: p.isNotNull())),
            lambda places: F.aggregate(
                places,
                F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last")),
                lambda acc, p: F.struct((acc["n"] + F.least(F.lit(WINDOW), p - acc["last"])).alias("n"), p.alias("last")),
                lambda acc: acc["n"],
            ),
        )

    def counted(hashes: Column) -> Column:
        windows = F.transform(
            F.slice(hashes, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))),
            lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW)]),
        )
        return bind(
            windows,
            lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(
                bind(F.array_sort(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("p")))), covered)
            ),
        )

    return bind(F.transform(words, lambda w: F.xxhash64(w)), counted)


def ledger(docs: DataFrame) -> DataFrame:
    """Measurements and failure bits of every document, next to its other columns.

    `docs` needs text; a NULL text counts as empty. Adds n_words, word_chars (characters in
    words), n_symbols (characters of ``#*$%&|<>``), n_lines (lines with a word), n_dup_lines
    (those equal to an earlier one), n_repeat_words (words in five-word windows found twice or
    more) and failed, a long whose bit k is set if rule k of RULES fails. Input columns of these
    names are replaced.
    """
    added = (*MEASURES, "n_lines", "failed")
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(WORD))
    measured = boxed(docs, "text").select(
        "row",
        bind(
            F.regexp_extract_all(text, F.lit(WORD), 0),
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.aggregate(w, F.lit(0).cast("long"), lambda n, x: n + F.length(x)).alias("word_chars"),
                _repeat_words(w).alias("n_repeat_words"),
            ),
        ).alias("words"),
        bind(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("lines"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
    ).select("row", "words.*", "lines.*", "n_symbols")
    failed = F.lit(0).cast("long")
    for bit, (_, condition) in enumerate(RULES):
        failed = failed + F.when(F.expr(condition), F.lit(1 << bit)).otherwise(0)
    return unboxed(measured.withColumn("failed", failed), *added)


def policy_mask(version: int) -> int:
    """The bits of the rules that a policy version applies."""
    return sum(1 << bit for bit, (name, _) in enumerate(RULES) if name in POLICIES[version])


def apply_policy(rows: DataFrame, version: int) -> DataFrame:
    """A ledger with `kept`: no rule of the policy fails."""
    return rows.withColumn("kept", F.col("failed").bitwiseAND(policy_mask(version)) == 0)


def ablations(rows: DataFrame, version: int) -> DataFrame:
    """What each rule of a policy contributes: rule, failing documents, and those that no other rule drops."""
    mask = policy_mask(version)
    names = POLICIES[version]
    bits = {name: 1 << bit for bit, (name, _) in enumerate(RULES)}
    patterns = rows.groupBy(F.col("failed").bitwiseAND(mask).alias("bits")).count()
    rule = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(bits[n]).alias("bit")) for n in names])).alias("r")
    each = patterns.select("bits", "count", rule)
    return each.groupBy("r.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only_this_rule"),
    )


def judge_quality(spark: SparkSession, data_dir: str, policy: int = 2) -> DataFrame:
    """Measurements of every document, whether the two base rules fail, and the verdict of a policy."""
    rows = apply_policy(ledger(read_table(spark, data_dir, "documents").select("doc_id", "text")), policy)
    base = F.col("failed").bitwiseAND(policy_mask(1)) != 0
    return rows.select("doc_id", *MEASURES, base.alias("base_failed"), "kept", "n_lines", "failed")
