"""A hashed maximum-entropy language model, and word-frequency scores to compare it with.

Texts are words followed by an end token. The probability of a word is that of its class given
the words before, times that of the word within its class. Classes are the most frequent words,
one each, and the rest by their endings. The first factor is a softmax over features of the
context, hashed into a fixed number of rows: the classes of the last word, of the last two
together, and of the second and third last word with a gap between (skips). All training texts are
counted by the classes of three words and the class that follows. There are only so many of these
contexts, however many texts there are, and Spark tasks sum the gradients for the weights over
them. The second factor is smoothed frequency, also from exact counts over all training texts.

Counts of frequent words travel with the tasks. Rare words are looked up by a join, which a
frequent word could not enter and so never skews.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.llm.frames import in_fold, read_table, stored
from bankpulse.llm.words import hash_words_and_endings, mix, text_slices

CLASSES = 128
#: Most frequent words that are a class of their own.
OWN_CLASS = 63
#: Rows of weights for hashed features.
FEATURES = 1 << 12
#: Distinct words whose counts every task holds.
FREQUENT = 1 << 17
#: Tasks and rounds that train the softmax.
TASKS = 6
ROUNDS = 8
RATE = 0.3
END = np.uint64(0x1F83D9ABFB41BD6B)
END_CLASS = CLASSES - 1
START = CLASSES


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending of every token, and each text's first token; the end token has ending 0."""
    words, begins, endings = hash_words_and_endings(texts)
    places = begins[1:]
    return np.insert(words, places, END), np.insert(endings, places, 0), begins + np.arange(len(begins))


def _ending_class(endings: np.ndarray) -> np.ndarray:
    """Class of words by ending, from OWN_CLASS on."""
    spread = mix(endings.astype(np.uint64)) % np.uint64(END_CLASS - OWN_CLASS)
    return np.where(endings == 0, END_CLASS, OWN_CLASS + spread.astype(np.int64))


def _merge(words: np.ndarray, endings: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    found, first, which = np.unique(words, return_index=True, return_inverse=True)
    return found, endings[first], np.bincount(which, counts, len(found)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Token counts of a task, merged as long as they fit into a few million entries."""
    kept = (np.zeros(0, np.uint64), np.zeros(0, np.uint16), np.zeros(0, np.int64))
    waiting: list[tuple[np.ndarray, ...]] = []

    def table(parts: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        columns = [pa.array(parts[0].view(np.int64)), pa.array(parts[1].astype(np.int32)), pa.array(parts[2])]
        return pa.RecordBatch.from_arrays(columns, ["word", "ending", "n"])

    for batch in batches:
        for part in text_slices(batch, most_bytes=4 << 20):
            words, endings, _ = tokens(part.column("text"))
            waiting.append(_merge(words, endings, np.ones(len(words))))
            if sum(len(w[0]) for w in waiting) > 1_000_000:
                kept = _merge(*(np.concatenate(x) for x in zip(kept, *waiting, strict=True)))
                waiting = []
                if len(kept[0]) > 3_000_000:
                    yield table(kept)
                    kept = tuple(x[:0] for x in kept)
    yield table(_merge(*(np.concatenate(x) for x in zip(kept, *waiting, strict=True))))


@dataclass(frozen=True)
class Vocabulary:
    """Frequent words (sorted hashes) with counts and classes, and the smoothed size of each class."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    class_sizes: np.ndarray
    total: int
    distinct: int

    def classify(self, words: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class and count of each word; the count is 0 for words that are not frequent."""
        if not len(self.words):
            return _ending_class(endings), np.zeros(len(words), np.int64)
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[place] == words
        return np.where(known, self.classes[place], _ending_class(endings)), np.where(known, self.counts[place], 0)


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """The vocabulary from a table of word, ending and n, one row for each word."""
    top = counts.orderBy(F.col("n").desc(), "word").limit(FREQUENT).toArrow()
    words, endings, n = (top[c].to_numpy() for c in ("word", "ending", "n"))
    classes = _ending_class(endings.astype(np.uint16))
    own = np.flatnonzero(classes != END_CLASS)[:OWN_CLASS]
    # Sizes by ending over all words; words with a class of their own move there.
    sizes = np.ones(CLASSES)
    for row in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).toLocalIterator():
        sizes[_ending_class(np.array([row["ending"]], np.uint16))[0]] += row["n"] + row["v"]
    for k, place in enumerate(own):
        sizes[classes[place]] -= n[place] + 1
        sizes[k] += n[place] + 1
        classes[place] = k
    sums = counts.agg(F.sum("n").alias("total"), F.count("*").alias("distinct")).first()
    order = np.argsort(words.view(np.uint64))
    return Vocabulary(words.view(np.uint64)[order], n[order], classes[order], sizes, sums["total"] or 0, sums["distinct"])


def _contexts(classes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The classes of the three words before each token, as one number."""
    out = np.zeros(len(classes), np.int64)
    within = np.arange(len(classes)) - np.repeat(begins[:-1], np.diff(begins))
    for back in (3, 2, 1):
        shifted = np.full(len(classes), START)
        shifted[back:] = classes[:-back]
        out = out * (CLASSES + 1) + np.where(within >= back, shifted, START)
    return out


def _features(contexts: np.ndarray) -> list[np.ndarray]:
    """Rows of the weights for each context, one array for each sort of feature."""
    size = np.uint64(CLASSES + 1)
    rest, one = np.divmod(contexts.astype(np.uint64), size)
    three, two = np.divmod(rest, size)
    keys = [one, size + one * size + two, np.uint64(1 << 20) + two, np.uint64(1 << 21) + three]
    return [(mix(k + np.uint64(1)) % np.uint64(FEATURES)).astype(np.int64) for k in keys]


def _log_softmax(weights: np.ndarray, bias: np.ndarray, features: list[np.ndarray]) -> np.ndarray:
    """Natural logarithm of each class's probability for each token."""
    scores = weights[features[0]]
    scores += bias
    for rows in features[1:]:
        scores += weights[rows]
    scores -= scores.max(1, keepdims=True)
    scores -= np.log(np.exp(scores).sum(1, keepdims=True))
    return scores


def _count_contexts(vocabulary: Vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Tokens of a task by context and class, merged as long as they fit into a few million entries."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(keys // CLASSES), pa.array((keys % CLASSES).astype(np.int32)), pa.array(counts)], ["context", "class", "n"])

        for batch in batches:
            for part in text_slices(batch, most_bytes=4 << 20):
                words, endings, begins = tokens(part.column("text"))
                classes, _ = vocabulary.classify(words, endings)
                found, n = np.unique(_contexts(classes, begins) * CLASSES + classes, return_counts=True)
                keys, which = np.unique(np.concatenate((keys, found)), return_inverse=True)
                counts = np.bincount(which, np.concatenate((counts, n)), len(keys)).astype(np.int64)
                if len(keys) > 3_000_000:
                    yield table()
                    keys, counts = keys[:0], counts[:0]
        yield table()

    return count


def count_contexts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """All tokens of the documents by context: one row each, with the classes that follow and how often each does."""
    counted = docs.select("text").mapInArrow(_count_contexts(vocabulary), "context long, class int, n long")
    each = counted.groupBy("context", "class").agg(F.sum("n").alias("n"))
    return each.groupBy("context").agg(F.collect_list(F.struct("class", "n")).alias("next"))


def _gradient(weights: np.ndarray, bias: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each task's sum of (seen - expected) by feature and class."""

    def gradient(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(weights.shape)
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                following = part.column("next")
                owner, pairs = following.value_parent_indices().to_numpy(), following.flatten()
                error = np.zeros((part.num_rows, CLASSES))
                error[owner, pairs.field("class").to_numpy()] = pairs.field("n").to_numpy()
                features = _features(part.column("context").to_numpy())
                error -= np.exp(_log_softmax(weights, bias, features)) * error.sum(1, keepdims=True)
                for rows in features:
                    order = np.argsort(rows, kind="stable")
                    first = np.flatnonzero(np.diff(rows[order], prepend=-1))
                    total[rows[order][first]] += np.add.reduceat(error[order], first)
        yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.float32).tobytes()], pa.binary())], ["part"])

    return gradient


def train(docs: DataFrame, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias of the class softmax, by adaptive gradient steps over all tokens of the documents."""
    contexts = stored(count_contexts(docs, vocabulary).repartition(TASKS))
    bias = np.log(vocabulary.class_sizes / vocabulary.class_sizes.sum()).astype(np.float32)
    weights = np.zeros((FEATURES, CLASSES), np.float32)
    squares = np.full_like(weights, 1e-3)
    for _ in range(ROUNDS):
        shares = contexts.mapInArrow(_gradient(weights, bias), "part binary").collect()
        step = sum(np.frombuffer(row["part"], np.float32).reshape(weights.shape) for row in shares)
        squares += step**2
        weights = weights + RATE * step / np.sqrt(squares)
    return weights, bias


def _score(weights: np.ndarray, bias: np.ndarray, vocabulary: Vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Token numbers and scores of each text, without what the counts of its rare words add."""
    log_sizes = np.log10(vocabulary.class_sizes)
    floor = np.log10(vocabulary.total + vocabulary.distinct + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, most_bytes=1 << 18):
                words, endings, begins = tokens(part.column("text"))
                classes, counts = vocabulary.classify(words, endings)
                features = _features(_contexts(classes, begins))
                likely = np.zeros(len(words))
                for at in range(0, len(words), 4096):
                    own = slice(at, at + 4096)
                    logs = _log_softmax(weights, bias, [f[own] for f in features])
                    likely[own] = logs[np.arange(len(logs)), classes[own]]
                frequency = np.log10(counts + 1)
                starts, sizes = begins[:-1], np.diff(begins)
                sums = lambda values, starts=starts: np.add.reduceat(values, starts) if len(starts) else np.zeros(0)
                rare = counts == 0
                offsets = np.concatenate(([0], np.cumsum(sums(rare.astype(np.int64))))).astype(np.int32)
                columns = {
                    "n_tokens": pa.array(sizes),
                    "n_known": pa.array(sums((~rare).astype(np.int64)).astype(np.int64)),
                    "base_score": pa.array(sums(frequency) - sizes * floor),
                    "score": pa.array(sums(likely / np.log(10) + frequency - log_sizes[classes])),
                    "rare": pa.ListArray.from_arrays(pa.array(offsets), pa.array(words[rare].view(np.int64))),
                }
                rest = [c for c in part.schema.names if c != "text"]
                yield pa.RecordBatch.from_arrays([*map(part.column, rest), *columns.values()], [*rest, *columns])

    return score


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every document under a model of the training documents.

    Both need text; `docs` also doc_id. Returns doc_id, n_tokens, n_known (tokens that training texts
    have), train_tokens, base_score (log10 probability by smoothed word frequency) and score (log10
    probability under the model). NULL and empty texts are a single end token. Without training
    texts every word is unknown.
    """
    counted = training.select("text").mapInArrow(_count, "word long, ending int, n long")
    counts = stored(counted.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")))
    vocabulary = build_vocabulary(counts)
    weights, bias = train(training, vocabulary)
    fields = "doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<long>"
    partly = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_score(weights, bias, vocabulary), fields)
    partly = stored(partly).withColumn("row", F.monotonically_increasing_id())
    rare = partly.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
    added = rare.groupBy("row").agg(F.count("*").alias("known"), F.sum(F.log10(F.col("n") + 1)).alias("more"))
    known, more = F.coalesce("known", F.lit(0)), F.coalesce("more", F.lit(0.0))
    return partly.drop("rare").join(added, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + known).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("base_score") + more).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )


def score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents, learned from those outside fold 2 of 7."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 7, 2)
    scores = score_documents(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
