"""Benchmark items in documents, found and confirmed word by word.

A text contains an item if some run of its words, somewhat more than twice as long as the item, has
most of the item's words in order, or half of them if the item's last sentence, its answer, is
complete. Every such run is found: half of an item's words can't all be among its most common
ones, so the run has several of the others. Only these are looked up in an index, and only runs
with enough of them are compared with the item by longest common subsequence.

An item whose words were mostly replaced by related ones shares too few for that. Such paraphrases are
retrieved in a latent space (:mod:`bankpulse.llm.latent`): a passage whose cosine with the item's is high is a
leak if it has the complete answer and some of the item's words in order. Passages end where the
rarest word of an answer stands, since no other passage can have an answer.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.llm.frames import others, read_table
from bankpulse.llm.latent import latent_space, passage_vectors, term_weights, terms_of
from bankpulse.llm.words import hash_words, text_slices

#: Words that a run has besides twice the length of the item.
SPARE = 16
#: Share of an item's words, in order, that make a leak, alone or with the item's complete answer.
COPIED = 0.8
PARAPHRASED = 0.5
#: Least cosine of a paraphrase, and the share of words that it still has in order, its answer among them.
COSINE = 0.6
REWORDED = 0.25
LEAKS = "array<struct<item_id:long,share:double>>"


def common_length(one: list[int], two: list[int]) -> int:
    """Length of the longest common subsequence, with one bit for each place of the first sequence."""
    places: dict[int, int] = {}
    for k, word in enumerate(one):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(one)) - 1
    open_ = full
    for word in two:
        met = open_ & places.get(word, 0)
        open_ = ((open_ + met) | (open_ - met)) & full
    return len(one) - open_.bit_count()

@dataclass(frozen=True)
class Item:
    """An item's words, its answer's words, and how many of its indexed words a run must have."""

    id: int
    words: list[int]
    answer: list[int]
    least: int

    @property
    def run(self) -> int:
        return 2 * len(self.words) + SPARE

    def share(self, run: list[int]) -> float:
        """The share of the item's words that the run has in order, 0 if that makes no leak."""
        share = common_length(self.words, run) / len(self.words)
        whole = share >= PARAPHRASED and len(self.answer) < len(self.words) and common_length(self.answer, run) == len(self.answer)
        return share if share >= COPIED or whole else 0.0

    def best_share(self, text: list[int], first: int, last: int) -> float:
        """The largest share of the runs that begin from `first` to `last`; the best one begins with a word of the item."""
        if common_length(self.words, text[first : last + self.run]) < PARAPHRASED * len(self.words):
            return 0.0
        own = set(self.words)
        return max((self.share(text[at : at + self.run]) for at in range(first, last + 1) if text[at] in own), default=0.0)


@dataclass(frozen=True)
class ItemIndex:
    """The items, and for each indexed word (sorted hashes) the items that it stands for."""

    items: list[Item]
    words: np.ndarray
    begins: np.ndarray
    owners: np.ndarray

    @classmethod
    def build(cls, items: list[tuple[int, str]]) -> ItemIndex:
        hashes, begins = hash_words(pa.array([t for _, t in items], pa.string()))
        each = [hashes[a:b].tolist() for a, b in zip(begins[:-1], begins[1:], strict=True)]
        common = Counter(word for own in each for word in set(own))
        built, pairs = [], set()
        for k, ((item_id, text), own) in enumerate(zip(items, each, strict=True)):
            needed = int(np.ceil(PARAPHRASED * len(own)))
            least = (needed + 1) // 2
            # A leak has `needed` words; at most needed - least of them are left out of the index.
            indexed = sorted(own, key=lambda word: (common[word], word))[: len(own) - needed + least]
            pairs |= {(word, k) for word in indexed}
            last = len(re.split(r"(?<=[.?!])\s+", text.strip())[-1].split())
            built.append(Item(item_id, own, own[len(own) - last :], least))
        ordered = sorted(pairs)
        words, first = np.unique(np.array([w for w, _ in ordered], np.uint64), return_index=True)
        return cls(built, words, np.append(first, len(ordered)), np.array([k for _, k in ordered], np.int64))

    def starts(self, words: np.ndarray, begins: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Text, item, and the first and last begin of runs that have enough indexed words of the item."""
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        at = np.flatnonzero(self.words[place] == words)
        place = place[at]
        counts = self.begins[place + 1] - self.begins[place]
        item = self.owners[np.arange(counts.sum()) + np.repeat(self.begins[place] - (np.cumsum(counts) - counts), counts)]
        at = np.repeat(at, counts)
        order = np.argsort(item, kind="stable")
        item, at = item[order], at[order]
        text = np.searchsorted(begins, at, "right") - 1
        runs, least = np.array([i.run for i in self.items]), np.array([i.least for i in self.items])
        end = np.arange(len(at)) + least[item] - 1
        inside = np.minimum(end, len(at) - 1)
        enough = np.flatnonzero((end < len(at)) & (item[inside] == item) & (text[inside] == text) & (at[inside] - at < runs[item]))
        item, text, last = item[enough], text[enough], at[enough]
        first = np.maximum(at[inside[enough]] - runs[item] + 1, begins[text])
        # Begins that overlap are looked at once.
        new = np.ones(len(enough), bool)
        new[1:] = (item[1:] != item[:-1]) | (text[1:] != text[:-1]) | (first[1:] > last[:-1] + 1)
        heads = np.flatnonzero(new)
        tails = np.append(heads[1:], len(enough))[: len(heads)] - 1
        return zip(text[heads].tolist(), item[heads].tolist(), first[heads].tolist(), last[tails].tolist(), strict=True)

    def leaks(self, words: np.ndarray, begins: np.ndarray, more: Iterable[tuple[int, int, float]] = ()) -> list[list[dict]]:
        """For each text, the items that it contains and the largest share of their words; `more` are leaks found otherwise."""
        out: list[dict[int, float]] = [{} for _ in begins[1:]]
        for text, k, first, last in self.starts(words, begins):
            item = self.items[k]
            end = min(last + item.run, int(begins[text + 1]))
            share = item.best_share(words[first:end].tolist(), 0, last - first)
            if share:
                out[text][item.id] = max(share, out[text].get(item.id, 0))
        for text, item_id, share in more:
            out[text][item_id] = max(share, out[text].get(item_id, 0))
        return [[{"item_id": i, "share": s} for i, s in sorted(found.items())] for found in out]


@dataclass(frozen=True)
class Paraphrases:
    """The items that have an answer, with the latent vector of the passage up to their answer's rarest word."""

    items: list[Item]
    keys: np.ndarray
    vectors: np.ndarray
    space: np.ndarray

    @classmethod
    def build(cls, items: list[Item], weights: np.ndarray, space: np.ndarray) -> Paraphrases:
        answered = [i for i in items if 0 < len(i.answer) < len(i.words)]
        words = np.array([w for i in answered for w in i.words], np.uint64)
        begins = np.cumsum([0, *[len(i.words) for i in answered]])
        rarest = [int(np.argmax(weights[terms_of(np.array(i.answer, np.uint64))])) for i in answered]
        ends = np.array([b - len(i.answer) + r + 1 for i, b, r in zip(answered, begins[1:], rarest, strict=True)], np.int64)
        vectors = passage_vectors(words, begins[:-1], ends, space) if answered else np.zeros((0, space.shape[1]), np.float32)
        return cls(answered, words[ends - 1], vectors, space)

    def leaks(self, words: np.ndarray, begins: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Text, item id and share of words for each paraphrase found."""
        places = np.flatnonzero(np.isin(words, self.keys))
        texts = np.searchsorted(begins, places, "right") - 1
        for at in range(0, len(places), 4096):
            place, text = places[at : at + 4096], texts[at : at + 4096]
            near = passage_vectors(words, begins[text], place + 1, self.space) @ self.vectors.T >= COSINE
            # Only an item's own rarest word can end its answer's passage.
            for row, k in zip(*np.nonzero(near & (words[place][:, None] == self.keys)), strict=True):
                item, p, t = self.items[k], int(place[row]), int(text[row])
                first, last = int(begins[t]), int(begins[t + 1])
                answer = words[max(first, p - len(item.answer)) : min(last, p + len(item.answer) + 1)].tolist()
                if common_length(item.answer, answer) < len(item.answer):
                    continue
                share = common_length(item.words, words[max(first, p - len(item.words)) : min(last, p + len(item.answer) + 1)].tolist()) / len(item.words)
                if share >= REWORDED:
                    yield t, item.id, share


def _search(index: ItemIndex, paraphrases: Paraphrases) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("share", pa.float64())]))
        for batch in batches:
            for part in text_slices(batch):
                words, begins = hash_words(part.column("text"))
                found = index.leaks(words, begins, paraphrases.leaks(words, begins))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, kind)], [*part.schema.names, "leaks"])

    return search


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents with `leaks`: item_id and share of the item's words, for every item that a text contains.

    `docs` needs text, `benchmark` item_id and text. The benchmark is held by every task. NULL or
    wordless texts and items match nothing; items that repeat an id count once with the larger share.
    A column called leaks is replaced.
    """
    items = [(r["item_id"], r["text"]) for r in benchmark.select("item_id", "text").distinct().collect() if r["item_id"] is not None and (r["text"] or "").split()]
    rest = docs.select(*others(docs, ["leaks"]))
    if not items:
        return rest.withColumn("leaks", F.array().cast(LEAKS))
    index = ItemIndex.build(sorted(items))
    weights = term_weights(docs)
    paraphrases = Paraphrases.build(index.items, weights, latent_space(docs, weights))
    fields = ", ".join(f"`{name}` {kind}" for name, kind in rest.dtypes)
    return rest.mapInArrow(_search(index, paraphrases), f"{fields}, leaks {LEAKS}")


def list_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the share of its words."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return leaks.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.share")
