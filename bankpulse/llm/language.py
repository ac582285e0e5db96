"""Language identification by cross-parsing entropy.

For each language a suffix automaton holds every substring of a sample of labelled text. A
text is parsed against it from left to right into the longest phrases that occur in the
sample: the closer the language, the longer the phrases. A phrase costs about log2(sample
length) bits, and the language with the lowest cost wins.

The sample is bounded (SAMPLE_TEXTS texts a language, SAMPLE_BYTES bytes in all of them), so
that every Python worker can hold the automata; whole texts are parsed, in pieces of
PIECE_BYTES that numpy takes forward side by side.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.llm.frames import in_fold, read_table, sample_of_each
from bankpulse.llm.words import text_bytes, text_slices

SAMPLE_TEXTS = 48
SAMPLE_BYTES = 24_000
#: Bytes of samples over all languages; with many languages, each gets less.
ALL_SAMPLES = 800_000
PIECE_BYTES = 512
NO_LANGUAGE = "und"

_PAD = 1


_BLANK = 2
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


def _symbols(samples: tuple[bytes, ...]) -> np.ndarray:
    """A symbol for each byte: 0 for letters in no sample, 1 stays free, 2 for all that is no letter, A-Z as a-z."""
    plain = np.arange(256)
    plain[ord("A") : ord("Z") + 1] += 32
    seen = np.unique(plain[np.frombuffer(b"".join(samples), np.uint8)])
    seen = seen[_LETTER[seen]]
    numbers = np.zeros(256, np.int64)
    numbers[seen] = np.arange(len(seen)) + 3
    numbers = numbers[plain]
    numbers[~_LETTER] = _BLANK
    return numbers.astype(np.uint8)


def _encode(symbols: np.ndarray, data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of the texts, runs of non-letters as one, and where each text begins."""
    codes = symbols[data]
    keep = codes != _BLANK
    keep[1:] |= codes[:-1] != _BLANK
    return codes[keep], np.concatenate(([0], np.cumsum(keep)))[begins]


def _automaton(text: list[int], width: int) -> np.ndarray:
    """Transitions of the suffix automaton of a sample: next state by state and symbol; 0 is none, 1 the start."""
    step = np.zeros((2 * len(text) + 2, width), np.int32)
    link, length, last, size = [0] * len(step), [0] * len(step), 1, 2
    for symbol in text:
        new, size = size, size + 1
        length[new] = length[last] + 1
        at = last
        while at and not step[at, symbol]:
            step[at, symbol] = new
            at = link[at]
        if not at:
            link[new] = 1
        else:
            to = int(step[at, symbol])
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                copy, size = size, size + 1
                step[copy] = step[to]
                length[copy], link[copy] = length[at] + 1, link[to]
                while at and step[at, symbol] == to:
                    step[at, symbol] = copy
                    at = link[at]
                link[to] = link[new] = copy
        last = new
    return step[:size]


class Parser:
    """Counts the phrases of texts against one sample per language."""

    def __init__(self, samples: tuple[bytes, ...]):
        self.symbols = _symbols(samples)
        width = max(int(self.symbols.max()), _BLANK) + 1
        tables, roots, at = [], [], 0
        for sample in samples:
            codes, _ = _encode(self.symbols, np.frombuffer(sample, np.uint8), np.zeros(1, np.int64))
            table = _automaton(codes.tolist(), width)
            table = np.where(table > 0, (table + at) * width, -1).astype(np.int32)
            table[:, _PAD] = (np.arange(len(table)) + at) * width
            tables.append(table)
            roots.append((at + 1) * width)
            at += len(table)
        self.steps = np.concatenate(tables).ravel()
        self.roots = np.array(roots, np.int32)[:, None]
        # Where a phrase ends before a symbol, the next one begins with it.
        begin = self.steps.take(self.roots + np.arange(width, dtype=np.int32))
        self.begins = np.where(begin < 0, self.roots, begin)
        self.bits = np.log2([max(2, len(s)) for s in samples])

    def costs(self, texts: pa.Array) -> np.ndarray:
        """Bits by language and text."""
        codes, begins = _encode(self.symbols, *text_bytes(texts))
        lengths = np.diff(begins)
        pieces = -(-lengths // PIECE_BYTES)
        owner = np.repeat(np.arange(len(lengths)), pieces)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = begins[owner] + within * PIECE_BYTES
        sizes = np.minimum(begins[owner + 1] - starts, PIECE_BYTES)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes, owner = starts[order], sizes[order], owner[order]
        state = np.repeat(self.roots, len(owner), axis=1)
        phrases = np.ones((len(self.roots), len(owner)), np.int32)
        for k in range(int(sizes[0]) if len(sizes) else 0):
            live = int(np.searchsorted(-sizes, -k))  # pieces longer than k come first
            symbol = codes[starts[:live] + k]
            to = self.steps.take(state[:, :live] + symbol)
            ended = to < 0
            phrases[:, :live] += ended
            state[:, :live] = np.where(ended, self.begins[:, symbol], to)
        out = np.zeros((len(self.roots), len(lengths)))
        for n, row in enumerate(phrases):
            out[n] = np.bincount(owner, row, len(lengths)) * self.bits[n]
        return out


@lru_cache(maxsize=1)
def _parser(samples: tuple[bytes, ...]) -> Parser:
    """Built once in each Python worker."""
    return Parser(samples)


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def labelled_samples(docs: DataFrame) -> dict[str, bytes]:
    """Sample text by language, from documents with lang and text. NULLs and texts without a letter are left out; copies count once."""
    clip = F.substring("text", 1, 4 * SAMPLE_BYTES // SAMPLE_TEXTS)
    labelled = docs.where(F.col("lang").isNotNull() & (F.col("lang") != "") & F.col("text").rlike(r"\p{L}"))
    texts = sample_of_each(labelled.select("lang", clip.alias("text")).distinct(), "lang", "text", SAMPLE_TEXTS)
    by_language: dict[str, list[str]] = {}
    for row in sorted(texts.collect(), key=lambda r: (r["lang"], r["place"])):
        by_language.setdefault(row["lang"], []).append(row["text"])
    most = min(SAMPLE_BYTES, ALL_SAMPLES // max(1, len(by_language)))
    return {k: " ".join(v).encode()[:most] for k, v in by_language.items()}


def _predict(samples: dict[str, bytes]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = np.array([*samples, NO_LANGUAGE], dtype=object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                known = np.fromiter((_has_letter(x.as_py()) for x in part.column("text")), bool, part.num_rows)
                best, score = np.full(part.num_rows, len(samples)), np.zeros(part.num_rows)
                if samples:
                    costs = _parser(tuple(samples.values())).costs(part.column("text"))
                    best = np.where(known, costs.argmin(0), best)
                    ranked = np.sort(costs, axis=0)
                    second = ranked[1] if len(samples) > 1 else np.full(part.num_rows, np.inf)
                    score = np.where(known, 1 - ranked[0] / np.maximum(second, 1), 0)
                added = [pa.array(names[best], pa.string()), pa.array(np.clip(score, 0, 1))]
                rest = [c for c in part.schema.names if c != "text"]
                yield pa.RecordBatch.from_arrays([*map(part.column, rest), *added], [*rest, "lang_pred", "score"])

    return predict


def identify_languages(docs: DataFrame, samples: dict[str, bytes], key: str = "doc_id") -> DataFrame:
    """The key column, lang_pred and score (0 to 1, the lead over the second language) of every document.

    lang_pred is `und` with score 0 if the text is NULL or has no letter, or if there are no samples.
    A tie goes to the language first in order.
    """
    kind = dict(docs.dtypes)[key]
    return docs.select(key, "text").mapInArrow(_predict(samples), f"`{key}` {kind}, lang_pred string, score double")


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside fold 1 of 3."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    samples = labelled_samples(docs.where(~held_out & F.col("doc_id").isNotNull()))
    return identify_languages(docs, samples).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
