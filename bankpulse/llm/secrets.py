"""Credentials in texts: known patterns, and grammars inferred from what the patterns find.

Three patterns give the certain finds: values assigned to a password-like name, access keys and
long hexadecimal strings. A bounded sample of them, and of ordinary long words, trains one
probabilistic automaton each over character classes. Every other long run of credential
characters is then scored, and added where it is likelier a credential than a word by a margin
that nearly all of the examples reach.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.llm.frames import others, read_table, sample_of_each
from bankpulse.llm.grammar import Grammar
from bankpulse.llm.words import text_bytes, text_slices

#: Pattern, group that holds the value, and least length of the value.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
#: Names that a text has, in lower case, if the first pattern can match.
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
INFERRED = "inferred"
KINDS = (*PATTERNS, INFERRED)
#: Examples of each kind that train the grammars.
EXAMPLES = 400
CANDIDATE_LENGTH = 16
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{%d,}" % CANDIDATE_LENGTH)
SPANS = "array<struct<kind:string,start:int,end:int>>"

_CLASS = {c: k for k, chars in {"9": "0123456789", "f": "abcdef", "z": "ghijklmnopqrstuvwxyz", "F": "ABCDEF", "Z": "GHIJKLMNOPQRSTUVWXYZ"}.items() for c in chars}
_CLASSES = str.maketrans(_CLASS)
_HEX = np.isin(np.arange(256), list(b"0123456789abcdef"))
_RUN = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"))
_DIGIT = np.isin(np.arange(256), list(b"0123456789"))


def _texts_with_run(data: np.ndarray, begins: np.ndarray, member: np.ndarray, length: int, needs: np.ndarray | None = None) -> np.ndarray:
    """Whether each text has a run of `length` bytes of a class or more, with one of `needs` in it."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = member[data]
    edges = np.diff(inside)
    first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    # A run across texts is rare and only costs a closer look at the texts that it touches.
    long = last - first >= length
    first, last = first[long], last[long]
    if needs is not None:
        found = np.concatenate(([0], np.cumsum(needs[data], dtype=np.int64)))
        some = found[last] > found[first]
        first, last = first[some], last[some]
    out = np.zeros(len(begins), np.int64)
    np.add.at(out, np.searchsorted(begins, first, "right") - 1, 1)
    np.add.at(out, np.searchsorted(begins, last - 1, "right"), -1)
    return np.cumsum(out)[:-1] > 0


def known_spans(text: str, kinds: tuple[str, ...] = tuple(PATTERNS)) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and value of what the patterns find, leftmost and without overlaps for each kind."""
    found = []
    for kind in kinds:
        pattern, group, least = PATTERNS[kind]
        found += [(m.start(), m.end(), kind, m[group]) for m in pattern.finditer(text) if len(m[group]) >= least]
    return found


def scan(texts: pa.Array) -> Iterator[tuple[str, list[tuple[int, int, str, str]], bool]]:
    """For each text: itself, what the patterns find, and whether it may hold further candidates."""
    data, begins = text_bytes(texts)
    hexes = _texts_with_run(data, begins, _HEX, PATTERNS["hex"][2])
    runs = _texts_with_run(data, begins, _RUN, CANDIDATE_LENGTH, _DIGIT)
    for k, value in enumerate(texts):
        text = value.as_py() or ""
        lower = text.lower()
        kinds = (
            *(["assign"] if any(name in lower for name in NAMES) else []),
            *(["access"] if "AKIA" in text else []),
            *(["hex"] if hexes[k] else []),
        )
        yield text, known_spans(text, kinds) if kinds else [], bool(runs[k])


def candidates(text: str, found: list[tuple[int, int, str, str]]) -> Iterator[tuple[int, int, str]]:
    """Runs of credential characters with a letter and a digit that no find touches: start, end, value."""
    for match in CANDIDATE.finditer(text):
        value = match[0].strip("./_-")
        start = match.start() + match[0].index(value)
        end = start + len(value)
        mixed = any(c.isdigit() for c in value) and any(c.isalpha() for c in value)
        if mixed and len(value) >= CANDIDATE_LENGTH and not any(a < end and start < b for a, b, *_ in found):
            yield start, end, value


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            kinds, values = [], []
            for text, found, _ in scan(part.column("text")):
                words = [w for w in text[:2000].split() if len(w) >= 8 and w.isalpha()]
                for kind, value in [*((f[2], f[3]) for f in found), *(("word", w) for w in words[:1])]:
                    kinds.append(kind)
                    values.append(value[:64])
            yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), pa.array(values, pa.string())], ["kind", "value"])


def labelled_examples(docs: DataFrame) -> dict[str, tuple[str, ...]]:
    """Up to EXAMPLES different values of each kind and as many ordinary words, the same on every run."""
    values = docs.select("text").mapInArrow(_examples, "kind string, value string").distinct()
    rows = sample_of_each(values, "kind", "value", EXAMPLES).collect()
    kinds = sorted({r["kind"] for r in rows})
    return {k: tuple(sorted(r["value"] for r in rows if r["kind"] == k)) for k in kinds}


class Scorer:
    """How much likelier a string is a credential than a word, in bits a character."""

    def __init__(self, examples: dict[str, tuple[str, ...]]):
        plain = {k: [v.translate(_CLASSES) for v in values] for k, values in examples.items()}
        self.words = Grammar(plain.pop("word", []))
        self.grammars = [Grammar(v) for v in plain.values() if len(v) >= 20]
        own = sorted(self.lead(v) for k, values in examples.items() if k != "word" for v in values if len(v) >= CANDIDATE_LENGTH)
        self.margin = max(1.0, own[len(own) // 100]) if own else float("inf")

    def lead(self, value: str) -> float:
        text = value.translate(_CLASSES)
        return (self.words.bits(text) - min((g.bits(text) for g in self.grammars), default=float("inf"))) / len(text)

    def accepts(self, value: str) -> bool:
        return self.lead(value) >= self.margin


@lru_cache(maxsize=1)
def _scorer(examples: tuple[tuple[str, tuple[str, ...]], ...]) -> Scorer:
    """Built once in each Python worker."""
    return Scorer(dict(examples))


def _find(examples: dict[str, tuple[str, ...]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    key = tuple(examples.items())

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _scorer(key)
        order = {kind: k for k, kind in enumerate(KINDS)}
        kind_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            for part in text_slices(batch):
                rows = []
                for text, found, more in scan(part.column("text")):
                    spans = [(a, b, kind) for a, b, kind, _ in found]
                    if more:
                        spans += [(a, b, INFERRED) for a, b, value in candidates(text, found) if scorer.accepts(value)]
                    spans.sort(key=lambda s: (s[0], order[s[2]]))
                    rows.append([{"kind": k, "start": a, "end": b} for a, b, k in spans])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(rows, kind_type)], [*part.schema.names, "secrets"])

    return find


def find_secrets(docs: DataFrame, examples: dict[str, tuple[str, ...]]) -> DataFrame:
    """The documents with `secrets`: kind, start and end (code points, end exclusive), by start and kind.

    `docs` needs text; a NULL or empty text has no secrets. A column called secrets is replaced.
    """
    rest = docs.select(*others(docs, ["secrets"]))
    fields = ", ".join(f"`{name}` {kind}" for name, kind in rest.dtypes)
    return rest.mapInArrow(_find(examples), f"{fields}, secrets {SPANS}")


def mask_secrets(text: Column, secrets: Column, mark: str = "[SECRET]") -> Column:
    """The text with each span replaced by a mark; overlapping spans give one mark."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    step = lambda acc, s: F.when(
        s["start"] >= acc["at"],
        F.struct(F.concat(acc["out"], text.substr(acc["at"] + 1, s["start"] - acc["at"]), F.lit(mark)).alias("out"), s["end"].alias("at")),
    ).otherwise(F.struct(acc["out"].alias("out"), F.greatest(acc["at"], s["end"]).alias("at")))
    end = lambda acc: F.concat(acc["out"], text.substr(acc["at"] + 1, F.length(text)))
    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, step, end)).otherwise(text)


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of secrets by kind in every document, a digest of the known ones and the list of all."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, labelled_examples(docs)).select("doc_id", "secrets")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    known = F.filter("secrets", lambda s: s["kind"] != INFERRED)
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
