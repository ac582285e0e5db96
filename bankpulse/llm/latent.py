"""A latent space of words, from a randomised singular value decomposition of TF-IDF passages.

Words that occur in the same passages get near vectors, so a reworded passage stays close to its
original. Every whole text is read: Spark tasks each multiply their passages with one random matrix,
and the sums over all tasks give the decomposition without a further pass (the Nystrom method).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankpulse.llm.words import hash_words, text_slices

#: Words are told apart by this many hash values.
TERMS = 1 << 15
RANK = 24
#: Words in a passage.
PASSAGE = 24
#: Rows of the summed matrix that travel together.
BLOCK = 1 << 12


def terms_of(words: np.ndarray) -> np.ndarray:
    return (words & np.uint64(TERMS - 1)).astype(np.int64)


def _document_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents by term, summed over the whole task; term -1 has the number of documents."""
    seen, documents = np.zeros(TERMS, np.int64), 0
    for batch in batches:
        for part in text_slices(batch):
            words, begins = hash_words(part.column("text"))
            owner = np.repeat(np.arange(part.num_rows), np.diff(begins))
            seen += np.bincount(np.unique(owner * TERMS + terms_of(words)) % TERMS, minlength=TERMS)
            documents += part.num_rows
    found = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(found, -1)), pa.array(np.append(seen[found], documents))], ["term", "n"])


def term_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of every term over all documents."""
    counts = docs.select("text").mapInArrow(_document_terms, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(TERMS + 1)
    n[counts["term"].to_numpy()] = counts["n"].to_numpy()
    return np.log((n[-1] + 2) / (n[:-1] + 1)).astype(np.float32)


def _multiply(start: np.ndarray, weights: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each task's share of (transposed passage matrix) x (passage matrix) x start, in blocks of rows."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(start)
        for batch in batches:
            for part in text_slices(batch):
                words, begins = hash_words(part.column("text"))
                if not len(words):
                    continue
                terms = terms_of(words)
                place = np.arange(len(words)) - np.repeat(begins[:-1], np.diff(begins))
                first = np.flatnonzero(place % PASSAGE == 0)
                sizes = np.diff(np.append(first, len(words)))
                values = weights[terms]
                values = values / np.repeat(np.sqrt(np.maximum(np.add.reduceat(values**2, first), 1e-6)), sizes)
                latent = np.add.reduceat(start[terms] * values[:, None], first)
                order = np.argsort(terms.astype(np.uint16), kind="stable")
                passage = np.repeat(np.arange(len(first)), sizes)[order]
                heads = np.flatnonzero(np.diff(terms[order], prepend=-1))
                total[terms[order][heads]] += np.add.reduceat(latent[passage] * values[order][:, None], heads)
        parts = [total[at : at + BLOCK].tobytes() for at in range(0, TERMS, BLOCK)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], ["block", "part"])

    return multiply


def _add(table: pa.Table) -> pa.Table:
    total = np.zeros(BLOCK * RANK)
    for part in table["part"]:
        total += np.frombuffer(part.as_py(), np.float32)
    return pa.table({"block": table["block"][:1], "part": pa.array([total.astype(np.float32).tobytes()], pa.binary())})


def latent_space(docs: DataFrame, weights: np.ndarray) -> np.ndarray:
    """A vector for every term, already weighted: passages add those of their words.

    All directions spread equally over the passages; otherwise words that every text has would make
    all passages alike.
    """
    start = np.linalg.qr(np.random.default_rng(7).standard_normal((TERMS, RANK)))[0].astype(np.float32)
    shares = docs.select("text").mapInArrow(_multiply(start, weights), "block int, part binary")
    sums = shares.groupBy("block").applyInArrow(_add, "block int, part binary").toArrow().to_pylist()
    product = np.zeros((TERMS, RANK))
    for row in sums:
        product[row["block"] * BLOCK : (row["block"] + 1) * BLOCK] = np.frombuffer(row["part"], np.float32).reshape(-1, RANK)
    sizes, turn = np.linalg.eigh(start.T.astype(float) @ product)
    root = turn / np.sqrt(np.maximum(sizes, 1e-6 * max(sizes.max(), 1e-6)))
    directions, spread, _ = np.linalg.svd(product @ root, full_matrices=False)
    scaled = directions / np.maximum(spread, 1e-3 * max(spread.max(), 1e-6))
    return (scaled * weights[:, None]).astype(np.float32)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def passage_vectors(words: np.ndarray, begins: np.ndarray, ends: np.ndarray, space: np.ndarray) -> np.ndarray:
    """Unit vectors of the passages of words from each begin up to (not including) its end, at most PASSAGE long."""
    place = ends[:, None] - 1 - np.arange(PASSAGE)
    inside = place >= begins[:, None]
    return unit_rows(np.einsum("ij,ijk->ik", inside.astype(np.float32), space[terms_of(words[np.maximum(place, 0)])]))
