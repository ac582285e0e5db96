"""SentencePiece encoding and decoding through a table of distinct marked words.

The library marks every blank in a text and puts one mark before it. If no piece of the model has a
mark after another character, a piece never reaches from one marked word (marks and what follows
them) into the next, and each word can be segmented by itself. A task therefore segments each
distinct word once, keeps its ids in a table, and joins the ids of a text's words by position.
Decoding does the same with the distinct runs of ids that begin with a mark.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from bankpulse.llm.frames import boxed, read_table, unboxed
from bankpulse.llm.words import text_slices

MODEL = "piece_bpe_32k.model"
MARK = "▁"
_MARKED_WORD = re.compile(f"[ {MARK}]+[^ {MARK}]*")
#: Characters (or bytes of ids) in a task's table; a fuller one starts anew, which costs time but changes nothing.
TABLE_SIZE = 1 << 21


def _cut(data: bytes | list, lengths: Iterable[int]) -> list:
    """Consecutive pieces of the data, of the given lengths."""
    ends = [0, *accumulate(lengths)]
    return [data[a:b] for a, b in pairwise(ends)]


class WordTable(dict):
    """Values of distinct keys, computed for all new keys of a batch at once."""

    def __init__(self, compute: Callable[[list], list]) -> None:
        super().__init__()
        self.compute, self.filled = compute, 0

    def look_up(self, keys: list) -> list:
        if self.filled > TABLE_SIZE:
            self.clear()
            self.filled = 0
        new = list(set(keys).difference(self))
        self.update(zip(new, self.compute(new), strict=True))
        self.filled += sum(map(len, new))
        return list(map(self.__getitem__, keys))


class PieceCodec:
    """A model with the tables of one Python worker. Runs of ids are held as bytes, four for each id."""

    def __init__(self, model: bytes) -> None:
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(len(self.model))]
        if any(re.search(f"[^{MARK}]{MARK}", piece) for piece in pieces) or self.model.decode(self.model.encode("  ﬁ ")) != "  ﬁ ":
            raise ValueError("words can't be segmented one by one: the model has pieces across blanks, or changes texts first")
        self.opens = np.array([piece.startswith(MARK) for piece in pieces])
        self.mark = [self.model.piece_to_id(MARK)]
        self.ids, self.texts = WordTable(self._segment), WordTable(self._join)

    def _segment(self, words: list[str]) -> list[bytes]:
        # The library adds the first mark itself, but not to an empty text.
        ids = [found or self.mark for found in self.model.encode([word[1:] for word in words], num_threads=1)]
        return _cut(np.fromiter(chain.from_iterable(ids), np.int32).tobytes(), [4 * len(x) for x in ids])

    def _join(self, runs: list[bytes]) -> list[str]:
        # The library drops a first mark.
        flat = np.frombuffer(b"".join(runs), np.int32)
        ids = _cut(flat.tolist(), [len(run) // 4 for run in runs])
        first = self.opens[[run[0] for run in ids]].tolist() if ids else []
        return [" " + text if opens else text for opens, text in zip(first, self.model.decode(ids, num_threads=1), strict=True)]

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        words = [_MARKED_WORD.findall(" " + text) if text else [] for text in texts]
        found = self.ids.look_up(list(chain.from_iterable(words)))
        ends = np.concatenate(([0], np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) // 4)))
        offsets = ends[np.concatenate(([0], np.cumsum([len(w) for w in words], dtype=np.int64)))]
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(np.frombuffer(b"".join(found), np.int32)))

    def decode(self, ids: pa.ListArray) -> list[str]:
        flat = ids.flatten().to_numpy(zero_copy_only=False).astype(np.int32)
        ends = np.concatenate(([0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))).astype(np.int64)
        opens = self.opens[flat]
        opens[ends[:-1][np.diff(ends) > 0]] = True
        begins = np.flatnonzero(opens)
        found = self.texts.look_up(_cut(flat.tobytes(), (4 * np.diff(np.append(begins, len(flat)))).tolist()))
        return ["".join(x).removeprefix(" ") for x in _cut(found, np.diff(np.searchsorted(begins, ends)).tolist())]


@lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    """Built once in each Python worker."""
    return PieceCodec(model)


def _encode(model: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                yield pa.RecordBatch.from_arrays([part.column("row"), _codec(model).encode(part.column("text").to_pylist())], ["row", "ids"])

    return encode


def _decode(model: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(_codec(model).decode(part.column("ids")), pa.string())], ["row", "decoded"])

    return decode


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """The rows with `ids`, the ids of their text's pieces, without begin or end ids.

    `docs` needs text; a NULL or empty text has no ids. A column called ids is replaced, all others
    stay. `model` is the content of a model file and travels with the job.
    """
    rows = boxed(docs, "text")
    return unboxed(rows.mapInArrow(_encode(model), rows.select("row").schema.add("ids", T.ArrayType(T.IntegerType()))), "ids")


def decode_texts(encoded: DataFrame, model: bytes) -> DataFrame:
    """The rows with `decoded`, the text of their `ids` as the encoder gives them (NULL counts as none); other columns stay."""
    rows = boxed(encoded, "ids")
    return unboxed(rows.mapInArrow(_decode(model), rows.select("row").schema.add("decoded", T.StringType())), "decoded")


def encode_documents(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Number and digest of every document's ids, and the digest of the text decoded from them.

    `model` is the path of a model file; by default one in the folder named by TOKENIZER_DIR.
    """
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        content = file.read()
    encoded = encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), content).drop("text")
    return decode_texts(encoded, content).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
