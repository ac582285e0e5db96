"""SentencePiece ids and decoded texts against those of the library for whole texts."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from bankpulse.llm import pieces


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL), "rb") as file:
        return file.read()


def test_ids_and_texts_equal_those_of_whole_texts(spark, data_root, model):
    pick = random.Random(2)
    texts = ["", None, " ", "  ", "a", "a ", " a  b ", "▁", "x▁y ▁ z", "a\nb\t c\r\n", "<s> </s> <unk>", "été ﬁ 日本語 🙂 \x00", "x" * 30_000 + " y", " " * 500]
    texts += ["".join(pick.choices("ab ▁\n,é　日1🙂", k=pick.randrange(40))) for _ in range(2000)]
    texts += [row["text"] for row in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()]
    docs = spark.createDataFrame([(i, t, "kept", "kept") for i, t in enumerate(texts)], "doc_id long, text string, row string, decoded string")
    library = SentencePieceProcessor(model_proto=model)
    encoded = pieces.encode_texts(docs, model)
    rows = {r["doc_id"]: r for r in pieces.decode_texts(encoded, model).collect()}
    assert encoded.columns == ["doc_id", "text", "row", "decoded", "ids"] and rows[0]["row"] == "kept"
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        assert (rows[i]["ids"], rows[i]["decoded"]) == (ids, library.decode(ids)), repr(text)[:80]


def test_a_full_word_table_starts_anew(model, monkeypatch):
    monkeypatch.setattr(pieces, "TABLE_SIZE", 10)
    codec = pieces.PieceCodec(model)
    texts = ["one two three four", "two five one"] * 3
    assert [codec.encode([t]).to_pylist()[0] for t in texts] == codec.model.encode(texts) and codec.decode(codec.encode(texts)) == texts
    assert len(codec.ids) <= 5


def test_empty_table_of_texts(spark, model):
    none = spark.createDataFrame([], "text string")
    assert pieces.decode_texts(pieces.encode_texts(none, model), model).count() == 0
