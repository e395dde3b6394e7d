"""SentencePiece ids against the library's own, on texts made up here."""

from __future__ import annotations

import hashlib
import os
import random

import pyarrow as pa
import pytest
import sentencepiece

from loomstat.llm import sentence_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PARTS = ["the", "in", "er", "ing", " ", "  ", "▁", "a", "b", "\n", "\t", "é", "的", "是", "𝔘", "=", "==", "0", "12", "<s>", "<0x41>", "ß", "́", "\0"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def model():
    with open(MODEL, "rb") as file:
        return sentence_pieces.PieceModel(file.read())


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    return ["", None, " ", "a", *["\n" + " " * n + "x" + " " * n for n in range(40)], "=" * 99, "a" * 500, "的" * 300,
            *("".join(rng.choices(PARTS, k=rng.randint(1, 60))) for _ in range(3000)),
            *("".join(rng.choices("aehinorst", k=rng.randint(1, 900))) for _ in range(200)),
            "".join(rng.choices("etaoin shrdlu", k=300_000))]


def test_ids_and_texts_equal_the_library(model, library):
    texts = made_up_texts()
    ids = model.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(t or "") for t in texts]
    assert model.decode(ids).to_pylist() == [library.decode(library.encode(t or "")) for t in texts]


def test_any_ids_decode_like_the_library(model, library):
    rng = random.Random(6)
    lists = [[rng.choice([0, rng.randrange(3, 259), rng.randrange(259, 32000)]) for _ in range(rng.randint(0, 8))] for _ in range(3000)]
    lists += [[1, 2], [1, 259, 2], [2, 28705, 264]]
    assert model.decode(pa.array([*lists, None], pa.list_(pa.int32()))).to_pylist() == [*map(library.decode, lists), ""]


def test_rows_keep_their_ids(spark, library):
    rows = [(3, "a b", "x", "y"), (3, "a b", "x", "y"), (None, "é", None, None), (4, None, "", ""), (5, "", "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, id string")
    got = sentence_pieces.decode_pieces(sentence_pieces.encode_pieces(docs, MODEL), MODEL)
    want = [(i, library.encode(t or ""), t or "") for i, t, *_ in rows]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))
    assert sentence_pieces.encode_pieces(docs.limit(0), MODEL).collect() == []


def test_digests_of_a_documents_table(spark, library, tmp_path):
    texts = {1: "The quick  brown fox", 2: None, 3: "한국어 text\n"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {(i, len(ids := library.encode(t or "")), sha(",".join(map(str, ids))), sha(library.decode(ids))) for i, t in texts.items()}
    assert set(map(tuple, sentence_pieces.piece_digests(spark, str(tmp_path)).collect())) == want
