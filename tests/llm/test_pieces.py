"""Piece encoding against the SentencePiece library."""

import os
import random

import pytest

from shelfline.llm import pieces

sentencepiece = pytest.importorskip("sentencepiece")


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)


def made_up_texts():
    draw = random.Random(7)
    parts = ["  ", " ", "a", "the", "é", "日本", "\n", "\t", "=", "-----", "😀", "x", "ing", "_", "0", "12", ".", ",", "Wort"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 80))) for _ in range(800)]
    return texts + ["", "a" * 20_000, "the" * 9_000, " " * 9_999, "-" * 7_777, "abcdefghij" * 3_000]


def test_ids_equal_the_library(path):
    model, library = pieces.PieceModel.load(path), sentencepiece.SentencePieceProcessor(model_file=path)
    for text in made_up_texts():
        ids = model.encode(text)
        assert ids.tolist() == library.encode(text)
        assert model.decode(ids) == text
        # The shortcut for short words and the general search agree.
        assert [p for p, _, _ in model.search(text[:60]) if p >= 0] == [p for p in model.walk(text[:60]) or [p for p, _, _ in model.search(text[:60])] if p >= 0]


def test_unigram_ids_have_the_best_score(path, tmp_path):
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        proto.ParseFromString(file.read())
    proto.trainer_spec.model_type = 1
    for piece in proto.pieces:
        if piece.type == 1:
            piece.score = -5 - abs(piece.score) ** 0.3
    unigram = tmp_path / "unigram.model"
    unigram.write_bytes(proto.SerializeToString())
    model, library = pieces.PieceModel.load(str(unigram)), sentencepiece.SentencePieceProcessor(model_file=str(unigram))
    for text in made_up_texts():
        score = [sum(library.get_score(i) for i in ids if not library.is_byte(i)) for ids in (model.encode(text).tolist(), library.encode(text))]
        assert score[0] == pytest.approx(score[1], rel=1e-5)


def test_documents_keep_rows_and_columns(spark, path):
    rows = [(1, "Some text", "x"), (2, None, None), (2, None, None), (None, "", "y")]
    model = pieces.PieceModel.load(path)
    encoded = pieces.encode_documents(spark.createDataFrame(rows, "doc_id long, text string, ids string"), model)
    assert encoded.columns == ["doc_id", "ids"]
    decoded = encoded.select("doc_id", pieces.decode_ids(encoded.ids, model).alias("text")).collect()
    assert [tuple(r) for r in decoded] == [r[:2] for r in rows]
