"""Quality scores on made-up texts and on held-out labels."""

import os
import random

import numpy as np

from shelfline.llm import text_quality


def test_texts_like_poor_ones_score_low(spark):
    draw = random.Random(11)
    words = ["".join(draw.choices("abcdeilmnorstu", k=draw.randrange(2, 9))) for _ in range(500)]
    kinds = [lambda: " ".join(draw.choices(words, k=80)), lambda: " ".join([draw.choice(words)] * 80), lambda: " ".join(w + "$$" for w in draw.choices(words, k=80))]
    docs = [(i, kinds[i % 6 if i % 6 < 3 else 0](), None) for i in range(600)]
    good = {i: int(i % 6 not in (1, 2)) for i, *_ in docs}
    odd = [(1000, None, None), (1001, "", None), (None, "text", None), docs[0], (1002, docs[0][1] * 300, "x"), (1003, "日本語のテキスト", "x")]
    frame = spark.createDataFrame(docs + odd, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, q) for i, q in good.items() if i < 300] + [(7, None), (None, 1), (9999, 0)], "doc_id long, quality int")
    model = text_quality.fit_quality(frame, labels)
    rows = frame.select("doc_id", model.score(frame.text).alias("s")).collect()
    scores = {r.doc_id: r.s for r in rows}
    assert len(rows) == len(docs) + len(odd) and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= text_quality.THRESHOLD) == bool(q) for i, q in good.items())
    assert scores[1002] >= text_quality.THRESHOLD and scores[1000] == scores[1001]


def test_votes_equal_plain_search():
    draw = np.random.default_rng(4)
    texts = ["".join(draw.choice(list("abcd  "), 60)) for _ in range(50)]
    model = text_quality.QualityModel(draw.standard_normal((text_quality.N_TERMS, 6)), text_quality.unit(draw.standard_normal((200, 6))), draw.integers(0, 2, 200))
    for vector, vote in zip(model.vectors_of(texts), model.votes(texts)):
        near = sorted(((float(vector @ other), good) for other, good in zip(model.vectors, model.good)), reverse=True)[: text_quality.NEIGHBOURS]
        weights = [cosine**text_quality.SHARPNESS for cosine, _ in near]
        assert abs(vote - sum(w * good for w, (_, good) in zip(weights, near)) / sum(weights)) < 1e-6


def test_nothing_to_learn_from(spark):
    frame = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    no_labels = spark.createDataFrame([], "doc_id long, quality int")
    assert frame.select(text_quality.fit_quality(frame, no_labels).score(frame.text)).first()[0] == 0.5
    one = spark.createDataFrame([(1, 1)], no_labels.schema)
    assert frame.select(text_quality.fit_quality(frame, one).score(frame.text)).first()[0] == 1
    assert frame.limit(0).select(text_quality.fit_quality(frame.limit(0), one).score(frame.text)).count() == 0


def test_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = text_quality.document_scores(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.98 * len(rows)
    poor = [r for r in rows if r.quality == 0]
    assert sum(r.predicted == 0 for r in poor) >= 0.95 * len(poor)
