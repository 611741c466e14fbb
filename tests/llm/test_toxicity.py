"""Toxicity scores on made-up documents and on held-out labels."""

import os
import random

from shelfline.llm import toxicity


def test_grammar_weighs_whole_clauses():
    grammar = toxicity.clause_grammar()
    score = lambda clause: grammar.clause_score(clause.split(), lambda w: 2.0 if w == "blockhead" else 0.0)
    plain = score("what a blockhead")
    assert score("you are a blockhead") > plain > score("he said blockhead") > 0
    assert plain > score("you are not a blockhead") > 0
    assert score("kill time") == 0 < score("they will kill")
    assert score("a fine day") == 0


def test_learned_insults_score_high(spark):
    draw = random.Random(10)
    words = [f"word{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)]
    docs, labels = [], []
    for i in range(400):
        text = draw.choices(words, k=60)
        if i % 8 == 0:
            text[draw.randrange(60)] = text[draw.randrange(60)] = draw.choice(["blockhead", "nitwit"])
        docs.append((i, " ".join(text), "x"))
        labels.append((i, int(i % 8 == 0)))
    docs += [(1000, None, None), (1001, "", None), (1002, "nitwit", None), (1002, "nitwit", None), (1003, "fine " * 100_000, None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, score string")
    model = toxicity.fit_toxicity(frame, spark.createDataFrame(labels + [(5, None), (None, 1)], "doc_id long, toxic int"))
    scores = {r.doc_id: r.s for r in frame.select("doc_id", model.score(frame.text).alias("s")).collect()}
    right = sum((scores[i] >= toxicity.THRESHOLD) == bool(toxic) for i, toxic in labels)
    assert right >= 0.98 * len(labels)
    assert max(scores[1000], scores[1001], scores[1003]) < toxicity.THRESHOLD <= scores[1002]


def test_no_labels(spark):
    frame = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    model = toxicity.fit_toxicity(frame, spark.createDataFrame([], "doc_id long, toxic int"))
    assert 0 <= frame.select(model.score(frame.text)).first()[0] < toxicity.THRESHOLD


def test_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = toxicity.document_toxicity(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    hits = sum(r.predicted and r.toxic for r in rows)
    assert hits >= 0.85 * sum(r.toxic for r in rows)
    assert hits >= 0.85 * sum(r.predicted for r in rows)
