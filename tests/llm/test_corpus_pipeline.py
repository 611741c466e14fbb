"""The whole pipeline on a few made-up documents."""

import random

import numpy as np

import corpus_pipeline
from shelfline.llm.pieces import default_model

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_documents_become_ids(spark, tmp_path):
    draw = random.Random(11)
    texts = [" ".join(f"word{draw.randrange(10**6)}" for _ in range(80)) for _ in range(12)]
    rows = [(i, t, "en", "ab"[i % 2], len(t)) for i, t in enumerate(texts)]
    rows += [(20, texts[0] + " more", "en", "a", 1), (21, "too short", "en", "a", 1), (22, texts[1] + " write x@example.com", "en", "b", 1)]
    rows += [(23, None, None, None, None), (None, " ".join(reversed(texts[2].split())) + " a.b@example.org", None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "lang", "source", "n_chars", "ids"]
    found = result.collect()
    assert {r.doc_id for r in found} <= {None, *range(12)}
    decoded = [default_model().decode(np.array(r.ids)) for r in found if r.doc_id is None]
    assert all("example.org" not in text for text in decoded)
    assert len(found) >= 12


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
