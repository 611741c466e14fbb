"""Targets against plain water-filling, and the mix against its targets."""

import random

from pyspark.sql import functions as F

from shelfline.llm import mixing
from shelfline.llm.text import word_count

SCHEMA = "doc_id long, text string, source string, size string"


def made_up_rows():
    draw = random.Random(6)
    rows = []
    for i in range(600):
        source = draw.choice(["hot"] * 6 + ["a", "b", "é", "z", None])
        rows.append((i, " ".join(["w"] * int(draw.paretovariate(1) * 5)), source, "x"))
    return rows + [rows[0], rows[0], (700, None, "a", None), (701, "", "only empty", None), (None, "some words", None, None)]


def targets(sizes):
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    total, held = 1.5 * sum(sizes.values()), set()
    while True:
        free = [s for s in sizes if s not in held]
        level = (total - sum(2 * sizes[s] for s in held)) / sum(weights[s] for s in free)
        above = {s for s in free if weights[s] * level >= 2 * sizes[s]}
        if not above:
            return {s: 2 * sizes[s] if s in held else weights[s] * level for s in sizes}
        held |= above


def test_mix_meets_its_targets(spark):
    rows = made_up_rows()
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    docs = spark.createDataFrame(rows, SCHEMA)
    mix = mixing.mix_documents(docs)
    assert mix.columns == docs.columns
    whole = {r[:2] for r in rows}
    assert all((r.doc_id, r.text) in whole for r in mix.collect())
    taken = {r.source: r.n for r in mix.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("n")).collect()}
    for source, target in targets(sizes).items():
        assert abs(taken.get(source, 0) - target) <= 3
    assert sorted(map(str, mix.collect())) == sorted(map(str, mixing.mix_documents(docs.repartition(5)).collect()))


def test_no_documents(spark):
    assert mixing.mix_documents(spark.createDataFrame([], SCHEMA)).count() == 0
