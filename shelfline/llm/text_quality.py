"""Quality of texts, voted on by the labelled texts nearest to them.

A text is described by its form: which characters follow each other, and how
often words come again.  Latent semantic analysis of labelled texts turns these
counts into short vectors.  Every text is compared with all labelled vectors,
which are few and go to every task, and the labels of the nearest ones are
averaged by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.text import in_small_batches
from shelfline.session import checkpointed

# About this many labelled texts vote, drawn by a hash of their id.
MAX_LABELLED = 5_000
DIMENSIONS = 32
NEIGHBOURS = 15
SHARPNESS = 8  # power to which similarities are raised as weights
BLOCK = 1_000  # texts compared at a time
THRESHOLD = 0.7

# Terms are pairs of bytes and, after them, words equal to the one before,
# words seen before in the text, and the end that every text has.
N_TERMS = 256 * 256 + 3
MAX_TERMS = 4_000  # of those that occur in the labelled texts, the most frequent


def terms_of(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Terms of a text and their weights, the square roots of their counts."""
    content = text.encode()
    codes, words = np.frombuffer(content, np.uint8).astype(np.int64), content.split()
    counts = np.bincount(codes[:-1] * 256 + codes[1:], minlength=N_TERMS) if len(codes) > 1 else np.zeros(N_TERMS, np.int64)
    counts[-3:] = sum(map(eq, words, words[1:])), len(words) - len(set(words)), 1
    found = np.flatnonzero(counts)
    return found, np.sqrt(counts[found])


def main_directions(rows: np.ndarray, n: int) -> np.ndarray:
    """Right singular vectors of the ``n`` largest singular values, by random
    projection and power steps."""
    basis = np.random.default_rng(1).standard_normal((rows.shape[1], min(n + 16, *rows.shape)))
    for _ in range(8):
        basis = np.linalg.qr(rows.T @ (rows @ basis))[0]
    _, _, turned = np.linalg.svd(rows @ basis, full_matrices=False)
    return basis @ turned[:n].T


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class QualityModel:
    """``projection`` has a row per term; ``vectors`` and ``good`` belong to the
    labelled texts."""

    projection: np.ndarray
    vectors: np.ndarray
    good: np.ndarray

    def vectors_of(self, texts: list[str]) -> np.ndarray:
        found = (terms_of(text) for text in texts)
        return unit(np.array([weights @ self.projection[terms] for terms, weights in found]))

    def votes(self, texts: list[str]) -> np.ndarray:
        """Share of good labels among the nearest, texts as near as the last
        one included."""
        if not len(self.good):
            return np.full(len(texts), 0.5)
        cosines = np.maximum(self.vectors_of(texts) @ self.vectors.T, 1e-3)
        last = cosines.shape[1] - min(NEIGHBOURS, cosines.shape[1])
        nearest = np.partition(cosines, last, axis=1)[:, last : last + 1]
        weights = np.where(cosines >= nearest - 1e-9, cosines, 0) ** SHARPNESS
        return np.clip(weights @ self.good / weights.sum(axis=1), 0, 1)

    def score(self, text: Column) -> Column:
        """Score from 0 to 1; null counts as an empty text, which is nearest to
        the shortest texts."""
        model = self

        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                blocks = [model.votes(texts.iloc[i : i + BLOCK].tolist()) for i in range(0, len(texts), BLOCK)]
                yield pd.Series(np.concatenate(blocks) if blocks else [], dtype=float)

        return scored(F.coalesce(text, F.lit("")))


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality: 1 for good, 0 for poor texts).

    Labels that are null or without a document are left out; a document with
    several labels, or an id with several documents, votes with each.  Without
    labels every text scores 0.5.
    """
    labels = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    share = max_labelled / max(1, labels.count())
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share)) if share < 1 else labels
    sample = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(drawn), "doc_id")

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [terms_of(text) for text in frame["text"]]
            yield pd.DataFrame({
                "doc_id": frame["doc_id"], "terms": [t for t, _ in found], "weights": [w for _, w in found], "quality": frame["quality"],
            })

    rows = checkpointed(sample.mapInPandas(counted, "doc_id long, terms array<int>, weights array<float>, quality double"))
    found = rows.orderBy("doc_id", "terms").drop("doc_id").toArrow()
    if not found.num_rows:
        return QualityModel(np.zeros((N_TERMS, 1)), np.zeros((0, 1)), np.zeros(0))
    terms, weights = (found[c].combine_chunks() for c in ("terms", "weights"))
    text_of = np.repeat(np.arange(len(terms)), np.diff(terms.offsets.to_numpy()))
    terms, weights = terms.values.to_numpy(), weights.values.to_numpy()
    n_texts = np.bincount(terms, minlength=N_TERMS)
    kept = np.argsort(-n_texts, kind="stable")[: min(MAX_TERMS, np.count_nonzero(n_texts))]
    column = np.full(N_TERMS, -1)
    column[kept] = np.arange(len(kept))
    rarity = np.log1p(found.num_rows / n_texts[kept])
    matrix, known = np.zeros((found.num_rows, len(kept)), np.float32), column[terms] >= 0
    matrix[text_of[known], column[terms[known]]] = weights[known]
    matrix *= rarity.astype(np.float32)
    directions = main_directions(unit(matrix), DIMENSIONS)
    projection = np.zeros((N_TERMS, directions.shape[1]))
    projection[kept] = rarity[:, None] * directions
    return QualityModel(projection, unit(matrix @ directions), found["quality"].to_numpy())


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document.  A quarter of the labelled documents,
    chosen by their id, does not vote and serves to measure the scores."""
    docs = in_small_batches(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), fit_quality(docs, labels).score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
