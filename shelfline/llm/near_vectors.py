"""Near-duplicate embeddings, found with an inverted multi-index.

Vectors are cut in halves and each half has a codebook of its own.  A pair of
codewords is a cell, so two small codebooks make a fine grid.  Every vector is
filed in its nearest cell and then visits cells in the order of their distance,
walking the two sorted lists of codeword distances, until it has gone far
enough to meet the target share of vectors that are just similar enough.  That
distance is measured on a sample: its vectors are turned by exactly the angle
of the threshold, in random directions, and filed like all others.

Each pair of a vector and a filed one is then verified with its exact cosine,
in blocks of bounded size, however many vectors share a cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.components import connected_components
from shelfline.session import checkpointed

MIN_COSINE = 0.9
TARGET_RECALL = 0.98  # of pairs right at the threshold; closer ones do better
MAX_SAMPLE = 20_000  # vectors that the codebooks are fitted to
VECTORS_PER_CELL = 500
MAX_CODEWORDS = 256
BLOCK = 2048  # vectors on either side of a block of comparisons
FOUND = "id long, links long, root long"


def unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_list()).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_codebook(rows: np.ndarray, n: int, random: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """k-means; codewords without any row stay where they are."""
    words = rows[random.choice(len(rows), min(n, len(rows)), replace=False)].copy()
    for _ in range(rounds):
        nearest = distances(rows, words).argmin(axis=1)
        sums = np.zeros_like(words)
        np.add.at(sums, nearest, rows)
        counts = np.bincount(nearest, minlength=len(words))
        words[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return words


def distances(rows: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Squared distances, less the rows' own lengths, which change no order."""
    return (words**2).sum(axis=1) - 2 * rows @ words.T


@dataclass(frozen=True)
class MultiIndex:
    first: np.ndarray  # codewords for the first half of a vector
    second: np.ndarray
    reach: float = 0.0  # how much farther than the nearest cell a visit goes

    def halves(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = self.first.shape[1]
        return distances(rows[:, :cut], self.first), distances(rows[:, cut:], self.second)

    def file(self, rows: np.ndarray) -> np.ndarray:
        a, b = self.halves(rows)
        return a.argmin(axis=1) * len(self.second) + b.argmin(axis=1)

    def visits(self, rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Home cell of each row, and the cells it visits, nearest first."""
        a, b = self.halves(rows)
        order_a, order_b = a.argsort(axis=1), b.argsort(axis=1)
        a, b = np.take_along_axis(a, order_a, 1), np.take_along_axis(b, order_b, 1)
        a -= a[:, :1]
        b -= b[:, :1]
        found = []
        for da, db, oa, ob in zip(a, b, order_a, order_b):
            # In either list only the words within reach can be part of a cell.
            na, nb = np.searchsorted(da, self.reach, "right"), np.searchsorted(db, self.reach, "right")
            far = da[:na, None] + db[None, :nb]
            i, j = np.nonzero(far <= self.reach)
            by_distance = np.argsort(far[i, j], kind="stable")
            found.append((oa[i] * len(self.second) + ob[j])[by_distance])
        return order_a[:, 0] * len(self.second) + order_b[:, 0], found


def fit_index(sample: np.ndarray, n_vectors: int, min_cosine: float = MIN_COSINE, recall: float = TARGET_RECALL) -> MultiIndex:
    random = np.random.default_rng(5)
    n_words = int(np.clip(round((n_vectors / VECTORS_PER_CELL) ** 0.5), 1, MAX_CODEWORDS))
    cut = max(1, sample.shape[1] // 2)
    index = MultiIndex(fit_codebook(sample[:, :cut], n_words, random), fit_codebook(sample[:, cut:], n_words, random))
    aside = random.normal(size=sample.shape)
    aside -= (aside * sample).sum(axis=1, keepdims=True) * sample
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    cells = index.file(min_cosine * sample + (1 - min_cosine**2) ** 0.5 * aside)
    a, b = index.halves(sample)
    i, j = np.divmod(cells, len(index.second))
    rows = np.arange(len(sample))
    farther = a[rows, i] + b[rows, j] - a.min(axis=1) - b.min(axis=1)
    return MultiIndex(index.first, index.second, float(np.quantile(farther, recall)) + 1e-9)


def linked_pairs(block: pd.DataFrame) -> pd.DataFrame:
    """Links between the filed vectors of a block and those that visit.

    Returns the number of links of each vector (copies counted) and the lowest
    id it hangs together with inside the block.
    """
    filed, visiting = block[block["filed"]], block[~block["filed"]]
    none = pd.DataFrame({"id": [], "links": [], "root": []}).astype("int64")
    if filed.empty or visiting.empty:
        return none
    near = unit_rows(visiting["embedding"]) @ unit_rows(filed["embedding"]).T >= MIN_COSINE
    ids_v, ids_f = visiting["id"].to_numpy(), filed["id"].to_numpy()
    near &= ids_v[:, None] != ids_f[None, :]
    if not near.any():
        return none
    # Vectors at home in this cell visit it too and so count their own links.
    foreign = (visiting["home"] != visiting["cell"]).to_numpy()
    links_v = near @ filed["copies"].to_numpy()
    links_f = (visiting["copies"].to_numpy() * foreign) @ near
    i, j = np.nonzero(near)
    root = {"v": ids_v.copy(), "f": ids_f.copy()}
    while True:
        before = root["v"].copy(), root["f"].copy()
        np.minimum.at(root["v"], i, root["f"][j])
        np.minimum.at(root["f"], j, root["v"][i])
        if (before[0] == root["v"]).all() and (before[1] == root["f"]).all():
            break
    out = pd.DataFrame(
        {"id": np.r_[ids_v, ids_f], "links": np.r_[links_v, links_f], "root": np.r_[root["v"], root["f"]]}
    )
    return out[np.r_[near.any(axis=1), near.any(axis=0)]]


def find_links(usable: DataFrame, n: int) -> DataFrame:
    """Links among ``n`` different vectors of one length (id, copies, embedding),
    as id, links and root, by blocks."""
    drawn = F.pmod(F.xxhash64("embedding"), F.lit(1_000_000)) < max(1, int(1_000_000 * min(1.0, MAX_SAMPLE / n)))
    sample = usable.where(drawn).select("embedding").toPandas()
    index = fit_index(unit_rows(sample["embedding"] if len(sample) else usable.limit(1).toPandas()["embedding"]), n)

    @F.pandas_udf("home int, cells array<int>")
    def visits(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            home, cells = index.visits(unit_rows(rows))
            # A pair of cells is compared from its lower one only.
            yield pd.DataFrame({"home": home, "cells": [c[c >= h] for c, h in zip(cells, home)]})

    placed = checkpointed(usable.withColumn("_at", visits("embedding")).select("id", "copies", "embedding", "_at.home", "_at.cells"))
    filed = placed.select("id", "copies", "embedding", "home", F.col("home").alias("cell"), F.lit(True).alias("filed"))
    visiting = placed.select("id", "copies", "embedding", "home", F.explode("cells").alias("cell"), F.lit(False).alias("filed"))
    # At most MAX_CODEWORDS squared rows.
    blocks = placed.select("home", F.explode("cells").alias("cell")).groupBy("cell").agg(F.count("*").alias("n_visiting")).join(
        placed.groupBy(F.col("home").alias("cell")).agg(F.count("*").alias("n_filed")), "cell"
    )
    blocks = F.broadcast(
        blocks.select("cell", *(F.ceil(F.col(f"n{side}") / BLOCK).cast("int").alias(side) for side in ("_filed", "_visiting")))
    )

    def spread(side: DataFrame, own: str, other: str) -> DataFrame:
        """Each vector goes to one block of its side and meets all of the other."""
        return side.join(blocks, "cell").select(
            "id", "copies", "embedding", "home", "cell", "filed",
            F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other),
        )

    pairs = spread(filed, "_filed", "_visiting").unionByName(spread(visiting, "_visiting", "_filed"))
    return checkpointed(pairs.groupBy("cell", "_filed", "_visiting").applyInPandas(linked_pairs, FOUND))


def link_vectors(vectors: DataFrame) -> DataFrame:
    """Links and components of vectors: vec_id, n_links, component_id, kept.

    ``vectors`` has vec_id and embedding.  Two different ids are linked if their
    vectors have the same length and a cosine of at least MIN_COSINE.  Vectors
    that are null, zero, or with null, NaN or infinite parts are linked with
    nothing, and so is a row without vec_id, which has a null component and is
    kept.  Equal rows count as one vector and each get a row.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = vectors.where("vec_id is not null and embedding is not null").where(
        finite & F.exists("embedding", lambda x: x != 0)
    )
    copies = checkpointed(
        sound.select("vec_id", "embedding").distinct().groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    )
    # Each length has an index of its own; a single vector needs none.
    lengths = copies.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n")).where("n > 1").collect()
    found = vectors.sparkSession.createDataFrame([], FOUND)
    for size, n in sorted(lengths):
        found = found.union(find_links(copies.where(F.size("embedding") == size), n))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("id", "root"))
    known = copies.join(links, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    joined = vectors.select("vec_id", "embedding").join(known, "embedding", "left").select(
        "vec_id", F.when(F.col("vec_id").isNotNull(), F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id")).alias("component_id"),
    )
    return joined.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among all embeddings."""
    return link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
