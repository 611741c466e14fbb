"""Near-duplicate texts: an exact Jaccard join in metric space.

A text is the set of its five-word shingles, and 1 - Jaccard similarity is a
distance that keeps the triangle inequality.  The join finds all groups of
texts whose links have a similarity of at least 0.8:

1. Texts with equal sets count as one.
2. Two linked texts share one of the first shingles of their sets, if all sets
   are sorted alike and "first" is a fifth of them.  So each such shingle is a
   region in which links can lie.  Shingles that many texts have come last in
   the order, which keeps the regions small.
3. Each region has a pivot.  A text joins the Voronoi cell of the pivot with
   which it shares most regions, if it is linked with it.  Others are pivots of
   cells of their own.
4. Cells that meet in a region and are not connected yet are compared by their
   pivots.  The triangle inequality rules out most pairs of cells.
5. From the rest, only texts near the boundary can be linked: those whose
   distances to their pivots leave room for it.  They are compared one by one.

Every link therefore is found or lies inside a group that is connected anyway,
and a large group of near copies costs one comparison for each of its texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.components import connected_components
from shelfline.llm.text import in_small_batches
from shelfline.operators.joins import maybe_broadcast
from shelfline.session import checkpointed

SHINGLE_WORDS = 5
MIN_PERCENT = 80
MAX_DISTANCE = 1 - MIN_PERCENT / 100
# How many frequent shingles are put last.  Results are the same for any
# number; more of them make smaller regions and a larger table in each task.
FREQUENT_SHINGLES = 200_000
BROADCAST_IDS = 2_000_000  # single numbers, about 50 MB in each executor
COUNTED_AT_ONCE = 4_000_000  # shingles that a task counts together
ROUNDING = 1e-9


class WordHashes(dict):
    """64-bit hash of each word, remembered for the words seen last."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        value = self[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return value


def shingle_set(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text.

    Words are separated by ASCII white space and only A to Z are lower-cased,
    which is what these methods of bytes do.  A text with fewer words than a
    shingle is one shingle; one without words has none.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return np.empty(0, dtype=np.int64)
    codes = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    width = min(SHINGLE_WORDS, len(words))
    mixed = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        mixed = (mixed ^ codes[i : len(codes) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed.view(np.int64))


def set_key(shingles: np.ndarray) -> bytes:
    return blake2b(shingles.tobytes(), digest_size=16).digest()


def frequent_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that recur among neighbouring texts all over the corpus, sorted,
    and how often they do.  Equal sets among neighbours count once."""

    def recurring(sets: dict[bytes, np.ndarray]) -> pd.DataFrame:
        found, times = np.unique(np.concatenate([*sets.values(), np.empty(0, np.int64)]), return_counts=True)
        return pd.DataFrame({"shingle": found[times > 2], "times": times[times > 2]})

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, sets, held = WordHashes(), {}, 0
        for frame in frames:
            for text in frame["text"]:
                shingles = shingle_set(text, hashes)
                held += len(shingles)
                sets[set_key(shingles)] = shingles
            if held >= COUNTED_AT_ONCE:
                yield recurring(sets)
                sets, held = {}, 0
        yield recurring(sets)

    totals = texts.select("text").mapInPandas(counted, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times"))
    found = totals.orderBy(F.desc("times"), "shingle").limit(FREQUENT_SHINGLES).toPandas().sort_values("shingle")
    return found["shingle"].to_numpy(np.int64), found["times"].to_numpy(np.int64)


def sign(texts: DataFrame) -> DataFrame:
    """For each text: doc_id, n_shingles, a key that equal sets share, and the
    shingles of which a linked text must have one."""
    frequent, times = frequent_shingles(texts)

    @F.pandas_udf("n_shingles int, set_key binary, first array<long>")
    def signed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for text in batch:
                shingles = shingle_set(text, hashes)
                # A link needs 80 % of the larger set, so it cannot miss the
                # first fifth and one more.
                n_first = len(shingles) - -(-len(shingles) * MIN_PERCENT // 100) + 1
                first = shingles
                if len(frequent) and len(shingles):
                    at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
                    first = shingles[np.argsort(np.where(frequent[at] == shingles, times[at], 0), kind="stable")]
                rows.append((len(shingles), set_key(shingles), first[:n_first]))
            yield pd.DataFrame(rows, columns=["n_shingles", "set_key", "first"])

    # Texts without words are copies of nothing, so each gets a key of its own.
    own = F.encode(F.col("doc_id").cast("string"), "utf-8")
    return texts.select("doc_id", signed("text").alias("_s")).select(
        "doc_id", "_s.n_shingles", F.when(F.col("_s.n_shingles") > 0, F.col("_s.set_key")).otherwise(own).alias("set_key"), "_s.first"
    )


def distances(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (a, b) with their distance and whether they are linked.  Only the
    texts in a pair are cut into shingles and shuffled."""
    pairs = checkpointed(pairs)
    wanted = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "doc_id")
    sets = shingle_table(texts.join(maybe_broadcast(checkpointed(wanted), max_rows=BROADCAST_IDS), "doc_id"))
    ends = [sets.select(F.col("id").alias(c), F.col("shingles").alias(f"_{c}")) for c in ("a", "b")]
    common = F.size(F.array_intersect("_a", "_b"))
    either = F.size("_a") + F.size("_b") - F.col("_common")
    return (
        pairs.join(ends[0], "a").join(ends[1], "b")
        .select(*pairs.columns, common.alias("_common"), "_a", "_b")
        .select(*pairs.columns, (1 - F.col("_common") / either).alias("distance"), (100 * F.col("_common") >= MIN_PERCENT * either).alias("linked"))
    )


def least_shared(size_a: Column, size_b: Column) -> Column:
    """How many of their first shingles two linked sets of these sizes share.

    All they have in common beyond those lies in the rest of one of the sets,
    and that rest is 80 % of it.
    """
    common = F.ceil(MIN_PERCENT * (size_a + size_b) / (100 + MIN_PERCENT) - ROUNDING)
    return common - F.ceil(F.greatest(size_a, size_b) * MIN_PERCENT / 100 - ROUNDING) + 1


def may_be_within(size_a: Column, size_b: Column, distance: Column | float) -> Column:
    """Whether sets of these sizes can be as near as that."""
    return 1 - F.least(size_a, size_b) / F.greatest(size_a, size_b) <= distance + F.lit(ROUNDING)


def link_texts(texts: DataFrame, signatures: DataFrame) -> DataFrame:
    """Groups of linked texts: node and component, for texts that have a link.
    Of texts with equal sets only the lowest id takes part."""
    signed = signatures.where("n_shingles > 0 and doc_id is not null")
    lowest = signed.groupBy("set_key").agg(F.min("doc_id").alias("_low"), F.max("doc_id").alias("_high")).where("_low != _high")
    copies = checkpointed(signed.select("doc_id", "set_key").join(maybe_broadcast(checkpointed(lowest)), "set_key").where("doc_id != _low").select("doc_id", "set_key"))
    sole = signed.join(maybe_broadcast(copies), ["doc_id", "set_key"], "left_anti")
    entries = sole.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), F.explode("first").alias("region"))
    # Plain numbers, so that the many regions with one text cost little.
    pivots = entries.groupBy("region").agg(
        F.min("id").alias("pivot"), F.min_by("size", "id").alias("pivot_size"), F.max("id").alias("_high")
    )
    regions = checkpointed(entries.join(maybe_broadcast(checkpointed(pivots.where("pivot != _high").drop("_high"))), "region"))

    nearest = (
        regions.where((F.col("id") != F.col("pivot")) & may_be_within(F.col("size"), F.col("pivot_size"), MAX_DISTANCE))
        .groupBy(F.col("id").alias("a"), F.col("pivot").alias("b"))
        .agg(F.count("*").alias("count"), F.first(least_shared(F.col("size"), F.col("pivot_size"))).alias("least")).where("count >= least")
        .groupBy("a").agg(F.max_by("b", F.struct("count", -F.col("b"))).alias("b"))
    )
    to_pivot = checkpointed(distances(nearest, texts).where("linked"))
    links = to_pivot.select("a", "b")
    groups = connected_components(links)

    cells = (
        regions.select("region", "id", "size")
        .join(maybe_broadcast(to_pivot.select(F.col("a").alias("id"), F.col("b").alias("cell"), F.col("distance").alias("radius"))), "id", "left")
        .join(maybe_broadcast(groups.withColumnRenamed("node", "id")), "id", "left")
        .select("region", "id", "size", F.coalesce("cell", "id").alias("cell"), F.coalesce("radius", F.lit(0.0)).alias("radius"), F.coalesce("component", "id").alias("group"))
    )
    # Only regions where different groups meet can hold further links.
    meeting = cells.groupBy("region").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high").select("region")
    cells = checkpointed(cells.join(meeting, "region"))

    def pairs_in_regions(rows: DataFrame, keep: Column) -> DataFrame:
        sides = [rows.select("region", *(F.col(c).alias(f"{c}_{side}") for c in rows.columns if c != "region")) for side in "ab"]
        return sides[0].join(sides[1], "region").where((F.col("group_a") != F.col("group_b")) & keep)

    by_cell = cells.groupBy("region", "cell", "group").agg(F.max("radius").alias("radius"), F.min("size").alias("least"), F.max("size").alias("most"))
    apart = F.greatest("least_a", "least_b") / F.least("most_a", "most_b")
    meets = pairs_in_regions(by_cell, (F.col("cell_a") < F.col("cell_b")) & (1 - 1 / apart <= MAX_DISTANCE + ROUNDING))
    meets = meets.groupBy(F.col("cell_a").alias("a"), F.col("cell_b").alias("b")).agg(
        F.max(F.col("radius_a") + F.col("radius_b")).alias("room"), F.count("*").alias("shared"),
        F.max("most_a").alias("size_a"), F.max("most_b").alias("size_b"),
    )
    # A cell without radius is one text, so what two of them share is known.
    meets = meets.where((F.col("room") > 0) | (F.col("shared") >= least_shared(F.col("size_a"), F.col("size_b")))).select("a", "b", "room")
    between = checkpointed(distances(meets, texts).where(F.col("linked") | ((F.col("room") > 0) & (F.col("distance") <= F.col("room") + MAX_DISTANCE + ROUNDING))))
    links = links.union(between.where("linked").select("a", "b"))
    open_cells = between.where(~F.col("linked")).select(F.col("a").alias("cell_a"), F.col("b").alias("cell_b"), "distance")
    if not open_cells.isEmpty():
        groups = connected_components(links).withColumnRenamed("node", "id")
        # All texts of a cell are in the group of its pivot.
        for side in ("cell_a", "cell_b"):
            known = maybe_broadcast(groups.select(F.col("id").alias(side), F.col("component").alias(f"_{side}")))
            open_cells = open_cells.join(known, side, "left").withColumn(f"_{side}", F.coalesce(f"_{side}", side))
        open_cells = open_cells.where("_cell_a != _cell_b").drop("_cell_a", "_cell_b")
        members = cells.groupBy("id", "size", "cell", "radius").agg(F.collect_set("region").alias("regions"))
        members = checkpointed(members.join(maybe_broadcast(groups), "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component"))
        sides = [members.select(*(F.col(c).alias(f"{c}_{side}") for c in members.columns)) for side in "ab"]
        # Start from the smaller cell of each pair, with those of its texts that
        # the farthest text of the other cell leaves room for.
        extents = checkpointed(members.groupBy("cell").agg(F.struct(F.count("*").alias("n"), "cell", F.max("radius").alias("reach")).alias("extent")))
        for side in "ab":
            open_cells = open_cells.join(maybe_broadcast(extents.select(F.col("cell").alias(f"cell_{side}"), F.col("extent").alias(f"_{side}"))), f"cell_{side}")
        smaller, larger = F.least("_a", "_b"), F.greatest("_a", "_b")
        open_cells = open_cells.select(smaller["cell"].alias("cell_a"), larger["cell"].alias("cell_b"), larger["reach"].alias("reach_b"), "distance")
        # One row for each pair of texts, however many regions they share.
        boundary = (
            open_cells.join(sides[0], "cell_a")
            .where(F.col("distance") <= MAX_DISTANCE + F.col("radius_a") + F.col("reach_b") + ROUNDING)
            .join(sides[1], "cell_b")
            .where((F.col("group_a") != F.col("group_b")) & may_be_within(F.col("size_a"), F.col("size_b"), MAX_DISTANCE))
            .where(F.col("distance") <= MAX_DISTANCE + F.col("radius_a") + F.col("radius_b") + ROUNDING)
            .where(F.size(F.array_intersect("regions_a", "regions_b")) >= F.greatest(F.lit(1), least_shared(F.col("size_a"), F.col("size_b"))))
            .select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
        )
        links = links.union(distances(boundary, texts).where("linked").select("a", "b"))
    return connected_components(links)


def shingle_table(texts: DataFrame) -> DataFrame:
    """Whole shingle sets: id and shingles."""

    @F.pandas_udf("array<long>")
    def shingled(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = WordHashes()
        for batch in batches:
            yield pd.Series([shingle_set(t, hashes) for t in batch], dtype=object)

    return checkpointed(texts.select(F.col("doc_id").alias("id"), shingled("text").alias("shingles")))


def near_duplicate_texts(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    component_id is the lowest id that links lead to.  Texts without words and
    null texts are linked with nothing.  Rows without an id take no part and
    have a null component; rows that share an id count as one document.
    """
    texts = in_small_batches(docs.select("doc_id", "text"))
    signatures = checkpointed(sign(texts))
    groups = link_texts(texts, signatures)
    copies = signatures.where("n_shingles > 0 and doc_id is not null").groupBy("set_key").agg(F.min("doc_id").alias("node"), F.max("doc_id").alias("_high"))
    # Only sets that lead to another text; stored, so that Spark can split the
    # rows of one that very many texts have.
    known = copies.join(groups, "node", "left").where("component is not null or node != _high")
    known = maybe_broadcast(checkpointed(known.select("set_key", F.coalesce("component", "node").alias("component_id"))))
    return signatures.select("doc_id", "n_shingles", "set_key").join(known, "set_key", "left").select(
        "doc_id", F.col("n_shingles").cast("long").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents with the lowest id of each group of near-duplicates, and
    all that are linked with nothing, with their columns as they were.  Of rows
    that share an id one stays; rows without an id all stay."""
    found = near_duplicate_texts(docs)
    gone = found.where("doc_id is not null").groupBy("doc_id").agg(
        F.min("component_id").alias("_low"), F.count("*").alias("_rows")
    ).where("_low != doc_id or _rows > 1")
    gone = checkpointed(gone.select(F.col("doc_id").alias("_id"), (F.col("_low") == F.col("doc_id")).alias("_repeated")))
    marked = docs.join(maybe_broadcast(gone), docs["doc_id"] == gone["_id"], "left")
    once = marked.where("_repeated").dropDuplicates(["_id"])
    return marked.where("_id is null").select(docs.columns).union(once.select(docs.columns))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicates among all documents."""
    return near_duplicate_texts(spark.read.parquet(f"{folder}/documents.parquet"))
