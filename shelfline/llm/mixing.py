"""Mixing sources of text to target weights.

Targets come from water-filling: the words of the mix are shared out by weight,
sources that would have to be repeated too often are held at their maximum, and
what they cannot give is shared among the others again until no source is above
its maximum.

A source's target is then met by repetitions of its documents: all of them as
many whole times as fit, and once more the documents at the head of a seeded
order as long as they fit the target.  What then is still open goes to the one
further document whose size comes nearest to it, if that is nearer than none.
Documents are only taken whole.  The head of the order is found from sums over
bins of the hash that orders it, so no task ever sees all documents of a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.llm.text import word_count
from shelfline.operators.joins import maybe_broadcast
from shelfline.session import checkpointed

CYCLE_OF_WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5  # words in the mix per word in the corpus
MAX_EPOCHS = 2.0
SEED = 17


def weights_by_name(sources: DataFrame, weights: tuple[float, ...] = CYCLE_OF_WEIGHTS) -> DataFrame:
    """Add a weight to each source: the given ones in turn, by the sources'
    names in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(F.array(*(F.lit(float(w)) for w in weights)), place % len(weights)))


def fill_targets(sources: DataFrame, total_share: float = TOTAL_SHARE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add each source's target in words to rows of source, source_size, weight.

    Only sums over all sources reach the driver.  Every pass holds at least
    one more source at its maximum, or is the last.
    """
    most = F.col("source_size") * max_epochs
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    level, n_held = 0.0, -1
    while True:
        held = F.col("weight") * level >= most
        n, given, weight = sources.agg(
            F.count_if(held), F.sum(F.when(held, most)), F.sum(F.when(~held, F.col("weight")))
        ).first()
        if n == n_held or not weight:
            return sources.withColumn("target", F.when(held, most).otherwise(F.col("weight") * level))
        n_held, level = n, (words * total_share - (given or 0.0)) / weight


def plan_mix(sized: DataFrame, seed_order: str = "_order", **targets: float) -> DataFrame:
    """One row per source that says how often to take its documents.

    ``sized`` has source, size and a seeded 64-bit order.  All documents are
    taken ``whole`` times, and those before ``cut`` and at ``last`` once more.
    """
    totals = checkpointed(weights_by_name(sized.groupBy("source").agg(F.sum("size").alias("source_size"))))
    sources = fill_targets(totals, **targets).withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    )
    sources = sources.withColumn("_more", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long"))

    def crossing(parts: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
        """The part of each source, in the order of ``key``, in which the
        running sum of sizes reaches what is wanted; ``_more`` is what the
        parts before it leave open."""
        before = F.sum("size").over(Window.partitionBy("source").orderBy(key)) - F.col("size")
        found = parts.withColumn("_before", before).join(F.broadcast(wanted) if few else wanted, parts["source"].eqNullSafe(wanted["_source"]))
        open_words = F.col("_more") - F.col("_before")
        return found.where((open_words > 0) & (open_words <= F.col("size"))).select("source", key, "size", open_words.alias("_more"))

    few = totals.count() <= 100_000
    wanted = sources.where("_more > 0").select(F.col("source").alias("_source"), "_more")
    bins = sized.withColumn("_bin", F.shiftright(seed_order, 48))
    bin_of = crossing(bins.groupBy("source", "_bin").agg(F.sum("size").alias("size")), "_bin", wanted)
    bin_of = bin_of.select(F.col("source").alias("_source"), F.col("_bin").alias("_wanted_bin"), "_more")
    in_bin = bins.join(
        F.broadcast(bin_of) if few else bin_of,
        bins["source"].eqNullSafe(bin_of["_source"]) & (F.col("_bin") == F.col("_wanted_bin")),
    )
    places = in_bin.groupBy("source", seed_order).agg(F.sum("size").alias("size"))
    cut = crossing(places, seed_order, bin_of.select("_source", "_more"))
    cut = checkpointed(cut.select(F.col("source").alias("_source"), F.col(seed_order).alias("cut"), "_more"))
    # Equal rows have the same place in the order and are taken together.
    fitting = sized.join(F.broadcast(cut) if few else cut, sized["source"].eqNullSafe(cut["_source"])).where(
        (F.col(seed_order) >= F.col("cut")) & (F.col("size") > 0) & (F.col("size") < 2 * F.col("_more"))
    )
    fitting = fitting.groupBy("_source", "_more", F.col(seed_order).alias("last")).agg(F.sum("size").alias("size"))
    last = fitting.where("size < 2 * _more").groupBy(F.col("_source").alias("_of")).agg(
        F.min_by("last", F.struct(F.abs(F.col("size") - F.col("_more")), "last")).alias("last")
    )
    cut = cut.join(last, cut["_source"].eqNullSafe(last["_of"]), "left")
    return checkpointed(
        sources.join(cut, sources["source"].eqNullSafe(cut["_source"]), "left").select(
            F.col("source").alias("_source"), "source_size", "target", "whole", "cut", "last"
        )
    )


def with_taken(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Add source_size, target, whole and taken (words, repeats counted)."""
    more = F.when((F.col("_order") < F.col("cut")) | (F.col("_order") == F.col("last")), F.col("size"))
    return sized.join(maybe_broadcast(plan), sized["source"].eqNullSafe(plan["_source"])).withColumn(
        "taken", F.col("whole") * F.col("size") + F.coalesce(more, F.lit(0))
    )


def seeded_order(seed: int = SEED) -> Column:
    """A random order of documents that is the same in each run."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, always whole.

    Documents without words, null texts included, add nothing to a mix and are
    left out.
    """
    sized = docs.select(
        F.struct("*").alias("row"), "source", word_count(F.col("text")).alias("size"), seeded_order().alias("_order")
    )
    taken = with_taken(sized, plan_mix(checkpointed(sized.select("source", "size", "_order")))).where("taken > 0")
    times = F.array_repeat(F.lit(0), (F.col("taken") / F.col("size")).cast("int"))
    return taken.select("row", F.explode(times)).select(*(F.col(f"row.`{c}`") for c in docs.columns))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the words that a mix by source weights takes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sized = checkpointed(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), seeded_order().alias("_order")))
    return with_taken(sized, plan_mix(sized)).select("doc_id", "source", "size", "source_size", "target", "taken")
