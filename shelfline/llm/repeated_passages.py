"""Passages that repeat across documents, found by hashing lines and sentences.

A passage can stand in the middle of a longer line, so lines are cut into
sentences and these are the units that are compared.  A unit is normalised to
its lower-case words and reduced to a 128-bit digest.  Digests are grouped over
the whole corpus; the occurrence with the lowest document id, and within it the
lowest offset, stays and all others go.  Neighbouring units that repeat make
one passage.  Whole lines are compared too, and go whatever their length; inside
a line only passages of some length count, because short sentences repeat by
chance.  Short text between two such units belongs to the passage only
if it repeats together with the unit before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.llm.text import SPACES, bind, running_starts
from shelfline.session import checkpointed

MIN_PASSAGE_WORDS = 25  # for sentences inside lines
MIN_UNIT_WORDS = 4  # shorter lines stay; shorter sentences neither start nor end a passage
LAST_ID = 2**63 - 1

# One after the other the units make up the text.  A run of marks such as "!!"
# ends no sentence.
UNIT = r"(?s).+?(?:(?<![.!?])[.!?]\s+|\n+|$)"


def units_of(text: Column) -> Column:
    """The units of a text that have enough words, the gaps of shorter units
    between them, and the lines of several units.

    Each has its place among all units, width in places, start, end (code
    points, end exclusive, without white space after it), words and digest.  A
    gap has no end; its start and digest include the unit before it.  ``covers``
    is the number of places that a whole line takes, 0 for all else.  A line of
    several units has no width, and counts only the words of its short units.
    """

    def located(found: Column) -> Column:
        def unit(value: Column, start: Column) -> Column:
            bare = F.rtrim(value, F.lit(SPACES))
            words = F.trim(F.regexp_replace(F.lower(value), r"[^\p{L}\p{N}]+", " "))
            content = F.when(words == "", F.trim(bare)).otherwise(words)
            return F.struct(
                start.alias("start"), (start + F.length(bare)).alias("end"),
                (F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit(""))) + (words != "").cast("int")).cast("int").alias("n_words"),
                F.contains(F.right(value, F.length(value) - F.length(bare)), F.lit("\n")).alias("ends_line"),
                F.xxhash64(content).alias("digest"), F.xxhash64(F.lit(1), content).alias("digest2"),
            )

        starts = running_starts(F.transform(found, lambda u: F.length(u)))
        return bind(F.filter(F.zip_with(found, starts, unit), lambda u: u["end"] > u["start"]), numbered)

    def numbered(units: Column) -> Column:
        def ends_line(u: Column, i: Column) -> Column:
            return u["ends_line"] | (i == F.size(units) - 1)

        def placed(u: Column, i: Column) -> Column:
            whole = ends_line(u, i) & ((i == 0) | F.get(units, i - 1)["ends_line"])
            return F.struct(
                i.alias("place"), F.lit(1).alias("width"), whole.cast("int").alias("covers"),
                *(u[c].alias(c) for c in ("start", "end", "n_words", "digest", "digest2")),
            )

        long = F.filter(F.transform(units, placed), lambda u: u["n_words"] >= MIN_UNIT_WORDS)
        last = F.filter(F.transform(units, lambda u, i: F.when(ends_line(u, i), i)), lambda i: i.isNotNull())
        digests = F.transform(units, lambda u: F.struct(u["digest"], u["digest2"]))
        return bind(F.struct(units.alias("units"), long.alias("long"), last.alias("last"), digests.alias("digests")), with_gaps_and_lines)

    def with_gaps_and_lines(parts: Column) -> Column:
        def spanning(place: Column, width: Column, covers: Column, start: Column, end: Column, n_words: Column, repeating: Column, seed: int) -> Column:
            return F.struct(
                place.alias("place"), width.alias("width"), covers.alias("covers"), start.alias("start"), end.alias("end"),
                n_words.alias("n_words"), F.xxhash64(F.lit(seed), repeating).alias("digest"), F.xxhash64(F.lit(seed + 1), repeating).alias("digest2"),
            )

        def after(u: Column, i: Column) -> Column:
            return F.struct(u["place"].alias("place"), u["start"].alias("start"), (F.get(parts["long"], i + 1)["place"] - u["place"] - 1).alias("width"))

        def gap(g: Column) -> Column:
            repeating = F.slice(parts["digests"], g["place"] + 1, g["width"] + 1)
            return spanning(g["place"] + 1, g["width"], F.lit(0), g["start"], F.lit(None).cast("long"), F.lit(0), repeating, 2)

        def extent(last: Column, i: Column) -> Column:
            first = F.coalesce(F.get(parts["last"], i - 1) + 1, F.lit(0))
            return F.struct(first.alias("first"), last.alias("last"), (last - first + 1).alias("size"))

        def words(x: Column, short_only: bool) -> Column:
            def add(total: Column, u: Column) -> Column:
                return total + (F.when(u["n_words"] < MIN_UNIT_WORDS, u["n_words"]).otherwise(0) if short_only else u["n_words"])

            return F.aggregate(F.slice(parts["units"], x["first"] + 1, x["size"]), F.lit(0), add)

        def line(x: Column) -> Column:
            start, end = F.get(parts["units"], x["first"])["start"], F.get(parts["units"], x["last"])["end"]
            repeating = F.slice(parts["digests"], x["first"] + 1, x["size"])
            return spanning(x["first"], F.lit(0), x["size"], start, end, words(x, True), repeating, 4)

        gaps = F.filter(F.transform(parts["long"], after), lambda g: g["width"] > 0)
        lines = F.filter(F.transform(parts["last"], extent), lambda x: (x["size"] > 1) & (words(x, False) >= MIN_UNIT_WORDS))
        return F.concat(parts["long"], F.transform(gaps, gap), F.transform(lines, line))

    return bind(F.regexp_extract_all(text, F.lit(UNIT), F.lit(0)), located)


def find_repeats(docs: DataFrame) -> DataFrame:
    """Every repeated passage but its first occurrence.

    ``docs`` has doc_id and text; rows equal in both count as one document.  A
    null text has no passages; documents without an id come last in rank.
    Returns doc_id, text_hash, start, end, n_words and first_doc_id, the
    document in which the passage's first unit stays.
    """
    key = [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]
    # Cutting texts is most of the work, and the units are read twice.
    units = checkpointed(
        docs.where("text is not null").select(*key, F.explode(units_of(F.col("text"))).alias("unit")).select("doc_id", "text_hash", "unit.*")
    )
    rank = F.struct(F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc_id"), "text_hash", "start")
    firsts = units.groupBy("digest", "digest2").agg(F.min(rank).alias("first"), F.max(rank).alias("last"))
    repeated = units.join(firsts.where("first != last"), ["digest", "digest2"]).where(rank != F.col("first"))
    document = ["doc_id", "text_hash"]
    one_each = repeated.groupBy(*document, "place", "width").agg(
        *(F.first(c).alias(c) for c in ("covers", "start", "end", "n_words")), F.first("first.doc_id").alias("first_doc_id")
    )
    # Neighbours have the same difference between their place and the places
    # that repeat up to it.
    in_order = Window.partitionBy(*document).orderBy("place")
    runs = one_each.withColumns({
        "_run": F.col("place") + F.col("width") - F.sum("width").over(in_order),
        "_line_end": F.max(F.when(F.col("covers") > 0, F.col("place") + F.col("covers"))).over(in_order),
    })
    run_words = F.sum(F.when(F.col("width") > 0, F.col("n_words"))).over(Window.partitionBy(*document, "_run"))
    going = runs.withColumn("_run_words", run_words).where(
        (F.col("_run_words") >= MIN_PASSAGE_WORDS) | (F.col("_line_end") > F.col("place")) | F.col("end").isNull()
    )
    # What goes is joined where it touches or overlaps.  Gaps only join.
    reached = F.max(F.col("place") + F.greatest("width", "covers")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    passages = going.withColumn("_new", F.coalesce(F.col("place") > reached, F.lit(True)).cast("int")).withColumn("_passage", F.sum("_new").over(in_order))
    filled = F.col("end").isNotNull()
    return (
        passages.groupBy(*document, "_passage")
        .agg(
            F.min(F.when(filled, F.col("start"))).alias("start"), F.max("end").alias("end"), F.sum("n_words").alias("n_words"),
            F.min_by("first_doc_id", F.when(filled, F.col("place"))).alias("first_doc_id"),
        )
        .where("end is not null")
        .select(*document, "start", "end", "n_words", F.when(F.col("first_doc_id") != LAST_ID, F.col("first_doc_id")).alias("first_doc_id"))
    )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Documents without the repeats, and ``kept_ranges``: where the remaining
    pieces of text stood in the original.  All rows stay, a document that only
    repeats others with an empty text."""
    spans = find_repeats(docs.select("doc_id", "text")).groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_gone")
    )
    spans = spans.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "_gone")
    joined = docs.join(spans, docs["doc_id"].eqNullSafe(spans["_id"]) & (F.xxhash64(docs["text"]) == spans["_hash"]), "left")
    gone = F.coalesce("_gone", F.array().cast("array<struct<start:bigint,end:bigint>>"))
    edges = F.concat(gone, F.array(F.struct(F.length("text").cast("long").alias("start"), F.lit(None).cast("long").alias("end"))))

    def piece(edge: Column, i: Column) -> Column:
        return F.struct(F.coalesce(F.get(gone, i - 1)["end"], F.lit(0)).alias("start"), edge["start"].alias("end"))

    ranges = F.filter(F.transform(edges, piece), lambda r: r["end"] > r["start"])
    cut = F.array_join(F.transform(F.col("kept_ranges"), lambda r: F.substr(F.col("text"), (r["start"] + 1).cast("int"), (r["end"] - r["start"]).cast("int"))), "")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "kept_ranges")]
    return joined.withColumn("kept_ranges", ranges).select(*kept, F.when(F.col("text").isNotNull(), cut).alias("text"), "kept_ranges")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of all documents, with the document that keeps each."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return find_repeats(docs).drop("text_hash")
