"""Quality rules whose strictness depends on where a document comes from.

Each document is measured on its own: too few words, too much repetition, too
many symbols, too many repeated lines.  Failures are then added up per source,
and each source's failure rates are shrunk towards the corpus with a beta prior,
so that a source with three documents is not judged by three coin tosses.
Documents that fail a hard rule go.  Those that fail a soft rule go too, unless
that failure is normal for their source, as symbols are in source code.  A
document that fails no rule always stays, whatever its source.

Everything runs as DataFrame functions; only per-source counts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.text import SPACES, bind, words_of
from shelfline.operators.joins import maybe_broadcast
from shelfline.session import checkpointed

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_SYMBOL_PERCENT = 10
MAX_DUPLICATE_LINE_PERCENT = 30
NORMAL_RATE = 0.5  # a soft rule that more of a source's documents fail does not count there

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur more than once.

    Windows are compared by a 64-bit hash and brought together by sorting, so
    a text of n words costs n log n.  Each repeated window covers three words,
    less those that the next repeated window covers too.
    """

    def windows(h: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(h) - 3)
        return F.transform(at, lambda i: F.struct(F.xxhash64(F.get(h, i), F.get(h, i + 1), F.get(h, i + 2)).alias("w"), i.alias("i")))

    def repeated(s: Column) -> Column:
        def like_neighbour(x: Column, i: Column) -> Column:
            before, after = F.get(s, i - 1)["w"], F.get(s, i + 1)["w"]
            return before.eqNullSafe(x["w"]) | after.eqNullSafe(x["w"])

        return F.sort_array(F.transform(F.filter(s, like_neighbour), lambda x: x["i"]))

    def covered(p: Column) -> Column:
        widths = F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3))))
        return F.aggregate(widths, F.lit(0).cast("long"), lambda acc, x: acc + x)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    count = bind(bind(F.sort_array(bind(hashes, windows)), repeated), covered)
    return F.when(F.size(words) >= 4, count).otherwise(F.lit(0).cast("long"))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of each whole text; a null text counts as empty.

    n_words, word_chars (code points in words), n_symbols, n_lines (lines with
    a word), n_dup_lines (those equal to an earlier line), n_repeat_words.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    return (
        docs.withColumns({"_words": words_of(whole), "_lines": lines})
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.translate(whole, SPACES, "")).cast("long"),
                "n_symbols": (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("long"),
                "n_lines": F.size("_lines").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": repeated_words(F.col("_words")),
            }
        )
        .drop("_words", "_lines")
    )


def judge_by_host(measured: DataFrame, host: str = "source") -> DataFrame:
    """Add base_failed, host_rate and kept to documents with their measures.

    ``host_rate`` is the source's share of documents that fail any rule,
    shrunk with a beta prior whose mean and spread are those of all sources'
    rates.  The verdict uses the source's rate for each soft rule by itself.
    A null source is a source of its own.
    """
    hard = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    soft = {
        "_symbols": 100 * F.col("n_symbols") > MAX_SYMBOL_PERCENT * F.col("word_chars"),
        "_dup_lines": 100 * F.col("n_dup_lines") > MAX_DUPLICATE_LINE_PERCENT * F.col("n_lines"),
    }
    rated = measured.withColumns({"base_failed": hard, **soft})
    any_failed = F.col("base_failed") | F.col("_symbols") | F.col("_dup_lines")
    hosts = rated.groupBy(F.col(host).alias("_host")).agg(
        F.count("*").alias("_n"),
        F.sum(any_failed.cast("long")).alias("_failed"),
        *(F.sum(F.col(rule).cast("long")).alias(f"{rule}_failed") for rule in soft),
    )
    hosts = checkpointed(hosts)

    def shrunk(failed: str, prior: tuple[float, float]) -> Column:
        return (F.col(failed) + prior[0]) / (F.col("_n") + prior[0] + prior[1])

    rates = hosts.select(
        "_host",
        shrunk("_failed", beta_prior(hosts, F.col("_failed") / F.col("_n"))).alias("host_rate"),
        *((shrunk(f"{rule}_failed", rule_prior(hosts, f"{rule}_failed")) > NORMAL_RATE).alias(f"{rule}_normal") for rule in soft),
    )
    joined = rated.join(maybe_broadcast(rates), rated[host].eqNullSafe(rates["_host"]), "left")
    kept = ~F.col("base_failed")
    for rule in soft:
        kept = kept & (~F.col(rule) | F.col(f"{rule}_normal"))
    return joined.withColumn("kept", kept).drop("_host", *soft, *(f"{rule}_normal" for rule in soft))


def beta_prior(hosts: DataFrame, rate: Column) -> tuple[float, float]:
    """Parameters of the beta distribution with the mean and variance of
    ``rate`` over all sources.  Where the rates leave its weight open (one
    source, equal rates) the prior counts as two documents."""
    mean, variance = hosts.agg(F.avg(rate), F.var_samp(rate)).first()
    if mean is None:
        return 1.0, 1.0
    weight = mean * (1 - mean) / variance - 1 if variance else 2.0
    weight = weight if weight > 0 else 2.0
    return mean * weight, (1 - mean) * weight


def rule_prior(hosts: DataFrame, failed: str) -> tuple[float, float]:
    """Parameters of the beta distribution of the sources' rates for one rule.

    Its mean is the corpus's rate.  Its weight comes from the spread between
    sources less the spread that chance alone gives sources of their sizes;
    otherwise, among many small sources, each failure would look normal for its
    own.  The prior counts as two documents at least, and as the whole corpus
    where sources differ by no more than chance.
    """
    n, k = F.col("_n").cast("double"), F.col(failed)
    sources, total, failures, squares, spread = hosts.agg(F.count("*"), F.sum(n), F.sum(k), F.sum(n * n), F.sum(k * k / n)).first()
    if not failures or failures == total:
        return (2.0, 0.0) if failures else (0.0, 2.0)
    mean = failures / total
    by_chance = sources - 1
    comparable = total - squares / total - by_chance
    weight = 2.0
    if comparable > 1e-9 * total:
        likeness = ((spread - total * mean * mean) / (mean * (1 - mean)) - by_chance) / comparable
        weight = min(max(1 / likeness - 1, 2.0), total) if likeness > 0 else total
    return mean * weight, (1 - mean) * weight


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their columns as they were.

    The input's columns travel in one struct, so columns that share a name
    with a measure survive.  An empty table gives an empty table.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("text").alias("text"), F.col("source").alias("source"))
    return judge_by_host(measure(rows)).where("kept").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    measured = checkpointed(measure(docs).drop("text"))
    return judge_by_host(measured).select("doc_id", *MEASURES, "base_failed", "kept", "host_rate")
