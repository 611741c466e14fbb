"""Column expressions over whole texts that several text jobs share.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"


# Rows and bytes of text that a Python function gets at once.  Spark's own
# default of 10,000 rows can be gigabytes of long texts.
BATCH_ROWS, BATCH_BYTES = 2_000, "16m"


def in_small_batches(texts: DataFrame) -> DataFrame:
    """``texts`` as it is, after making the session hand long texts to Python
    functions in batches of bounded size."""
    conf = texts.sparkSession.conf
    if int(conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) not in range(1, BATCH_ROWS + 1):
        conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return texts


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once per row even if
    ``body`` uses it inside a lambda over an array."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.size(words_of(text)).cast("long")


def running_starts(lengths: Column, block: int = 256) -> Column:
    """For each element, the sum of those before it.

    An array built inside ``aggregate`` is copied at each step, so the sums
    are taken in blocks; their cost then stays near linear for long arrays.
    """

    def before(values: Column, first: Column) -> Column:
        return F.aggregate(
            values,
            F.struct(first.alias("next"), F.array().cast("array<long>").alias("starts")),
            lambda acc, x: F.struct((acc["next"] + x).alias("next"), F.concat(acc["starts"], F.array(acc["next"])).alias("starts")),
            lambda acc: acc["starts"],
        )

    def in_blocks(values: Column) -> Column:
        n_blocks = F.ceil(F.size(values) / block).cast("int")
        blocks = F.transform(F.sequence(F.lit(1), F.greatest(n_blocks, F.lit(1))), lambda b: F.slice(values, (b - 1) * block + 1, block))
        sums = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0).cast("long"), lambda acc, x: acc + x))
        return F.flatten(F.zip_with(blocks, before(sums, F.lit(0).cast("long")), before))

    return bind(F.transform(lengths, lambda x: x.cast("long")), in_blocks)
