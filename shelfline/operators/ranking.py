"""Ranking helpers: per-group top-k and a distributed running total.

Both run on already aggregated data.  The running total never puts all rows in
one task: rows are range-partitioned in the requested order, each partition
computes its local running sum, and a table with one row per partition (its
total and the total of all partitions before it) supplies the offsets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.session import checkpointed

_PART = "_part"


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Rows numbered 1, 2, 3... in ``order`` within each ``by`` group, first ``k`` kept.

    With groups, Spark plans this as a window with a per-group limit; with no
    groups, as a global top-k (per-partition top-k, then a merge of k rows per
    partition) before numbering.
    """
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def running_total(df: DataFrame, order: Sequence[Column], value: str, out: str, partitions: int | None = None) -> DataFrame:
    """``df`` plus ``out``: the sum of ``value`` over this row and all rows
    before it in ``order`` (which must be a total order), and ``out + '_of_all'``:
    the grand total.  NULL values count as 0."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn(_PART, F.spark_partition_id())

    def local_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = 0.0
        for pdf in batches:
            sums = pdf[value].fillna(0.0).astype("float64").cumsum() + carry
            if len(sums):
                carry = float(sums.iloc[-1])
            pdf[out] = sums
            yield pdf

    # Kept, because a second run of the range partitioning may cut elsewhere.
    local = checkpointed(ranged.mapInPandas(local_sums, T.StructType([*ranged.schema.fields, T.StructField(out, T.DoubleType())])))

    per_part = local.groupBy(_PART).agg(F.sum(F.coalesce(F.col(value), F.lit(0.0))).alias("_part_total"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = per_part.select(
        _PART,
        F.coalesce(F.sum("_part_total").over(before), F.lit(0.0)).alias("_offset"),
        F.sum("_part_total").over(everything).alias(out + "_of_all"),
    )
    # one row per partition: a bounded broadcast
    joined = local.join(F.broadcast(offsets), _PART)
    return joined.withColumn(out, F.col(out) + F.col("_offset")).drop(_PART, "_offset")
