"""What changed between two versions of the silver table."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.contract import SILVER_NAMES
from shelfline.operators.conform import SILVER_SQL

GROUP = ("retail_chain", "year", "month")


def restated_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Chains' months whose silver rows differ between two versions, with the
    rows and revenue of each; ``change`` is new, gone or restated.

    A row is two 64-bit hashes of its values and of which of them are NULL.
    They are added for the later version and subtracted for the earlier one, so
    that only months with the same rows, each as often, come to zero.  Sums
    combine map-side: no row travels, however many a month has.  The halves of
    a hash are added apart, as whole numbers that four billion rows of a month
    do not overflow.
    """
    nulls = F.expr(" + ".join(f"IF({c} IS NULL, {1 << i}, 0)" for i, c in enumerate(SILVER_NAMES)))
    halves = [f"{half}{seed}" for seed in (1, 2) for half in ("high", "low")]

    def signed(sales: DataFrame, sign: int) -> DataFrame:
        hashes = [F.xxhash64(F.lit(seed), nulls, *SILVER_NAMES).alias(f"hash{seed}") for seed in (1, 2)]
        hashed = sales.select(*GROUP, "sales_rub", F.lit(sign > 0).alias("later"), *hashes)
        parts = [part for seed in (1, 2) for part in (F.shiftright(f"hash{seed}", 32), F.col(f"hash{seed}").bitwiseAND(0xFFFFFFFF) - (1 << 31))]
        return hashed.select(*GROUP, "sales_rub", "later", *[(sign * part).alias(name) for part, name in zip(parts, halves)])

    later = F.col("later")
    months = signed(before, -1).unionByName(signed(after, 1)).groupBy(*GROUP).agg(
        F.count_if(~later).alias("rows_before"),
        F.count_if(later).alias("rows_after"),
        F.sum(F.when(~later, F.col("sales_rub"))).alias("rub_before"),
        F.sum(F.when(later, F.col("sales_rub"))).alias("rub_after"),
        reduce(operator.or_, [F.sum(half) != 0 for half in halves]).alias("differs"),
    )
    change = F.when(F.col("rows_before") == 0, "new").when(F.col("rows_after") == 0, "gone").otherwise("restated")
    return months.where("differs or rows_before != rows_after").drop("differs").withColumn("change", change)


def restatements_sql(cutoff: str) -> str:
    """Reference SQL (DuckDB) over the landing tables, for the tests: silver of
    the deliveries before ``cutoff`` against silver of all."""
    earlier = f"FROM (SELECT * FROM landing_files WHERE modified_at < TIMESTAMPTZ '{cutoff}')"
    return f"""
WITH old AS ({SILVER_SQL.replace('FROM landing_files', earlier)}), new AS ({SILVER_SQL}),
changed AS (
    SELECT DISTINCT retail_chain, year, month
    FROM ((SELECT * FROM old EXCEPT ALL SELECT * FROM new) UNION ALL (SELECT * FROM new EXCEPT ALL SELECT * FROM old))
),
sides AS (
    SELECT retail_chain, year, month, 1 AS o, 0 AS n, sales_rub AS rub_o, NULL AS rub_n FROM old
    UNION ALL SELECT retail_chain, year, month, 0, 1, NULL, sales_rub FROM new
)
SELECT s.retail_chain, s.year, s.month, sum(o)::BIGINT AS rows_before, sum(n)::BIGINT AS rows_after,
       sum(rub_o) AS rub_before, sum(rub_n) AS rub_after,
       CASE WHEN sum(o) = 0 THEN 'new' WHEN sum(n) = 0 THEN 'gone' ELSE 'restated' END AS change
FROM sides s JOIN changed c ON (s.retail_chain, s.year, s.month) IS NOT DISTINCT FROM (c.retail_chain, c.year, c.month)
GROUP BY 1, 2, 3
"""


RESTATEMENTS_SQL = restatements_sql("2024-08-01 00:00:00+00")
