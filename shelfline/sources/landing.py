"""The landing folder: which deliveries exist, their lake keys and winners.

A landing listing has one row per delivered file (``file_id, file_name,
size_bytes, modified_at``); the lines of each file sit in a second table
(``file_id, line_no, text``).  Everything here works on the listing only, which
is small next to the lines, and uses aggregations rather than windows so a key
delivered many times never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.keys import is_csv_name, key_month, key_year, lake_key, name_parts
from shelfline.operators.conform import KEY_MONTH_SQL, KEY_YEAR_SQL, LANDING_WINNERS_SQL, VALID_DELIVERIES_SQL

def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the Parquet tables stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def landing_scan(landing_files: DataFrame) -> DataFrame:
    """Files waiting in the landing folder whose name ends exactly in '.csv'.

    Every delivery is listed, repeats and empty files included.
    """
    return landing_files.where(is_csv_name(F.col("file_name"))).select(
        "file_id", "file_name", "size_bytes", "modified_at"
    )


def valid_deliveries(landing_files: DataFrame, extension: str = "csv") -> DataFrame:
    """Validly named deliveries with their lake key."""
    return landing_files.select(
        "file_id",
        "file_name",
        "size_bytes",
        "modified_at",
        lake_key(F.col("file_name"), extension).alias("key"),
    ).where(F.col("key").isNotNull())


def winners_of(deliveries: DataFrame) -> DataFrame:
    """Per key, the delivery in force: latest ``modified_at``, then larger
    ``file_id``.  An aggregation (``max_by``), so it combines map-side."""
    order = F.struct("modified_at", "file_id")
    best = F.max_by(F.struct("file_id", "file_name", "size_bytes", "modified_at"), order)
    return deliveries.groupBy("key").agg(best.alias("w")).select("key", "w.*")


def land_winners(landing_files: DataFrame) -> DataFrame:
    """One row per lake key: the winning '.csv' delivery for it."""
    return winners_of(valid_deliveries(landing_files))


def invalid_csv_names(landing_files: DataFrame) -> DataFrame:
    """'.csv' deliveries whose name does not give a key; reported, not landed."""
    return landing_scan(landing_files).where(lake_key(F.col("file_name")).isNull())


def landing_name_report(landing_files: DataFrame) -> DataFrame:
    """Each '.csv' delivery with its validity, key and whether a later
    delivery of the same key supersedes it."""
    scan = landing_scan(landing_files)
    valid, _, _, _ = name_parts(F.col("file_name"))
    named = scan.select("file_id", "file_name", valid.alias("valid"), lake_key(F.col("file_name")).alias("key"))
    winners = land_winners(landing_files).select("key", F.col("file_id").alias("winner_id"))
    return (
        named.join(winners, "key", "left")
        .select(
            "file_id",
            "file_name",
            "valid",
            "key",
            F.when(F.col("valid"), F.col("file_id") != F.col("winner_id")).alias("superseded"),
        )
    )


def key_period(keys: DataFrame) -> DataFrame:
    """Year and month a key's path segments give (for files without a period)."""
    return keys.select("key", key_year(F.col("key")).alias("year"), key_month(F.col("key")).alias("month"))


def redelivery_report(landing_files: DataFrame) -> DataFrame:
    """Keys delivered more than once, with the delivery in force and how its
    size changed against the first delivery."""
    deliveries = valid_deliveries(landing_files)
    first = F.min_by(F.col("size_bytes"), F.struct("modified_at", "file_id"))
    last = F.max_by(F.struct("file_id", "size_bytes"), F.struct("modified_at", "file_id"))
    return (
        deliveries.groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("modified_at").alias("first_delivered_at"),
            F.max("modified_at").alias("last_delivered_at"),
            last.alias("w"),
            first.alias("first_size"),
        )
        .where(F.col("deliveries") >= 2)
        .select(
            "key",
            "deliveries",
            "first_delivered_at",
            "last_delivered_at",
            F.col("w.file_id").alias("winner_file_id"),
            (F.col("w.size_bytes") - F.col("first_size")).alias("size_change"),
        )
    )


# Reference SQL (DuckDB) over the landing tables, for the tests.
LANDING_SCAN_SQL = "SELECT file_id, file_name, size_bytes, modified_at FROM landing_files WHERE ends_with(file_name, '.csv')"

LANDING_NAME_REPORT_SQL = f"""
SELECT s.file_id, s.file_name, v.key IS NOT NULL AS valid, v.key,
       CASE WHEN v.key IS NOT NULL THEN s.file_id <> w.file_id END AS superseded
FROM ({LANDING_SCAN_SQL}) s
LEFT JOIN ({VALID_DELIVERIES_SQL}) v USING (file_id)
LEFT JOIN ({LANDING_WINNERS_SQL}) w ON w.key = v.key
"""

LAND_TO_BRONZE_SQL = f"SELECT key, file_id, file_name, size_bytes, modified_at FROM ({LANDING_WINNERS_SQL})"

LAKE_MANIFEST_SQL = f"""
SELECT key, size_bytes, split_part(key, '/', 1) AS year_part, split_part(key, '/', 2) AS month_part,
       split_part(key, '/', 3) AS sender_part
FROM ({LANDING_WINNERS_SQL})
"""

KEY_PERIOD_SQL = f"""
SELECT key, {KEY_YEAR_SQL.format(k='key')} AS year, {KEY_MONTH_SQL.format(k='key')} AS month
FROM ({LANDING_WINNERS_SQL})
"""

REDELIVERY_REPORT_SQL = f"""
SELECT key, count(*) AS deliveries, min(modified_at) AS first_delivered_at, max(modified_at) AS last_delivered_at,
       max(file_id) FILTER (WHERE last_rank = 1) AS winner_file_id,
       max(size_bytes) FILTER (WHERE last_rank = 1) - max(size_bytes) FILTER (WHERE first_rank = 1) AS size_change
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY key ORDER BY modified_at DESC, file_id DESC) AS last_rank,
           row_number() OVER (PARTITION BY key ORDER BY modified_at ASC, file_id ASC) AS first_rank
    FROM ({VALID_DELIVERIES_SQL})
)
GROUP BY key HAVING count(*) >= 2
"""
