"""Delivery monitoring over the landing listing and the load ledger:
late and missing deliveries, and the state of each file in the ledger.

All of these read metadata only (one row per delivery or ledger entry)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.keys import key_month, key_year, month_index
from shelfline.operators.conform import KEY_MONTH_SQL, KEY_YEAR_SQL, LANDING_WINNERS_SQL


def _dated_keys(winners: DataFrame) -> DataFrame:
    """Winners whose key gives a year and a month, with sender and month number."""
    y, m = key_year(F.col("key")), key_month(F.col("key"))
    return (
        winners.select("*", y.alias("year"), m.alias("month"), F.element_at(F.split("key", "/"), -1).alias("sender"))
        .where(F.col("year").isNotNull() & F.col("month").isNotNull())
    )


def late_deliveries(winners: DataFrame) -> DataFrame:
    """Winners that arrived after the same sender had delivered a later month,
    with the latest month number (yyyymm) delivered before them."""
    keyed = _dated_keys(winners).withColumn("month_number", F.col("year") * 100 + F.col("month"))
    earlier = (
        Window.partitionBy("sender")
        .orderBy(F.unix_micros(F.col("modified_at")))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    before = keyed.withColumn("latest_month_before", F.max("month_number").over(earlier))
    return before.where(F.col("latest_month_before") > F.col("month_number")).select(
        "key", "file_id", "modified_at", F.col("latest_month_before").cast("int").alias("latest_month_before")
    )


def missing_deliveries(winners: DataFrame) -> DataFrame:
    """Calendar months between a sender's first and last delivered month that
    none of its keys covers."""
    keyed = _dated_keys(winners).select("sender", month_index(F.col("year"), F.col("month")).alias("idx"))
    span = keyed.groupBy("sender").agg(F.min("idx").alias("lo"), F.max("idx").alias("hi"))
    calendar = span.select("sender", F.explode(F.sequence("lo", "hi")).alias("idx"))
    gaps = calendar.join(keyed.distinct(), ["sender", "idx"], "left_anti")
    return gaps.select(
        "sender",
        F.floor(F.col("idx") / 12).cast("int").alias("year"),
        (F.col("idx") % 12 + 1).cast("int").alias("month"),
    )


def _ok_matches(load_log: DataFrame, winners: DataFrame) -> DataFrame:
    """File names whose winning delivery has an 'ok' ledger entry with the
    same size and modification time."""
    ok = load_log.where(F.col("status") == "ok").select("file_name", "size_bytes", "modified_at")
    return winners.join(ok, ["file_name", "size_bytes", "modified_at"], "left_semi").select("file_name").distinct()


def ledger_latest_attempt(load_log: DataFrame, winners: DataFrame) -> DataFrame:
    """Per ledger file name: its latest attempt, its 'ok' attempts and whether
    the delivery now in force is already loaded ('current'), was loaded in
    another version ('stale') or is no longer delivered ('gone')."""
    last = F.max_by(F.struct("entry_id", "status", "loaded_at"), F.col("entry_id"))
    per_name = load_log.groupBy("file_name").agg(
        last.alias("last"), F.count_if(F.col("status") == "ok").alias("ok_attempts")
    )
    delivered = winners.select("file_name").distinct().withColumn("delivered", F.lit(True))
    current = _ok_matches(load_log, winners).withColumn("current", F.lit(True))
    state = (
        F.when(F.col("delivered").isNull(), F.lit("gone"))
        .when(F.col("current").isNotNull(), F.lit("current"))
        .otherwise(F.lit("stale"))
    )
    return (
        per_name.join(delivered, "file_name", "left")
        .join(current, "file_name", "left")
        .select(
            "file_name",
            F.col("last.entry_id").alias("last_entry_id"),
            F.col("last.status").alias("last_status"),
            F.col("last.loaded_at").alias("last_loaded_at"),
            "ok_attempts",
            state.alias("state"),
        )
    )


def load_candidates(load_log: DataFrame, winners: DataFrame) -> DataFrame:
    """Winners to load: 'new' when the ledger has no 'ok' entry for the file
    name, 'changed' when it has some but none with the same size and
    modification time.  Others are already loaded and skipped."""
    ok_names = load_log.where(F.col("status") == "ok").select("file_name").distinct().withColumn("seen", F.lit(True))
    current = _ok_matches(load_log, winners).withColumn("current", F.lit(True))
    marked = winners.join(ok_names, "file_name", "left").join(current, "file_name", "left")
    reason = F.when(F.col("seen").isNull(), F.lit("new")).when(F.col("current").isNull(), F.lit("changed"))
    return marked.select("key", "file_id", "file_name", "size_bytes", "modified_at", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def identical_deliveries(folders: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Deliveries with the same lines in the same order as an earlier one.

    ``folders`` maps each folder's name to its files and their lines; of
    deliveries made at the same time, those of the folder named first come first.
    A line counts with two hashes of its number and exact text.  Their sums and
    the number of lines stand for a delivery's content, so that a large file is
    read by many tasks.
    """
    parts = []
    for rank, (folder, (files, lines)) in enumerate(folders.items()):
        hashes = [F.sum(F.xxhash64(F.lit(seed), "line_no", "text").cast("decimal(20,0)")).alias(f"_sum{seed}") for seed in (1, 2)]
        content = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"), *hashes)
        named = files.select("file_id", "file_name", "modified_at", F.lit(folder).alias("folder"), F.lit(rank).alias("_rank"))
        parts.append(named.join(content, "file_id"))
    found, content = reduce(DataFrame.unionByName, parts), ["lines", "_sum1", "_sum2"]
    order = F.struct("modified_at", "_rank", "file_id")
    first = found.groupBy(*content).agg(F.min_by(F.struct("folder", "file_id", "file_name"), order).alias("_first"))
    later = found.join(first, content).where(F.struct("folder", "file_id") != F.struct("_first.folder", "_first.file_id"))
    return later.select(
        "folder",
        "file_id",
        "file_name",
        F.col("_first.folder").alias("first_folder"),
        F.col("_first.file_id").alias("first_file_id"),
        F.col("_first.file_name").alias("first_file_name"),
        (F.col("file_name") == F.col("_first.file_name")).alias("same_name"),
        "lines",
    )


# Reference SQL (DuckDB) over the landing tables, for the tests.
_DATED_KEYS = f"""(
    SELECT *, year * 100 + month AS month_number, year * 12 + month - 1 AS idx FROM (
        SELECT key, file_id, file_name, modified_at, split_part(key, '/', 3) AS sender,
               {KEY_YEAR_SQL.format(k='key')} AS year, {KEY_MONTH_SQL.format(k='key')} AS month
        FROM ({LANDING_WINNERS_SQL})
    ) WHERE year IS NOT NULL AND month IS NOT NULL
)"""

LATE_DELIVERIES_SQL = f"""
SELECT key, file_id, modified_at, latest_month_before::INTEGER AS latest_month_before FROM (
    SELECT w.*, (SELECT max(o.month_number) FROM {_DATED_KEYS} o
                 WHERE o.sender = w.sender AND o.modified_at < w.modified_at) AS latest_month_before
    FROM {_DATED_KEYS} w
) WHERE latest_month_before > month_number
"""

MISSING_DELIVERIES_SQL = f"""
SELECT sender, (idx // 12)::INTEGER AS year, (idx % 12 + 1)::INTEGER AS month FROM (
    SELECT sender, unnest(range(lo, hi + 1)) AS idx
    FROM (SELECT sender, min(idx) AS lo, max(idx) AS hi FROM {_DATED_KEYS} GROUP BY sender)
) c
WHERE NOT EXISTS (SELECT 1 FROM {_DATED_KEYS} k WHERE k.sender = c.sender AND k.idx = c.idx)
"""

_CURRENT = """EXISTS (SELECT 1 FROM load_log x WHERE x.status = 'ok' AND x.file_name = w.file_name
                      AND x.size_bytes = w.size_bytes AND x.modified_at = w.modified_at)"""

LEDGER_LATEST_ATTEMPT_SQL = f"""
SELECT l.file_name, l.entry_id AS last_entry_id, l.status AS last_status, l.loaded_at AS last_loaded_at,
       ok.ok_attempts,
       CASE WHEN w.file_name IS NULL THEN 'gone' WHEN {_CURRENT} THEN 'current' ELSE 'stale' END AS state
FROM (SELECT * FROM load_log QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY entry_id DESC) = 1) l
JOIN (SELECT file_name, count(*) FILTER (WHERE status = 'ok') AS ok_attempts FROM load_log GROUP BY 1) ok USING (file_name)
LEFT JOIN ({LANDING_WINNERS_SQL}) w USING (file_name)
"""

LOAD_CANDIDATES_SQL = f"""
SELECT key, file_id, file_name,
       CASE WHEN EXISTS (SELECT 1 FROM load_log x WHERE x.status = 'ok' AND x.file_name = w.file_name)
            THEN 'changed' ELSE 'new' END AS reason
FROM ({LANDING_WINNERS_SQL}) w
WHERE NOT {_CURRENT}
"""

IDENTICAL_DELIVERIES_SQL = """
WITH files AS (
    SELECT 'landing' AS folder, 0 AS rank, * FROM landing_files UNION ALL SELECT 'feed', 1, * FROM feed_files
),
contents AS (
    SELECT folder, file_id, count(*) AS lines, list(text ORDER BY line_no) AS content
    FROM (SELECT 'landing' AS folder, * FROM file_lines UNION ALL SELECT 'feed', * FROM feed_lines) GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER same AS n, first_value(folder) OVER same AS first_folder,
           first_value(file_id) OVER same AS first_file_id, first_value(file_name) OVER same AS first_file_name
    FROM files JOIN contents USING (folder, file_id)
    WINDOW same AS (PARTITION BY content ORDER BY modified_at, rank, file_id)
)
SELECT folder, file_id, file_name, first_folder, first_file_id, first_file_name, file_name = first_file_name AS same_name, lines
FROM ranked WHERE n > 1
"""
