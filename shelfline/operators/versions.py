"""Which stored table versions are in use, and which files can be cleared.

Each refresh writes a new version of every table and then points the views at
them, so superseded versions pile up.  Versions of a table can share files, so
clearing one frees only what no other version has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEEP_DAYS = 30
DAY_MICROS = 24 * 60 * 60 * 1_000_000


def _as_of_micros(versions: DataFrame, as_of: dt.datetime | None) -> F.Column:
    if as_of is not None:
        return F.unix_micros(F.lit(as_of))
    latest = versions.agg(F.max(F.greatest(F.unix_micros("written_at"), F.unix_micros("published_at")))).first()[0]
    return F.lit(latest).cast("long")


def _with_state(versions: DataFrame) -> DataFrame:
    """Versions with ``state``: the version a view was last pointed at is
    current, published ones are otherwise superseded."""
    current = versions.where("published_at is not null").groupBy(F.col("view_name").alias("_view")).agg(
        F.max(F.struct("published_at", "version_id")).alias("_current")
    )
    return versions.join(current, versions["view_name"].eqNullSafe(current["_view"]), "left").withColumn(
        "state",
        F.when(F.col("published_at").isNull(), "unpublished")
        .when(F.col("version_id") == F.col("_current.version_id"), "current")
        .otherwise("superseded"),
    ).drop("_view", "_current")


def table_versions(versions: DataFrame, files: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Every version with its rows, age, state, and the bytes that clearing it
    alone would free.  ``as_of`` defaults to the latest instant in ``versions``."""
    known = files.join(versions.select("version_id"), "version_id", "left_semi")
    rows = known.groupBy("version_id").agg(F.sum("row_count").alias("_rows"))
    own = (
        known.groupBy("file_path").agg(F.min("version_id").alias("version_id"), F.max("version_id").alias("_other"), F.sum("size_bytes").alias("_bytes"))
        .where(F.col("version_id") == F.col("_other"))
        .groupBy("version_id").agg(F.sum("_bytes").alias("_freed"))
    )
    age = F.floor((_as_of_micros(versions, as_of) - F.unix_micros("written_at")) / DAY_MICROS).cast("int")
    return _with_state(versions).join(rows, "version_id", "left").join(own, "version_id", "left").select(
        "view_name", "version_id", "written_at", F.coalesce("_rows", F.lit(0)).alias("rows"), age.alias("age_days"),
        "state", F.coalesce("_freed", F.lit(0)).alias("freed_bytes"),
    )


def unneeded_files(versions: DataFrame, files: DataFrame, as_of: dt.datetime | None = None, keep_days: int = KEEP_DAYS) -> DataFrame:
    """Files that no current version and none of the last ``keep_days`` days
    has, with their size and the number of versions that do."""
    young = _as_of_micros(versions, as_of) - F.unix_micros("written_at") <= keep_days * DAY_MICROS
    kept = _with_state(versions).where((F.col("state") == "current") | young).select("version_id", F.lit(True).alias("_kept"))
    return (
        files.join(kept, "version_id", "left").groupBy("file_path")
        .agg(F.max("size_bytes").alias("size_bytes"), F.count_distinct("version_id").alias("versions"), F.max("_kept").alias("_kept"))
        .where("_kept is null").drop("_kept")
    )


def silver_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """State of all stored table versions."""
    return table_versions(*(spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("table_versions", "version_files")))


def clearable_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data files that can be deleted."""
    return unneeded_files(*(spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("table_versions", "version_files")))


# Reference SQL (DuckDB) over the same tables, for the tests.
_STATES_SQL = """
states AS (
    SELECT *, CASE WHEN published_at IS NULL THEN 'unpublished'
        WHEN row_number() OVER (PARTITION BY view_name ORDER BY published_at DESC NULLS LAST, version_id DESC) = 1 THEN 'current'
        ELSE 'superseded' END AS state,
        max(greatest(written_at, coalesce(published_at, written_at))) OVER () AS as_of
    FROM table_versions
)"""
SILVER_VERSIONS_SQL = f"""
WITH {_STATES_SQL},
used AS (SELECT f.*, count(*) OVER (PARTITION BY file_path) AS users FROM version_files f SEMI JOIN table_versions USING (version_id))
SELECT view_name, version_id, written_at,
    coalesce((SELECT sum(row_count) FROM used u WHERE u.version_id = s.version_id), 0)::BIGINT AS rows,
    floor(epoch_us(as_of) / 86400e6 - epoch_us(written_at) / 86400e6)::INT AS age_days, state,
    coalesce((SELECT sum(size_bytes) FROM used u WHERE u.version_id = s.version_id AND users = 1), 0)::BIGINT AS freed_bytes
FROM states s
"""
CLEARABLE_FILES_SQL = f"""
WITH {_STATES_SQL}
SELECT file_path, max(size_bytes) AS size_bytes, count(DISTINCT version_id) AS versions
FROM version_files
GROUP BY file_path
HAVING NOT bool_or(version_id IN (SELECT version_id FROM states WHERE state = 'current' OR written_at >= as_of - INTERVAL 720 HOUR))
"""
