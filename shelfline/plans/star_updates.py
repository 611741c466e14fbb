"""Keeping the stored star schema up to date, delivery by delivery.

Facts carry the lake key they came from, and a small table remembers which
delivery of each key was loaded.  An update parses new and corrected deliveries
only; the facts of all others are copied as they are.  Dimension keys are
hashes of their rows' contents, so old and new dimension rows can be merged
without assigning keys.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.contract import SILVER_NAMES, SILVER_SCHEMA
from shelfline.operators import star
from shelfline.operators.conform import Conformance
from shelfline.operators.joins import maybe_broadcast
from shelfline.plans.builds import STAR_TABLES
from shelfline.plans.store import TableStore

LOADED_TABLE = "star_deliveries"
BATCH_TABLE = "star_batch"
BY_CONTENT = {
    "dim_product": ("product_key", star.dim_product),
    "dim_retail": ("retail_key", star.dim_retail),
    "dim_supplier": ("supplier_key", star.dim_supplier),
}


def _create_star_schema(store: TableStore) -> None:
    """Create the five tables, and the list of what they hold, if absent."""
    nothing = store.spark.createDataFrame([], SILVER_SCHEMA)
    for name in STAR_TABLES:
        store.create_if_absent(name, getattr(star, name)(nothing))
    store.create_if_absent(LOADED_TABLE, store.spark.createDataFrame([], "key string, file_id long"))


def update_star_schema(store: TableStore, conformance: Conformance) -> DataFrame:
    """Bring the star schema to the state of the given deliveries, one per key.

    Facts of keys that are delivered anew or no longer given go, and so do
    dimension rows that no fact uses any more.  A delivery whose header stops it
    has no facts and is tried again by the next update.  All tables are written
    first and published together; a failure leaves them as they were.

    Returns one row per table: its rows before and after, and how many were
    added and removed, equal rows counted as often as they occur.
    """
    store.ensure_database()
    store.finish_publishing()
    _create_star_schema(store)
    # versions, not views: the report must not follow later updates
    before = {name: store.staged(store.current_version(name), ["*"]) for name in STAR_TABLES}
    given = conformance.deliveries.select("key", "file_id")
    loaded = store.staged(store.current_version(LOADED_TABLE), ["key", "file_id"])
    unchanged = loaded.join(given, ["key", "file_id"], "left_semi")
    changed = replace(conformance, deliveries=conformance.deliveries.join(unchanged, ["key", "file_id"], "left_anti"))
    changed.resolve_headers()
    batch = store.staged(store.stage(BATCH_TABLE, changed.silver), SILVER_NAMES)

    keys = maybe_broadcast(unchanged.select(F.col("key").alias("source_file")), loaded)
    kept = before["fact_sales"].join(keys, "source_file", "left_semi").select(*before["fact_sales"].columns)
    versions = {"fact_sales": store.stage("fact_sales", kept.unionByName(star.fact_sales(batch)))}
    facts = store.staged(versions["fact_sales"], ["*"])
    for name, (key, build) in BY_CONTENT.items():
        used = facts.select(key).distinct()
        versions[name] = store.stage(name, before[name].unionByName(build(batch)).distinct().join(used, key, "left_semi"))
    dated = F.when(F.col("date_key") != star.UNKNOWN_DATE_KEY, F.col("date_key"))
    months = facts.select(F.floor(dated / 100).cast("int").alias("year"), (dated % 100).alias("month"))
    versions["dim_date"] = store.stage("dim_date", star.dim_date(months))

    now_loaded = unchanged.unionByName(changed.deliveries.select("key", "file_id").join(changed.quarantined_files(), "file_id", "left_anti").select("key", "file_id"))
    published = {name: (version, before[name].columns) for name, version in versions.items()}
    store.publish(published | {LOADED_TABLE: (store.stage(LOADED_TABLE, now_loaded), now_loaded.columns)})

    report = None
    for name in STAR_TABLES:
        old, new = before[name], store.staged(*published[name])
        same = None
        if name == "fact_sales":
            # facts of unchanged deliveries are on both sides; they are counted, not compared
            same = old.join(keys, "source_file", "left_semi")
            old, new = (side.join(keys, "source_file", "left_anti") for side in (old, new))
        part = _changes(name, old, new, same)
        report = part if report is None else report.unionByName(part)
    return report


def _changes(name: str, old: DataFrame, new: DataFrame, same: DataFrame | None) -> DataFrame:
    """One row with the size of ``old`` and ``new`` and their difference as
    multisets; ``same`` rows belong to both."""
    columns = old.columns
    sides = old.withColumns({"_old": F.lit(1), "_new": F.lit(0)}).unionByName(new.withColumns({"_old": F.lit(0), "_new": F.lit(1)}))
    counts = sides.groupBy(*columns).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new")).select("_old", "_new")
    if same is not None:
        counts = counts.unionByName(same.agg(F.count(F.lit(1)).alias("_old"), F.count(F.lit(1)).alias("_new")))
    gain = F.col("_new") - F.col("_old")

    def total(value: F.Column, alias: str) -> F.Column:
        return F.coalesce(F.sum(value), F.lit(0)).alias(alias)

    return counts.agg(
        F.lit(name).alias("table_name"),
        total(F.col("_old"), "rows_before"),
        total(F.col("_new"), "rows_after"),
        total(F.greatest(gain, F.lit(0)), "added"),
        total(F.greatest(-gain, F.lit(0)), "removed"),
    )


def star_changes_sql(cutoff: str) -> str:
    """Reference SQL (DuckDB) over the landing tables, for the tests: the star
    schema of the deliveries before ``cutoff`` against that of all."""
    earlier = f"FROM (SELECT * FROM landing_files WHERE modified_at < TIMESTAMPTZ '{cutoff}')"
    parts = []
    for name in STAR_TABLES:
        sql = getattr(star, f"{name.upper()}_SQL")
        parts.append(f"""
SELECT * FROM (
    WITH o AS MATERIALIZED ({sql.replace('FROM landing_files', earlier)}), n AS MATERIALIZED ({sql})
    SELECT '{name}' AS table_name, (SELECT count(*) FROM o) AS rows_before, (SELECT count(*) FROM n) AS rows_after,
           (SELECT count(*) FROM (SELECT * FROM n EXCEPT ALL SELECT * FROM o)) AS added,
           (SELECT count(*) FROM (SELECT * FROM o EXCEPT ALL SELECT * FROM n)) AS removed
)""")
    return " UNION ALL ".join(parts)


STAR_CHANGES_SQL = star_changes_sql("2024-08-01 00:00:00+00")
