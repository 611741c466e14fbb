"""Loading silver: full refresh, append and incremental load with a ledger.

Every load checks all headers before it writes anything: files whose header
has an unknown name or maps two names to one column are quarantined (left out
and listed in the ``quarantine`` report table), the rest are loaded.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.contract import MEASURE_COLUMNS, PARTITION_COLUMNS, SILVER_NAMES, SILVER_SCHEMA
from shelfline.operators.conform import LANDING_WINNERS_SQL, RAW_PREFIX, SILVER_SQL, Conformance
from shelfline.operators.deliveries import load_candidates
from shelfline.operators.joins import maybe_broadcast
from shelfline.operators.quality import file_line_stats
from shelfline.plans.store import TableStore
from shelfline.sources.folder import read_csv_lake
from shelfline.sources.landing import REDELIVERY_REPORT_SQL, land_winners, valid_deliveries

SILVER_TABLE = "sales"
QUARANTINE_TABLE = "quarantine"
LEDGER_TABLE = "load_log"
WITHDRAWN_TABLE = "withdrawn"
AUDIT_TABLE = "delivery_audit"
MAX_LOST = 0.02  # share of a column's cells that a good delivery may lose
BATCH_TABLE = "load_batch"


@dataclass
class LoadResult:
    """The silver table and the quarantine report after a load."""

    silver: DataFrame
    quarantine: DataFrame


def create_silver(store: TableStore) -> None:
    """Create the partitioned silver table if it does not exist yet."""
    spark = store.spark
    store.create_if_absent(SILVER_TABLE, spark.createDataFrame([], SILVER_SCHEMA), PARTITION_COLUMNS)


def check_headers(store: TableStore, conformance: Conformance) -> DataFrame:
    """Run the header check for every file and store its report (replacing
    the previous one) before any silver write."""
    return store.replace(QUARANTINE_TABLE, conformance.header_problems())


def merge_quarantine(store: TableStore, conformance: Conformance) -> DataFrame:
    """Run the header check for the given files and bring the report up to
    date for them; what it says about other files stays."""
    problems = conformance.header_problems()
    if store.current_version(QUARANTINE_TABLE) is None:
        return store.replace(QUARANTINE_TABLE, problems)
    checked = conformance.deliveries.select(F.col("key").alias("source_file"))
    others = store.read(QUARANTINE_TABLE).join(checked, "source_file", "left_anti")
    return store.replace(QUARANTINE_TABLE, others.unionByName(problems))


def full_refresh(store: TableStore, conformance: Conformance) -> LoadResult:
    """Replace silver with the conformed rows of all given deliveries.

    The new rows are written as a new version and swapped in only after the
    whole write succeeded; a rerun over the same deliveries gives the same
    rows.
    """
    create_silver(store)
    quarantine = check_headers(store, conformance)
    silver = store.replace(SILVER_TABLE, conformance.silver, PARTITION_COLUMNS, cluster_by=("source_file",))
    return LoadResult(silver, quarantine)


def conform_csv_lake(store: TableStore, root: str, aliases: DataFrame) -> LoadResult:
    """Replace silver with the rows of an existing lake of CSV objects that lie
    under year/month/sender below ``root``, read where they are."""
    objects, lines = read_csv_lake(store.spark, root)
    return full_refresh(store, Conformance(objects, lines, aliases))


def append(store: TableStore, conformance: Conformance) -> LoadResult:
    """Append the conformed rows of the given deliveries, without removing
    anything: appending the same files twice doubles their rows."""
    create_silver(store)
    quarantine = merge_quarantine(store, conformance)
    silver = store.append(SILVER_TABLE, conformance.silver)
    return LoadResult(silver, quarantine)


def replace_files(store: TableStore, conformance: Conformance) -> LoadResult:
    """Replace all silver rows of the given deliveries' keys with their newly
    conformed rows (none for a quarantined file); other rows stay."""
    create_silver(store)
    quarantine = merge_quarantine(store, conformance)
    keys = conformance.deliveries.select("key")
    silver = store.replace_rows_of(SILVER_TABLE, "source_file", keys, conformance.silver, PARTITION_COLUMNS)
    return LoadResult(silver, quarantine)


def deliveries_in_force(store: TableStore, landing_files: DataFrame) -> DataFrame:
    """Per key the latest delivery that has not been withdrawn."""
    if store.current_version(WITHDRAWN_TABLE) is not None:
        landing_files = landing_files.join(store.read(WITHDRAWN_TABLE), "file_id", "left_anti")
    return land_winners(landing_files)


def withdraw(store: TableStore, file_ids: DataFrame, landing_files: DataFrame, lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """Take deliveries (one column, ``file_id``) back out of silver.

    Each key whose delivery in force is withdrawn gets the rows of its latest
    remaining one, or none.  Withdrawn deliveries are remembered, so that no
    later load brings them back.  Silver is written as a new version and published
    together with the list, so that its readers always find a whole table.
    """
    before = deliveries_in_force(store, landing_files).select("key", "file_id")
    gone = file_ids.select("file_id").distinct()
    if store.current_version(WITHDRAWN_TABLE) is not None:
        gone = gone.union(store.read(WITHDRAWN_TABLE)).distinct()
    remaining = land_winners(landing_files.join(gone, "file_id", "left_anti"))
    changed = before.join(remaining.select("key", "file_id"), ["key", "file_id"], "left_anti").select("key")
    restored = Conformance(remaining.join(changed, "key", "left_semi"), lines, aliases, files_probe=landing_files)
    problems, checked = restored.header_problems(), changed.select(F.col("key").alias("source_file"))
    problems = store.read(QUARANTINE_TABLE).join(checked, "source_file", "left_anti").unionByName(problems)
    kept = store.read(SILVER_TABLE).join(maybe_broadcast(checked, landing_files), "source_file", "left_anti")
    silver = kept.select(*SILVER_NAMES).unionByName(restored.silver)
    store.publish({
        QUARANTINE_TABLE: (store.stage(QUARANTINE_TABLE, problems), problems.columns),
        SILVER_TABLE: (store.stage(SILVER_TABLE, silver, PARTITION_COLUMNS, cluster_by=("source_file",)), silver.columns),
        WITHDRAWN_TABLE: (store.stage(WITHDRAWN_TABLE, gone), gone.columns),
    })
    return store.read(SILVER_TABLE)


def audit_deliveries(conformance: Conformance, max_lost: float = MAX_LOST) -> DataFrame:
    """One row per delivery with its rows, the largest share of a column's cells
    that conformance would lose, and a verdict: header, empty, lost_values or
    accepted; ``in_force`` marks the latest accepted one of each key."""
    lost_shares = [
        F.try_divide(F.count_if(F.col(RAW_PREFIX + c).isNotNull() & F.col(c).isNull()), F.count(RAW_PREFIX + c))
        for c in (*MEASURE_COLUMNS, "period")
    ]
    loaded = conformance.silver_with_raw().groupBy("file_id").agg(F.greatest(*lost_shares).alias("lost_share"))
    stats = file_line_stats(conformance.lines).select("file_id", F.col("data_lines").alias("rows"))
    held_back = conformance.quarantined_files().select("file_id", F.lit(True).alias("_bad"))
    audited = conformance.deliveries.join(stats, "file_id", "left").join(loaded, "file_id", "left").join(held_back, "file_id", "left")
    rows = F.coalesce("rows", F.lit(0))
    verdict = (
        F.when(F.col("_bad"), "header").when(rows == 0, "empty").when(F.col("lost_share") > max_lost, "lost_values").otherwise("accepted")
    )
    audited = audited.select("file_id", "key", "modified_at", rows.alias("rows"), "lost_share", verdict.alias("verdict"))
    last = audited.where("verdict = 'accepted'").groupBy("key").agg(F.max(F.struct("modified_at", "file_id"))["file_id"].alias("_last"))
    return audited.join(last, "key", "left").select(
        "file_id",
        F.col("key").alias("source_file"),
        "rows",
        "lost_share",
        "verdict",
        F.coalesce(F.col("file_id") == F.col("_last"), F.lit(False)).alias("in_force"),
    )


def audited_refresh(store: TableStore, landing_files: DataFrame, lines: DataFrame, aliases: DataFrame, max_lost: float = MAX_LOST) -> DataFrame:
    """Replace silver with the latest delivery of each key that passes the audit.

    All deliveries are audited, so that one held back leaves the last good one
    in force.  The report is written first and decides what is loaded; it and
    silver are published together.
    """
    deliveries = valid_deliveries(landing_files)
    report = audit_deliveries(Conformance(deliveries, lines, aliases, files_probe=landing_files), max_lost)
    store.ensure_database()
    audit = store.stage(AUDIT_TABLE, report), report.columns
    in_force = deliveries.join(store.staged(*audit).where("in_force").select("file_id"), "file_id", "left_semi")
    silver = Conformance(in_force, lines, aliases, files_probe=landing_files).silver
    store.publish({
        AUDIT_TABLE: audit,
        SILVER_TABLE: (store.stage(SILVER_TABLE, silver, PARTITION_COLUMNS, cluster_by=("source_file",)), silver.columns),
    })
    return store.read(AUDIT_TABLE)


def add_column(store: TableStore, name: str, dtype: str, headers: Sequence[str], conformance: Conformance) -> DataFrame:
    """Add a column (``string`` or ``double``) to silver and fill it.

    Files with one of ``headers``, or the column's own name, were in quarantine,
    as no column had that header.  Those without another problem are loaded now;
    the rows of all other files stay where they are and have NULL in the column.
    Repeating the call adds nothing twice.
    """
    known = conformance.aliases.withColumn("target_type", F.lit(dtype)).select("alias", "target", "target_type")
    new = store.spark.createDataFrame([(header, name, dtype) for header in headers], known.schema)
    more = {name: T.DoubleType() if dtype == "double" else T.StringType()}
    extended = replace(conformance, aliases=known.unionByName(new), more={**conformance.more, **more})
    version, columns = store.current_version(SILVER_TABLE), store.read(SILVER_TABLE).columns
    if name not in store.staged(version, ["*"]).columns:
        store.spark.sql(f"ALTER TABLE {store.qualified(version)} ADD COLUMNS (`{name}` {dtype})")
    quarantined = store.read(QUARANTINE_TABLE).select(F.col("source_file").alias("key")).distinct()
    held_back = replace(extended, deliveries=extended.deliveries.join(quarantined, "key", "left_semi"))
    store.append(SILVER_TABLE, held_back.silver)
    store.point(SILVER_TABLE, version, [*(c for c in columns if c != name), name])
    store.replace(QUARANTINE_TABLE, held_back.header_problems())
    return store.read(SILVER_TABLE)


def ensure_ledger(store: TableStore, initial: DataFrame) -> None:
    """Create the ledger table from ``initial`` entries if it does not exist."""
    if store.current_version(LEDGER_TABLE) is None:
        store.replace(
            LEDGER_TABLE,
            initial.select("entry_id", "file_name", "size_bytes", "modified_at", "loaded_at", "status"),
        )


def record_attempts(store: TableStore, files: DataFrame, status: str) -> None:
    """Append one ledger entry per file with the given status."""
    ledger = store.read(LEDGER_TABLE)
    base = ledger.agg(F.coalesce(F.max("entry_id"), F.lit(0)).alias("base")).first()["base"] + 1
    entries = files.select(
        (F.lit(base) + F.monotonically_increasing_id()).alias("entry_id"),
        "file_name",
        "size_bytes",
        "modified_at",
        F.current_timestamp().alias("loaded_at"),
        F.lit(status).alias("status"),
    )
    store.append(LEDGER_TABLE, entries)


def incremental_load(store: TableStore, winners: DataFrame, lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """Load only new or changed deliveries, recording every attempt.

    Candidates are fixed first (stored as the ``load_batch`` table, so the
    returned rows do not change once the ledger is updated).  Their keys'
    silver rows are replaced, so a stopped run can simply be run again: without
    an 'ok' entry the same files are candidates again, and replacing their rows
    a second time duplicates nothing.  A quarantined file counts as failed, so
    it is tried again and loaded once its header is known.
    """
    ledger = store.read(LEDGER_TABLE)
    if store.current_version(WITHDRAWN_TABLE) is not None:
        winners = winners.join(store.read(WITHDRAWN_TABLE), "file_id", "left_anti")
    batch = store.replace(BATCH_TABLE, load_candidates(ledger, winners))
    try:
        loaded = replace_files(store, Conformance(batch, lines, aliases))
    except Exception:
        record_attempts(store, batch, "failed")
        raise
    rejected = loaded.quarantine.select(F.col("source_file").alias("key")).distinct()
    record_attempts(store, batch.join(rejected, "key", "left_anti"), "ok")
    record_attempts(store, batch.join(rejected, "key", "left_semi"), "failed")
    return batch.select("key", "file_id", "file_name", "reason")


# Reference SQL (DuckDB) over the landing tables, for the tests: a full
# refresh holds the conformed rows once, an append of every key twice.
FULL_REFRESH_SQL = SILVER_SQL
APPEND_ALL_SQL = f"SELECT * FROM ({SILVER_SQL}) UNION ALL SELECT * FROM ({SILVER_SQL})"
# Silver without the deliveries that a withdrawal takes back by default: those
# that replaced an earlier one, and the latest of all.
WITHDRAW_SQL = SILVER_SQL.replace(
    "FROM landing_files",
    f"""FROM (
    SELECT * FROM landing_files WHERE file_id NOT IN (SELECT winner_file_id FROM ({REDELIVERY_REPORT_SQL}))
    AND file_id <> (SELECT arg_max(file_id, (modified_at, file_id)) FROM ({LANDING_WINNERS_SQL})))""",
)
