"""Tables in the session catalog that are replaced whole and safely.

Each logical table is a view over a physical, versioned Parquet table.  A
replacement writes a new version completely and only then repoints the view
(one catalog operation), so readers see either the old rows or the new ones,
and a failed write leaves the previous version readable.  Tables that belong
together are staged one by one and published together: what is to be published
is noted first, in one catalog operation, and a publication that stopped after
that is finished by the next one.  Appends, and
replacements of the rows of a few files, go into the version the view
currently points at, rewriting only the partitions they touch.  Old versions
are left in place for readers that are still using them; clearing them is an
operational task.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.joins import maybe_broadcast
from shelfline.session import unique_name

VERSION_PROPERTY = "shelfline.version"
STAGED_PROPERTY = "shelfline.staged."
PENDING_VIEW = "_publishing"
# Up to this many values to replace are matched with a literal IN list.
MAX_LITERAL_VALUES = 10_000


class TableStore:
    """Versioned tables of one database (namespace) in the session catalog."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        self.location = location

    def ensure_database(self) -> None:
        where = f" LOCATION '{self.location}'" if self.location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`{where}")

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def properties(self, name: str) -> dict[str, str]:
        """Properties of a view; none if it does not exist."""
        if not self.exists(name):
            return {}
        return {row["key"]: row["value"] for row in self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()}

    def current_version(self, name: str) -> str | None:
        """Physical table the view ``name`` points at, or None."""
        return self.properties(name).get(VERSION_PROPERTY)

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def create_if_absent(self, name: str, schema_df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Create an empty table with the schema of ``schema_df`` if absent."""
        if self.current_version(name) is None:
            self.replace(name, schema_df.limit(0), partition_by)

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        rebalance: bool = True,
        cluster_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write ``df`` as a new version of ``name`` and repoint the view at it."""
        self.point(name, self.stage(name, df, partition_by, rebalance, cluster_by), df.columns)
        return self.read(name)

    def stage(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        rebalance: bool = True,
        cluster_by: Sequence[str] = (),
    ) -> str:
        """Write ``df`` as a new version of ``name`` that no view reads yet;
        returns the version.

        With ``partition_by``, rows are rebalanced on the partition columns
        first: adaptive execution then splits hot partitions (a chain holding
        a third of the rows) and merges small ones, instead of each task writing
        one small file per partition value it happens to hold.  ``cluster_by``
        columns are sorted within each task after the partition columns, so the
        Parquet statistics of each file let filters on them skip row groups.
        """
        self.ensure_database()
        version = unique_name(f"{name}__v")
        out = df.hint("rebalance", *partition_by) if (partition_by and rebalance) else df
        if cluster_by:
            out = out.sortWithinPartitions(*partition_by, *cluster_by)
        writer = out.write.format("parquet").mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.qualified(version))
        return version

    def staged(self, version: str, columns: Sequence[str]) -> DataFrame:
        """Rows of a version, whether or not a view reads it."""
        return self.spark.table(self.qualified(version)).select(*columns)

    def point(self, name: str, version: str, columns: Sequence[str]) -> None:
        """Make the view ``name`` read these columns of a version."""
        select = ", ".join(f"`{c}`" for c in columns)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} "
            f"TBLPROPERTIES ('{VERSION_PROPERTY}' = '{version}') "
            f"AS SELECT {select} FROM {self.qualified(version)}"
        )

    def publish(self, staged: dict[str, tuple[str, Sequence[str]]]) -> None:
        """Point several views at their staged versions, all or none.

        ``staged`` maps names to version and columns.  The list is stored as
        properties of one small view before any table's view changes.
        """
        self.finish_publishing()
        notes = ", ".join(
            f"{_sql_literal(STAGED_PROPERTY + name)} = {_sql_literal(json.dumps([version, list(columns)]))}"
            for name, (version, columns) in staged.items()
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(PENDING_VIEW)} TBLPROPERTIES ({notes}) AS SELECT 1 AS pending")
        self.finish_publishing()

    def finish_publishing(self) -> None:
        """Carry out what a publication has noted, if there is any."""
        notes = self.properties(PENDING_VIEW)
        for key, value in notes.items():
            if key.startswith(STAGED_PROPERTY):
                self.point(key.removeprefix(STAGED_PROPERTY), *json.loads(value))
        if notes:
            self.spark.sql(f"DROP VIEW {self.qualified(PENDING_VIEW)}")

    def append(self, name: str, df: DataFrame, cluster_by: Sequence[str] = ()) -> DataFrame:
        """Append ``df`` (matched by column name) to the current version, sorted
        by ``cluster_by`` within each partition."""
        version = self.current_version(name)
        if version is None:
            raise ValueError(f"table {self.database}.{name} does not exist")
        target = self.spark.table(self.qualified(version))
        partitions = [c.name for c in self.spark.catalog.listColumns(self.qualified(version)) if c.isPartition]
        rows = df.select(*target.columns)
        rows = rows.hint("rebalance", *partitions) if partitions else rows
        if cluster_by:
            rows = rows.sortWithinPartitions(*partitions, *cluster_by)
        rows.write.insertInto(self.qualified(version), overwrite=False)
        # rows of a stream belong to a session of its own, whose write leaves this
        # session's list of the partitions' files as it was
        self.spark.catalog.refreshTable(self.qualified(version))
        return self.read(name)

    def table_location(self, table: str) -> str:
        """Storage folder of a physical table."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(table)}").collect()
        return next(r["data_type"] for r in rows if r["col_name"] == "Location")

    def replace_rows_of(
        self,
        name: str,
        column: str,
        values: DataFrame,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        max_partitions_in_place: int = 1000,
    ) -> DataFrame:
        """Replace the rows whose ``column`` is among ``values`` (a one-column
        DataFrame) with ``rows``.

        On a partitioned table whose replaced rows lie in at most
        ``max_partitions_in_place`` partitions, only those partitions are
        rewritten, in place: their new contents (kept rows plus their share of
        ``rows``) are staged as a scratch table, then written over exactly those
        partitions with dynamic partition overwrite; partitions left empty are
        dropped.  All other ``rows`` are appended.  The work grows with the
        change, not the table.  Otherwise a complete new version is written and
        swapped in.

        Idempotent either way: applying the same replacement again, even after
        a stop half-way, gives the same table, so a replayed or resumed load
        never duplicates rows.
        """
        version = self.current_version(name)
        if version is None:
            raise ValueError(f"table {self.database}.{name} does not exist")
        current = self.spark.table(self.qualified(version))
        drop = values.select(F.col(values.columns[0]).alias("_drop_value")).where(F.col("_drop_value").isNotNull()).distinct()
        rows = rows.select(*current.columns)
        if partition_by:
            listed = [r[0] for r in drop.limit(MAX_LITERAL_VALUES + 1).collect()]
            if len(listed) <= MAX_LITERAL_VALUES:
                # a literal IN list reaches the Parquet scan, so row groups without
                # these values are skipped by their statistics and dictionaries
                replaced = F.coalesce(F.col(column).isin(listed), F.lit(False))
                old, kept = current.where(replaced), current.where(~replaced)
            else:
                match = current[column] == drop["_drop_value"]
                old, kept = current.join(drop, match, "left_semi"), current.join(drop, match, "left_anti")
            touched = old.select(*partition_by).distinct().limit(max_partitions_in_place + 1).collect()
            if len(touched) <= max_partitions_in_place:
                if touched:
                    kept = kept.where(any_of([_in_partition(part, partition_by) for part in touched]))
                    parts = F.broadcast(self.spark.createDataFrame(touched, current.select(*partition_by).schema))
                    inside = reduce(operator.and_, [rows[c].eqNullSafe(parts[c]) for c in partition_by])
                    contents = kept.unionByName(rows.join(parts, inside, "left_semi"))
                    self._overwrite_partitions(name, version, contents, partition_by, column, touched)
                    rows = rows.join(parts, inside, "left_anti")
                return self.append(name, rows, cluster_by=(column,))
        drop = maybe_broadcast(drop)
        kept = current.join(drop, current[column] == drop["_drop_value"], "left_anti")
        return self.replace(name, kept.unionByName(rows), partition_by, cluster_by=(column,))

    def _overwrite_partitions(self, name, version, contents, partition_by, column, touched) -> None:
        """Give the existing partitions ``touched`` new contents."""
        stage = unique_name(f"{name}__stage")
        (
            contents.hint("rebalance", *partition_by)
            .sortWithinPartitions(*partition_by, column)
            .write.format("parquet")
            .partitionBy(*partition_by)
            .saveAsTable(self.qualified(stage))
        )
        staged = self.spark.table(self.qualified(stage))
        (
            staged.sortWithinPartitions(*partition_by, column)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(self.table_location(version))
        )
        present = {tuple(r) for r in staged.select(*partition_by).distinct().collect()}
        for part in touched:
            if tuple(part[c] for c in partition_by) not in present:
                spec = ", ".join(f"`{c}` = {_sql_literal(part[c])}" for c in partition_by)
                self.spark.sql(f"ALTER TABLE {self.qualified(version)} DROP IF EXISTS PARTITION ({spec})")
        self.spark.sql(f"REFRESH TABLE {self.qualified(version)}")
        self.spark.sql(f"DROP TABLE {self.qualified(stage)}")

    def row_counts(self, names: Sequence[str]) -> DataFrame:
        """(table_name, rows) for the given tables, counted after writing."""
        parts = [self.read(n).agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("rows")) for n in names]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def _in_partition(part, partition_by: Sequence[str]) -> F.Column:
    """Whether a row belongs to the partition with these values."""
    same = [F.col(c).eqNullSafe(F.lit(part[c])) for c in partition_by]
    return reduce(operator.and_, same)


def any_of(conditions: Sequence[F.Column]) -> F.Column:
    """Whether one of the conditions holds.  They are joined in halves: a chain
    of hundreds nests too deeply for Spark to plan."""
    if len(conditions) == 1:
        return conditions[0]
    half = len(conditions) // 2
    return any_of(conditions[:half]) | any_of(conditions[half:])


def _sql_literal(value) -> str:
    """A partition value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)
