"""Where a run writes: a catalog database and folders under one root.

By default a run gets a fresh workspace under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), or under the warehouse folder when no
checkpoint folder is set, so concurrent or repeated runs never overwrite each
other's tables.  Deployments that keep tables across runs pass a fixed
name and root.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from shelfline.plans.store import TableStore
from shelfline.session import shared_root, unique_name


@dataclass
class Workspace:
    """A catalog database plus lake, bronze and checkpoint folders under ``root``."""

    spark: SparkSession
    root: str
    database: str

    @property
    def store(self) -> TableStore:
        return TableStore(self.spark, self.database, f"{self.root}/tables")

    @property
    def lake_root(self) -> str:
        """The bronze lake of delivered files, by key."""
        return f"{self.root}/lake"

    @property
    def bronze_root(self) -> str:
        """The columnar bronze copy (cells as maps)."""
        return f"{self.root}/bronze"

    def checkpoint(self, stream: str) -> str:
        return f"{self.root}/streams/{stream}"

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"


def new_workspace(spark: SparkSession, name: str | None = None, root: str | None = None) -> Workspace:
    """A workspace called ``name`` (default: a new unique name) under ``root``
    (default: the session's shared folder, see :func:`shared_root`)."""
    name = name or unique_name("shelfline")
    base = (root or shared_root(spark)).rstrip("/")
    return Workspace(spark, f"{base}/{name}", name)
