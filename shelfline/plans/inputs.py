"""Loading the project's input tables and the conformance over them."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.conform import Conformance
from shelfline.sources.landing import land_winners, read_table


@dataclass
class Inputs:
    """The tables of a landing area stored as Parquet under ``root``: the file
    listing, the lines of the files, the header aliases, the ledger of earlier
    loads, and the files and lines of a second folder, the JSON feed."""

    spark: SparkSession
    root: str

    @cached_property
    def landing_files(self) -> DataFrame:
        return read_table(self.spark, self.root, "landing_files")

    @cached_property
    def file_lines(self) -> DataFrame:
        return spread_single_split(read_table(self.spark, self.root, "file_lines"))

    @cached_property
    def column_aliases(self) -> DataFrame:
        return read_table(self.spark, self.root, "column_aliases")

    @cached_property
    def load_log(self) -> DataFrame:
        return read_table(self.spark, self.root, "load_log")

    @cached_property
    def feed_files(self) -> DataFrame:
        return read_table(self.spark, self.root, "feed_files")

    @cached_property
    def feed_lines(self) -> DataFrame:
        return spread_single_split(read_table(self.spark, self.root, "feed_lines"))

    @property
    def both_folders(self) -> tuple[DataFrame, DataFrame]:
        """Files and lines of the landing folder and the JSON feed.  Ids are
        only unique in one folder, so they become pairs of a folder's number and
        an id; of deliveries made at the same time, the feed's comes later."""

        def numbered(df: DataFrame, folder: int) -> DataFrame:
            return df.withColumn("file_id", F.struct(F.lit(folder).alias("folder"), F.col("file_id").alias("id")))

        files = numbered(self.landing_files, 0).unionByName(numbered(self.feed_files, 1))
        return files, numbered(self.file_lines, 0).unionByName(numbered(self.feed_lines, 1))

    @cached_property
    def winners(self) -> DataFrame:
        """The delivery in force for every lake key."""
        return land_winners(self.landing_files)

    @cached_property
    def conformance(self) -> Conformance:
        """Conformance of all winning '.csv' deliveries."""
        return Conformance(self.winners, self.file_lines, self.column_aliases, files_probe=self.landing_files)

    @property
    def silver(self) -> DataFrame:
        return self.conformance.silver


def spread_single_split(df: DataFrame) -> DataFrame:
    """``df`` spread over all cores if its scan is a single split, which one
    task would otherwise parse alone.  A split has a bounded size, so the
    shuffle has too, however large the cluster."""
    if df.rdd.getNumPartitions() > 1:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def load_inputs(spark: SparkSession, source_dir: str) -> Inputs:
    """The landing tables stored under ``source_dir``."""
    return Inputs(spark, source_dir)
