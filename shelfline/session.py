"""Session helpers: building a session and finding where jobs may write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: adaptive execution (runtime coalescing and skew
# splitting of shuffles), UTC time, dynamic partition overwrite so a write
# replaces only the partitions it produces, and JIT-friendly code generation.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    # Fall back from whole-stage code generation before a generated method
    # grows past what the JVM's JIT compiles (HotSpot's 8000-byte limit); the
    # wide conformance projection would otherwise run interpreted.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(master: str | None = None, app_name: str = "shelfline", **conf: str) -> SparkSession:
    """A session with the settings above; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime settings the jobs rely on in an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and scratch tables.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    Where neither is set, a local session gets a temporary folder of its own;
    on a cluster that folder would be on one machine only, so this fails.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not context.master.startswith("local[") and context.master != "local":
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder that all executors share")
        root = tempfile.mkdtemp(prefix="shelfline-checkpoints-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed now and kept as Parquet in the shared checkpoint folder,
    so that later steps neither repeat its work nor lose it with an executor,
    and plan with its true size.  The files go when the application ends."""
    spark = df.sparkSession
    folder = f"{checkpoint_root(spark)}/shelfline-{spark.sparkContext.applicationId}"
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    table = f"{folder}/{unique_name('table')}"
    df.write.parquet(table)
    return spark.read.schema(df.schema).parquet(table)


def unique_name(prefix: str) -> str:
    """A name no earlier run has used (for new table versions and workspaces)."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def shared_root(spark: SparkSession) -> str:
    """Folder for the tables a run writes; shared by all executors."""
    return checkpoint_root(spark)
