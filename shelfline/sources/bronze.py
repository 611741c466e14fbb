"""The bronze lake: delivered files stored by lake key, and a columnar copy.

``land_to_bronze`` stores each winning delivery's lines, uninterpreted, under
``<lake>/year_part=<y>/month_part=<m>/sender_part=<s>/`` as Parquet
(``file_id, file_name, size_bytes, modified_at, line_no, text``).  A rerun
overwrites only the keys it writes (dynamic partition overwrite), so a newer
delivery of a key replaces the older one and other keys stay.  What each landing
stored is noted in a small index beside the lines, from which the lake is
listed; it also has the deliveries without lines.

``bronze_to_parquet`` stores every data line as a map from header name to raw
cell text, so silver can be rebuilt after a mapping change without parsing CSV
text again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.functions.text import cell_at_sql, csv_fields, csv_raw_fields, trim_spaces
from shelfline.operators.conform import typed_sql_columns
from shelfline.operators.joins import DEFAULT_BROADCAST_ROWS, has_at_most, maybe_broadcast
from shelfline.operators.layout import file_headers, is_blank, layout_plans, layout_problems, map_cells
from shelfline.contract import MAPPED_COLUMNS
from shelfline.functions.keys import key_month_sql, key_year_sql
from shelfline.operators.conform import sql_fields, sql_trim, sql_unquote, with_headers
from shelfline.session import checkpointed

INDEX_FOLDER = "_objects"  # Spark leaves it out when it reads the lines
KEY_PARTS = ("year_part", "month_part", "sender_part")

LAKE_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("text", T.StringType()),
        *[T.StructField(p, T.StringType()) for p in KEY_PARTS],
    ]
)

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("cells", T.MapType(T.StringType(), T.StringType())),
        *[T.StructField(p, T.StringType()) for p in KEY_PARTS],
    ]
)


def _key_parts(key: F.Column) -> list[F.Column]:
    parts = F.split(key, "/", 3)
    return [parts[i].alias(name) for i, name in enumerate(KEY_PARTS)]


def _key_of_parts() -> F.Column:
    return F.concat_ws("/", *[F.col(p) for p in KEY_PARTS])


def _overwrite_keys(df: DataFrame, path: str) -> None:
    """Write partitioned by key parts, replacing only the keys present in ``df``."""
    (
        df.hint("rebalance", *KEY_PARTS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*KEY_PARTS)
        .parquet(path)
    )


def _has_files(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def land_to_bronze(winners: DataFrame, file_lines: DataFrame, lake_root: str, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Store each winning delivery's lines under its key; returns the winners.

    Deliveries whose lines the lake holds already are left as they are, so that
    landing again costs as much as what is new.  Lines are written before the
    index, so a landing that stopped half-way is not listed and can be repeated.
    ``winners`` has one row per key (``key, file_id, file_name, size_bytes,
    modified_at``).  The lines are joined to the winners (broadcast when the
    number of keys is proven small), so superseded deliveries are never read
    into the lake.
    """
    meta = winners.select("key", "file_id", "file_name", "size_bytes", "modified_at")
    new = meta
    if _has_files(meta.sparkSession, lake_root):
        stored = read_lake(meta.sparkSession, lake_root).select(*meta.columns).distinct()
        # fixed before the lake changes
        new = checkpointed(meta.join(stored, meta.columns, "left_anti"))
    lines = file_lines.join(maybe_broadcast(new, max_rows=max_broadcast_rows), "file_id").select(
        "file_id", "file_name", "size_bytes", "modified_at", "line_no", "text", *_key_parts(F.col("key"))
    )
    _overwrite_keys(lines, lake_root)
    landed = meta.withColumn("landed_at", F.current_timestamp())
    landed.coalesce(1).write.mode("append").parquet(f"{lake_root}/{INDEX_FOLDER}")
    return meta


def read_lake(spark: SparkSession, lake_root: str) -> DataFrame:
    """The stored objects' lines with their key.  After a delivery without lines
    its key still has those of the one before, whose ``file_id`` is not listed."""
    return spark.read.schema(LAKE_SCHEMA).parquet(lake_root).withColumn("key", _key_of_parts())


def lake_deliveries(spark: SparkSession, lake_root: str) -> DataFrame:
    """One row per stored object, as last landed: key, file_id, file_name,
    size_bytes, modified_at.  Reads no lines."""
    landings = spark.read.parquet(f"{lake_root}/{INDEX_FOLDER}")
    last = F.max_by(F.struct("file_id", "file_name", "size_bytes", "modified_at"), F.struct("landed_at", "modified_at", "file_id"))
    return landings.groupBy("key").agg(last.alias("last")).select("key", "last.*")


def lake_manifest(spark: SparkSession, lake_root: str) -> DataFrame:
    """Every stored object with its key, size and the three key segments."""
    return lake_deliveries(spark, lake_root).select("key", "size_bytes", *_key_parts(F.col("key")))


def lake_lines(lake: DataFrame) -> DataFrame:
    """The stored lines in the shape conformance reads (file_id, line_no, text)."""
    return lake.select("file_id", "line_no", "text")


def header_names(cells: F.Column) -> F.Column:
    """Header cells as bronze keys: as written, except that a blank cell is
    named ``_c<position>``."""
    return F.transform(
        cells, lambda c, i: F.when(trim_spaces(c) == "", F.concat(F.lit("_c"), i.cast("string"))).otherwise(c)
    )


def _header_plans(deliveries: DataFrame, lines: DataFrame, max_broadcast_rows: int) -> tuple[DataFrame, bool]:
    """Per file: ``source_file``, ``header_cells`` (as written) and, for the
    bronze map, ``kept_names``/``kept_positions``: every header name with the
    position of its last occurrence (a later identical name wins)."""
    few = has_at_most(deliveries, max_broadcast_rows)
    files = deliveries.select("file_id", "key")
    headers = file_headers(files, lines, few).select(
        "file_id", "header_no", F.col("key").alias("source_file"), csv_fields(F.col("header_line")).alias("header_cells")
    )
    names = header_names(F.col("header_cells"))
    size = F.size(names)
    kept = F.filter(
        F.sequence(F.lit(0), size - 1),
        lambda i: ~F.array_contains(F.slice(names, i + 2, F.greatest(size - i - 1, F.lit(0))), F.element_at(names, i + 1)),
    )
    plans = headers.select(
        "file_id",
        "header_no",
        "source_file",
        "header_cells",
        F.transform(kept, lambda i: F.element_at(names, i + 1)).alias("kept_names"),
        kept.alias("kept_positions"),
    )
    return plans, few


def data_cells(deliveries: DataFrame, lines: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Non-blank data lines joined to their file's header plan: (source_file,
    line_no, header_cells, kept_names, kept_positions, cells) with ``cells``
    the line's raw CSV fields."""
    plans, few = _header_plans(deliveries, lines, max_broadcast_rows)
    data = lines.where((F.col("line_no") > 1) & ~is_blank(F.col("text")))
    return data.join(F.broadcast(plans) if few else plans, "file_id").where("line_no > header_no").select(
        "source_file", "line_no", "header_cells", "kept_names", "kept_positions", csv_raw_fields(F.col("text")).alias("cells")
    )


def csv_cells(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Long form of all data lines: one row per line and header position with
    the header as written and the cell's text (NULL when empty or missing)."""
    rows = data_cells(deliveries, lines)
    return rows.select(
        "source_file", "line_no", F.posexplode("header_cells").alias("position", "header"), "cells"
    ).select(
        "source_file",
        "line_no",
        F.col("position").cast("int").alias("position"),
        "header",
        F.expr(cell_at_sql("cells", "position")).alias("value"),
    )


def bronze_rows(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """(source_file, line_no, header, cells map) per data line: the file's header
    cells as written, and the line's cells by header; of two identical header
    cells the later one wins; extra cells are dropped."""
    rows = data_cells(deliveries, lines)
    values = F.expr(f"transform(kept_positions, p -> {cell_at_sql('cells', 'p')})")
    return rows.select("source_file", "line_no", F.col("header_cells").alias("header"), F.map_from_arrays("kept_names", values).alias("cells"))


def bronze_to_parquet(deliveries: DataFrame, lines: DataFrame, bronze_root: str) -> None:
    """Write :func:`bronze_rows` partitioned by key year, month and sender,
    replacing only the keys written."""
    rows = bronze_rows(deliveries, lines)
    _overwrite_keys(rows.select("*", *_key_parts(F.col("source_file"))), bronze_root)


def read_bronze(spark: SparkSession, bronze_root: str) -> DataFrame:
    """The columnar bronze rows (source_file, line_no, header, cells) stored under ``bronze_root``."""
    return spark.read.schema(BRONZE_SCHEMA).parquet(bronze_root).drop(*KEY_PARTS)


def conform_bronze(
    bronze: DataFrame,
    aliases: DataFrame,
    files: DataFrame | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Silver rows and header problems from bronze rows (with their ``header``).

    Headers are checked and mapped once per distinct one, exactly like those of
    CSV files, and each silver column reads the map entry of the header that maps
    to it.  When ``files`` (one row per stored file, e.g. the lake listing)
    proves the number of files small, the per-file plan is broadcast;
    otherwise the rows are shuffled to it.
    """
    layouts = bronze.select("source_file", F.col("header").alias("header_line")).distinct()
    cells = layouts.select("header_line").distinct().select("header_line", F.posexplode("header_line").alias("position", "header"))
    mapped = map_cells(cells, aliases)
    problems = layouts.join(layout_problems(mapped), "header_line").select("source_file", "header", "target", "problem")
    good = layouts.join(layout_plans(mapped).where("ok"), "header_line").select(
        "source_file",
        "has_period",
        "positions",
        header_names(F.col("header_line")).alias("names"),
        F.expr(key_year_sql("source_file")).alias("key_year"),
        F.expr(key_month_sql("source_file")).alias("key_month"),
    )
    plan = maybe_broadcast(good, files, max_broadcast_rows) if files is not None else good
    raw = {c: f"nullif(try_element_at(cells, try_element_at(names, positions.{c} + 1)), '')" for c in MAPPED_COLUMNS}
    silver = bronze.join(plan, "source_file").select(*typed_sql_columns(raw, "has_period", "key_year", "key_month", "source_file"))
    return silver, problems


# Reference SQL (DuckDB) over the landing tables, for the tests.
CSV_CELLS_SQL = with_headers(
    f"""
SELECT l.key AS source_file, l.line_no, h.position, h.header,
       nullif({sql_unquote('l.f[h.position + 1]')}, '') AS value
FROM (SELECT *, {sql_fields('text')} AS f FROM lines WHERE line_no > header_no AND {sql_trim('text')} <> '') l
JOIN header_cells h USING (file_id)
"""
)

HEADER_LAYOUTS_SQL = with_headers(
    f"""
SELECT header_line, count(*) AS files, sum(data_lines)::BIGINT AS data_lines FROM (
    SELECT h.file_id, CASE WHEN starts_with(h.text, chr(65279)) THEN substr(h.text, 2) ELSE h.text END AS header_line,
           (SELECT count(*) FROM file_lines x
            WHERE x.file_id = h.file_id AND x.line_no > h.header_no AND {sql_trim('x.text')} <> '') AS data_lines
    FROM lines h WHERE h.line_no = h.header_no
) GROUP BY 1
"""
)
