"""Header layouts: from each file's first line to a plan for reading its rows.

Files are grouped by their exact header line, and the alias lookup runs once
per distinct layout rather than once per file.  The result is a per-file plan:
whether the header passed the check, and the 0-based position of every silver
column in that file's records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.contract import MAPPED_COLUMNS
from shelfline.functions.text import BOM, WHITESPACE, csv_fields, normalize_header, strip_bom
from shelfline.operators.joins import maybe_broadcast

# The alias table is fixed in size (one row per accepted spelling).
ALIAS_ROWS_BOUND = 10_000


def is_blank(text) -> F.Column:
    """A line holding nothing but white space (or a byte-order mark)."""
    return F.ltrim(text, F.lit(WHITESPACE + BOM)) == F.lit("")


def alias_lookup(aliases: DataFrame) -> DataFrame:
    """Normalized header text -> silver column, from the aliases and from the
    silver columns' own names."""
    by_alias = aliases.select(normalize_header(F.col("alias")).alias("norm"), F.col("target"))
    own_name = aliases.select(F.lower(F.col("target")).alias("norm"), F.col("target"))
    return by_alias.unionByName(own_name).groupBy("norm").agg(F.min("target").alias("target"))


def file_headers(files: DataFrame, lines: DataFrame, few_files: bool = False) -> DataFrame:
    """(file_id, key, header_no, header_line): the first non-blank line of each
    file of ``files`` (``file_id, key``), byte-order mark removed.

    That is line 1 for nearly all files.  The others' lines are searched only if
    there are such files: with ``few_files`` the list of them is broadcast, and
    adaptive execution leaves the search out when the list is empty.
    """

    def per_file(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if few_files else df

    files, text = files.select("file_id", "key"), strip_bom(F.col("text"))
    first = lines.where(F.col("line_no") == 1)
    late = first.where(is_blank(F.col("text"))).join(per_file(files), "file_id", "left_semi").select("file_id")
    rest = lines.where((F.col("line_no") > 1) & ~is_blank(F.col("text"))).join(per_file(late), "file_id", "left_semi")
    headers = (
        first.where(~is_blank(F.col("text")))
        .select("file_id", F.col("line_no").alias("header_no"), text.alias("header_line"))
        .unionByName(rest.groupBy("file_id").agg(F.min("line_no").alias("header_no"), F.min_by(text, "line_no").alias("header_line")))
    )
    return headers.join(per_file(files), "file_id").select("file_id", "key", "header_no", "header_line")


def layout_cells(header_lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """(header_line, position, header, target) for each distinct header line.

    A blank cell in position 0 is the per-file row number and maps to ``id``;
    any other cell maps through the alias lookup, or to NULL when unknown.
    """
    layouts = header_lines.select("header_line").distinct()
    cells = layouts.select("header_line", F.posexplode(csv_fields(F.col("header_line"))).alias("position", "header"))
    return map_cells(cells, aliases)


def map_cells(cells: DataFrame, aliases: DataFrame) -> DataFrame:
    """Header cells (header_line, position, header) with their target column.
    ``header_line`` can be anything that tells layouts apart."""
    cells = cells.withColumn("norm", normalize_header(F.col("header")))
    lookup = maybe_broadcast(alias_lookup(aliases), aliases, ALIAS_ROWS_BOUND)
    joined = cells.join(lookup, "norm", "left")
    target = F.when((F.col("position") == 0) & (F.col("norm") == ""), F.lit("id")).otherwise(F.col("target"))
    return joined.select("header_line", F.col("position").cast("int").alias("position"), "header", target.alias("target"))


def layout_problems(cells: DataFrame) -> DataFrame:
    """Cells that stop a layout from loading: unknown names, and every cell
    whose target another cell of the same header also maps to."""
    counts = cells.where(F.col("target").isNotNull()).groupBy("header_line", "target").agg(F.count(F.lit(1)).alias("n"))
    marked = cells.join(counts, ["header_line", "target"], "left")
    problem = F.when(F.col("target").isNull(), F.lit("unknown")).when(F.col("n") > 1, F.lit("duplicate_target"))
    return marked.select("header_line", "position", "header", "target", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def layout_plans(cells: DataFrame, columns: Sequence[str] = MAPPED_COLUMNS) -> DataFrame:
    """Per distinct header line: ``ok`` (passes the check), ``has_period``, and
    ``positions``, a struct with the position of each silver column (NULL when
    the layout lacks it)."""
    target = F.col("target")
    fields = ", ".join(f"'{c}', max(CASE WHEN target = '{c}' THEN position END)" for c in columns)
    positions = F.expr(f"named_struct({fields})")
    return cells.groupBy("header_line").agg(
        (
            (F.count_if(target.isNull()) == 0) & (F.count(target) == F.size(F.collect_set(target)))
        ).alias("ok"),
        F.max(target == "period").alias("has_period"),
        positions.alias("positions"),
    )


def header_layouts(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct header lines with how many files use each and their data lines."""
    # one of a file's non-blank lines is its header
    data = lines.where(~is_blank(F.col("text"))).groupBy("file_id").agg((F.count(F.lit(1)) - 1).alias("data_lines"))
    per_file = headers.join(data, "file_id")
    return per_file.groupBy("header_line").agg(
        F.count(F.lit(1)).alias("files"), F.sum("data_lines").cast("long").alias("data_lines")
    )
