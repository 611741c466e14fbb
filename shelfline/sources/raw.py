"""Ad-hoc SQL over the raw deliveries.

Analysts get temporary views over the landing listing, the raw lines, the
long form of every CSV cell and, when it exists, the columnar bronze copy,
and query them with Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.functions.text import number_sql, trim_sql
from shelfline.operators.conform import sql_fields, sql_number, sql_trim, sql_unquote, with_headers
from shelfline.operators.layout import alias_lookup
from shelfline.sources.bronze import csv_cells, read_bronze


def register_raw_views(
    spark: SparkSession,
    landing_files: DataFrame,
    file_lines: DataFrame,
    winners: DataFrame,
    bronze_root: str | None = None,
) -> list[str]:
    """Register ``landing_files``, ``file_lines``, ``csv_cells`` and (with a
    bronze root) ``bronze`` as temporary views; returns their names."""
    landing_files.createOrReplaceTempView("landing_files")
    file_lines.createOrReplaceTempView("file_lines")
    csv_cells(winners, file_lines).createOrReplaceTempView("csv_cells")
    names = ["landing_files", "file_lines", "csv_cells"]
    if bronze_root:
        read_bronze(spark, bronze_root).createOrReplaceTempView("bronze")
        names.append("bronze")
    return names


def register_bronze_view(spark: SparkSession, bronze_root: str, aliases: DataFrame) -> None:
    """Register the stored columnar copy as ``bronze`` and the accepted names of
    silver columns, trimmed and lower-cased, as ``column_names``."""
    read_bronze(spark, bronze_root).createOrReplaceTempView("bronze")
    alias_lookup(aliases).createOrReplaceTempView("column_names")


def raw_query(spark: SparkSession, sql: str) -> DataFrame:
    """Run analyst SQL against the registered views."""
    return spark.sql(sql)


# Example analyst question: how many data lines each sender delivered per
# month and how many distinct headers its cells were filed under.
LINES_PER_SENDER_SQL = """
SELECT split(source_file, '/')[2] AS sender,
       split(source_file, '/')[0] AS year_part,
       split(source_file, '/')[1] AS month_part,
       count(DISTINCT source_file, line_no) AS data_lines,
       count(DISTINCT header) AS headers,
       count_if(value IS NULL) AS empty_cells
FROM csv_cells
GROUP BY 1, 2, 3
"""

# What each delivered column holds, by its exact name.  Cells are grouped by
# file and text before by name alone, so that a column that every file has is
# counted by many tasks.
COLUMN_PROFILE_SQL = f"""
WITH cells AS (
    SELECT source_file, column_name, value, count(*) AS n
    FROM (SELECT source_file, explode(cells) AS (column_name, value) FROM bronze) GROUP BY ALL
),
values_of AS (
    SELECT column_name, value, sum(n) AS n FROM cells GROUP BY ALL
),
profile AS (
    SELECT column_name, sum(n) AS rows, coalesce(sum(n) FILTER (WHERE value IS NOT NULL), 0) AS filled,
           coalesce(sum(n) FILTER (WHERE {number_sql("value")} IS NOT NULL), 0) AS numbers, count(value) AS distinct_values
    FROM values_of GROUP BY column_name
),
files_of AS (
    SELECT column_name, count(*) AS files FROM (SELECT DISTINCT source_file, column_name FROM cells) GROUP BY column_name
)
SELECT column_name, files, rows, filled, numbers, distinct_values,
       CASE WHEN column_name = '_c0' THEN 'id' ELSE target END AS target
FROM profile JOIN files_of USING (column_name) LEFT JOIN column_names ON norm = lower({trim_sql("column_name")})
"""

# Reference SQL (DuckDB) over the landing tables, for the tests.
COLUMN_PROFILE_REFERENCE_SQL = with_headers(
    f"""
SELECT n.column_name, count(DISTINCT l.key) AS files, count(*) AS rows, count(value) AS filled,
       count({sql_number('value')}) AS numbers, count(DISTINCT value) AS distinct_values, any_value(n.target) AS target
FROM (
    SELECT file_id, name AS column_name, max(position) AS position, any_value(CASE WHEN name = '_c0' THEN 'id' ELSE target END) AS target
    FROM (SELECT *, CASE WHEN {sql_trim('header')} = '' THEN '_c' || position ELSE header END AS name FROM targets) GROUP BY 1, 2
) n
JOIN (
    SELECT *, {sql_fields('text')} AS f FROM lines WHERE line_no > header_no AND {sql_trim('text')} <> ''
) l USING (file_id), LATERAL (SELECT nullif({sql_unquote('l.f[n.position + 1]')}, '') AS value)
GROUP BY 1
"""
)
