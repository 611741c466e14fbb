"""Data-quality and lineage reports over conformed rows.

Most reports read :meth:`Conformance.silver_with_raw`, which carries the raw
text of each measure and period cell next to its typed value, so "lost" values
(non-empty text that became NULL) are counted in the same pass that conforms
the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.contract import MAPPED_COLUMNS, MEASURE_COLUMNS, SILVER_NAMES
from shelfline.functions.keys import key_month, key_year
from shelfline.functions.text import parse_number, parse_period, parse_period_date
from shelfline.operators.conform import (
    HEADER_CHECK_SQL,
    KEY_MONTH_SQL,
    KEY_YEAR_SQL,
    LANDING_WINNERS_SQL,
    RAW_PREFIX,
    Conformance,
    sql_date,
    sql_number,
    sql_trim,
    with_headers,
    with_silver,
)
from shelfline.operators.layout import is_blank

LOST_COLUMNS = (*MEASURE_COLUMNS, "period")


def _raw(c: str) -> F.Column:
    return F.col(RAW_PREFIX + c)


def _lost(c: str) -> F.Column:
    """Raw text present but the typed value NULL (NaN is a value, not lost)."""
    return _raw(c).isNotNull() & F.col(c).isNull()


def number_parse(with_raw: DataFrame) -> DataFrame:
    """Each distinct non-empty raw measure text and the double silver makes of it."""
    raw = F.explode(F.array(*[_raw(c) for c in MEASURE_COLUMNS])).alias("raw")
    cells = with_raw.select(raw).where(F.col("raw").isNotNull()).distinct()
    return cells.select("raw", parse_number(F.col("raw")).alias("value"))


def period_parse(with_raw: DataFrame) -> DataFrame:
    """Each distinct non-empty raw period text with the period, year and month
    silver makes of it."""
    cells = with_raw.select(_raw("period").alias("raw")).where(F.col("raw").isNotNull()).distinct()
    date = parse_period_date(F.col("raw"))
    return cells.select(
        "raw", parse_period(F.col("raw")).alias("period"), F.year(date).alias("year"), F.month(date).alias("month")
    )


def lost_values_by_file(with_raw: DataFrame) -> DataFrame:
    """Per file and column, the number of cells lost to NULL and the smallest
    such raw text."""
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), _raw(c).alias("raw"), _lost(c).alias("lost")) for c in LOST_COLUMNS]
    )
    cells = with_raw.select("source_file", F.inline(entries)).where(F.col("lost"))
    return cells.groupBy("source_file", "column_name").agg(
        F.count(F.lit(1)).alias("lost"), F.min("raw").alias("example")
    )


def missing_columns(conformance: Conformance) -> DataFrame:
    """(source_file, column_name) for each loaded file and mapped silver column
    its header lacks; that column is NULL in all the file's rows."""
    pos = F.col("positions")
    missing = F.filter(
        F.array(*[F.struct(F.lit(c).alias("column_name"), pos[c].alias("p")) for c in MAPPED_COLUMNS]),
        lambda e: e["p"].isNull(),
    )
    plans = conformance.loaded_files().select(F.col("key").alias("source_file"), F.explode(missing).alias("m"))
    return plans.select("source_file", F.col("m.column_name").alias("column_name"))


def rows_per_source_file(sales: DataFrame) -> DataFrame:
    """Silver rows per lineage stamp."""
    return sales.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))


def period_resolution(with_raw: DataFrame) -> DataFrame:
    """Per file: whether year and month came from its data or its path, and
    how many rows lack them."""
    return with_raw.groupBy("source_file").agg(
        F.when(F.max("has_period"), F.lit("data")).otherwise(F.lit("path")).alias("period_source"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("year").isNull()).alias("rows_without_year"),
        F.count_if(F.col("month").isNull()).alias("rows_without_month"),
    )


def file_line_stats(lines: DataFrame) -> DataFrame:
    """Per file: all lines, non-blank lines, and those of them after the header,
    which is the first."""
    non_blank = F.count_if(~is_blank(F.col("text")))
    return lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        non_blank.alias("non_blank"),
        F.greatest(non_blank - 1, F.lit(0)).alias("data_lines"),
    )


def file_reconciliation(conformance: Conformance, sales: DataFrame) -> DataFrame:
    """Every delivered key: its lines, data lines and silver rows, with status
    'empty', 'quarantined' or 'loaded'."""
    stats = file_line_stats(conformance.lines)
    quarantined = conformance.quarantined_files().select("file_id", F.lit(True).alias("bad"))
    silver_rows = rows_per_source_file(sales).withColumnRenamed("source_file", "key")
    files = (
        conformance.deliveries.select("key", "file_id")
        .join(stats, "file_id", "left")
        .join(quarantined, "file_id", "left")
        .join(silver_rows, "key", "left")
    )
    zero = F.lit(0).cast("long")
    status = (
        F.when(F.coalesce(F.col("non_blank"), zero) == 0, F.lit("empty"))
        .when(F.coalesce(F.col("bad"), F.lit(False)), F.lit("quarantined"))
        .otherwise(F.lit("loaded"))
    )
    return files.select(
        "key",
        "file_id",
        F.coalesce(F.col("lines"), zero).alias("lines"),
        F.coalesce(F.col("data_lines"), zero).alias("data_lines"),
        F.coalesce(F.col("rows"), zero).alias("silver_rows"),
        status.alias("status"),
    )


def late_rows_report(with_raw: DataFrame) -> DataFrame:
    """Per file with a period column, rows whose period falls before the month
    the file is filed under."""
    key_ym = key_year(F.col("source_file")) * 100 + key_month(F.col("source_file"))
    row_ym = F.col("year") * 100 + F.col("month")
    late = row_ym < key_ym
    return (
        with_raw.where(F.col("has_period"))
        .groupBy("source_file")
        .agg(
            F.count_if(late).alias("late_rows"),
            F.min(F.when(late, F.col("period"))).alias("earliest_period"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("late_rows") > 0)
    )


def duplicate_rows_report(sales: DataFrame) -> DataFrame:
    """Silver rows occurring more than once (all 24 columns equal, NULL equal
    to NULL, NaN to NaN), with their number of copies."""
    return (
        sales.groupBy(*SILVER_NAMES)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def quality_checks(with_raw: DataFrame, keys: DataFrame) -> DataFrame:
    """Violation counts per (rule, column_name), always the same 14 rows.

    ``keys`` lists the lake keys in force; ``relationship`` counts rows whose
    source_file is not one of them.
    """
    checks: list[tuple[str, str, F.Column]] = []
    for c in ("retail_chain", "period", "year", "month", "sales_units", "sales_rub"):
        checks.append(("not_null", c, F.col(c).isNull()))
    for c in MEASURE_COLUMNS:
        checks.append(("lost_number", c, _lost(c)))
    checks.append(("lost_period", "period", F.col("has_period") & _lost("period")))
    month = F.col("month")
    checks.append(("accepted_values", "month", month.isNotNull() & ((month < 1) | (month > 12))))

    counts = with_raw.agg(*[F.count_if(cond).alias(f"{rule}:{c}") for rule, c, cond in checks])
    stacked = counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column_name"), F.col(f"`{rule}:{c}`").alias("violations"))
                    for rule, c, _ in checks
                ]
            )
        )
    )

    ids = with_raw.where(F.col("source_file").isNotNull() & F.col("id").isNotNull())
    repeated = ids.groupBy("source_file", "id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    unique = repeated.agg(
        F.lit("unique").alias("rule"), F.lit("id").alias("column_name"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations")
    )

    per_file = rows_per_source_file(with_raw)
    known = keys.select(F.col("key").alias("source_file"))
    orphans = per_file.join(known, per_file["source_file"].eqNullSafe(known["source_file"]), "left_anti")
    relationship = orphans.agg(
        F.lit("relationship").alias("rule"),
        F.lit("source_file").alias("column_name"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("violations"),
    )
    return stacked.unionByName(unique).unionByName(relationship)


# Reference SQL (DuckDB) over the landing tables, for the tests.
_LOST_UNION = "\n    UNION ALL\n    ".join(
    f"SELECT source_file, '{c}' AS column_name, raw_{c} AS raw FROM silver_with_raw WHERE raw_{c} IS NOT NULL AND {c} IS NULL"
    for c in LOST_COLUMNS
)

NUMBER_PARSE_SQL = with_silver(
    f"""
SELECT raw, {sql_number('raw')} AS value FROM (
    SELECT DISTINCT raw FROM (
        SELECT unnest([raw_sales_units, raw_sales_rub, raw_sales_tons, raw_cost_rub]) AS raw FROM silver_with_raw
    ) WHERE raw IS NOT NULL
)
"""
)

PERIOD_PARSE_SQL = with_silver(
    f"""
SELECT raw, CASE WHEN {sql_date('raw')} IS NOT NULL THEN raw END AS period,
       year({sql_date('raw')})::INTEGER AS year, month({sql_date('raw')})::INTEGER AS month
FROM (SELECT DISTINCT raw_period AS raw FROM silver_with_raw WHERE raw_period IS NOT NULL)
"""
)

LOST_VALUES_BY_FILE_SQL = with_silver(
    f"""
SELECT source_file, column_name, count(*) AS lost, min(raw) AS example FROM (
    {_LOST_UNION}
) GROUP BY ALL
"""
)

MISSING_COLUMNS_SQL = with_headers(
    f"""
SELECT k.key AS source_file, c.column_name
FROM plans p JOIN keyed k USING (file_id)
CROSS JOIN (SELECT unnest({list(MAPPED_COLUMNS)}) AS column_name) c
WHERE p.ok AND NOT EXISTS (SELECT 1 FROM targets t WHERE t.file_id = p.file_id AND t.target = c.column_name)
"""
)

ROWS_PER_SOURCE_FILE_SQL = with_silver("SELECT source_file, count(*) AS rows FROM silver GROUP BY 1")

PERIOD_RESOLUTION_SQL = with_silver(
    """
SELECT source_file, CASE WHEN bool_or(has_period) THEN 'data' ELSE 'path' END AS period_source,
       count(*) AS rows, count(*) FILTER (WHERE year IS NULL) AS rows_without_year,
       count(*) FILTER (WHERE month IS NULL) AS rows_without_month
FROM silver_with_raw GROUP BY 1
"""
)

FILE_RECONCILIATION_SQL = with_silver(
    f"""
SELECT w.key, w.file_id, coalesce(s.lines, 0) AS lines, coalesce(s.data_lines, 0) AS data_lines,
       coalesce(r.rows, 0) AS silver_rows,
       CASE WHEN coalesce(s.non_blank, 0) = 0 THEN 'empty'
            WHEN q.source_file IS NOT NULL THEN 'quarantined' ELSE 'loaded' END AS status
FROM ({LANDING_WINNERS_SQL}) w
LEFT JOIN (
    SELECT file_id, count(*) AS lines,
           count(*) FILTER (WHERE {sql_trim('text')} <> '') AS non_blank,
           greatest(count(*) FILTER (WHERE {sql_trim('text')} <> '') - 1, 0) AS data_lines
    FROM file_lines GROUP BY 1
) s USING (file_id)
LEFT JOIN (SELECT DISTINCT source_file FROM ({HEADER_CHECK_SQL})) q ON q.source_file = w.key
LEFT JOIN (SELECT source_file, count(*) AS rows FROM silver GROUP BY 1) r ON r.source_file = w.key
"""
)

LATE_ROWS_REPORT_SQL = with_silver(
    f"""
SELECT source_file, count(*) FILTER (WHERE late) AS late_rows,
       min(period) FILTER (WHERE late) AS earliest_period, count(*) AS rows
FROM (
    SELECT *, year * 100 + month < {KEY_YEAR_SQL.format(k='source_file')} * 100 + {KEY_MONTH_SQL.format(k='source_file')} AS late
    FROM silver_with_raw WHERE has_period
)
GROUP BY 1 HAVING count(*) FILTER (WHERE late) > 0
"""
)

DUPLICATE_ROWS_REPORT_SQL = with_silver("SELECT *, count(*) AS copies FROM silver GROUP BY ALL HAVING count(*) > 1")

_NOT_NULL = "\nUNION ALL ".join(
    f"SELECT 'not_null', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM silver_with_raw"
    for c in ("retail_chain", "period", "year", "month", "sales_units", "sales_rub")
)
_LOST_NUMBER = "\nUNION ALL ".join(
    f"SELECT 'lost_number', '{c}', count(*) FILTER (WHERE raw_{c} IS NOT NULL AND {c} IS NULL) FROM silver_with_raw"
    for c in MEASURE_COLUMNS
)

QUALITY_CHECKS_SQL = with_silver(
    f"""
SELECT * FROM (
{_NOT_NULL}
UNION ALL {_LOST_NUMBER}
UNION ALL SELECT 'lost_period', 'period', count(*) FILTER (WHERE has_period AND raw_period IS NOT NULL AND period IS NULL) FROM silver_with_raw
UNION ALL SELECT 'accepted_values', 'month', count(*) FILTER (WHERE month IS NOT NULL AND (month < 1 OR month > 12)) FROM silver_with_raw
UNION ALL SELECT 'unique', 'id', coalesce(sum(n), 0)::BIGINT FROM (
    SELECT count(*) AS n FROM silver_with_raw WHERE source_file IS NOT NULL AND id IS NOT NULL
    GROUP BY source_file, id HAVING count(*) > 1)
UNION ALL SELECT 'relationship', 'source_file', count(*) FROM silver_with_raw
    WHERE source_file IS NULL OR source_file NOT IN (SELECT key FROM ({LANDING_WINNERS_SQL}))
) AS report(rule, column_name, violations)
"""
)
