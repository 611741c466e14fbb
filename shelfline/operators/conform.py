"""Conformance: delivered CSV lines of any header layout -> typed silver rows.

The job reads the lines table twice: once for every file's header, its first
non-blank line, and once for the data lines.  Headers are resolved per distinct layout
into a per-file plan, and the data lines are joined to that plan (broadcast
when the number of files is proven small).  Each line is split into cells once,
and every silver column is a cell picked by position and typed with built-in
expressions, with no shuffle of the lines when the plan is broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.contract import MAPPED_COLUMNS, MEASURE_COLUMNS, SILVER_COLUMNS, SILVER_NAMES
from shelfline.functions.keys import key_month_sql, key_year_sql
from shelfline.functions.text import (
    csv_values,
    number_sql,
    parse_number,
    parse_period,
    parse_period_date,
    period_date_sql,
)
from shelfline.operators.joins import DEFAULT_BROADCAST_ROWS, has_at_most
from shelfline.operators.layout import file_headers, is_blank, layout_cells, layout_plans, layout_problems
from shelfline.session import checkpointed

RAW_PREFIX = "raw_"


def typed_columns(raw: dict[str, F.Column], has_period: F.Column, year_from_key: F.Column, month_from_key: F.Column, source_file: F.Column) -> list[F.Column]:
    """The 24 silver columns from raw cell texts (NULL = empty or absent).

    Strings keep their exact text; measures go through :func:`parse_number`;
    ``period`` keeps its text only when it is a valid ``yyyy-MM-dd`` date.
    ``year`` and ``month`` come from the period when the source has a period
    column, else from the lake key.
    """
    period_date = parse_period_date(raw["period"])
    derived = {
        "year": F.when(has_period, F.year(period_date)).otherwise(year_from_key),
        "month": F.when(has_period, F.month(period_date)).otherwise(month_from_key),
        "source_file": source_file,
    }
    out = []
    for name, dtype in SILVER_COLUMNS:
        if name in derived:
            value = derived[name]
        elif name in MEASURE_COLUMNS:
            value = parse_number(raw[name])
        elif name == "period":
            value = parse_period(raw[name])
        else:
            value = raw[name]
        out.append(value.cast(dtype).alias(name))
    return out


def typed_sql_columns(
    raw: dict[str, str],
    has_period: str,
    year_from_key: str,
    month_from_key: str,
    source_file: str,
    more: Mapping[str, T.DataType] = {},
    period_date: str | None = None,
) -> list[F.Column]:
    """:func:`typed_columns` from Spark SQL text of the raw cells (one
    expression per column, cheap to build for wide projections), followed by the
    columns ``more``.  ``period_date`` names the period's date where a column
    holds it already."""
    period_date = period_date or period_date_sql(raw["period"])
    derived = {
        "year": f"CASE WHEN {has_period} THEN year({period_date}) ELSE {year_from_key} END",
        "month": f"CASE WHEN {has_period} THEN month({period_date}) ELSE {month_from_key} END",
        "source_file": source_file,
    }
    out = []
    for name, dtype in (*SILVER_COLUMNS, *more.items()):
        if name in derived:
            value = derived[name]
        elif isinstance(dtype, T.DoubleType):
            value = number_sql(raw[name])
        elif name == "period":
            value = f"CASE WHEN ({period_date}) IS NOT NULL THEN {raw[name]} END"
        else:
            value = raw[name]
        out.append(F.expr(f"CAST({value} AS {dtype.simpleString()})").alias(name))
    return out


@dataclass
class Conformance:
    """Lazy results of conforming a set of deliveries.

    ``deliveries`` has one row per file (``key, file_id``); ``lines`` holds
    ``file_id, line_no, text`` and may contain other files, which are ignored.
    ``more`` has columns beyond silver's own, text or numbers, which the aliases
    can map headers to.
    """

    deliveries: DataFrame
    lines: DataFrame
    aliases: DataFrame
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
    files_probe: DataFrame | None = None
    more: Mapping[str, T.DataType] = field(default_factory=dict)

    @cached_property
    def few_files(self) -> bool:
        """Whether the per-file tables are small enough to broadcast, judged on
        ``files_probe`` (any table with at least one row per delivery, such
        as the raw file listing) or else on the deliveries themselves."""
        probe = self.files_probe if self.files_probe is not None else self.deliveries
        return has_at_most(probe, self.max_broadcast_rows)

    def _per_file(self, df: DataFrame) -> DataFrame:
        return F.broadcast(df) if self.few_files else df

    @cached_property
    def headers(self) -> DataFrame:
        """(file_id, key, header_no, header_line) for every delivery that is not blank."""
        return file_headers(self.deliveries, self.lines, self.few_files)

    @cached_property
    def cells(self) -> DataFrame:
        """Header cells of each distinct layout with their target column."""
        return layout_cells(self.headers, self.aliases)

    def resolve_headers(self) -> None:
        """Read the headers now and keep them, and their cells, as small tables.
        Every later step would otherwise search all lines for them again; for a
        few files, planning that search takes longer than the steps themselves."""
        self.headers = checkpointed(self.headers)
        self.cells = checkpointed(self.cells)

    @cached_property
    def file_plans(self) -> DataFrame:
        """Per file: key, ok, has_period, positions, and the key's year and month."""
        plans = self._per_file(layout_plans(self.cells, [*MAPPED_COLUMNS, *self.more]))
        return self.headers.join(plans, "header_line").select(
            "file_id",
            "key",
            "header_no",
            "header_line",
            "ok",
            "has_period",
            "positions",
            F.expr(key_year_sql("key")).alias("key_year"),
            F.expr(key_month_sql("key")).alias("key_month"),
        )

    def header_targets(self) -> DataFrame:
        """(source_file, position, header, target) for every header cell."""
        return self.headers.join(self.cells, "header_line").select(
            F.col("key").alias("source_file"), "position", "header", "target"
        )

    def header_problems(self) -> DataFrame:
        """(source_file, position, header, target, problem) for failing cells."""
        problems = layout_problems(self.cells)
        return self.headers.join(problems, "header_line").select(
            F.col("key").alias("source_file"), "position", "header", "target", "problem"
        )

    def loaded_files(self) -> DataFrame:
        """Plans of the files that pass the header check."""
        return self.file_plans.where(F.col("ok"))

    def quarantined_files(self) -> DataFrame:
        """(file_id, key, header_line) of files that fail the header check."""
        return self.file_plans.where(~F.col("ok")).select("file_id", "key", "header_line")

    @cached_property
    def parsed(self) -> DataFrame:
        """Data lines of loaded files with their cells split out and the date of
        their period.

        Both come out of a generator, which filters on silver columns are not
        pushed through: such a filter would otherwise split the line and parse
        the date again for every mention of a column.  It is one generator for
        both, as each copies the whole row.
        """
        plans = self._per_file(self.loaded_files())
        data = self.lines.where((F.col("line_no") > 1) & ~is_blank(F.col("text")))
        kept = ("file_id", "line_no", "key", "has_period", "key_year", "key_month", "positions")
        split = data.join(plans, "file_id").where("line_no > header_no").select(*kept, F.array(csv_values(F.col("text"))).alias("records"))
        period_date = period_date_sql(self.raw_cells()["period"])
        return split.select(*kept, F.expr(f"inline(transform(records, cells -> named_struct('cells', cells, 'period_date', {period_date})))"))

    def raw_cells(self) -> dict[str, str]:
        """SQL of each mapped column's raw cell text in a parsed line."""
        return {c: f"try_element_at(cells, positions.{c} + 1)" for c in (*MAPPED_COLUMNS, *self.more)}

    def _typed(self) -> list[F.Column]:
        return typed_sql_columns(self.raw_cells(), "has_period", "key_year", "key_month", "key", self.more, "period_date")

    def silver_with_raw(self) -> DataFrame:
        """Silver columns plus lineage (file_id, line_no, has_period) and the raw
        text of each measure and of period (``raw_<column>``)."""
        raw = self.raw_cells()
        extras = [F.col("file_id"), F.col("line_no"), F.col("has_period")]
        extras += [F.expr(raw[c]).alias(RAW_PREFIX + c) for c in (*MEASURE_COLUMNS, "period")]
        return self.parsed.select(*self._typed(), *extras)

    @cached_property
    def silver(self) -> DataFrame:
        """The conformed rows in the 24-column silver contract."""
        return self.parsed.select(*self._typed())


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the conformance, used by the tests as an
# independent statement of the same rules over the landing tables
# (landing_files, file_lines, column_aliases).  It yields the silver columns
# plus lineage and the raw text of each measure and of period.

_WS = r"[\s\x0B\xA0]"
_TRIM_SQL = "regexp_replace({x}, '^" + _WS + "+|" + _WS + "+$', '', 'g')"
_UNQUOTE_SQL = (
    "CASE WHEN length({x}) >= 2 AND starts_with({x}, '\"') AND ends_with({x}, '\"') "
    "THEN replace({x}[2:-2], '\"\"', '\"') ELSE {x} END"
)
_FIELDS_SQL = "regexp_extract_all(',' || {x}, ',(\"(?:[^\"]|\"\")*\"[^,]*|[^,]*)', 1)"
_NUMBER_SQL = (
    "CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "OR lower({t}) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity') "
    "THEN try_cast({t} AS DOUBLE) END"
)
_DATE_SQL = "CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({x} AS DATE) END"
_NAME_RE = r"^([^_]+)_([^_]+)_([^_]+)\.csv$"


def _sql_number(x: str) -> str:
    return _NUMBER_SQL.format(t=_TRIM_SQL.format(x=x))


def _sql_date(x: str) -> str:
    return _DATE_SQL.format(x=x)


# Validly named '.csv' deliveries with their lake key.
VALID_DELIVERIES_SQL = f"""
SELECT file_id, file_name, size_bytes, modified_at,
       regexp_extract(file_name, '{_NAME_RE}', 3) || '/' || regexp_extract(file_name, '{_NAME_RE}', 2)
           || '/' || regexp_extract(file_name, '{_NAME_RE}', 1) AS key
FROM landing_files
WHERE regexp_full_match(file_name, '{_NAME_RE[1:-1]}')
"""

# The delivery in force per key.
LANDING_WINNERS_SQL = f"""
SELECT * FROM ({VALID_DELIVERIES_SQL})
QUALIFY row_number() OVER (PARTITION BY key ORDER BY modified_at DESC, file_id DESC) = 1
"""

KEY_YEAR_SQL = "list_filter(string_split({k}, '/'), lambda s: regexp_full_match(s, '[0-9]{{4}}'))[-1]::INTEGER"
KEY_MONTH_SQL = (
    "list_filter(list_transform(string_split({k}, '/'), lambda s: CASE lower(s) "
    "WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 "
    "WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 "
    "WHEN 'september' THEN 9 WHEN 'ceptember' THEN 9 WHEN 'october' THEN 10 "
    "WHEN 'november' THEN 11 WHEN 'december' THEN 12 END), lambda m: m IS NOT NULL)[-1]::INTEGER"
)

_positions = ",\n        ".join(f"max(position) FILTER (WHERE target = '{c}') AS p_{c}" for c in MAPPED_COLUMNS)
_raw_values = ",\n        ".join(
    f"nullif({_UNQUOTE_SQL.format(x=f'f[p_{c} + 1]')}, '') AS {c}" for c in MAPPED_COLUMNS
)


def _typed_sql(c: str) -> str:
    if c in MEASURE_COLUMNS:
        return f"{_sql_number(c)} AS {c}"
    if c == "period":
        return f"CASE WHEN {_sql_date('period')} IS NOT NULL THEN period END AS period"
    if c == "year":
        return f"CASE WHEN has_period THEN year({_sql_date('period')})::INTEGER ELSE key_year END AS year"
    if c == "month":
        return f"CASE WHEN has_period THEN month({_sql_date('period')})::INTEGER ELSE key_month END AS month"
    if c == "source_file":
        return "key AS source_file"
    return c


_typed = ",\n    ".join(_typed_sql(c) for c in SILVER_NAMES)
# The 24 typed silver columns from raw cell columns named after them plus key,
# key_year, key_month and has_period.
TYPED_SELECT_SQL = _typed
_raws = ", ".join(f"{c} AS raw_{c}" for c in (*MEASURE_COLUMNS, "period"))

# Header analysis of the winning '.csv' deliveries, as common table
# expressions: winners, keyed (key year and month), lines, header_cells,
# aliases, targets (position -> silver column per file) and plans.
_HEADER_CTES = f"""
winners AS ({LANDING_WINNERS_SQL}),
keyed AS (
    SELECT file_id, key, {KEY_YEAR_SQL.format(k='key')} AS key_year, {KEY_MONTH_SQL.format(k='key')} AS key_month
    FROM winners
),
lines AS (
    SELECT l.file_id, l.line_no, l.text, k.key, k.key_year, k.key_month,
           min(l.line_no) FILTER (WHERE {_TRIM_SQL.format(x='l.text')} <> '') OVER (PARTITION BY l.file_id) AS header_no
    FROM file_lines l JOIN keyed k USING (file_id)
),
header_cells AS (
    SELECT file_id, key, unnest(range(len(cells)))::INTEGER AS position, unnest(cells) AS header
    FROM (
        SELECT file_id, key,
               list_transform({_FIELDS_SQL.format(x="CASE WHEN starts_with(text, chr(65279)) THEN substr(text, 2) ELSE text END")},
                              lambda c: {_UNQUOTE_SQL.format(x='c')}) AS cells
        FROM lines WHERE line_no = header_no
    )
),
aliases AS (
    SELECT norm, min(target) AS target FROM (
        SELECT lower({_TRIM_SQL.format(x='alias')}) AS norm, target FROM column_aliases
        UNION ALL
        SELECT lower(target) AS norm, target FROM column_aliases
    ) GROUP BY norm
),
targets AS (
    SELECT h.file_id, h.key, h.position, h.header,
           CASE WHEN h.position = 0 AND h.norm = '' THEN 'id' ELSE a.target END AS target
    FROM (SELECT *, lower({_TRIM_SQL.format(x='header')}) AS norm FROM header_cells) h
    LEFT JOIN aliases a USING (norm)
),
plans AS (
    SELECT file_id,
        count(*) FILTER (WHERE target IS NULL) = 0 AND count(target) = count(DISTINCT target) AS ok,
        coalesce(bool_or(target = 'period'), false) AS has_period,
        {_positions}
    FROM targets GROUP BY file_id
)"""

# Silver rows with lineage (file_id, line_no, has_period) and raw_<column>
# texts; conformance of the winning '.csv' deliveries.
SILVER_WITH_RAW_SQL = f"""
WITH {_HEADER_CTES},
data AS (
    SELECT l.file_id, l.line_no, l.key, l.key_year, l.key_month, p.*, {_FIELDS_SQL.format(x='l.text')} AS f
    FROM lines l JOIN plans p USING (file_id)
    WHERE l.line_no > l.header_no AND p.ok AND {_TRIM_SQL.format(x='l.text')} <> ''
),
raw AS (
    SELECT file_id, line_no, key, key_year, key_month, has_period,
        {_raw_values}
    FROM data
)
SELECT
    {_typed},
    file_id, line_no, has_period, {_raws}
FROM raw
"""

# The 24 silver columns of the conformance above.
SILVER_SQL = f"SELECT {', '.join(SILVER_NAMES)} FROM ({SILVER_WITH_RAW_SQL})"


def sql_number(x: str) -> str:
    """Reference SQL of :func:`parse_number` applied to the SQL expression ``x``."""
    return _sql_number(x)


def sql_date(x: str) -> str:
    """Reference SQL of :func:`parse_period_date` applied to ``x``."""
    return _sql_date(x)


def sql_trim(x: str) -> str:
    """Reference SQL that trims white space around ``x``."""
    return _TRIM_SQL.format(x=x)


def sql_unquote(x: str) -> str:
    """Reference SQL of a raw CSV field's value."""
    return _UNQUOTE_SQL.format(x=x)


def sql_fields(x: str) -> str:
    """Reference SQL splitting a CSV record into raw fields."""
    return _FIELDS_SQL.format(x=x)


def with_headers(sql: str) -> str:
    """``sql`` prefixed with the header analysis common table expressions."""
    return f"WITH {_HEADER_CTES}\n{sql}"


HEADER_TARGETS_SQL = with_headers(
    "SELECT key AS source_file, position, header, target FROM targets"
)

HEADER_CHECK_SQL = with_headers(
    """
SELECT key AS source_file, position, header, target,
       CASE WHEN target IS NULL THEN 'unknown' ELSE 'duplicate_target' END AS problem
FROM (SELECT *, count(*) OVER (PARTITION BY file_id, target) AS n FROM targets)
WHERE target IS NULL OR n > 1
"""
)


def with_silver(sql: str) -> str:
    """``sql`` (reading ``silver`` and ``silver_with_raw``) prefixed with the
    reference conformance as common table expressions."""
    return f"WITH silver_with_raw AS ({SILVER_WITH_RAW_SQL}),\nsilver AS (SELECT {', '.join(SILVER_NAMES)} FROM silver_with_raw)\n{sql}"
