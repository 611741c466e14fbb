"""Column functions that read CSV text and typed values out of raw cells.

All of them are built from Spark's own expressions (regular expressions,
higher-order array functions, ``try_cast``), with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"

# One CSV field per match in the record prefixed with a comma: each field is
# the text after a comma, either double-quoted (a doubled quote stands for one
# quote) or bare up to the next comma.  Text after a closing quote belongs to the
# field, which then keeps its quotes.  Every match is at least one character
# long, so empty fields are kept: ",a,,b," yields five fields.  The possessive
# repetition (*+) keeps long quoted cells off the call stack.
_CSV_FIELD = r',("(?:[^"]|"")*+"[^,]*|[^,]*)'

# A number as silver accepts it, between white space: optional sign, digits with
# an optional point that digits may follow, or a fraction alone, and an optional
# exponent; or NaN or a signed infinity in any case.
_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_SPECIAL = r"(?i:nan|[+-]?inf(?:inity)?)"
_SPACES = r"[ \t\n\r\f\x0B\xA0]*+"
_NUMBER = rf"^{_SPACES}({_DECIMAL}|{_SPECIAL}){_SPACES}\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# White space removed around values and header names.
WHITESPACE = " \t\n\r\f\u000b\u00a0"


def strip_bom(text: Column) -> Column:
    """Drop one leading byte-order mark, if present."""
    return F.when(text.startswith(BOM), F.substring(text, 2, 1 << 30)).otherwise(text)


def csv_raw_fields(text: Column) -> Column:
    """Split one CSV record into its fields (``array<string>``), quoted fields
    still in quotes.  Pair with :func:`unquote` or :func:`cell_at`; picking
    cells first and unquoting only those keeps the per-line work small."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_CSV_FIELD), F.lit(1))


def unquote(field: Column) -> Column:
    """A raw CSV field's value: quotes removed and doubled quotes made single."""
    quoted = field.startswith('"') & (F.length(field) >= 2) & field.endswith('"')
    inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def csv_fields(text: Column) -> Column:
    """Split one CSV record into its cell values (``array<string>``).

    Quoted cells lose their quotes and doubled quotes become one quote; bare
    cells keep their exact text, spaces included.  Empty cells stay ``""``.
    """
    return F.transform(csv_raw_fields(text), unquote)


def csv_values(text: Column) -> Column:
    """:func:`csv_fields` with NULL for empty cells.

    Silver's columns are picked from this array.  Taking the quotes off here,
    not in each column's own expression, keeps the code generated for a row of
    sales below the size that the JIT leaves to the interpreter."""
    return F.transform(csv_raw_fields(text), lambda field: F.nullif(unquote(field), F.lit("")))


def cell_at(raw_fields: Column, position: Column) -> Column:
    """Value of the field at a 0-based position of :func:`csv_raw_fields`;
    NULL when the position is NULL, past the end of the record, or the cell
    is empty."""
    return F.nullif(unquote(F.try_element_at(raw_fields, position + F.lit(1))), F.lit(""))


def trim_spaces(text: Column) -> Column:
    """Remove white space around a value (inner spaces are kept)."""
    return F.trim(text, F.lit(WHITESPACE))


def normalize_header(text: Column) -> Column:
    """Form under which header cells and aliases are compared."""
    return F.lower(trim_spaces(text))


def parse_number(raw: Column) -> Column:
    """Raw cell text to double, the way silver reads measures.

    Surrounding spaces are allowed; decimal commas, digit groups and words give
    NULL; ``NaN`` and (signed) ``inf``/``infinity`` give the special values.
    """
    return F.regexp_extract(raw, _NUMBER, 1).try_cast("double")


def parse_period_date(raw: Column) -> Column:
    """Raw cell text to a date when it is exactly ``yyyy-MM-dd`` and a real
    calendar date; NULL otherwise.  Nothing is trimmed."""
    return F.when(raw.rlike(_ISO_DATE), F.try_to_date(raw, "yyyy-MM-dd"))


def parse_period(raw: Column) -> Column:
    """The period string silver stores: the raw text when it is a valid date."""
    return F.when(parse_period_date(raw).isNotNull(), raw)


# The same rules as Spark SQL text, for building wide projections: one
# ``F.expr`` per output column costs one call into the JVM instead of dozens.
def _sql_str(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


_WS_SQL = _sql_str(WHITESPACE)


def trim_sql(x: str) -> str:
    """SQL of :func:`trim_spaces`."""
    return f"trim(BOTH {_WS_SQL} FROM {x})"


def unquote_sql(x: str) -> str:
    """SQL of :func:`unquote`."""
    return (
        f"CASE WHEN startswith({x}, '\"') AND length({x}) >= 2 AND endswith({x}, '\"') "
        f"THEN replace(substr({x}, 2, length({x}) - 2), '\"\"', '\"') ELSE {x} END"
    )


def cell_at_sql(fields: str, position: str) -> str:
    """SQL of :func:`cell_at`."""
    return f"nullif({unquote_sql(f'try_element_at({fields}, {position} + 1)')}, '')"


def number_sql(x: str) -> str:
    """SQL of :func:`parse_number`."""
    return f"try_cast(regexp_extract({x}, r'{_NUMBER}', 1) AS DOUBLE)"


def period_date_sql(x: str) -> str:
    """SQL of :func:`parse_period_date`."""
    return f"CASE WHEN rlike({x}, r'{_ISO_DATE}') THEN try_to_date({x}, 'yyyy-MM-dd') END"


def period_sql(x: str) -> str:
    """SQL of :func:`parse_period`."""
    return f"CASE WHEN ({period_date_sql(x)}) IS NOT NULL THEN {x} END"
