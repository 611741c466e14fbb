"""Column functions over file names and lake keys.

A delivery named ``<sender>_<month>_<year>.csv`` is filed in the lake under the
key ``<year>/<month>/<sender>``.  Files without a period column take their
year and month from that key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.contract import MONTH_NUMBERS

# file name = three non-empty '_'-free parts followed by exactly ".csv"
_CSV_NAME = r"^([^_]+)_([^_]+)_([^_]+)\.csv$"


def is_csv_name(file_name: Column) -> Column:
    """Name ends in exactly '.csv' (case-sensitive)."""
    return file_name.endswith(".csv")


def name_parts(file_name: Column, extension: str = "csv") -> tuple[Column, Column, Column, Column]:
    """(valid, sender, month, year) of a delivery name with the given extension.

    Valid means the name ends in '.<extension>' (lower case) and the rest splits
    on '_' into exactly three non-empty parts.  Parts are NULL when invalid.
    """
    pattern = _CSV_NAME.replace("csv", extension)
    valid = file_name.rlike(pattern)

    def part(i: int) -> Column:
        return F.when(valid, F.regexp_extract(file_name, pattern, i))

    return valid, part(1), part(2), part(3)


def lake_key(file_name: Column, extension: str = "csv") -> Column:
    """'year/month/sender' for a validly named delivery, else NULL; parts are
    kept exactly as written."""
    valid, sender, month, year = name_parts(file_name, extension)
    return F.when(valid, F.concat_ws("/", year, month, sender))


def key_year(key: Column) -> Column:
    """The last '/' segment made of exactly four ASCII digits, as an int."""
    years = F.filter(F.split(key, "/"), lambda s: s.rlike(r"^[0-9]{4}$"))
    return F.try_element_at(years, F.lit(-1)).try_cast("int")


def _month_lookup() -> Column:
    return F.create_map(*[x for name, num in MONTH_NUMBERS.items() for x in (F.lit(name), F.lit(num))])


def key_month(key: Column) -> Column:
    """Number of the last segment that, lower-cased, is a month name."""
    lookup = _month_lookup()
    months = F.filter(
        F.transform(F.split(key, "/"), lambda s: F.try_element_at(lookup, F.lower(s))),
        lambda m: m.isNotNull(),
    )
    return F.try_element_at(months, F.lit(-1)).cast("int")


def month_index(year: Column, month: Column) -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    return year * F.lit(12) + (month - F.lit(1))


def surrogate_key(*cols: Column | str) -> Column:
    """Stable key of a tuple of strings: SHA-256 (hex) of its compact JSON
    array text, NULL written as null, so NULL positions stay distinct."""
    values = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.sha2(F.to_json(F.array(*values)), 256)


# The same rules as Spark SQL text (one ``F.expr`` per column when building
# wide projections).
def key_year_sql(key: str) -> str:
    """SQL of :func:`key_year`."""
    return f"try_cast(try_element_at(filter(split({key}, '/'), s -> s rlike '^[0-9]{{4}}$'), -1) AS INT)"


def key_month_sql(key: str) -> str:
    """SQL of :func:`key_month`."""
    pairs = ", ".join(f"'{name}', {num}" for name, num in MONTH_NUMBERS.items())
    lookup = f"map({pairs})"
    months = f"filter(transform(split({key}, '/'), s -> try_element_at({lookup}, lower(s))), m -> m IS NOT NULL)"
    return f"CAST(try_element_at({months}, -1) AS INT)"
