"""JSON-line deliveries: a second bronze format conformed into silver.

Each non-blank line is one JSON object and gives one row; lines that are not
objects are dropped.  Keys map to silver columns the way CSV headers do.  The
header aliases are a small fixed configuration table, so they are turned into
a literal lookup map once and applied to every object in generated code; no
per-key shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.contract import MAPPED_COLUMNS
from shelfline.functions.keys import key_month, key_year
from shelfline.operators.conform import KEY_MONTH_SQL, KEY_YEAR_SQL, TYPED_SELECT_SQL, sql_trim, typed_columns
from shelfline.operators.joins import DEFAULT_BROADCAST_ROWS, maybe_broadcast
from shelfline.operators.layout import ALIAS_ROWS_BOUND, alias_lookup, is_blank
from shelfline.functions.text import normalize_header, strip_bom, trim_spaces
from shelfline.sources.landing import valid_deliveries, winners_of


def json_winners(landing_files: DataFrame) -> DataFrame:
    """Latest validly named '.json' delivery per key."""
    return winners_of(valid_deliveries(landing_files, extension="json"))


def alias_map(aliases: DataFrame) -> F.Column:
    """The alias lookup as a literal map column (normalized name -> column)."""
    lookup = alias_lookup(aliases)
    if lookup.limit(ALIAS_ROWS_BOUND + 1).count() > ALIAS_ROWS_BOUND:
        raise ValueError("alias table is larger than a configuration table should be")
    pairs = [x for row in lookup.collect() for x in (F.lit(row["norm"]), F.lit(row["target"]))]
    return F.create_map(*pairs)


def plain_number(value: F.Column, text: F.Column) -> F.Column:
    """A JSON number that the parser wrote with an exponent (``1.0E7``), as plain
    decimal text; strings that look like that stay as written."""
    is_number = value.rlike(r"^-?[0-9]\.[0-9]+E-?[0-9]+$") & ~F.contains(text, F.concat(F.lit('"'), value, F.lit('"')))
    digits = value.cast("double").try_cast("decimal(38,12)").cast("string")  # NULL where it does not fit
    short = F.regexp_replace(F.regexp_replace(digits, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.when(is_number & (value.cast("double") == short.cast("double")), short).otherwise(value)


def json_objects(winners: DataFrame, file_lines: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """(key, text, obj) for each line of the given deliveries that is one JSON
    object, its values as text."""
    files = winners.select("file_id", "key")
    lines = file_lines.where(~is_blank(F.col("text"))).join(maybe_broadcast(files, max_rows=max_broadcast_rows), "file_id")
    text = trim_spaces(strip_bom(F.col("text")))
    return (
        lines.select("key", text.alias("text"))
        .where(F.col("text").startswith("{") & F.col("text").endswith("}"))
        # as the only element of an array, a line with a second value is no object
        .select("key", "text", F.from_json(F.concat(F.lit("["), "text", F.lit("]")), "array<map<string,string>>").alias("objects"))
        .where(F.size("objects") == 1)
        .select("key", "text", F.get("objects", F.lit(0)).alias("obj"))
        .where(F.col("obj").isNotNull())
    )


def key_problems(winners: DataFrame, file_lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """Keys of the given JSON deliveries that no silver column has, and keys
    that share a column with another one of their delivery.

    ``objects`` counts the objects that hold an unknown key, and for a shared
    column those that hold another key of that column too.  Objects are
    counted by the keys they have, and only these few combinations are compared.
    """
    sets = json_objects(winners, file_lines).groupBy(
        F.col("key").alias("source_file"), F.array_sort(F.array_distinct(F.map_keys("obj"))).alias("keys")
    ).agg(F.count(F.lit(1)).alias("n"))
    lookup = maybe_broadcast(alias_lookup(aliases), aliases, ALIAS_ROWS_BOUND)
    keys = sets.select("source_file", "keys", "n", F.explode("keys").alias("json_key")).withColumn("norm", normalize_header(F.col("json_key")))
    mapped = keys.join(lookup, "norm", "left")
    in_object = mapped.where("target is not null").groupBy("source_file", "keys", "target").agg((F.count(F.lit(1)) > 1).alias("meets"))
    counted = mapped.join(in_object, ["source_file", "keys", "target"], "left").groupBy("source_file", "json_key", "target").agg(
        F.sum("n").alias("holding"), F.coalesce(F.sum(F.when(F.col("meets"), F.col("n"))), F.lit(0)).alias("meeting")
    )
    shared = counted.where("target is not null").groupBy("source_file", "target").agg(F.count(F.lit(1)).alias("names")).where("names > 1")
    problems = counted.join(shared, ["source_file", "target"], "left").where("target is null or names is not null")
    unknown = F.col("target").isNull()
    return problems.select(
        "source_file",
        "json_key",
        "target",
        F.when(unknown, "unknown").otherwise("duplicate_target").alias("problem"),
        F.when(unknown, F.col("holding")).otherwise(F.col("meeting")).alias("objects"),
    )


def json_to_silver(winners: DataFrame, file_lines: DataFrame, aliases: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Silver rows of the given JSON deliveries (``key, file_id``).

    Values are read as text: strings as written, numbers as their JSON text,
    so numbers keep their value in double columns.  ``year``/``month`` come
    from the period when the object has a period key, else from the file key.
    """
    lookup = alias_map(aliases)
    entries = F.map_entries("obj")
    targeted = json_objects(winners, file_lines, max_broadcast_rows).select(
        "key",
        F.transform(entries, lambda e: F.try_element_at(lookup, normalize_header(e["key"]))).alias("targets"),
        F.transform(entries, lambda e: plain_number(e["value"], F.col("text"))).alias("values"),
    )

    def first_value(column: str) -> F.Column:
        # the first key (in object order) that maps to the column wins
        pos = F.array_position(F.col("targets"), F.lit(column))
        return F.when(pos > 0, F.nullif(F.element_at(F.col("values"), pos.cast("int")), F.lit("")))

    has_period = F.array_contains(F.col("targets"), F.lit("period"))
    raw = {c: first_value(c) for c in MAPPED_COLUMNS}
    return targeted.select(
        *typed_columns(raw, F.coalesce(has_period, F.lit(False)), key_year(F.col("key")), key_month(F.col("key")), F.col("key"))
    )


# Reference SQL (DuckDB) over the landing tables, for the tests.
_JSON_NAME = r"^([^_]+)_([^_]+)_([^_]+)\.json$"
_JSON_RAW = ",\n        ".join(
    f"nullif(first(value ORDER BY idx) FILTER (WHERE target = '{c}'), '') AS {c}" for c in MAPPED_COLUMNS
)

# JSON deliveries, their objects, and the keys of each with their silver column.
JSON_KEYS_SQL = f"""
WITH winners AS (
    SELECT * FROM (
        SELECT file_id, modified_at,
               regexp_extract(file_name, '{_JSON_NAME}', 3) || '/' || regexp_extract(file_name, '{_JSON_NAME}', 2)
                   || '/' || regexp_extract(file_name, '{_JSON_NAME}', 1) AS key
        FROM landing_files WHERE regexp_full_match(file_name, '{_JSON_NAME[1:-1]}')
    )
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY modified_at DESC, file_id DESC) = 1
),
objects AS (
    SELECT l.file_id, l.line_no, w.key, l.text::JSON AS j
    FROM file_lines l JOIN winners w USING (file_id)
    WHERE {sql_trim('l.text')} <> '' AND json_valid(l.text) AND json_type(l.text::JSON) = 'OBJECT'
),
entries AS (
    SELECT file_id, line_no, unnest(json_keys(j)) AS name, unnest(range(len(json_keys(j)))) AS idx, j FROM objects
),
aliases AS (
    SELECT norm, min(target) AS target FROM (
        SELECT lower({sql_trim('alias')}) AS norm, target FROM column_aliases
        UNION ALL SELECT lower(target), target FROM column_aliases
    ) GROUP BY norm
),
mapped AS (
    SELECT e.file_id, e.line_no, e.idx, e.name, a.target, e.j ->> ('$."' || e.name || '"') AS value
    FROM entries e JOIN aliases a ON a.norm = lower({sql_trim('e.name')})
)
"""

JSON_TO_SILVER_SQL = f"""
{JSON_KEYS_SQL},
raw AS (
    SELECT o.key, {KEY_YEAR_SQL.format(k='o.key')} AS key_year, {KEY_MONTH_SQL.format(k='o.key')} AS key_month,
        coalesce(bool_or(m.target = 'period'), false) AS has_period,
        {_JSON_RAW}
    FROM objects o LEFT JOIN mapped m USING (file_id, line_no)
    GROUP BY o.file_id, o.line_no, o.key
)
SELECT {TYPED_SELECT_SQL}
FROM raw
"""
