"""One silver table from deliveries of both formats, CSV and JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.contract import PARTITION_COLUMNS
from shelfline.operators.conform import SILVER_SQL, Conformance
from shelfline.plans.loads import QUARANTINE_TABLE, SILVER_TABLE
from shelfline.plans.store import TableStore
from shelfline.session import checkpointed
from shelfline.sources import jsonlines
from shelfline.sources.jsonlines import JSON_KEYS_SQL, JSON_TO_SILVER_SQL
from shelfline.sources.landing import valid_deliveries, winners_of


def latest_of_all_formats(files: DataFrame) -> DataFrame:
    """Per key the delivery in force, whatever its format, with ``format``."""
    named = [valid_deliveries(files, extension).withColumn("format", F.lit(extension)) for extension in ("csv", "json")]
    latest = winners_of(named[0].unionByName(named[1]))
    return latest.withColumn("format", F.element_at(F.split("file_name", r"\."), -1))


def refresh_all_formats(store: TableStore, folders: tuple[DataFrame, DataFrame], aliases: DataFrame) -> DataFrame:
    """Replace silver with the rows of every key's latest delivery.

    ``folders`` holds all files and their lines.  A CSV file with a header problem
    and a JSON file with an object that names one column twice are quarantined:
    they give no rows, no older delivery takes their place, and the report
    (source_file, header, target, problem) is stored with the table.
    """
    files, lines = folders
    latest = latest_of_all_formats(files)
    csv = Conformance(latest.where("format = 'csv'"), lines, aliases, files_probe=files)
    json = latest.where("format = 'json'")
    twice = checkpointed(jsonlines.key_problems(json, lines, aliases).where("problem = 'duplicate_target' and objects > 0"))
    problems = csv.header_problems().select("source_file", "header", "target", "problem").unionByName(
        twice.select("source_file", F.col("json_key").alias("header"), "target", "problem")
    )
    good = json.join(twice.select(F.col("source_file").alias("key")), "key", "left_anti")
    silver = csv.silver.unionByName(jsonlines.json_to_silver(good, lines, aliases))
    store.ensure_database()
    store.publish({
        QUARANTINE_TABLE: (store.stage(QUARANTINE_TABLE, problems), problems.columns),
        SILVER_TABLE: (store.stage(SILVER_TABLE, silver, PARTITION_COLUMNS, cluster_by=("source_file",)), silver.columns),
    })
    return store.read(SILVER_TABLE)


# Reference SQL (DuckDB) over the tables of both landing folders, for the tests.
# Ids become even for the landing folder and odd for the feed.
_LINES = "(SELECT file_id * 2 AS file_id, line_no, text FROM file_lines UNION ALL SELECT file_id * 2 + 1, line_no, text FROM feed_lines)"
_FILES = """(
    SELECT file_id * 2 AS file_id, file_name, size_bytes, modified_at FROM landing_files
    UNION ALL SELECT file_id * 2 + 1, file_name, size_bytes, modified_at FROM feed_files)"""
_LATEST = f"""(
    SELECT * FROM {_FILES} WHERE regexp_full_match(file_name, '[^_]+_[^_]+_[^_]+\\.(csv|json)')
    QUALIFY row_number() OVER (PARTITION BY regexp_replace(file_name, '\\.(csv|json)$', '') ORDER BY modified_at DESC, file_id % 2 DESC, file_id DESC) = 1)"""


def _over(sql: str, files: str) -> str:
    """``sql`` over ``files`` and the lines of both folders."""
    return sql.replace("FROM landing_files", f"FROM {files}").replace("FROM file_lines", f"FROM {_LINES}")


_JSON_TWICE = "SELECT file_id FROM mapped GROUP BY file_id, line_no, target HAVING count(DISTINCT name) > 1"

ALL_FORMATS_SQL = f"""
{_over(SILVER_SQL, _LATEST)}
UNION ALL
SELECT * FROM ({_over(JSON_TO_SILVER_SQL, _LATEST)}) WHERE source_file NOT IN (
    SELECT key FROM ({_over(f"{JSON_KEYS_SQL} SELECT key FROM winners WHERE file_id IN ({_JSON_TWICE})", _LATEST)}))
"""

JSON_HEADER_CHECK_SQL = _over(JSON_KEYS_SQL, _FILES) + f""",
known AS (
    SELECT DISTINCT w.key AS source_file, e.file_id, e.line_no, e.name AS json_key, m.target
    FROM entries e JOIN winners w USING (file_id) LEFT JOIN mapped m USING (file_id, line_no, name)
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY file_id, line_no, target) AS together FROM known
),
by_name AS (
    SELECT source_file, json_key, target, count(*) AS holding, count(*) FILTER (WHERE together > 1) AS meeting FROM counted GROUP BY ALL
)
SELECT source_file, json_key, target, CASE WHEN target IS NULL THEN 'unknown' ELSE 'duplicate_target' END AS problem,
       CASE WHEN target IS NULL THEN holding ELSE meeting END AS objects
FROM by_name QUALIFY target IS NULL OR count(*) OVER (PARTITION BY source_file, target) > 1
"""
