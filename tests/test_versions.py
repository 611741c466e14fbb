"""Stored table versions against reference SQL."""

from __future__ import annotations

import duckdb
import pytest

from shelfline.operators import versions
from table_helpers import data_dir

JOBS = {
    versions.silver_versions: versions.SILVER_VERSIONS_SQL,
    versions.clearable_files: versions.CLEARABLE_FILES_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("job", JOBS)
def test_equals_reference_sql(spark, job, folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("table_versions", "version_files"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir(folder)}/{table}.parquet')")
    got = job(spark, data_dir(folder))
    columns = ", ".join(f"{c}::VARCHAR" for c in got.columns if c != "written_at")
    want = con.execute(f"SELECT {columns} FROM ({JOBS[job]})").fetchall()
    rows = [tuple(None if v is None else str(v) for v in r) for r in got.drop("written_at").collect()]
    assert len(rows) > 0
    assert sorted(rows, key=str) == sorted(want, key=str)


def test_current_versions_keep_their_files(spark):
    folder = data_dir("odd")
    stored = versions.silver_versions(spark, folder)
    files = spark.read.parquet(f"{folder}/version_files.parquet")
    in_use = files.join(stored.where("state = 'current'"), "version_id").select("file_path")
    assert versions.clearable_files(spark, folder).join(in_use, "file_path").isEmpty()
