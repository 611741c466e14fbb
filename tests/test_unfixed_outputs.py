"""Jobs whose output SQL cannot state exactly, checked against brute force."""

from __future__ import annotations

import csv
from collections import Counter

from bruteforce import SILVER, conform, winners
from table_helpers import bag, data_dir, table_rows
from shelfline.plans import jobs


def _bronze_brute(landing, lines):
    """Expected bronze rows: header names as written ('_cN' for a blank cell),
    a later identical name winning, raw cell text, NULL when empty or missing."""
    by_file = {}
    for ln in lines:
        by_file.setdefault(ln["file_id"], []).append((ln["line_no"], ln["text"]))
    out = {}
    for key, f in winners(landing).items():
        flines = sorted(by_file.get(f["file_id"], []))
        if not flines or flines[0][0] != 1:
            continue
        header = next(csv.reader([flines[0][1].removeprefix("﻿")]))
        names = [h if h.strip() else f"_c{i}" for i, h in enumerate(header)]
        for line_no, text in flines[1:]:
            if not text.strip():
                continue
            cells = next(csv.reader([text]))
            row = {}
            for i, name in enumerate(names):
                value = cells[i] if i < len(cells) else None
                row[name] = None if value == "" else value
            out[(key, line_no)] = row
    return out


def test_bronze_rows_match_bruteforce(spark):
    root = data_dir("sf0.001")
    expected = _bronze_brute(table_rows(spark, root, "landing_files"), table_rows(spark, root, "file_lines"))
    got = {(r["source_file"], r["line_no"]): r["cells"] for r in jobs.bronze_to_parquet(spark, root).collect()}
    assert got == expected


def test_preview_returns_silver_rows(spark):
    root = data_dir("odd")
    silver = bag(
        conform(table_rows(spark, root, "landing_files"), table_rows(spark, root, "file_lines"), table_rows(spark, root, "column_aliases"))
    )
    rows = jobs.preview(spark, root).collect()
    assert len(rows) == min(10, sum(silver.values()))
    assert list(rows[0].asDict()) == SILVER
    picked = bag(rows)
    assert all(silver[row] >= n for row, n in picked.items())


def test_raw_query_counts_data_lines_per_sender_month(spark):
    root = data_dir("sf0.001")
    landing, lines = table_rows(spark, root, "landing_files"), table_rows(spark, root, "file_lines")
    win = {f["file_id"]: key for key, f in winners(landing).items()}
    data = Counter()
    for ln in lines:
        if ln["file_id"] in win and ln["line_no"] > 1 and ln["text"].strip():
            year, month, sender = win[ln["file_id"]].split("/")
            data[(sender, year, month)] += 1
    got = {(r["sender"], r["year_part"], r["month_part"]): r["data_lines"] for r in jobs.raw_query(spark, root).collect()}
    assert got == dict(data)
