"""Plain-Python statement of the conformance rules, used as a test oracle.

It works file by file with the ``csv`` module and ``datetime`` and shares no
code with the Spark implementation, so agreement between the two is evidence
that both read the rules the same way.  Only for small inputs.
"""

from __future__ import annotations

import csv
import datetime as dt
import math
import re

MONTHS = {
    "january": 1, "february": 2, "march": 3, "april": 4, "may": 5, "june": 6,
    "july": 7, "august": 8, "september": 9, "ceptember": 9, "october": 10,
    "november": 11, "december": 12,
}
SILVER = [
    "id", "period", "retail_chain", "category", "category_2", "supplier", "brand",
    "product_name", "uni_product_name", "grammage", "flavor", "sales_units", "sales_rub",
    "sales_tons", "cost_rub", "year", "month", "source_file", "branch", "region", "city",
    "address", "distribution_center", "trade_point",
]
MEASURES = ("sales_units", "sales_rub", "sales_tons", "cost_rub")
NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", re.ASCII)


def name_key(name: str, ext: str = ".csv"):
    if not name.endswith(ext):
        return None
    parts = name[: -len(ext)].split("_")
    if len(parts) != 3 or any(p == "" for p in parts):
        return None
    sender, month, year = parts
    return f"{year}/{month}/{sender}"


def winners(landing):
    """landing: iterable of dicts with file_id, file_name, size_bytes, modified_at."""
    best = {}
    for f in landing:
        key = name_key(f["file_name"])
        if key is None:
            continue
        cur = best.get(key)
        if cur is None or (f["modified_at"], f["file_id"]) > (cur["modified_at"], cur["file_id"]):
            best[key] = {**f, "key": key}
    return best


def key_year_month(key: str):
    year = month = None
    for seg in key.split("/"):
        if len(seg) == 4 and all(c in "0123456789" for c in seg):
            year = int(seg)
        if seg.lower() in MONTHS:
            month = MONTHS[seg.lower()]
    return year, month


def number(raw):
    if raw is None:
        return None
    t = raw.strip()
    if NUMBER.fullmatch(t):
        return float(t)
    low = t.lower()
    if low == "nan":
        return math.nan
    if low in ("inf", "+inf", "infinity", "+infinity"):
        return math.inf
    if low in ("-inf", "-infinity"):
        return -math.inf
    return None


def period_date(raw):
    if raw is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", raw, re.ASCII):
        return None
    try:
        return dt.date.fromisoformat(raw)
    except ValueError:
        return None


def alias_map(aliases):
    out = {}
    for a in aliases:
        out[a["alias"].strip().lower()] = a["target"]
    for a in aliases:
        out.setdefault(a["target"].lower(), a["target"])
    return out


def header_targets(header_line: str, amap):
    cells = next(csv.reader([header_line]))
    out = []
    for i, h in enumerate(cells):
        norm = h.strip().lower()
        target = "id" if (i == 0 and norm == "") else amap.get(norm)
        out.append((i, h, target))
    return out


def header_ok(targets) -> bool:
    names = [t for _, _, t in targets]
    return None not in names and len(set(names)) == len(names)


def conform(landing, lines, aliases):
    """Silver rows (tuples in SILVER order) of all winning deliveries."""
    amap = alias_map(aliases)
    by_file = {}
    for ln in lines:
        by_file.setdefault(ln["file_id"], []).append((ln["line_no"], ln["text"]))
    rows = []
    for key, f in winners(landing).items():
        flines = sorted(by_file.get(f["file_id"], []))
        while flines and flines[0][1].strip() == "":
            flines.pop(0)
        if not flines:
            continue
        header = flines[0][1].lstrip("﻿") if flines[0][1].startswith("﻿") else flines[0][1]
        targets = header_targets(header, amap)
        if not header_ok(targets):
            continue
        pos = {t: i for i, _, t in targets}
        ky, km = key_year_month(key)
        for _, text in flines[1:]:
            if text.strip() == "":
                continue
            cells = next(csv.reader([text]))
            raw = {}
            for col in SILVER:
                i = pos.get(col)
                v = cells[i] if i is not None and i < len(cells) else None
                raw[col] = None if v == "" else v
            rec = {}
            for col in SILVER:
                if col in MEASURES:
                    rec[col] = number(raw[col])
                elif col == "period":
                    rec[col] = raw[col] if period_date(raw[col]) else None
                else:
                    rec[col] = raw[col]
            if "period" in pos:
                d = period_date(raw["period"])
                rec["year"], rec["month"] = (d.year, d.month) if d else (None, None)
            else:
                rec["year"], rec["month"] = ky, km
            rec["source_file"] = key
            rows.append(tuple(rec[c] for c in SILVER))
    return rows
