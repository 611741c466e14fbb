"""Finding the test tables and comparing rows."""

from __future__ import annotations

import math
import os
from collections import Counter


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    return v


def bag(rows) -> Counter:
    """Multiset of rows with NaN made comparable and doubles rounded."""
    return Counter(tuple(norm_value(v) for v in (r if isinstance(r, tuple) else tuple(r))) for r in rows)


def table_rows(spark, folder: str, name: str) -> list[dict]:
    return [r.asDict() for r in spark.read.parquet(os.path.join(folder, f"{name}.parquet")).collect()]
