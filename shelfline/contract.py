"""The silver sales contract: column order, types, partitioning and month names.

Every conformed file, whatever its header layout, ends up in this one 24-column
shape.  The mapping from source headers to these columns comes from the alias
table (``column_aliases``), so adding a new header spelling is a data change,
not a code change.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Silver columns in table order with their Spark types.
SILVER_COLUMNS: list[tuple[str, T.DataType]] = [
    ("id", T.StringType()),
    ("period", T.StringType()),
    ("retail_chain", T.StringType()),
    ("category", T.StringType()),
    ("category_2", T.StringType()),
    ("supplier", T.StringType()),
    ("brand", T.StringType()),
    ("product_name", T.StringType()),
    ("uni_product_name", T.StringType()),
    ("grammage", T.StringType()),
    ("flavor", T.StringType()),
    ("sales_units", T.DoubleType()),
    ("sales_rub", T.DoubleType()),
    ("sales_tons", T.DoubleType()),
    ("cost_rub", T.DoubleType()),
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("source_file", T.StringType()),
    ("branch", T.StringType()),
    ("region", T.StringType()),
    ("city", T.StringType()),
    ("address", T.StringType()),
    ("distribution_center", T.StringType()),
    ("trade_point", T.StringType()),
]

SILVER_NAMES: list[str] = [name for name, _ in SILVER_COLUMNS]
SILVER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SILVER_COLUMNS])

# Columns filled by the pipeline itself rather than mapped from a header.
DERIVED_COLUMNS = ("year", "month", "source_file")
# Columns a source header can map to (21 of them).
MAPPED_COLUMNS: list[str] = [n for n in SILVER_NAMES if n not in DERIVED_COLUMNS]
MEASURE_COLUMNS = ("sales_units", "sales_rub", "sales_tons", "cost_rub")
LOCATION_COLUMNS = ("branch", "region", "city", "address", "distribution_center", "trade_point")

# Physical layout of the silver table.
PARTITION_COLUMNS = ("retail_chain", "year", "month")

# The chain the staging table and the two marts are built for.
DEFAULT_CHAIN = "Пятёрочка"
DEFAULT_STAGE_LIMIT = 1000

# Month names accepted in lake keys (compared lower-cased): the twelve English
# names plus the misspelling "ceptember", which senders use for September.
MONTH_NUMBERS: dict[str, int] = {
    "january": 1,
    "february": 2,
    "march": 3,
    "april": 4,
    "may": 5,
    "june": 6,
    "july": 7,
    "august": 8,
    "september": 9,
    "ceptember": 9,
    "october": 10,
    "november": 11,
    "december": 12,
}

# Schemas of the inputs the library reads.
LANDING_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)
FILE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("text", T.StringType()),
    ]
)
