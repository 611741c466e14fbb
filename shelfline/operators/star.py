"""The sales star schema: a fact table and product, retail, date and supplier
dimensions.

Keys are content hashes of the natural key (see :func:`surrogate_key`), so the
fact table computes its own keys row by row and needs no join to the
dimensions; the same silver always gives the same keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.keys import month_index, surrogate_key
from shelfline.operators.conform import with_silver
from shelfline.operators.joins import maybe_broadcast

PRODUCT_COLUMNS = ("category", "category_2", "brand", "product_name", "uni_product_name", "grammage", "flavor")
RETAIL_COLUMNS = ("retail_chain", "branch", "region", "city", "address", "distribution_center", "trade_point")
SUPPLIER_COLUMNS = ("supplier",)
UNKNOWN_DATE_KEY = -1
# Dimensions joined to the fact table are broadcast only below this many rows.
DIMENSION_BROADCAST_ROWS = 1_000_000


def _dimension(sales: DataFrame, key_name: str, columns: tuple[str, ...]) -> DataFrame:
    return sales.select(*columns).distinct().select(surrogate_key(*columns).alias(key_name), *columns)


def dim_product(sales: DataFrame) -> DataFrame:
    """One row per distinct product description with its ``product_key``."""
    return _dimension(sales, "product_key", PRODUCT_COLUMNS)


def dim_retail(sales: DataFrame) -> DataFrame:
    """One row per distinct chain and store location with its ``retail_key``."""
    return _dimension(sales, "retail_key", RETAIL_COLUMNS)


def dim_supplier(sales: DataFrame) -> DataFrame:
    """One row per distinct supplier (NULL included) with its ``supplier_key``."""
    return _dimension(sales, "supplier_key", SUPPLIER_COLUMNS)


def date_key(year: F.Column, month: F.Column) -> F.Column:
    """``year * 100 + month``, or -1 when either is unknown."""
    return F.when(year.isNotNull() & month.isNotNull(), year * 100 + month).otherwise(F.lit(UNKNOWN_DATE_KEY)).cast("int")


def dim_date(sales: DataFrame) -> DataFrame:
    """Every calendar month from the earliest to the latest dated silver row,
    plus the unknown-month row (key -1)."""
    idx = month_index(F.col("year"), F.col("month"))
    span = sales.where(F.col("year").isNotNull() & F.col("month").isNotNull()).agg(
        F.min(idx).alias("lo"), F.max(idx).alias("hi")
    )
    months = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("idx"))
    year = F.floor(F.col("idx") / 12).cast("int")
    month = (F.col("idx") % 12 + 1).cast("int")
    calendar = months.select(
        (year * 100 + month).cast("int").alias("date_key"),
        year.alias("year"),
        month.alias("month"),
        F.ceil(month / 3).cast("int").alias("quarter"),
        F.make_date(year, month, F.lit(1)).alias("month_start"),
    )
    unknown = sales.sparkSession.createDataFrame(
        [(UNKNOWN_DATE_KEY, None, None, None, None)], calendar.schema
    )
    return calendar.unionByName(unknown)


def fact_sales(sales: DataFrame) -> DataFrame:
    """One row per silver row: the four dimension keys, the measures and lineage."""
    return sales.select(
        surrogate_key(*PRODUCT_COLUMNS).alias("product_key"),
        surrogate_key(*RETAIL_COLUMNS).alias("retail_key"),
        date_key(F.col("year"), F.col("month")).alias("date_key"),
        surrogate_key(*SUPPLIER_COLUMNS).alias("supplier_key"),
        "sales_units",
        "sales_rub",
        "sales_tons",
        "cost_rub",
        "id",
        "period",
        "source_file",
    )


def star_query(fact: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    """Revenue and units by product category and year, through the dimensions.

    Left joins keep every fact row; dimensions are broadcast when their size
    is proven small, shuffled otherwise."""
    joined = fact.join(maybe_broadcast(products.select("product_key", "category"), max_rows=DIMENSION_BROADCAST_ROWS), "product_key", "left").join(
        maybe_broadcast(dates.select("date_key", "year"), max_rows=DIMENSION_BROADCAST_ROWS), "date_key", "left"
    )
    return joined.groupBy("category", "year").agg(
        F.sum("sales_rub").alias("total_sales_rub"), F.sum("sales_units").alias("total_sales_units")
    )


def unresolved_fact_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """(key_name, rows) of fact rows whose key has no dimension row; empty when
    the schema is consistent."""
    out = None
    for key_name, dim in dims.items():
        keys = fact.groupBy(key_name).agg(F.count(F.lit(1)).alias("rows"))
        missing = keys.join(maybe_broadcast(dim.select(key_name), max_rows=DIMENSION_BROADCAST_ROWS), key_name, "left_anti")
        part = missing.agg(F.lit(key_name).alias("key_name"), F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"))
        out = part if out is None else out.unionByName(part)
    return out.where(F.col("rows") > 0)


# Reference SQL (DuckDB) over the landing tables, for the tests.
def _key_sql(columns: tuple[str, ...]) -> str:
    return f"sha256(to_json([{', '.join(columns)}])::VARCHAR)"


def _dimension_sql(key_name: str, columns: tuple[str, ...]) -> str:
    cols = ", ".join(columns)
    return with_silver(f"SELECT {_key_sql(columns)} AS {key_name}, {cols} FROM (SELECT DISTINCT {cols} FROM silver)")


DIM_PRODUCT_SQL = _dimension_sql("product_key", PRODUCT_COLUMNS)
DIM_RETAIL_SQL = _dimension_sql("retail_key", RETAIL_COLUMNS)
DIM_SUPPLIER_SQL = _dimension_sql("supplier_key", SUPPLIER_COLUMNS)

DIM_DATE_SQL = with_silver(
    """
SELECT ((idx // 12) * 100 + idx % 12 + 1)::INTEGER AS date_key, (idx // 12)::INTEGER AS year,
       (idx % 12 + 1)::INTEGER AS month, ((idx % 12) // 3 + 1)::INTEGER AS quarter,
       make_date((idx // 12)::INTEGER, (idx % 12 + 1)::INTEGER, 1) AS month_start
FROM (
    SELECT unnest(range(lo, hi + 1)) AS idx FROM (
        SELECT min(year * 12 + month - 1) AS lo, max(year * 12 + month - 1) AS hi
        FROM silver WHERE year IS NOT NULL AND month IS NOT NULL
    ) WHERE lo IS NOT NULL
)
UNION ALL SELECT -1, NULL, NULL, NULL, NULL
"""
)

FACT_SALES_SQL = with_silver(
    f"""
SELECT {_key_sql(PRODUCT_COLUMNS)} AS product_key, {_key_sql(RETAIL_COLUMNS)} AS retail_key,
       CASE WHEN year IS NOT NULL AND month IS NOT NULL THEN year * 100 + month ELSE -1 END::INTEGER AS date_key,
       {_key_sql(SUPPLIER_COLUMNS)} AS supplier_key,
       sales_units, sales_rub, sales_tons, cost_rub, id, period, source_file
FROM silver
"""
)

STAR_QUERY_SQL = with_silver(
    """
SELECT category, CASE WHEN year IS NOT NULL AND month IS NOT NULL THEN year END AS year,
       sum(sales_rub) AS total_sales_rub, sum(sales_units) AS total_sales_units
FROM silver GROUP BY 1, 2
"""
)
