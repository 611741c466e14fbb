"""Rebuilding the tables downstream of silver: staging and marts, gold
tables and the star schema.  Each table is replaced whole on every run (new
version, then repoint), and each build returns the row count of every table
it wrote, counted from the written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfline.contract import DEFAULT_CHAIN, DEFAULT_STAGE_LIMIT, PARTITION_COLUMNS
from shelfline.operators import gold, marts, star
from shelfline.operators.conform import Conformance
from shelfline.plans.loads import QUARANTINE_TABLE, SILVER_TABLE
from shelfline.plans.store import TableStore

STAGING_TABLE = "stg_sales"
PRODUCT_MART = "mart_product"
LOCATION_MART = "mart_location"


def build_marts(store: TableStore, silver: DataFrame, chain: str = DEFAULT_CHAIN, limit: int | None = DEFAULT_STAGE_LIMIT) -> DataFrame:
    """Staging table for one chain, then both marts from that stored table,
    so they always describe the same staged rows.  All three are replaced
    together."""
    store.publish(stage_marts(store, silver, chain, limit))
    return store.row_counts([STAGING_TABLE, PRODUCT_MART, LOCATION_MART])


def stage_marts(store: TableStore, silver: DataFrame, chain: str = DEFAULT_CHAIN, limit: int | None = DEFAULT_STAGE_LIMIT) -> dict:
    """Write new versions of the staging table and both marts, to be published."""
    sales = marts.stage_sales(silver, chain, limit)
    versions = {STAGING_TABLE: (store.stage(STAGING_TABLE, sales), sales.columns)}
    rows = store.staged(*versions[STAGING_TABLE])
    for name, build in ((PRODUCT_MART, marts.sales_by_product), (LOCATION_MART, marts.sales_by_location)):
        mart = build(rows)
        versions[name] = store.stage(name, mart), mart.columns
    return versions


def refresh_tables(store: TableStore, conformance: Conformance, reports: dict[str, DataFrame] | None = None) -> None:
    """Rebuild silver, its quarantine report, the staging table and both marts,
    and ``reports`` with them.

    Everything is written before any of the tables changes for its readers; a
    failure on the way leaves all of them as they were.
    """
    conformance.resolve_headers()
    problems = conformance.header_problems()
    versions = {name: (store.stage(name, report), report.columns) for name, report in {QUARANTINE_TABLE: problems, **(reports or {})}.items()}
    silver = conformance.silver
    versions[SILVER_TABLE] = store.stage(SILVER_TABLE, silver, PARTITION_COLUMNS, cluster_by=("source_file",)), silver.columns
    store.publish(versions | stage_marts(store, store.staged(*versions[SILVER_TABLE])))


def build_gold_tables(store: TableStore, silver: DataFrame, k: int = 10) -> DataFrame:
    """monthly_sales, top_brands (k per chain) and chain_comparison."""
    store.replace("monthly_sales", gold.monthly_sales(silver))
    store.replace("top_brands", gold.top_brands(silver, k))
    store.replace("chain_comparison", gold.chain_comparison(silver))
    return store.row_counts(["monthly_sales", "top_brands", "chain_comparison"])


STAR_TABLES = ("dim_product", "dim_retail", "dim_date", "dim_supplier", "fact_sales")


def build_star_schema(store: TableStore, silver: DataFrame, verify: bool = True) -> DataFrame:
    """The four dimensions, then the fact table; with ``verify``, fails when a
    fact key has no dimension row."""
    store.replace("dim_product", star.dim_product(silver))
    store.replace("dim_retail", star.dim_retail(silver))
    store.replace("dim_date", star.dim_date(silver))
    store.replace("dim_supplier", star.dim_supplier(silver))
    store.replace("fact_sales", star.fact_sales(silver))
    if verify:
        dims = {
            "product_key": store.read("dim_product"),
            "retail_key": store.read("dim_retail"),
            "date_key": store.read("dim_date"),
            "supplier_key": store.read("dim_supplier"),
        }
        bad = star.unresolved_fact_keys(store.read("fact_sales"), dims).collect()
        if bad:
            raise RuntimeError(f"fact keys without a dimension row: {[(r['key_name'], r['rows']) for r in bad]}")
    return store.row_counts(list(STAR_TABLES))


# Reference SQL (DuckDB) over the landing tables, for the tests: the row
# counts each build reports.
def _counts_sql(tables: dict[str, str]) -> str:
    return " UNION ALL ".join(f"SELECT '{name}' AS table_name, count(*) AS rows FROM ({sql})" for name, sql in tables.items())


BUILD_MARTS_SQL = _counts_sql(
    {STAGING_TABLE: marts.STAGE_SALES_SQL, PRODUCT_MART: marts.SALES_BY_PRODUCT_SQL, LOCATION_MART: marts.SALES_BY_LOCATION_SQL}
)
BUILD_GOLD_TABLES_SQL = _counts_sql(
    {"monthly_sales": gold.MONTHLY_SALES_SQL, "top_brands": gold.TOP_BRANDS_SQL, "chain_comparison": gold.CHAIN_COMPARISON_SQL}
)
BUILD_STAR_SCHEMA_SQL = _counts_sql(
    {
        "dim_product": star.DIM_PRODUCT_SQL,
        "dim_retail": star.DIM_RETAIL_SQL,
        "dim_date": star.DIM_DATE_SQL,
        "dim_supplier": star.DIM_SUPPLIER_SQL,
        "fact_sales": star.FACT_SALES_SQL,
    }
)
