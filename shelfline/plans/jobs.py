"""Runnable jobs over a landing area stored as Parquet tables.

Each function takes a session and ``source_dir``, the folder holding
``landing_files``, ``file_lines``, ``column_aliases`` and ``load_log`` as
``<name>.parquet``, and returns a DataFrame.  Reports and analyses conform the
deliveries lazily inside their own plan; jobs that write tables do so in a
fresh :class:`Workspace` and return what they read back from the tables they
wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.contract import SILVER_NAMES
from shelfline.operators import analytics, deliveries, gold, marts, products, quality, restatements, star
from shelfline.operators.conform import Conformance
from shelfline.operators.layout import header_layouts as layouts_of
from shelfline.plans import builds, formats, loads, star_updates
from shelfline.plans.inputs import load_inputs
from shelfline.plans.workspace import Workspace, new_workspace
from shelfline.sources import bronze, jsonlines, landing, raw


def _silver(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_inputs(spark, source_dir).silver


def _with_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_inputs(spark, source_dir).conformance.silver_with_raw()


def _refreshed(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> tuple[Workspace, DataFrame]:
    """Full refresh of silver in a workspace; returns it and the stored table."""
    ws = ws or new_workspace(spark)
    inputs = load_inputs(spark, source_dir)
    result = loads.full_refresh(ws.store, inputs.conformance)
    return ws, result.silver


# --- landing folder and lake -------------------------------------------------


def landing_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files waiting in the landing folder whose name ends exactly in '.csv', every delivery listed."""
    return landing.landing_scan(load_inputs(spark, source_dir).landing_files)


def landing_name_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each '.csv' delivery with its lake key, whether its name is valid and whether a later delivery supersedes it."""
    return landing.landing_name_report(load_inputs(spark, source_dir).landing_files)


def land_to_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store each key's winning delivery in a new lake and the '.csv' names
    that give no key in the ``invalid_names`` report table; returns the
    stored deliveries, read back from the lake."""
    inputs = load_inputs(spark, source_dir)
    ws = new_workspace(spark)
    ws.store.replace("invalid_names", landing.invalid_csv_names(inputs.landing_files))
    bronze.land_to_bronze(inputs.winners, inputs.file_lines, ws.lake_root)
    return bronze.lake_deliveries(spark, ws.lake_root)


def lake_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the winning deliveries, then list every stored object with its key, size and key segments."""
    inputs = load_inputs(spark, source_dir)
    ws = new_workspace(spark)
    bronze.land_to_bronze(inputs.winners, inputs.file_lines, ws.lake_root)
    return bronze.lake_manifest(spark, ws.lake_root)


def key_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year and month each lake key's path segments give, used for files without a period column."""
    return landing.key_period(load_inputs(spark, source_dir).winners)


def redelivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys delivered more than once, with the delivery in force and its size change."""
    return landing.redelivery_report(load_inputs(spark, source_dir).landing_files)


def identical_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries of either landing folder whose lines repeat an earlier delivery's."""
    inputs = load_inputs(spark, source_dir)
    return deliveries.identical_deliveries({"landing": (inputs.landing_files, inputs.file_lines), "feed": (inputs.feed_files, inputs.feed_lines)})


def late_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries that arrived after the same sender had already delivered a later month."""
    return deliveries.late_deliveries(load_inputs(spark, source_dir).winners)


def missing_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months between a sender's first and last delivery for which it delivered nothing."""
    return deliveries.missing_deliveries(load_inputs(spark, source_dir).winners)


def ledger_latest_attempt(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per ledger file name: latest attempt, successful attempts, and whether today's delivery is loaded."""
    inputs = load_inputs(spark, source_dir)
    return deliveries.ledger_latest_attempt(inputs.load_log, inputs.winners)


# --- headers and raw cells ---------------------------------------------------


def csv_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cell of every data line in long form (file, line, position, header, text), any layout."""
    inputs = load_inputs(spark, source_dir)
    return bronze.csv_cells(inputs.winners, inputs.file_lines)


def header_layouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct header lines with the number of files and data lines using each."""
    inputs = load_inputs(spark, source_dir)
    return layouts_of(inputs.conformance.headers, inputs.file_lines)


def header_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each header cell of each delivery with the silver column it maps to."""
    return load_inputs(spark, source_dir).conformance.header_targets()


def header_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header cells that stop a file from loading: unknown names and two names for one column."""
    return load_inputs(spark, source_dir).conformance.header_problems()


def bronze_to_parquet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the columnar bronze copy (header name to raw cell text per line) and read it back."""
    inputs = load_inputs(spark, source_dir)
    ws = new_workspace(spark)
    bronze.bronze_to_parquet(inputs.winners, inputs.file_lines, ws.bronze_root)
    return bronze.read_bronze(spark, ws.bronze_root).drop("header")


def conform_from_bronze_parquet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the columnar bronze copy, then rebuild silver from it alone."""
    inputs = load_inputs(spark, source_dir)
    ws = new_workspace(spark)
    bronze.bronze_to_parquet(inputs.winners, inputs.file_lines, ws.bronze_root)
    rows = bronze.read_bronze(spark, ws.bronze_root)
    silver, problems = bronze.conform_bronze(rows, inputs.column_aliases, files=inputs.winners)
    store = ws.store
    loads.create_silver(store)
    store.replace(loads.QUARANTINE_TABLE, problems)
    return store.replace(loads.SILVER_TABLE, silver, loads.PARTITION_COLUMNS)


def json_to_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform JSON-line deliveries into the silver columns."""
    inputs = load_inputs(spark, source_dir)
    winners = jsonlines.json_winners(inputs.landing_files)
    return jsonlines.json_to_silver(winners, inputs.file_lines, inputs.column_aliases)


def raw_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Example analyst SQL over temporary views of the raw deliveries: data lines, headers and empty cells per sender and month."""
    inputs = load_inputs(spark, source_dir)
    raw.register_raw_views(spark, inputs.landing_files, inputs.file_lines, inputs.winners)
    return raw.raw_query(spark, raw.LINES_PER_SENDER_SQL)


def raw_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the columnar bronze copy, then ask it with SQL what each delivered column holds."""
    inputs = load_inputs(spark, source_dir)
    ws = new_workspace(spark)
    bronze.bronze_to_parquet(inputs.winners, inputs.file_lines, ws.bronze_root)
    raw.register_bronze_view(spark, ws.bronze_root, inputs.column_aliases)
    return raw.raw_query(spark, raw.COLUMN_PROFILE_SQL)


# --- loads --------------------------------------------------------------------


def conform_silver_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check all headers, then replace silver with the conformed rows of every winning delivery."""
    _, silver = _refreshed(spark, source_dir)
    return silver


def withdraw_delivery(spark: SparkSession, source_dir: str, file_ids: DataFrame | None = None) -> DataFrame:
    """Full refresh, then take deliveries back out of silver; by default every
    delivery that replaced an earlier one, and the latest of all."""
    ws, _ = _refreshed(spark, source_dir)
    inputs = load_inputs(spark, source_dir)
    if file_ids is None:
        replaced = landing.redelivery_report(inputs.landing_files).select(F.col("winner_file_id").alias("file_id"))
        file_ids = replaced.union(inputs.winners.orderBy(F.desc("modified_at"), F.desc("file_id")).limit(1).select("file_id"))
    return loads.withdraw(ws.store, file_ids, inputs.landing_files, inputs.file_lines, inputs.column_aliases)


def audited_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check every delivery's content, then rebuild silver from each key's latest
    accepted one; returns the stored report on all deliveries."""
    inputs = load_inputs(spark, source_dir)
    return loads.audited_refresh(new_workspace(spark).store, inputs.landing_files, inputs.file_lines, inputs.column_aliases)


def add_silver_column(spark: SparkSession, source_dir: str, name: str = "discount_pct", dtype: str = "double", headers: tuple[str, ...] = ("Скидка, %",)) -> DataFrame:
    """Full refresh, then add a column to silver and load the files that only
    its headers had kept out."""
    ws, _ = _refreshed(spark, source_dir)
    inputs = load_inputs(spark, source_dir)
    return loads.add_column(ws.store, name, dtype, headers, inputs.conformance)


def silver_all_formats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild silver from the CSV and JSON deliveries of both landing folders,
    the latest of each key, after checking all their headers and keys."""
    inputs = load_inputs(spark, source_dir)
    return formats.refresh_all_formats(new_workspace(spark).store, inputs.both_folders, inputs.column_aliases)


def json_header_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys of JSON deliveries that map to no silver column, or share one with another key."""
    inputs = load_inputs(spark, source_dir)
    files, lines = inputs.both_folders
    return jsonlines.key_problems(jsonlines.json_winners(files), lines, inputs.column_aliases)


def silver_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh, then append every key's rows once more."""
    ws, _ = _refreshed(spark, source_dir)
    inputs = load_inputs(spark, source_dir)
    return loads.append(ws.store, inputs.conformance).silver


def weekly_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land deliveries in the lake, rebuild silver from the lake, rebuild the
    staging table and both marts; returns the stored product mart."""
    ws = new_workspace(spark)
    _weekly_refresh(ws, load_inputs(spark, source_dir).landing_files, source_dir)
    return ws.store.read(builds.PRODUCT_MART)


def _weekly_refresh(ws: Workspace, landing_files: DataFrame, source_dir: str) -> None:
    """Refresh the tables of a workspace, all or none, from the listed
    deliveries but those withdrawn from it."""
    inputs = load_inputs(ws.spark, source_dir)
    winners = loads.deliveries_in_force(ws.store, landing_files)
    bronze.land_to_bronze(winners, inputs.file_lines, ws.lake_root)
    lines = bronze.lake_lines(bronze.read_lake(ws.spark, ws.lake_root))
    in_force = bronze.lake_deliveries(ws.spark, ws.lake_root).join(winners.select("file_id"), "file_id", "left_semi")
    stored = Conformance(in_force, lines, inputs.column_aliases, files_probe=landing_files)
    builds.refresh_tables(ws.store, stored, {"invalid_names": landing.invalid_csv_names(landing_files)})


def refresh_restatements(spark: SparkSession, source_dir: str, cutoff: str = "2024-08-01 00:00:00+00:00") -> DataFrame:
    """Refresh the tables with the deliveries made before ``cutoff``, then again
    with all; the chains' months whose silver rows changed."""
    ws = new_workspace(spark)
    landing_files = load_inputs(spark, source_dir).landing_files
    _weekly_refresh(ws, landing_files.where(F.col("modified_at") < F.lit(cutoff).cast("timestamp")), source_dir)
    before = ws.store.current_version(loads.SILVER_TABLE)
    _weekly_refresh(ws, landing_files, source_dir)
    return restatements.restated_months(ws.store.staged(before, SILVER_NAMES), ws.store.read(loads.SILVER_TABLE))


# --- staging and marts ---------------------------------------------------------


def chain_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """One chain's silver rows, matched exactly."""
    return marts.chain_filter(_silver(spark, source_dir))


def distinct_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct chain values in silver, NULL included."""
    return marts.distinct_chains(_silver(spark, source_dir))


def preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """A handful of silver rows for a quick look."""
    return marts.preview(_silver(spark, source_dir))


def stage_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the staging table: one chain's first 1,000 rows in the order of all columns."""
    store = new_workspace(spark).store
    return store.replace(builds.STAGING_TABLE, marts.stage_sales(_silver(spark, source_dir)))


def sales_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the staging table and both marts; return the product mart (units and revenue by brand, pack weight, flavour)."""
    store = new_workspace(spark).store
    builds.build_marts(store, _silver(spark, source_dir))
    return store.read(builds.PRODUCT_MART)


def sales_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the staging table and both marts; return the location mart (units and revenue by branch, region, city, address)."""
    store = new_workspace(spark).store
    builds.build_marts(store, _silver(spark, source_dir))
    return store.read(builds.LOCATION_MART)


def sales_by_product_uncapped(spark: SparkSession, source_dir: str) -> DataFrame:
    """True product totals for one chain over all its silver rows."""
    return marts.sales_by_product(marts.stage_sales(_silver(spark, source_dir), limit=None))


def sales_by_location_uncapped(spark: SparkSession, source_dir: str) -> DataFrame:
    """True location totals for one chain over all its silver rows."""
    return marts.sales_by_location(marts.stage_sales(_silver(spark, source_dir), limit=None))


def product_mart_all_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and revenue by chain, brand, pack weight and flavour over all silver rows."""
    return marts.product_mart_all_chains(_silver(spark, source_dir))


def build_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh silver, then rebuild the staging table and both marts; row counts of the written tables."""
    ws, silver = _refreshed(spark, source_dir)
    return builds.build_marts(ws.store, silver)


# --- gold ---------------------------------------------------------------------


def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sums of every measure, mean revenue and row count per calendar month."""
    return gold.monthly_sales(_silver(spark, source_dir))


def chain_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each chain's monthly totals, share of the month's revenue and revenue rank."""
    return gold.chain_comparison(_silver(spark, source_dir))


def margin_pct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross margin percentage per chain over rows with both revenue and cost."""
    return gold.margin_pct(_silver(spark, source_dir))


def top_brands(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten brands with the highest revenue in each chain."""
    return gold.top_brands(_silver(spark, source_dir))


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products with the highest revenue over all chains."""
    return gold.top_products(_silver(spark, source_dir))


def build_gold_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh silver, then rebuild the monthly sales, top brands and chain comparison tables; their row counts."""
    ws, silver = _refreshed(spark, source_dir)
    return builds.build_gold_tables(ws.store, silver)


# --- star schema ----------------------------------------------------------------


def _stored_dimension(spark: SparkSession, source_dir: str, name: str, build) -> DataFrame:
    store = new_workspace(spark).store
    return store.replace(name, build(_silver(spark, source_dir)))


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the product dimension with content-hash keys."""
    return _stored_dimension(spark, source_dir, "dim_product", star.dim_product)


def dim_retail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the chain and store-location dimension with content-hash keys."""
    return _stored_dimension(spark, source_dir, "dim_retail", star.dim_retail)


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the gap-free monthly calendar covering silver plus the unknown-month row."""
    return _stored_dimension(spark, source_dir, "dim_date", star.dim_date)


def dim_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the supplier dimension with content-hash keys."""
    return _stored_dimension(spark, source_dir, "dim_supplier", star.dim_supplier)


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the fact table: one row per silver row with its four dimension keys, measures and lineage."""
    return _stored_dimension(spark, source_dir, "fact_sales", star.fact_sales)


def build_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh silver, then write the four dimensions and the fact table and check every key resolves; their row counts."""
    ws, silver = _refreshed(spark, source_dir)
    return builds.build_star_schema(ws.store, silver)


def star_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the fact table and the two dimensions that the query needs, then run it."""
    ws, silver = _refreshed(spark, source_dir)
    tables = {"fact_sales": star.fact_sales, "dim_product": star.dim_product, "dim_date": star.dim_date}
    return star.star_query(*(ws.store.replace(name, build(silver)) for name, build in tables.items()))


def update_star_schema(spark: SparkSession, source_dir: str, cutoff: str = "2024-08-01 00:00:00+00:00") -> DataFrame:
    """Load the deliveries made before ``cutoff`` into the star schema, then bring it up to date with all others; what changed per table."""
    store = new_workspace(spark).store
    inputs = load_inputs(spark, source_dir)
    first = landing.land_winners(inputs.landing_files.where(F.col("modified_at") < F.lit(cutoff).cast("timestamp")))
    star_updates.update_star_schema(store, Conformance(first, inputs.file_lines, inputs.column_aliases, files_probe=inputs.landing_files))
    return star_updates.update_star_schema(store, inputs.conformance)


# --- quality and lineage ----------------------------------------------------------


def number_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw measure text with the double silver makes of it."""
    return quality.number_parse(_with_raw(spark, source_dir))


def period_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw period text with the period, year and month silver makes of it."""
    return quality.period_parse(_with_raw(spark, source_dir))


def lost_values_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per file and column, non-empty measure or period cells that became NULL, with an example."""
    return quality.lost_values_by_file(_with_raw(spark, source_dir))


def missing_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver columns each loaded file lacks, which are therefore NULL in all its rows."""
    return quality.missing_columns(load_inputs(spark, source_dir).conformance)


def rows_per_source_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver rows per source file."""
    return quality.rows_per_source_file(_silver(spark, source_dir))


def period_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per file, whether year and month came from its data or its path, and rows lacking them."""
    return quality.period_resolution(_with_raw(spark, source_dir))


def file_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivered key: its lines, data lines and silver rows, and whether it loaded, was quarantined or is empty."""
    inputs = load_inputs(spark, source_dir)
    return quality.file_reconciliation(inputs.conformance, inputs.silver)


def late_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per file, rows whose own period falls before the month the file is filed under."""
    return quality.late_rows_report(_with_raw(spark, source_dir))


def duplicate_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver rows occurring more than once, with their number of copies."""
    return quality.duplicate_rows_report(_silver(spark, source_dir))


def partition_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and source files per silver partition (chain, year, month)."""
    return analytics.partition_summary(_silver(spark, source_dir))


def quality_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the report and store it as this run's quality table."""
    inputs = load_inputs(spark, source_dir)
    store = new_workspace(spark).store
    # the report reads the conformed rows three ways; parse the lines once
    with_raw = store.replace("silver_with_raw", inputs.conformance.silver_with_raw())
    report = quality.quality_checks(with_raw, inputs.winners)
    return store.replace("quality_report", report)


# --- analyses -------------------------------------------------------------------


def brand_share_by_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each brand's share of its chain's revenue."""
    return analytics.brand_share_by_chain(_silver(spark, source_dir))


def brand_month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brand revenue against the brand's previous calendar month."""
    return analytics.brand_month_over_month(_silver(spark, source_dir))


def chain_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chain revenue against the same month a year earlier."""
    return analytics.chain_year_over_year(_silver(spark, source_dir))


def sales_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chain revenue change against a year earlier, by price, volume and assortment."""
    return analytics.sales_change_drivers(_silver(spark, source_dir))


def rolling_three_month_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chain revenue over each calendar month and the two before it."""
    return analytics.rolling_three_month_sales(_silver(spark, source_dir))


def product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """ABC classes of products by cumulative share of revenue."""
    return analytics.product_abc_classes(_silver(spark, source_dir))


def average_unit_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per unit by brand, pack weight and month."""
    return analytics.average_unit_price(_silver(spark, source_dir))


def chain_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spelling variants of chain names that an exact filter would miss."""
    return analytics.chain_name_variants(_silver(spark, source_dir))


def sales_by_supplier_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly units, revenue, cost and rows per supplier."""
    return analytics.sales_by_supplier_month(_silver(spark, source_dir))


def category_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly units, revenue, tonnage and distinct products per category."""
    return analytics.category_monthly_sales(_silver(spark, source_dir))


def trade_point_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals and active months per store."""
    return analytics.trade_point_sales(_silver(spark, source_dir))


def distribution_center_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly units and tonnage per distribution centre and the stores it served."""
    return analytics.distribution_center_monthly(_silver(spark, source_dir))


def approx_distinct_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct products per chain and month (HyperLogLog), with exact row counts."""
    return analytics.approx_distinct_products(_silver(spark, source_dir))


def approx_unit_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile unit price per brand."""
    return analytics.approx_unit_price_quantiles(_silver(spark, source_dir))


def product_mart_by_pack_weight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product mart per chain, brand, pack weight in grams and flavour."""
    return analytics.product_mart_by_pack_weight(_silver(spark, source_dir))


def sales_by_normalized_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly totals per chain name with spelling variants merged."""
    return analytics.sales_by_normalized_chain(_silver(spark, source_dir))


def fill_product_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh silver and store what its rows say about each product, then fill in the descriptions that are missing."""
    ws, silver = _refreshed(spark, source_dir)
    attributes = ws.store.replace("product_attributes", products.product_attributes(silver))
    return products.fill_product_attributes(silver, attributes)


def product_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """In what share of a chain's shops each product sells, by month."""
    return products.product_distribution(fill_product_attributes(spark, source_dir))


def chain_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chains' monthly price levels on the products they share."""
    return products.chain_price_index(fill_product_attributes(spark, source_dir))
