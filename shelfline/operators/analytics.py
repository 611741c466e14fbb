"""Business analyses over silver: shares, growth, rolling sums, ABC classes,
unit prices, assortment breadth and store, supplier and logistics views.

Month arithmetic uses a month index (``year * 12 + month - 1``) so that
"the previous month" and "the same month last year" are calendar-based: range
frames over that index look up exactly one calendar month, whether or not the
months in between have rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.keys import month_index
from shelfline.functions.text import trim_spaces
from shelfline.operators.conform import with_silver
from shelfline.operators.gold import _ratio
from shelfline.operators.ranking import running_total

_IDX = "_month_idx"


def _dated(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("year").isNotNull() & F.col("month").isNotNull())


def _monthly_revenue(sales: DataFrame, who: str) -> DataFrame:
    return (
        _dated(sales)
        .groupBy(who, "year", "month")
        .agg(F.sum("sales_rub").alias("total_sales_rub"))
        .withColumn(_IDX, month_index(F.col("year"), F.col("month")))
    )


def _months_back(who: str, months: int) -> Window:
    return Window.partitionBy(who).orderBy(_IDX).rangeBetween(-months, -months)


def _growth(current, previous):
    return _ratio(F.lit(100.0) * (current - previous), previous)


def brand_share_by_chain(sales: DataFrame) -> DataFrame:
    """Each brand's revenue and its share of its chain's revenue."""
    totals = sales.groupBy("retail_chain", "brand").agg(F.sum("sales_rub").alias("total_sales_rub"))
    chain = F.sum("total_sales_rub").over(Window.partitionBy("retail_chain"))
    return totals.withColumn("chain_sales_rub", chain).withColumn(
        "share", _ratio(F.col("total_sales_rub"), F.col("chain_sales_rub"))
    )


def brand_month_over_month(sales: DataFrame) -> DataFrame:
    """Brand revenue against the same brand's previous calendar month."""
    monthly = _monthly_revenue(sales, "brand")
    prev = F.first("total_sales_rub").over(_months_back("brand", 1))
    return monthly.withColumn("prev_sales_rub", prev).select(
        "brand",
        "year",
        "month",
        "total_sales_rub",
        "prev_sales_rub",
        _growth(F.col("total_sales_rub"), F.col("prev_sales_rub")).alias("growth_pct"),
    )


def chain_year_over_year(sales: DataFrame) -> DataFrame:
    """Chain revenue against the same month a year earlier."""
    monthly = _monthly_revenue(sales, "retail_chain")
    last_year = F.first("total_sales_rub").over(_months_back("retail_chain", 12))
    return monthly.withColumn("last_year_sales_rub", last_year).select(
        "retail_chain",
        "year",
        "month",
        "total_sales_rub",
        "last_year_sales_rub",
        _growth(F.col("total_sales_rub"), F.col("last_year_sales_rub")).alias("yoy_pct"),
    )


def sales_change_drivers(sales: DataFrame) -> DataFrame:
    """Each chain's revenue change against the same month a year earlier.

    Products with units in both months change by volume, at the earlier price,
    and by price, at the later volume; all others by assortment.  Each month
    counts once as itself and once as the year before another, so both years of
    a product meet in one aggregation.
    """
    units, rub = F.col("sales_units"), F.col("sales_rub")
    finite = (F.abs(units) < float("inf")) & (F.abs(rub) < float("inf"))
    monthly = _dated(sales).where(finite).groupBy("retail_chain", "year", "month", "product_name").agg(F.sum(units).alias("u"), F.sum(rub).alias("r"))
    sides = F.array(*(F.struct((F.col("year") + years).alias("year"), F.lit(years == 0).alias("now")) for years in (0, 1)))
    both = monthly.select("retail_chain", "month", "product_name", "u", "r", F.inline(sides))

    def side(value: str, now: bool) -> F.Column:
        return F.sum(F.when(F.col("now") == now, F.col(value))).alias(f"{value}{int(now)}")

    products = both.groupBy("retail_chain", "year", "month", "product_name").agg(*(side(v, now) for v in ("u", "r") for now in (False, True)))
    u0, u1, r0, r1 = (F.col(c) for c in ("u0", "u1", "r0", "r1"))
    before, after = F.coalesce(r0, F.lit(0.0)), F.coalesce(r1, F.lit(0.0))
    comparable = F.coalesce((u0 > 0) & (u1 > 0), F.lit(False))
    return (
        products.groupBy("retail_chain", "year", "month")
        .agg(
            F.sum(r0).alias("rub_before"),
            F.sum(r1).alias("rub_after"),
            F.sum(F.when(comparable, r1 - u1 * r0 / u0).otherwise(0.0)).alias("price_effect"),
            F.sum(F.when(comparable, (u1 - u0) * r0 / u0).otherwise(0.0)).alias("volume_effect"),
            F.sum(F.when(comparable, 0.0).otherwise(after - before)).alias("assortment_effect"),
        )
        .where("rub_before is not null and rub_after is not null")
    )


def rolling_three_month_sales(sales: DataFrame) -> DataFrame:
    """Chain revenue over this calendar month and the two before it."""
    monthly = _monthly_revenue(sales, "retail_chain")
    frame = Window.partitionBy("retail_chain").orderBy(_IDX).rangeBetween(-2, 0)
    return monthly.select(
        "retail_chain", "year", "month", "total_sales_rub", F.sum("total_sales_rub").over(frame).alias("rolling_3m_sales_rub")
    )


def product_abc_classes(sales: DataFrame, a_share: float = 0.8, b_share: float = 0.95) -> DataFrame:
    """ABC classes of products by cumulative share of revenue: products in
    descending revenue order are 'A' up to ``a_share`` of the total, 'B' up to
    ``b_share``, 'C' after.  Only products with a finite positive total count."""
    totals = (
        sales.where(F.col("uni_product_name").isNotNull())
        .groupBy("uni_product_name")
        .agg(F.sum("sales_rub").alias("total_sales_rub"))
    )
    total = F.col("total_sales_rub")
    kept = totals.where(total.isNotNull() & ~F.isnan(total) & (total > 0) & (total < F.lit(float("inf"))))
    order = [total.desc(), F.col("uni_product_name").asc()]
    cum = running_total(kept, order, "total_sales_rub", "_cum")
    share = F.col("_cum") / F.col("_cum_of_all")
    abc = F.when(share <= a_share, "A").when(share <= b_share, "B").otherwise("C")
    return cum.select("uni_product_name", "total_sales_rub", share.alias("cumulative_share"), abc.alias("abc_class"))


def average_unit_price(sales: DataFrame) -> DataFrame:
    """Revenue per unit by brand, pack weight and month, over rows with both
    units and revenue; NULL when the units sum to 0."""
    both = sales.where(F.col("sales_units").isNotNull() & F.col("sales_rub").isNotNull())
    totals = both.groupBy("brand", "grammage", "year", "month").agg(
        F.sum("sales_units").alias("total_sales_units"), F.sum("sales_rub").alias("total_sales_rub")
    )
    return totals.withColumn("unit_price", _ratio(F.col("total_sales_rub"), F.col("total_sales_units")))


def chain_name_variants(sales: DataFrame) -> DataFrame:
    """Exact chain values with their normalized form (trimmed, lower-case,
    ё as е) and how many exact values share that form."""
    normalized = normalized_chain(F.col("retail_chain"))
    per_value = (
        sales.where(F.col("retail_chain").isNotNull())
        .groupBy("retail_chain")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("normalized", normalized)
    )
    variants = F.count(F.lit(1)).over(Window.partitionBy("normalized"))
    return per_value.select("retail_chain", "normalized", "rows", variants.alias("variants"))


def sales_by_supplier_month(sales: DataFrame) -> DataFrame:
    """Monthly units, revenue, cost and rows per supplier."""
    return sales.groupBy("supplier", "year", "month").agg(
        F.sum("sales_units").alias("total_sales_units"),
        F.sum("sales_rub").alias("total_sales_rub"),
        F.sum("cost_rub").alias("total_cost_rub"),
        F.count(F.lit(1)).alias("rows"),
    )


def category_monthly_sales(sales: DataFrame) -> DataFrame:
    """Monthly units, revenue, tonnage and distinct products per category."""
    return sales.groupBy("category", "year", "month").agg(
        F.sum("sales_units").alias("total_sales_units"),
        F.sum("sales_rub").alias("total_sales_rub"),
        F.sum("sales_tons").alias("total_sales_tons"),
        F.count_distinct("uni_product_name").alias("products"),
    )


def trade_point_sales(sales: DataFrame) -> DataFrame:
    """Totals and active months per trade point (files with location columns)."""
    dated = F.col("year").isNotNull() & F.col("month").isNotNull()
    ym = F.when(dated, F.col("year") * 100 + F.col("month"))
    return (
        sales.where(F.col("trade_point").isNotNull())
        .groupBy("retail_chain", "trade_point")
        .agg(
            F.sum("sales_units").alias("total_sales_units"),
            F.sum("sales_rub").alias("total_sales_rub"),
            F.count_distinct(ym).alias("active_months"),
            F.min(ym).cast("int").alias("first_month"),
            F.max(ym).cast("int").alias("last_month"),
        )
    )


def distribution_center_monthly(sales: DataFrame) -> DataFrame:
    """Monthly units and tonnage per distribution centre and the number of
    trade points it served."""
    return (
        sales.where(F.col("distribution_center").isNotNull())
        .groupBy("retail_chain", "distribution_center", "year", "month")
        .agg(
            F.sum("sales_units").alias("total_sales_units"),
            F.sum("sales_tons").alias("total_sales_tons"),
            F.count_distinct("trade_point").alias("trade_points"),
        )
    )


def partition_summary(sales: DataFrame) -> DataFrame:
    """Rows and distinct source files per silver partition (chain, year, month)."""
    return sales.groupBy("retail_chain", "year", "month").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("source_file").alias("files")
    )


def approx_distinct_products(sales: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct products per chain and month (HyperLogLog++), with
    the exact row count; mergeable partial sketches keep hot groups cheap."""
    return sales.groupBy("retail_chain", "year", "month").agg(
        F.approx_count_distinct("uni_product_name", relative_error).alias("approx_products"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_unit_price_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of unit price per brand, over
    rows with positive units and finite revenue; the values returned are
    observed prices (mergeable quantile summaries, error 1/accuracy in rank)."""
    rub, units = F.col("sales_rub"), F.col("sales_units")
    # NaN compares above every number in Spark, so "units > 0" must exclude it explicitly
    usable = (units > 0) & ~F.isnan(units) & rub.isNotNull() & ~F.isnan(rub) & (F.abs(rub) < F.lit(float("inf")))
    prices = sales.where(usable).select("brand", (rub / F.col("sales_units")).alias("price"))
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return prices.groupBy("brand").agg(F.count(F.lit(1)).alias("prices"), q.alias("q")).select(
        "brand", "prices", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


# Pack weight text as senders write it: a number with '.' or ',' as decimal
# separator, optionally followed by a unit (grams: г, гр, g; kilograms: кг, kg).
_PACK_WEIGHT = r"^([0-9]+([.,][0-9]+)?)\s*(г|гр|g|кг|kg)?$"


def pack_grams(grammage: F.Column) -> F.Column:
    """Pack weight in grams ('90', '90 г' and '0,090 кг' all give 90.0), NULL
    when the text is not a weight."""
    t = F.lower(trim_spaces(grammage))
    number = F.replace(F.regexp_extract(t, _PACK_WEIGHT, 1), F.lit(","), F.lit(".")).try_cast("double")
    unit = F.regexp_extract(t, _PACK_WEIGHT, 3)
    scale = F.when(unit.isin("кг", "kg"), F.lit(1000.0)).otherwise(F.lit(1.0))
    return F.when(t.rlike(_PACK_WEIGHT), F.round(number * scale, 3))


def product_mart_by_pack_weight(sales: DataFrame) -> DataFrame:
    """The product mart for every chain with pack weights normalised to grams,
    so one pack size is one group however a sender wrote it; with the number
    of distinct spellings merged into each group."""
    return (
        sales.select("retail_chain", "brand", pack_grams(F.col("grammage")).alias("pack_grams"), "flavor",
                     "grammage", "sales_units", "sales_rub")
        .groupBy("retail_chain", "brand", "pack_grams", "flavor")
        .agg(
            F.sum("sales_units").alias("total_sales_units"),
            F.sum("sales_rub").alias("total_sales_rub"),
            F.count_distinct("grammage").alias("grammage_spellings"),
        )
    )


def normalized_chain(chain: F.Column) -> F.Column:
    """Chain name without surrounding white space, lower-cased, ё as е."""
    return F.translate(F.lower(trim_spaces(chain)), "ё", "е")


def sales_by_normalized_chain(sales: DataFrame) -> DataFrame:
    """Monthly units, revenue and rows per chain with spelling variants merged
    (trailing spaces, case, е for ё), and how many exact spellings each group
    merges; the totals an exact chain filter would miss."""
    return (
        sales.select(normalized_chain(F.col("retail_chain")).alias("chain"), "retail_chain", "year", "month",
                     "sales_units", "sales_rub")
        .groupBy("chain", "year", "month")
        .agg(
            F.sum("sales_units").alias("total_sales_units"),
            F.sum("sales_rub").alias("total_sales_rub"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("retail_chain").alias("spellings"),
        )
    )


# Reference SQL (DuckDB) over the landing tables, for the tests.
_MONTHLY = """(
    SELECT {who}, year, month, sum(sales_rub) AS total_sales_rub, year * 12 + month - 1 AS idx
    FROM silver WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY {who}, year, month
)"""


def _growth_sql(who: str, back: int, prev: str, pct: str) -> str:
    monthly = _MONTHLY.format(who=who)
    return with_silver(
        f"""
SELECT m.{who}, m.year, m.month, m.total_sales_rub, p.total_sales_rub AS {prev},
       CASE WHEN p.total_sales_rub <> 0 THEN 100 * (m.total_sales_rub - p.total_sales_rub) / p.total_sales_rub END AS {pct}
FROM {monthly} m LEFT JOIN {monthly} p ON m.{who} IS NOT DISTINCT FROM p.{who} AND p.idx = m.idx - {back}
"""
    )


BRAND_MONTH_OVER_MONTH_SQL = _growth_sql("brand", 1, "prev_sales_rub", "growth_pct")
CHAIN_YEAR_OVER_YEAR_SQL = _growth_sql("retail_chain", 12, "last_year_sales_rub", "yoy_pct")

ROLLING_THREE_MONTH_SALES_SQL = with_silver(
    f"""
SELECT m.retail_chain, m.year, m.month, any_value(m.total_sales_rub) AS total_sales_rub,
       sum(p.total_sales_rub) AS rolling_3m_sales_rub
FROM {_MONTHLY.format(who='retail_chain')} m
JOIN {_MONTHLY.format(who='retail_chain')} p
  ON m.retail_chain IS NOT DISTINCT FROM p.retail_chain AND p.idx BETWEEN m.idx - 2 AND m.idx
GROUP BY m.retail_chain, m.year, m.month
"""
)

BRAND_SHARE_BY_CHAIN_SQL = with_silver(
    """
SELECT retail_chain, brand, total_sales_rub, chain_sales_rub,
       CASE WHEN chain_sales_rub <> 0 THEN total_sales_rub / chain_sales_rub END AS share
FROM (
    SELECT *, sum(total_sales_rub) OVER (PARTITION BY retail_chain) AS chain_sales_rub
    FROM (SELECT retail_chain, brand, sum(sales_rub) AS total_sales_rub FROM silver GROUP BY ALL)
)
"""
)

PRODUCT_ABC_CLASSES_SQL = with_silver(
    """
SELECT uni_product_name, total_sales_rub, cumulative_share,
       CASE WHEN cumulative_share <= 0.8 THEN 'A' WHEN cumulative_share <= 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT uni_product_name, total_sales_rub,
           sum(total_sales_rub) OVER (ORDER BY total_sales_rub DESC, uni_product_name ASC ROWS UNBOUNDED PRECEDING)
             / sum(total_sales_rub) OVER () AS cumulative_share
    FROM (
        SELECT uni_product_name, sum(sales_rub) AS total_sales_rub
        FROM silver WHERE uni_product_name IS NOT NULL GROUP BY 1
    )
    WHERE total_sales_rub > 0 AND isfinite(total_sales_rub)
)
"""
)

AVERAGE_UNIT_PRICE_SQL = with_silver(
    """
SELECT brand, grammage, year, month, u AS total_sales_units, r AS total_sales_rub,
       CASE WHEN u <> 0 THEN r / u END AS unit_price
FROM (
    SELECT brand, grammage, year, month, sum(sales_units) AS u, sum(sales_rub) AS r
    FROM silver WHERE sales_units IS NOT NULL AND sales_rub IS NOT NULL GROUP BY ALL
)
"""
)

CHAIN_NAME_VARIANTS_SQL = with_silver(
    """
SELECT retail_chain, normalized, rows, count(*) OVER (PARTITION BY normalized) AS variants
FROM (
    SELECT retail_chain, replace(lower(regexp_replace(retail_chain, '^[\\s\\x0B\\xA0]+|[\\s\\x0B\\xA0]+$', '', 'g')), 'ё', 'е') AS normalized,
           count(*) AS rows
    FROM silver WHERE retail_chain IS NOT NULL GROUP BY retail_chain
)
"""
)

SALES_BY_SUPPLIER_MONTH_SQL = with_silver(
    """
SELECT supplier, year, month, sum(sales_units) AS total_sales_units, sum(sales_rub) AS total_sales_rub,
       sum(cost_rub) AS total_cost_rub, count(*) AS rows
FROM silver GROUP BY ALL
"""
)

CATEGORY_MONTHLY_SALES_SQL = with_silver(
    """
SELECT category, year, month, sum(sales_units) AS total_sales_units, sum(sales_rub) AS total_sales_rub,
       sum(sales_tons) AS total_sales_tons, count(DISTINCT uni_product_name) AS products
FROM silver GROUP BY ALL
"""
)

TRADE_POINT_SALES_SQL = with_silver(
    """
SELECT retail_chain, trade_point, sum(sales_units) AS total_sales_units, sum(sales_rub) AS total_sales_rub,
       count(DISTINCT year * 100 + month) AS active_months,
       min(year * 100 + month)::INTEGER AS first_month, max(year * 100 + month)::INTEGER AS last_month
FROM silver WHERE trade_point IS NOT NULL GROUP BY ALL
"""
)

DISTRIBUTION_CENTER_MONTHLY_SQL = with_silver(
    """
SELECT retail_chain, distribution_center, year, month, sum(sales_units) AS total_sales_units,
       sum(sales_tons) AS total_sales_tons, count(DISTINCT trade_point) AS trade_points
FROM silver WHERE distribution_center IS NOT NULL GROUP BY ALL
"""
)

PARTITION_SUMMARY_SQL = with_silver(
    "SELECT retail_chain, year, month, count(*) AS rows, count(DISTINCT source_file) AS files FROM silver GROUP BY ALL"
)

PRODUCT_MART_BY_PACK_WEIGHT_SQL = with_silver(
    """
SELECT retail_chain, brand, pack_grams, flavor, sum(sales_units) AS total_sales_units,
       sum(sales_rub) AS total_sales_rub, count(DISTINCT grammage) AS grammage_spellings
FROM (
    SELECT *, CASE WHEN regexp_full_match(g, '([0-9]+([.,][0-9]+)?)\\s*(г|гр|g|кг|kg)?')
                   THEN round(replace(regexp_extract(g, '^([0-9]+([.,][0-9]+)?)', 1), ',', '.')::DOUBLE
                              * CASE WHEN regexp_matches(g, '(кг|kg)$') THEN 1000 ELSE 1 END, 3) END AS pack_grams
    FROM (SELECT *, lower(regexp_replace(grammage, '^[\\s\\x0B\\xA0]+|[\\s\\x0B\\xA0]+$', '', 'g')) AS g FROM silver)
) GROUP BY retail_chain, brand, pack_grams, flavor
"""
)

SALES_BY_NORMALIZED_CHAIN_SQL = with_silver(
    """
SELECT chain, year, month, sum(sales_units) AS total_sales_units, sum(sales_rub) AS total_sales_rub,
       count(*) AS rows, count(DISTINCT retail_chain) AS spellings
FROM (
    SELECT *, replace(lower(regexp_replace(retail_chain, '^[\\s\\x0B\\xA0]+|[\\s\\x0B\\xA0]+$', '', 'g')), 'ё', 'е') AS chain
    FROM silver
) GROUP BY chain, year, month
"""
)

SALES_CHANGE_DRIVERS_SQL = with_silver(
    """,
products AS (
    SELECT retail_chain, year, month, product_name, sum(sales_units) AS u, sum(sales_rub) AS r FROM silver
    WHERE year IS NOT NULL AND month IS NOT NULL AND isfinite(sales_units) AND isfinite(sales_rub) GROUP BY ALL
),
pairs AS (
    SELECT coalesce(a.retail_chain, b.retail_chain) AS retail_chain, coalesce(a.year, b.year + 1) AS year, coalesce(a.month, b.month) AS month,
           b.u AS u0, a.u AS u1, b.r AS r0, a.r AS r1, coalesce(b.u > 0 AND a.u > 0, false) AS comparable
    FROM products a FULL JOIN products b ON a.retail_chain IS NOT DISTINCT FROM b.retail_chain AND a.year = b.year + 1
         AND a.month = b.month AND a.product_name IS NOT DISTINCT FROM b.product_name
)
SELECT retail_chain, year, month, sum(r0) AS rub_before, sum(r1) AS rub_after,
       coalesce(sum(r1 - u1 * r0 / u0) FILTER (WHERE comparable), 0) AS price_effect,
       coalesce(sum((u1 - u0) * r0 / u0) FILTER (WHERE comparable), 0) AS volume_effect,
       coalesce(sum(coalesce(r1, 0) - coalesce(r0, 0)) FILTER (WHERE NOT comparable), 0) AS assortment_effect
FROM pairs GROUP BY ALL HAVING count(r0) > 0 AND count(r1) > 0
"""
)
