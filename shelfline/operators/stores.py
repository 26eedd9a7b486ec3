"""Comparing stores fairly: growth without new openings, and gaps in a
store's range against its region's best sellers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.money import cents
from shelfline.operators.wide_sql import WIDE_TABLE_CTES


def comparable_store_growth(wide: DataFrame, openings: DataFrame, base: dt.date, current: dt.date) -> DataFrame:
    """Revenue per region in the quarters that start on ``base`` and on
    ``current``, from stores that were open when the first of them began.

    Stores without a known opening day are left out.
    """
    day, base_day, current_day = F.col("sale_date"), F.lit(base), F.lit(current)
    in_base = (day >= base_day) & (day < F.add_months(base_day, 3))
    in_current = (day >= current_day) & (day < F.add_months(current_day, 3))
    settled = openings.where(F.col("opened_on") <= base_day).select("store_id")
    stores = (
        wide.where(in_base | in_current)
        .join(settled, "store_id", "left_semi")
        .groupBy("region", "store_id")
        .agg(
            F.sum(F.when(in_base, cents(F.col("total_revenue")))).alias("base"),
            F.sum(F.when(in_current, cents(F.col("total_revenue")))).alias("current"),
        )
    )
    totals = stores.groupBy("region").agg(
        F.count(F.lit(1)).alias("stores"),
        (F.coalesce(F.sum("base"), F.lit(0)) / 100).alias("base_revenue"),
        (F.coalesce(F.sum("current"), F.lit(0)) / 100).alias("current_revenue"),
    )
    growth = F.try_divide(100 * (F.col("current_revenue") - F.col("base_revenue")), F.col("base_revenue"))
    return totals.withColumn("growth_pct", growth)


def assortment_gaps(wide: DataFrame, stores: DataFrame, products: DataFrame, best: int = 50) -> DataFrame:
    """The ``best`` selling products of each region that a store there never sold.

    Sales are counted by distinct sale id; lines of no units don't count, and
    neither do products missing from the product list.
    """
    return _range_gaps(wide.where("quantity <> 0"), stores, products, best, [])


def assortment_gaps_by_season(
    wide: DataFrame, stores: DataFrame, products: DataFrame, best: int = 50, as_of: dt.date | None = None
) -> DataFrame:
    """The ``best`` selling products of each region in each quarter that a store
    there did not sell in that quarter. Undated sales and those dated after the
    run day ``as_of`` (today if not given) don't count."""
    run_day = F.lit(as_of) if as_of else F.current_date()
    sold = wide.where((F.col("quantity") != 0) & (F.col("sale_date") <= run_day))
    sold = sold.withColumn("quarter", F.trunc("sale_date", "quarter"))
    return _range_gaps(sold, stores, products, best, ["quarter"])


def _range_gaps(sold: DataFrame, stores: DataFrame, products: DataFrame, best: int, period: list[str]) -> DataFrame:
    """Gaps of each store against the leaders of its region, within each ``period``."""
    sold = sold.where("product_id IS NOT NULL")
    sales = sold.where("region IS NOT NULL AND sale_id IS NOT NULL").select(*period, "region", "product_id", "sale_id").distinct()
    listed = products.select("product_id").distinct()
    counts = (
        sales.groupBy(*period, "region", "product_id").agg(F.count(F.lit(1)).alias("region_sales"))
        .join(listed, "product_id", "left_semi")
    )
    place = F.row_number().over(Window.partitionBy(*period, "region").orderBy(F.desc("region_sales"), "product_id"))
    leaders = counts.withColumn("region_rank", place).where(F.col("region_rank") <= best)
    in_region = stores.where("store_id IS NOT NULL").select("region", "store_id").distinct()
    sold_there = [*period, "store_id", "product_id"]
    return (
        leaders.join(in_region, "region")
        .join(sold.select(*sold_there).distinct(), sold_there, "left_anti")
        .select(*period, "region", "store_id", "product_id", "region_rank", "region_sales")
    )


# Reference SQL (DuckDB dialect).
COMPARABLE_STORE_GROWTH_SQL = WIDE_TABLE_CTES + """
, settled AS (
    SELECT *, sale_date < DATE '2026-04-01' AS early FROM wide
    WHERE sale_date BETWEEN DATE '2026-01-01' AND DATE '2026-06-30'
      AND store_id IN (SELECT store_id FROM store_openings WHERE opened_on <= DATE '2026-01-01')
),
totals AS (
    SELECT region, count(DISTINCT store_id) AS stores,
           CAST(coalesce(sum(CAST(total_revenue AS DECIMAL(18, 2))) FILTER (early), 0) AS DOUBLE) AS base_revenue,
           CAST(coalesce(sum(CAST(total_revenue AS DECIMAL(18, 2))) FILTER (NOT early), 0) AS DOUBLE) AS current_revenue
    FROM settled GROUP BY region
)
SELECT *, 100 * (current_revenue - base_revenue) / nullif(base_revenue, 0) AS growth_pct FROM totals
"""
ASSORTMENT_GAPS_SQL = WIDE_TABLE_CTES + """
, sold AS (SELECT * FROM wide WHERE quantity <> 0),
leaders AS (
    SELECT region, product_id, count(DISTINCT sale_id) AS region_sales,
           CAST(row_number() OVER (PARTITION BY region ORDER BY count(DISTINCT sale_id) DESC, product_id) AS INTEGER) AS region_rank
    FROM sold WHERE region IS NOT NULL AND product_id IN (SELECT product_id FROM product_list)
    GROUP BY region, product_id
    QUALIFY region_rank <= 50
)
SELECT DISTINCT l.region, s.store_id, l.product_id, l.region_rank, l.region_sales
FROM leaders l JOIN store_list s ON s.region = l.region AND s.store_id IS NOT NULL
WHERE NOT EXISTS (SELECT 1 FROM sold x WHERE x.store_id = s.store_id AND x.product_id = l.product_id)
"""
ASSORTMENT_GAPS_BY_SEASON_SQL = WIDE_TABLE_CTES + """
, sold AS (
    SELECT *, CAST(date_trunc('quarter', sale_date) AS DATE) AS quarter FROM wide
    WHERE quantity <> 0 AND sale_date <= DATE '2026-07-01'
),
leaders AS (
    SELECT quarter, region, product_id, count(DISTINCT sale_id) AS region_sales,
           CAST(row_number() OVER (PARTITION BY quarter, region ORDER BY count(DISTINCT sale_id) DESC, product_id) AS INTEGER) AS region_rank
    FROM sold WHERE region IS NOT NULL AND product_id IN (SELECT product_id FROM product_list)
    GROUP BY quarter, region, product_id
    QUALIFY region_rank <= 50
)
SELECT DISTINCT l.quarter, l.region, s.store_id, l.product_id, l.region_rank, l.region_sales
FROM leaders l JOIN store_list s ON s.region = l.region AND s.store_id IS NOT NULL
WHERE NOT EXISTS (SELECT 1 FROM sold x WHERE x.store_id = s.store_id AND x.product_id = l.product_id AND x.quarter = l.quarter)
"""
