"""Business reports over the wide revenue table.

Every report is a partial + final aggregate.  Groups are keyed by exact
text; a null key is a group of its own.  Revenue sums are exact to the cent
(see ``shelfline.functions.money``) and null when every value is null.
Top-k reports order by the measure descending with nulls last, then by the
keys ascending in code-point order with null keys last, so ties resolve the
same way on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.labels import (
    currency_label,
    day_text,
    month_day_label,
    short_product_label,
    thousands_label,
)
from shelfline.functions.money import cents, revenue_sum, revenue_sum_or_zero, round_half_even
from shelfline.operators.wide_sql import WIDE_TABLE_CTES

REV = "total_revenue"


def _rev() -> Column:
    return revenue_sum(F.col(REV))


def _units() -> Column:
    return F.sum("quantity")


def _top(df: DataFrame, measure: str, keys: list[str], k: int) -> DataFrame:
    """The k rows with the largest measure, ties by keys ascending, nulls last."""
    order = [F.col(measure).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in keys]
    return df.orderBy(*order).limit(k)


def _ranked(top: DataFrame, measure: str, keys: list[str]) -> DataFrame:
    """Number the rows of an already-limited top-k result 1, 2, ... in its order."""
    order = [F.col(measure).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in keys]
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def total_transactions(wide: DataFrame) -> DataFrame:
    return wide.agg(F.count(F.lit(1)).alias("total_transactions"))


def total_revenue(wide: DataFrame) -> DataFrame:
    return wide.agg(_rev().alias("total_revenue"))


def revenue_stats(wide: DataFrame) -> DataFrame:
    """Mean, largest and smallest non-null line revenue."""
    return wide.agg(
        (F.sum(cents(F.col(REV))) / 100 / F.count(REV)).alias("mean_revenue"),
        F.max(REV).alias("max_revenue"),
        F.min(REV).alias("min_revenue"),
    )


def revenue_by(wide: DataFrame, *keys: str, name: str = "revenue") -> DataFrame:
    return wide.groupBy(*keys).agg(_rev().alias(name))


def city_revenue(wide: DataFrame) -> DataFrame:
    """Revenue per city, the null city included as one group."""
    return revenue_by(wide, "city")


def known_city_revenue(wide: DataFrame) -> DataFrame:
    """Revenue per non-null city, an all-null city counting 0."""
    return (
        wide.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(revenue_sum_or_zero(F.col(REV)).alias("city_revenue"))
    )


def region_revenue(wide: DataFrame) -> DataFrame:
    return revenue_by(wide, "region")


def daily_trend(wide: DataFrame) -> DataFrame:
    """Revenue per sale day; days without sales are absent."""
    return revenue_by(wide, "sale_date")


def store_day_revenue(wide: DataFrame) -> DataFrame:
    """Transactions, units and revenue per store name, city and day."""
    return wide.groupBy("store_name", "city", "sale_date").agg(
        F.count(F.lit(1)).alias("transactions"),
        _units().alias("total_qty"),
        _rev().alias("daily_revenue"),
    )


def top3_products(wide: DataFrame, k: int = 3) -> DataFrame:
    """Best-selling (product name, category) pairs by units, with revenue."""
    groups = wide.groupBy("product_name", "category").agg(
        _units().alias("total_qty_sold"), _rev().alias("total_revenue")
    )
    keys = ["product_name", "category"]
    top = _ranked(_top(groups, "total_qty_sold", keys, k), "total_qty_sold", keys)
    return top.select("rank", "product_name", "category", "total_qty_sold", "total_revenue")


def top_city(wide: DataFrame) -> DataFrame:
    return _top(city_revenue(wide), "revenue", ["city"], 1)


def product_units(wide: DataFrame) -> DataFrame:
    return wide.groupBy("product_name").agg(_units().alias("units"))


def top_product(wide: DataFrame) -> DataFrame:
    return _top(product_units(wide), "units", ["product_name"], 1)


def top_category(wide: DataFrame) -> DataFrame:
    return _top(revenue_by(wide, "category"), "revenue", ["category"], 1)


def top7_products(wide: DataFrame, k: int = 7) -> DataFrame:
    top = _ranked(_top(product_units(wide), "units", ["product_name"], k), "units", ["product_name"])
    return top.select("rank", "product_name", "units")


def restated_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Sale days of an earlier load that have more rows in a later one, with
    the transactions and the revenue of both."""
    def by_day(wide: DataFrame, when: str) -> DataFrame:
        return wide.groupBy(F.col("sale_date").alias(f"day_{when}")).agg(
            F.count(F.lit(1)).alias(f"transactions_{when}"),
            revenue_sum_or_zero(F.col("total_revenue")).alias(f"revenue_{when}"),
        )

    days = by_day(before, "before").join(by_day(after, "after"), F.col("day_before").eqNullSafe(F.col("day_after")))
    return days.where("transactions_after > transactions_before").select(
        F.col("day_before").alias("sale_date"), "transactions_before", "transactions_after", "revenue_before", "revenue_after",
        F.round(F.col("revenue_after") - F.col("revenue_before"), 2).alias("revenue_change"),
    )


def region_share(wide: DataFrame) -> DataFrame:
    """Each region's percent of total revenue, one decimal, ties to even.

    The total is summed in whole cents by a window over the handful of
    region rows left after the aggregate.
    """
    regions = wide.groupBy("region").agg(F.sum(cents(F.col(REV))).alias("_c"))
    total = F.sum("_c").over(Window.partitionBy()) / 100
    revenue = F.col("_c") / 100
    share = F.when(total != 0, round_half_even(100 * revenue / total, 1))
    return regions.select("region", revenue.alias("revenue"), share.alias("share_pct"))


#: Bits of ``gid``: city=4, product_name=2, category=1 (1 = rolled up).
ALL_SALES, BY_CITY, BY_PRODUCT, BY_CATEGORY = 7, 3, 5, 6


def group_totals(wide: DataFrame, *within: str) -> DataFrame:
    """Rows (``n``), ``units`` and cents (``c``) of all sales and of each city, product
    and category, told apart by ``gid``; for each value of ``within`` on its own.

    One pass over the table sums up each combination of city, product and
    category; grouping sets over those give the totals of each.
    """
    combined = wide.groupBy(*within, "city", "product_name", "category").agg(
        F.count(F.lit(1)).alias("n"), _units().alias("units"), F.sum(cents(F.col(REV))).alias("c")
    )
    sets = [[*within], [*within, "city"], [*within, "product_name"], [*within, "category"]]
    return combined.groupingSets(sets, *within, "city", "product_name", "category").agg(
        F.grouping_id().cast("int").alias("gid"), F.sum("n").alias("n"), F.sum("units").alias("units"), F.sum("c").alias("c")
    )


def add_up(groups: DataFrame) -> DataFrame:
    """One row per group, where ``groups`` has ``group_totals`` of several parts of a table."""
    sums = [F.sum(c).alias(c) for c in ("n", "units", "c")]
    return groups.groupBy("gid", "city", "product_name", "category").agg(*sums)


def units_from(groups: DataFrame) -> DataFrame:
    """``product_units`` from ``group_totals``."""
    return groups.where(F.col("gid") == BY_PRODUCT).select("product_name", "units")


def kpi_report(wide: DataFrame) -> DataFrame:
    """Headline figures in one row, also for an empty table."""
    return kpis_from(group_totals(wide))


def kpis_from(groups: DataFrame) -> DataFrame:
    """``kpi_report`` from ``group_totals``: a global aggregate picks the best group of each kind."""
    sets = groups.withColumn("revenue", F.col("c") / 100)

    def pick(key: str, measure: str, gid: int) -> Column:
        keep = F.col("gid") == gid
        order = F.struct(
            F.col(measure).isNull(), -F.col(measure), F.col(key).isNull(), F.col(key)
        )
        return F.min_by(F.when(keep, F.col(key)), F.when(keep, order))

    return sets.agg(
        F.coalesce(F.sum(F.when(F.col("gid") == ALL_SALES, F.col("n"))), F.lit(0)).cast("long").alias("total_transactions"),
        F.max(F.when(F.col("gid") == ALL_SALES, F.col("revenue"))).alias("total_revenue"),
        pick("city", "revenue", BY_CITY).alias("top_city"),
        pick("product_name", "units", BY_PRODUCT).alias("top_product"),
        pick("category", "revenue", BY_CATEGORY).alias("top_category"),
    )


def _panel(df: DataFrame, panel: str, label: Column, value: Column, order: list[Column]) -> DataFrame:
    return df.select(
        F.lit(panel).alias("panel"),
        F.row_number().over(Window.orderBy(*order)).alias("position"),
        label.alias("label"),
        value.cast("double").alias("value"),
    )


def day_totals(wide: DataFrame, *within: str) -> DataFrame:
    """Cents (``c``) per city, region and day; for each value of ``within`` on its own."""
    return wide.groupBy(*within, "city", "region", "sale_date").agg(F.sum(cents(F.col(REV))).alias("c"))


def dashboard_series(wide: DataFrame) -> DataFrame:
    """The four chart series as (panel, position, label, value)."""
    return dashboard_from(day_totals(wide), product_units(wide))


def dashboard_from(days: DataFrame, products: DataFrame) -> DataFrame:
    """``dashboard_series`` from ``day_totals`` and ``product_units``.

    Each panel is numbered over its aggregated rows (one per city, region,
    day, or the seven top products), never over raw sales rows. The three
    revenue panels share one aggregate by city, region and day.
    """
    def revenue_per(key: str) -> DataFrame:
        return days.groupBy(F.col(key).alias("l")).agg((F.sum("c") / 100).alias("v"))

    by_value = [F.col("v").desc_nulls_last(), F.col("l").asc_nulls_last()]
    city, region = revenue_per("city"), revenue_per("region")
    daily = revenue_per("sale_date").select(F.col("l").alias("d"), day_text(F.col("l")).alias("l"), "v")
    top = _top(products, "units", ["product_name"], 7).select(
        F.col("product_name").alias("l"), F.col("units").alias("v")
    )
    return (
        _panel(city, "city_revenue", F.col("l"), F.col("v"), by_value)
        .unionByName(_panel(top, "top_products", F.col("l"), F.col("v"), by_value))
        .unionByName(_panel(daily, "daily_trend", F.col("l"), F.col("v"), [F.col("d").asc_nulls_first()]))
        .unionByName(_panel(region, "region_revenue", F.col("l"), F.col("v"), by_value))
    )


def chart_labels(series: DataFrame) -> DataFrame:
    """Display labels for each dashboard point."""
    panel, label, value = F.col("panel"), F.col("label"), F.col("value")
    short = (
        F.when(panel == "top_products", short_product_label(label))
        .when(panel == "daily_trend", month_day_label(label))
        .otherwise(label)
    )
    return series.select(
        "panel",
        "position",
        short.alias("short_label"),
        thousands_label(value).alias("thousands_label"),
        currency_label(value).alias("currency_label"),
    )


def report_reconciliation(wide: DataFrame) -> DataFrame:
    """Check that each revenue breakdown adds up to the grand total.

    The four breakdowns are the store-day, city, daily and region reports.
    Sums run over whole cents, so a balanced breakdown differs by exactly 0.
    The breakdowns share one aggregate; the grand total is summed from the
    table itself, so that it checks that aggregate too.
    """
    shared = wide.groupBy("store_name", "city", "region", "sale_date").agg(F.sum(cents(F.col(REV))).alias("c"))
    grand = wide.agg(F.sum(cents(F.col(REV))).alias("grand_cents"))
    parts = []
    for name, keys in (
        ("store_day", ["store_name", "city", "sale_date"]),
        ("city", ["city"]),
        ("daily", ["sale_date"]),
        ("region", ["region"]),
    ):
        groups = shared.groupBy(*keys).agg(F.sum("c").alias("c"))
        parts.append(groups.agg(F.sum("c").alias("part_cents")).select(F.lit(name).alias("breakdown"), "part_cents"))
    rows = grand.select(F.lit(None).cast("string").alias("breakdown"), F.col("grand_cents").alias("part_cents"))
    for p in parts:
        rows = rows.unionByName(p)
    # five rows: the grand total (null name) and one per breakdown
    grand_cents = F.max(F.when(F.col("breakdown").isNull(), F.col("part_cents"))).over(Window.partitionBy())
    with_grand = rows.withColumn("grand_cents", grand_cents).where(F.col("breakdown").isNotNull())
    diff = F.coalesce(F.col("part_cents"), F.lit(0)) - F.coalesce(F.col("grand_cents"), F.lit(0))
    return with_grand.select(
        "breakdown",
        (F.col("part_cents") / 100).alias("breakdown_total"),
        (F.col("grand_cents") / 100).alias("grand_total"),
        (diff / 100).alias("difference"),
        (F.abs(diff / 100) < 0.005).alias("balanced"),
    )


# Reference SQL (DuckDB dialect).  ``wide_cents`` is the wide table with each
# line's revenue in whole cents.
def _over_wide(body: str) -> str:
    return WIDE_TABLE_CTES + body


TOTAL_TRANSACTIONS_SQL = _over_wide("SELECT count(*) AS total_transactions FROM wide")
TOTAL_REVENUE_SQL = _over_wide("SELECT sum(cents) / 100 AS total_revenue FROM wide_cents")
REVENUE_STATS_SQL = _over_wide("""
SELECT sum(cents) / 100 / count(total_revenue) AS mean_revenue,
       max(total_revenue) AS max_revenue, min(total_revenue) AS min_revenue
FROM wide_cents
""")
CITY_REVENUE_SQL = _over_wide("SELECT city, sum(cents) / 100 AS revenue FROM wide_cents GROUP BY city")
KNOWN_CITY_REVENUE_SQL = _over_wide("""
SELECT city, coalesce(sum(cents) / 100, 0.0) AS city_revenue
FROM wide_cents WHERE city IS NOT NULL GROUP BY city
""")
REGION_REVENUE_SQL = _over_wide("SELECT region, sum(cents) / 100 AS revenue FROM wide_cents GROUP BY region")
DAILY_TREND_SQL = _over_wide("SELECT sale_date, sum(cents) / 100 AS revenue FROM wide_cents GROUP BY sale_date")
STORE_DAY_REVENUE_SQL = _over_wide("""
SELECT store_name, city, sale_date, count(*) AS transactions,
       CAST(sum(quantity) AS BIGINT) AS total_qty, sum(cents) / 100 AS daily_revenue
FROM wide_cents GROUP BY store_name, city, sale_date
""")
TOP3_PRODUCTS_SQL = _over_wide("""
SELECT CAST(row_number() OVER (ORDER BY total_qty_sold DESC NULLS LAST, product_name ASC NULLS LAST,
                                    category ASC NULLS LAST) AS INTEGER) AS rank,
       product_name, category, total_qty_sold, total_revenue
FROM (SELECT product_name, category, CAST(sum(quantity) AS BIGINT) AS total_qty_sold,
             sum(cents) / 100 AS total_revenue
      FROM wide_cents GROUP BY product_name, category)
QUALIFY rank <= 3
""")
TOP_CITY_SQL = _over_wide("""
SELECT city, sum(cents) / 100 AS revenue FROM wide_cents GROUP BY city
ORDER BY revenue DESC NULLS LAST, city ASC NULLS LAST LIMIT 1
""")
TOP_PRODUCT_SQL = _over_wide("""
SELECT product_name, CAST(sum(quantity) AS BIGINT) AS units FROM wide GROUP BY product_name
ORDER BY units DESC NULLS LAST, product_name ASC NULLS LAST LIMIT 1
""")
TOP_CATEGORY_SQL = _over_wide("""
SELECT category, sum(cents) / 100 AS revenue FROM wide_cents GROUP BY category
ORDER BY revenue DESC NULLS LAST, category ASC NULLS LAST LIMIT 1
""")
TOP7_PRODUCTS_SQL = _over_wide("""
SELECT CAST(row_number() OVER (ORDER BY units DESC NULLS LAST, product_name ASC NULLS LAST) AS INTEGER) AS rank,
       product_name, units
FROM (SELECT product_name, CAST(sum(quantity) AS BIGINT) AS units FROM wide GROUP BY product_name)
QUALIFY rank <= 7
""")
REGION_SHARE_SQL = _over_wide("""
SELECT region, c / 100 AS revenue,
       CASE WHEN sum(c) OVER () / 100 <> 0
            THEN round_even(100 * (c / 100) / (sum(c) OVER () / 100) * 10, 0) / 10 END AS share_pct
FROM (SELECT region, sum(cents) AS c FROM wide_cents GROUP BY region)
""")
KPI_REPORT_SQL = _over_wide("""
SELECT (SELECT count(*) FROM wide) AS total_transactions,
       (SELECT sum(cents) / 100 FROM wide_cents) AS total_revenue,
       (SELECT city FROM (SELECT city, sum(cents) AS r FROM wide_cents GROUP BY city)
        ORDER BY r DESC NULLS LAST, city ASC NULLS LAST LIMIT 1) AS top_city,
       (SELECT product_name FROM (SELECT product_name, sum(quantity) AS u FROM wide GROUP BY product_name)
        ORDER BY u DESC NULLS LAST, product_name ASC NULLS LAST LIMIT 1) AS top_product,
       (SELECT category FROM (SELECT category, sum(cents) AS r FROM wide_cents GROUP BY category)
        ORDER BY r DESC NULLS LAST, category ASC NULLS LAST LIMIT 1) AS top_category
""")
DASHBOARD_SERIES_SQL = _over_wide("""
SELECT 'city_revenue' AS panel,
       CAST(row_number() OVER (ORDER BY v DESC NULLS LAST, l ASC NULLS LAST) AS INTEGER) AS position,
       l AS label, CAST(v AS DOUBLE) AS value
FROM (SELECT city AS l, sum(cents) / 100 AS v FROM wide_cents GROUP BY city)
UNION ALL
SELECT 'top_products', CAST(row_number() OVER (ORDER BY v DESC NULLS LAST, l ASC NULLS LAST) AS INTEGER), l,
       CAST(v AS DOUBLE)
FROM (SELECT product_name AS l, sum(quantity) AS v FROM wide GROUP BY product_name
      ORDER BY v DESC NULLS LAST, l ASC NULLS LAST LIMIT 7)
UNION ALL
SELECT 'daily_trend', CAST(row_number() OVER (ORDER BY d ASC NULLS FIRST) AS INTEGER),
       strftime(d, '%Y-%m-%d'), CAST(v AS DOUBLE)
FROM (SELECT sale_date AS d, sum(cents) / 100 AS v FROM wide_cents GROUP BY sale_date)
UNION ALL
SELECT 'region_revenue', CAST(row_number() OVER (ORDER BY v DESC NULLS LAST, l ASC NULLS LAST) AS INTEGER), l,
       CAST(v AS DOUBLE)
FROM (SELECT region AS l, sum(cents) / 100 AS v FROM wide_cents GROUP BY region)
""")
CHART_LABELS_SQL = f"""
SELECT panel, position,
       CASE WHEN panel = 'top_products' THEN nullif(regexp_extract(label, '(\\S+)', 1), '')
            WHEN panel = 'daily_trend' THEN substring(label, 6, 5)
            ELSE label END AS short_label,
       CASE WHEN value IS NOT NULL
            THEN 'Rs ' || CAST(CAST(round_even(value / 1000, 0) AS BIGINT) AS VARCHAR) || 'K' END
            AS thousands_label,
       CASE WHEN value IS NOT NULL THEN 'Rs ' || format('{{:,.2f}}', value) END AS currency_label
FROM ({DASHBOARD_SERIES_SQL})
"""
REPORT_RECONCILIATION_SQL = _over_wide("""
, parts AS (
    SELECT 'store_day' AS breakdown, (SELECT sum(c) FROM (SELECT sum(cents) AS c FROM wide_cents
                                       GROUP BY store_name, city, sale_date)) AS part_cents
    UNION ALL SELECT 'city', (SELECT sum(c) FROM (SELECT sum(cents) AS c FROM wide_cents GROUP BY city))
    UNION ALL SELECT 'daily', (SELECT sum(c) FROM (SELECT sum(cents) AS c FROM wide_cents GROUP BY sale_date))
    UNION ALL SELECT 'region', (SELECT sum(c) FROM (SELECT sum(cents) AS c FROM wide_cents GROUP BY region))
), grand AS (SELECT sum(cents) AS grand_cents FROM wide_cents)
SELECT breakdown, part_cents / 100 AS breakdown_total, grand_cents / 100 AS grand_total,
       (coalesce(part_cents, 0) - coalesce(grand_cents, 0)) / 100 AS difference,
       abs((coalesce(part_cents, 0) - coalesce(grand_cents, 0)) / 100) < 0.005 AS balanced
FROM parts, grand
""")
RESTATED_DAYS_SQL = WIDE_TABLE_CTES.replace("sales_feed", "(SELECT * FROM sales_feed WHERE received_at < TIMESTAMP '2026-06-01')") + f"""
, earlier AS (SELECT sale_date, count(*) AS n, coalesce(sum(cents), 0) AS made FROM wide_cents GROUP BY sale_date),
later AS (SELECT sale_date, count(*) AS n, coalesce(sum(cents), 0) AS made FROM ({WIDE_TABLE_CTES} SELECT * FROM wide_cents) GROUP BY sale_date)
SELECT e.sale_date, e.n AS transactions_before, l.n AS transactions_after, e.made / 100 AS revenue_before,
       l.made / 100 AS revenue_after, (l.made - e.made) / 100 AS revenue_change
FROM earlier e JOIN later l ON e.sale_date IS NOT DISTINCT FROM l.sale_date
WHERE l.n > e.n
"""
