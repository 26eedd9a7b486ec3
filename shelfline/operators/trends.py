"""Time series, rankings, shares and per-key profiles of the wide table.

Windows always run over rows that an aggregate has already reduced (one per
store and day, region and week, product, ...), never over raw sales rows, so
a hot store adds days to its window partition, not sales.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.dates import weekday_number
from shelfline.functions.money import cents
from shelfline.operators.ordered import global_running_sum
from shelfline.operators.wide_sql import WIDE_TABLE_CTES

REV = "total_revenue"


def _cents_sum() -> Column:
    return F.sum(cents(F.col(REV)))


def _dated(wide: DataFrame) -> DataFrame:
    return wide.where(F.col("sale_date").isNotNull())


def _day_number(day: Column) -> Column:
    return F.unix_date(day)


def store_day_cents(wide: DataFrame) -> DataFrame:
    """(store_id, sale_date, day_cents, day_units, lines) over dated rows."""
    return _dated(wide).groupBy("store_id", "sale_date").agg(
        F.coalesce(_cents_sum(), F.lit(0)).alias("day_cents"),
        F.sum("quantity").alias("day_units"),
        F.count(F.lit(1)).alias("lines"),
    )


def store_running_revenue(wide: DataFrame) -> DataFrame:
    """Each store's daily revenue and its running total to date."""
    days = store_day_cents(wide)
    w = Window.partitionBy("store_id").orderBy("sale_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(
        "store_id",
        "sale_date",
        (F.col("day_cents") / 100).alias("day_revenue"),
        (F.sum("day_cents").over(w) / 100).alias("running_revenue"),
    )


def store_moving_avg_7d(wide: DataFrame) -> DataFrame:
    """Seven-calendar-day moving average of each store's daily revenue.

    The frame is a range of day numbers, so days without sales count as 0.
    """
    days = store_day_cents(wide).withColumn("_d", _day_number(F.col("sale_date")))
    w = Window.partitionBy("store_id").orderBy("_d").rangeBetween(-6, 0)
    return days.select(
        "store_id",
        "sale_date",
        (F.col("day_cents") / 100).alias("day_revenue"),
        (F.sum("day_cents").over(w) / 100 / 7).alias("avg_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_with_sales"),
    )


def region_week_over_week(wide: DataFrame) -> DataFrame:
    """Weekly revenue per region (weeks start on Monday) and the change from the
    week before; the previous week is found by a range frame of exactly 7 days."""
    weeks = (
        _dated(wide)
        .withColumn("week_start", F.date_sub(F.col("sale_date"), F.weekday(F.col("sale_date"))))
        .groupBy("region", "week_start")
        .agg(F.coalesce(_cents_sum(), F.lit(0)).alias("_c"))
        .withColumn("_d", _day_number(F.col("week_start")))
    )
    prev = F.sum("_c").over(Window.partitionBy("region").orderBy("_d").rangeBetween(-7, -7))
    out = weeks.select("region", "week_start", (F.col("_c") / 100).alias("revenue"), (prev / 100).alias("prev_revenue"))
    growth = F.when(
        F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
        100 * (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue"),
    )
    return out.withColumn("growth_pct", growth)


def daily_trend_filled(wide: DataFrame) -> DataFrame:
    """Revenue and transactions for every calendar day between the first and
    last sale day, zero on days without sales."""
    daily = _dated(wide).groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("transactions"), _cents_sum().alias("_c")
    )
    span = daily.agg(F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi"))
    calendar = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("sale_date")
    )
    return calendar.join(daily, "sale_date", "left").select(
        "sale_date",
        F.coalesce(F.col("transactions"), F.lit(0)).cast("long").alias("transactions"),
        (F.coalesce(F.col("_c"), F.lit(0)) / 100).alias("revenue"),
    )


def month_columns(first_month: dt.date, months: int) -> list[tuple[str, dt.date]]:
    out = []
    y, m = first_month.year, first_month.month
    for _ in range(months):
        out.append((f"m_{y:04d}_{m:02d}", dt.date(y, m, 1)))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def region_month_pivot(wide: DataFrame, first_month: dt.date = dt.date(2025, 7, 1), months: int = 12) -> DataFrame:
    """Region by month revenue grid; ``other`` holds undated and out-of-range rows.

    The months are fixed, so the pivot is one conditional aggregate pass with
    no discovery of pivot values.
    """
    month = F.trunc("sale_date", "month")
    cols = month_columns(first_month, months)
    in_range = month.isin([F.lit(d) for _, d in cols])
    c = cents(F.col(REV))
    aggs = [
        (F.coalesce(F.sum(F.when(month == F.lit(d), c)), F.lit(0)) / 100).alias(name) for name, d in cols
    ]
    other = F.coalesce(F.sum(F.when(month.isNull() | ~in_range, c)), F.lit(0)) / 100
    return wide.groupBy("region").agg(*aggs, other.alias("other"))


def region_category_month_rollup(wide: DataFrame) -> DataFrame:
    """Revenue, units and transactions over (month, region, category) with
    subtotals by (month, region) and month, and a grand total.

    level 0..3 tells a rolled-up null from a data null.  All levels are summed
    up from the finest one.  The grand-total row comes from a global aggregate
    so it exists even for an empty table.
    """
    finest = wide.groupBy(F.trunc("sale_date", "month").alias("month"), "region", "category").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"), _cents_sum().alias("c")
    )
    measures = [
        F.coalesce(F.sum("n"), F.lit(0)).alias("transactions"),
        F.sum("q").alias("units"),
        (F.sum("c") / 100).alias("revenue"),
    ]
    sets = finest.groupingSets(
        [["month", "region", "category"], ["month", "region"], ["month"]], "month", "region", "category"
    ).agg(F.grouping_id().alias("_gid"), *measures)
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    detail = sets.select(level.alias("level"), "month", "region", "category", "transactions", "units", "revenue")
    grand = finest.agg(*measures).select(
        F.lit(3).alias("level"),
        F.lit(None).cast("date").alias("month"),
        F.lit(None).cast("string").alias("region"),
        F.lit(None).cast("string").alias("category"),
        "transactions",
        "units",
        "revenue",
    )
    return detail.unionByName(grand)


def product_sale_span(wide: DataFrame) -> DataFrame:
    """First and last sale day, active days and units per product id."""
    return (
        wide.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.min("sale_date").alias("first_sale"),
            F.max("sale_date").alias("last_sale"),
            F.count_distinct("sale_date").alias("active_days"),
            F.sum("quantity").alias("units"),
        )
    )


def distinct_products_per_store(wide: DataFrame) -> DataFrame:
    """Exact number of distinct product ids per store id."""
    return wide.groupBy("store_id").agg(F.count_distinct("product_id").alias("products"))


def store_day_quantity_percentiles(wide: DataFrame, ps: tuple[float, ...] = (0.5, 0.9)) -> DataFrame:
    """Exact nearest-rank percentiles of each store's daily units.

    The rank ceil(p * days) is computed in decimal so 0.9 * 10 is exactly 9.
    The window holds one row per store and day.
    """
    days = store_day_cents(wide).select("store_id", "sale_date", F.col("day_units").alias("v"))
    w = Window.partitionBy("store_id")
    ranked = days.withColumn("_r", F.row_number().over(w.orderBy("v"))).withColumn(
        "days", F.count(F.lit(1)).over(w)
    )
    aggs = []
    for p in ps:
        k = F.ceil(F.lit(Decimal(str(p))) * F.col("days")).cast("long")
        aggs.append(F.max(F.when(F.col("_r") == k, F.col("v"))).alias(f"p{int(round(p * 100))}"))
    return ranked.groupBy("store_id").agg(F.max("days").cast("long").alias("days"), *aggs)


def weekday_revenue_profile(wide: DataFrame) -> DataFrame:
    """Revenue by region and weekday (1 = Monday) with the average per sale day."""
    out = (
        _dated(wide)
        .withColumn("weekday", weekday_number(F.col("sale_date")))
        .groupBy("region", "weekday")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            (F.coalesce(_cents_sum(), F.lit(0)) / 100).alias("revenue"),
            F.count_distinct("sale_date").alias("days"),
        )
    )
    return out.withColumn("avg_day_revenue", F.col("revenue") / F.col("days"))


def store_revenue_by_id(wide: DataFrame) -> DataFrame:
    """Transactions, units, revenue and selling days per store id."""
    return wide.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("quantity").alias("units"),
        (_cents_sum() / 100).alias("revenue"),
        F.count_distinct("sale_date").alias("days"),
    )


def top_products_per_region(wide: DataFrame, k: int = 5) -> DataFrame:
    """Each region's k best-selling product names by units.

    Spark limits each window partition to k rows before the shuffle
    (window group limit), so the exchange carries at most k rows per region
    per task.
    """
    groups = wide.groupBy("region", "product_name").agg(
        F.sum("quantity").alias("units"), (_cents_sum() / 100).alias("revenue")
    )
    w = Window.partitionBy("region").orderBy(F.col("units").desc_nulls_last(), F.col("product_name").asc_nulls_last())
    return (
        groups.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("region", "rank", "product_name", "units", "revenue")
    )


def store_rank_in_region(wide: DataFrame) -> DataFrame:
    """Rank of every store within its region by revenue, with its share."""
    groups = wide.groupBy("region", "store_id", "store_name").agg(_cents_sum().alias("_c"))
    region = Window.partitionBy("region")
    ranked = groups.select(
        "region",
        "store_id",
        "store_name",
        (F.col("_c") / 100).alias("revenue"),
        F.rank().over(region.orderBy(F.col("_c").desc_nulls_last())).cast("int").alias("rank"),
        (F.sum("_c").over(region) / 100).alias("_total"),
    )
    share = F.when(
        F.col("revenue").isNotNull() & F.col("_total").isNotNull() & (F.col("_total") != 0),
        100 * F.col("revenue") / F.col("_total"),
    )
    return ranked.withColumn("share_pct", share).drop("_total")


def category_share_by_city(wide: DataFrame) -> DataFrame:
    """Each category's share of revenue within its city."""
    groups = wide.groupBy("city", "category").agg(_cents_sum().alias("_c"))
    total = F.sum("_c").over(Window.partitionBy("city"))
    out = groups.select(
        "city", "category", (F.col("_c") / 100).alias("revenue"), (total / 100).alias("_total")
    )
    share = F.when(
        F.col("revenue").isNotNull() & F.col("_total").isNotNull() & (F.col("_total") != 0),
        100 * F.col("revenue") / F.col("_total"),
    )
    return out.withColumn("share_pct", share).drop("_total")


def pareto_products(wide: DataFrame, share: float = 0.8) -> DataFrame:
    """Products that together make the first ``share`` of revenue.

    Positive-revenue products are ordered by revenue descending, then id; the
    running sum over that global order is computed slice by slice
    (``global_running_sum``), never in a single task.
    """
    groups = (
        wide.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(_cents_sum().alias("_c"))
        .where(F.col("_c") > 0)
    )
    order = [F.col("_c").desc(), F.col("product_id").asc()]
    running = global_running_sum(
        groups, order, "_c", running_col="_run", position_col="position", total_col="_total"
    )
    return running.where((F.col("_run") - F.col("_c")) < F.lit(share) * F.col("_total")).select(
        F.col("position").cast("long").alias("position"),
        "product_id",
        (F.col("_c") / 100).alias("revenue"),
        (F.col("_run") / F.col("_total")).alias("cum_share"),
    )


def dormant_stores(clean_sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Distinct store-list rows with a non-null id that never appears in the sales.

    The wide table's store ids are exactly the cleaned sales' store ids (both
    lookups are left joins), so the anti-join reads the cleaned sales and skips
    the enrichment.
    """
    sold = clean_sales.select("store_id").where(F.col("store_id").isNotNull()).distinct()
    return stores.where(F.col("store_id").isNotNull()).distinct().join(sold, "store_id", "left_anti")


# Reference SQL (DuckDB dialect).
def _over_wide(body: str) -> str:
    return WIDE_TABLE_CTES + body


_STORE_DAYS = """
, store_days AS (
    SELECT store_id, sale_date, coalesce(sum(cents), 0) AS day_cents, sum(quantity) AS day_units
    FROM wide_cents WHERE sale_date IS NOT NULL GROUP BY store_id, sale_date
)
"""
STORE_RUNNING_REVENUE_SQL = _over_wide(_STORE_DAYS + """
SELECT store_id, sale_date, day_cents / 100 AS day_revenue,
       sum(day_cents) OVER (PARTITION BY store_id ORDER BY sale_date
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / 100 AS running_revenue
FROM store_days
""")
STORE_MOVING_AVG_7D_SQL = _over_wide(_STORE_DAYS + """
SELECT a.store_id, a.sale_date, a.day_cents / 100 AS day_revenue,
       sum(b.day_cents) / 100 / 7 AS avg_7d, CAST(count(*) AS INTEGER) AS days_with_sales
FROM store_days a JOIN store_days b
  ON a.store_id IS NOT DISTINCT FROM b.store_id
 AND b.sale_date BETWEEN a.sale_date - INTERVAL 6 DAY AND a.sale_date
GROUP BY a.store_id, a.sale_date, a.day_cents
""")
REGION_WEEK_OVER_WEEK_SQL = _over_wide("""
, weeks AS (
    SELECT region, CAST(date_trunc('week', sale_date) AS DATE) AS week_start, coalesce(sum(cents), 0) AS c
    FROM wide_cents WHERE sale_date IS NOT NULL GROUP BY region, week_start
)
SELECT w.region, w.week_start, w.c / 100 AS revenue, p.c / 100 AS prev_revenue,
       CASE WHEN p.c IS NOT NULL AND p.c <> 0
            THEN 100 * (w.c / 100 - p.c / 100) / (p.c / 100) END AS growth_pct
FROM weeks w LEFT JOIN weeks p
  ON w.region IS NOT DISTINCT FROM p.region AND p.week_start = w.week_start - INTERVAL 7 DAY
""")
DAILY_TREND_FILLED_SQL = _over_wide("""
, daily AS (
    SELECT sale_date, count(*) AS n, sum(cents) AS c FROM wide_cents
    WHERE sale_date IS NOT NULL GROUP BY sale_date
), days AS (
    SELECT CAST(unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY)) AS DATE) AS sale_date
    FROM daily HAVING count(*) > 0
)
SELECT d.sale_date, coalesce(n, 0) AS transactions, coalesce(c, 0) / 100 AS revenue
FROM days d LEFT JOIN daily USING (sale_date)
""")
REGION_MONTH_PIVOT_SQL = _over_wide("""
, m AS (SELECT region, strftime(date_trunc('month', sale_date), 'm_%Y_%m') AS k, cents FROM wide_cents)
SELECT region,
""" + ",\n".join(
    f"       coalesce(sum(cents) FILTER (WHERE k = '{name}'), 0) / 100 AS {name}"
    for name, _ in month_columns(dt.date(2025, 7, 1), 12)
) + """,
       coalesce(sum(cents) FILTER (WHERE k IS NULL OR k NOT IN ("""
    + ", ".join(f"'{name}'" for name, _ in month_columns(dt.date(2025, 7, 1), 12))
    + """)), 0) / 100 AS other
FROM m GROUP BY region
""")
REGION_CATEGORY_MONTH_ROLLUP_SQL = _over_wide("""
, mw AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, region, category, quantity, cents
         FROM wide_cents)
SELECT 0 AS level, month, region, category, count(*) AS transactions, CAST(sum(quantity) AS BIGINT) AS units,
       sum(cents) / 100 AS revenue FROM mw GROUP BY month, region, category
UNION ALL
SELECT 1, month, region, NULL, count(*), CAST(sum(quantity) AS BIGINT), sum(cents) / 100
FROM mw GROUP BY month, region
UNION ALL
SELECT 2, month, NULL, NULL, count(*), CAST(sum(quantity) AS BIGINT), sum(cents) / 100 FROM mw GROUP BY month
UNION ALL
SELECT 3, NULL, NULL, NULL, count(*), CAST(sum(quantity) AS BIGINT), sum(cents) / 100 FROM mw
""")
PRODUCT_SALE_SPAN_SQL = _over_wide("""
SELECT product_id, min(sale_date) AS first_sale, max(sale_date) AS last_sale,
       count(DISTINCT sale_date) AS active_days, CAST(sum(quantity) AS BIGINT) AS units
FROM wide WHERE product_id IS NOT NULL GROUP BY product_id
""")
DISTINCT_PRODUCTS_PER_STORE_SQL = _over_wide("""
SELECT store_id, count(DISTINCT product_id) AS products FROM wide GROUP BY store_id
""")
STORE_DAY_QUANTITY_PERCENTILES_SQL = _over_wide(_STORE_DAYS + """
, ranked AS (
    SELECT store_id, day_units AS v, row_number() OVER (PARTITION BY store_id ORDER BY day_units) AS r,
           count(*) OVER (PARTITION BY store_id) AS days
    FROM store_days
)
SELECT store_id, max(days) AS days,
       CAST(max(v) FILTER (WHERE r = CAST(ceil(0.5 * days) AS BIGINT)) AS BIGINT) AS p50,
       CAST(max(v) FILTER (WHERE r = CAST(ceil(0.9 * days) AS BIGINT)) AS BIGINT) AS p90
FROM ranked GROUP BY store_id
""")
WEEKDAY_REVENUE_PROFILE_SQL = _over_wide("""
SELECT region, CAST(isodow(sale_date) AS INTEGER) AS weekday, count(*) AS transactions,
       coalesce(sum(cents), 0) / 100 AS revenue, count(DISTINCT sale_date) AS days,
       coalesce(sum(cents), 0) / 100 / count(DISTINCT sale_date) AS avg_day_revenue
FROM wide_cents WHERE sale_date IS NOT NULL GROUP BY region, weekday
""")
STORE_REVENUE_BY_ID_SQL = _over_wide("""
SELECT store_id, count(*) AS transactions, CAST(sum(quantity) AS BIGINT) AS units,
       sum(cents) / 100 AS revenue, count(DISTINCT sale_date) AS days
FROM wide_cents GROUP BY store_id
""")
TOP_PRODUCTS_PER_REGION_SQL = _over_wide("""
SELECT region, CAST(row_number() OVER (PARTITION BY region ORDER BY units DESC NULLS LAST,
                                        product_name ASC NULLS LAST) AS INTEGER) AS rank,
       product_name, units, revenue
FROM (SELECT region, product_name, CAST(sum(quantity) AS BIGINT) AS units, sum(cents) / 100 AS revenue
      FROM wide_cents GROUP BY region, product_name)
QUALIFY rank <= 5
""")
STORE_RANK_IN_REGION_SQL = _over_wide("""
SELECT region, store_id, store_name, c / 100 AS revenue,
       CAST(rank() OVER (PARTITION BY region ORDER BY c DESC NULLS LAST) AS INTEGER) AS rank,
       CASE WHEN c IS NOT NULL AND sum(c) OVER (PARTITION BY region) <> 0
            THEN 100 * (c / 100) / (sum(c) OVER (PARTITION BY region) / 100) END AS share_pct
FROM (SELECT region, store_id, store_name, sum(cents) AS c FROM wide_cents
      GROUP BY region, store_id, store_name)
""")
CATEGORY_SHARE_BY_CITY_SQL = _over_wide("""
SELECT city, category, c / 100 AS revenue,
       CASE WHEN c IS NOT NULL AND sum(c) OVER (PARTITION BY city) <> 0
            THEN 100 * (c / 100) / (sum(c) OVER (PARTITION BY city) / 100) END AS share_pct
FROM (SELECT city, category, sum(cents) AS c FROM wide_cents GROUP BY city, category)
""")
PARETO_PRODUCTS_SQL = _over_wide("""
, g AS (
    SELECT product_id, sum(cents) AS c FROM wide_cents WHERE product_id IS NOT NULL
    GROUP BY product_id HAVING sum(cents) > 0
), r AS (
    SELECT product_id, c, row_number() OVER (ORDER BY c DESC, product_id) AS position,
           sum(c) OVER (ORDER BY c DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
           sum(c) OVER () AS total
    FROM g
)
SELECT position, product_id, c / 100 AS revenue, run / total AS cum_share
FROM r WHERE run - c < 0.8 * total
""")
DORMANT_STORES_SQL = _over_wide("""
SELECT DISTINCT s.* FROM store_list s
WHERE s.store_id IS NOT NULL AND s.store_id NOT IN (SELECT store_id FROM wide WHERE store_id IS NOT NULL)
""")


def store_sale_gaps(wide: DataFrame) -> DataFrame:
    """Per store id, its selling span and the longest run of days without a sale.

    A long gap inside a store's span usually means lost feed files or an
    outage rather than a closed store.  The window holds one row per store
    and selling day.
    """
    days = _dated(wide).where(F.col("store_id").isNotNull()).select("store_id", "sale_date").distinct()
    w = Window.partitionBy("store_id").orderBy("sale_date")
    gaps = days.withColumn("_prev", F.lag("sale_date").over(w)).withColumn(
        "_gap", F.datediff(F.col("sale_date"), F.col("_prev")) - 1
    )
    order = F.struct(F.col("_gap"), -F.unix_date(F.col("sale_date")))
    return gaps.groupBy("store_id").agg(
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
        F.count(F.lit(1)).alias("active_days"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("longest_gap_days"),
        F.max_by(F.date_add(F.col("_prev"), 1), F.when(F.col("_gap") > 0, order)).alias("gap_start"),
        F.max_by(F.date_sub(F.col("sale_date"), 1), F.when(F.col("_gap") > 0, order)).alias("gap_end"),
    )


STORE_SALE_GAPS_SQL = _over_wide("""
, days AS (SELECT DISTINCT store_id, sale_date FROM wide WHERE sale_date IS NOT NULL AND store_id IS NOT NULL),
gaps AS (
    SELECT store_id, sale_date, lag(sale_date) OVER (PARTITION BY store_id ORDER BY sale_date) AS prev
    FROM days
), sized AS (
    SELECT *, datediff('day', prev, sale_date) - 1 AS gap FROM gaps
), best AS (
    SELECT store_id, prev, sale_date, gap,
           row_number() OVER (PARTITION BY store_id ORDER BY gap DESC, sale_date ASC) AS r
    FROM sized WHERE gap > 0
)
SELECT d.store_id, min(d.sale_date) AS first_sale, max(d.sale_date) AS last_sale, count(*) AS active_days,
       CAST(coalesce(max(d.gap), 0) AS INTEGER) AS longest_gap_days,
       CAST(any_value(b.prev) + INTERVAL 1 DAY AS DATE) AS gap_start,
       CAST(any_value(b.sale_date) - INTERVAL 1 DAY AS DATE) AS gap_end
FROM sized d LEFT JOIN best b ON d.store_id = b.store_id AND b.r = 1
GROUP BY d.store_id
""")
