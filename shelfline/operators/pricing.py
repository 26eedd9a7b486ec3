"""Catalogue prices over time: pricing each sale as of its day, what price
changes bring in, how sales react to prices, and what moved revenue.

A price holds from its day until the product's next one, so each product's
history becomes periods that don't overlap and a sale finds at most one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.money import cents, line_revenue
from shelfline.operators.wide_sql import WIDE_TABLE_CTES
from shelfline.schemas import WIDE_COLUMNS


def _monday(day: Column) -> Column:
    return F.date_sub(day, F.weekday(day))


def price_periods(price_history: DataFrame) -> DataFrame:
    """One row per product and price: the days from ``valid_from`` up to, but
    without, ``valid_to`` (null for the last price), and whether the price
    ``changed`` from the one before it. Repeated rows count once."""
    known = price_history.where("product_id IS NOT NULL AND valid_from IS NOT NULL")
    prices = known.groupBy("product_id", "valid_from").agg(F.max("price").alias("price"))
    by_day = Window.partitionBy("product_id").orderBy("valid_from")
    return prices.select(
        "product_id", "valid_from", F.lead("valid_from").over(by_day).alias("valid_to"), "price",
        (F.lag("valid_from").over(by_day).isNotNull() & ~F.lag("price").over(by_day).eqNullSafe(F.col("price"))).alias("changed"),
    )


def price_by_day(wide: DataFrame, price_history: DataFrame) -> DataFrame:
    """The wide table with each sale priced at the catalogue price of its day.

    A sale without a day, or dated before the product's first price, has no
    price and no revenue; so has one on a day when the price was withdrawn.
    """
    periods = price_periods(price_history).select(
        F.col("product_id").alias("_product"), "valid_from", "valid_to", F.col("price").alias("_price")
    )
    holds = (
        (F.col("product_id") == F.col("_product"))
        & (F.col("sale_date") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("sale_date") < F.col("valid_to")))
    )
    priced = wide.drop("price", "total_revenue").join(periods, holds, "left").withColumnRenamed("_price", "price")
    return priced.withColumn("total_revenue", line_revenue(F.col("quantity"), F.col("price"))).select(WIDE_COLUMNS)


def promo_lift_by_category(dated: DataFrame, price_history: DataFrame) -> DataFrame:
    """Revenue per category in product-weeks with and without a price change.

    ``dated`` is the wide table priced by day. ``lift_pct`` compares the
    changed weeks with what the same products make in as many steady weeks;
    products with only one kind of week don't enter it.
    """
    weeks = (
        dated.where("total_revenue IS NOT NULL")
        .groupBy("category", "product_id", _monday(F.col("sale_date")).alias("week"))
        .agg(F.sum(cents(F.col("total_revenue"))).alias("made"))
    )
    changes = price_periods(price_history).where("changed").select("product_id", _monday(F.col("valid_from")).alias("week"))
    weeks = weeks.join(changes.distinct().withColumn("changed", F.lit(True)), ["product_id", "week"], "left")
    changed = F.col("changed").isNotNull()
    products = weeks.groupBy("category", "product_id").agg(
        F.count_if(changed).alias("changed_weeks"),
        F.coalesce(F.sum(F.when(changed, F.col("made"))), F.lit(0)).alias("changed_made"),
        F.count_if(~changed).alias("steady_weeks"),
        F.coalesce(F.sum(F.when(~changed, F.col("made"))), F.lit(0)).alias("steady_made"),
    )
    both = (F.col("changed_weeks") > 0) & (F.col("steady_weeks") > 0)
    usual = F.col("changed_weeks") * F.col("steady_made") / F.col("steady_weeks")
    return products.groupBy("category").agg(
        F.sum("changed_weeks").alias("changed_weeks"),
        (F.sum("changed_made") / 100).alias("changed_revenue"),
        F.sum("steady_weeks").alias("steady_weeks"),
        (F.sum("steady_made") / 100).alias("steady_revenue"),
        (100 * (F.try_divide(F.sum(F.when(both, F.col("changed_made"))), F.sum(F.when(both, usual))) - 1)).alias("lift_pct"),
    )


def revenue_change_drivers(dated: DataFrame, base: dt.date, current: dt.date) -> DataFrame:
    """Why each category's revenue changed from the quarter that starts on
    ``base`` to the one that starts on ``current``.

    ``dated`` is the wide table priced by day. For products sold in both
    quarters, the price effect is what today's units cost more than at the old
    average prices; the volume effect is what more units bring in at the
    category's old average price; the rest is a shift between cheap and dear
    products. Other products were gained or lost.
    """
    day, units, made = F.col("sale_date"), F.col("quantity"), cents(F.col("total_revenue"))
    quarters = {"0": F.lit(base), "1": F.lit(current)}
    within = {q: (day >= start) & (day < F.add_months(start, 3)) for q, start in quarters.items()}
    products = (
        dated.where((within["0"] | within["1"]) & F.col("total_revenue").isNotNull())
        .groupBy("category", "product_id")
        .agg(*[
            F.coalesce(F.sum(F.when(within[q], value)), F.lit(0)).alias(name + q)
            for q in within for name, value in (("made", made), ("units", units))
        ])
    )
    kept = (F.col("units0") > 0) & (F.col("units1") > 0)
    at_old_price = F.col("units1") * F.try_divide("made0", "units0")

    def total(value: Column, some: Column) -> Column:
        return F.coalesce(F.sum(F.when(some, value)), F.lit(0))

    sums = products.groupBy("category").agg(
        F.sum("made0").alias("base"), F.sum("made1").alias("current"),
        total(F.col("made0"), kept).alias("kept0"), total(F.col("units0"), kept).alias("units0"), total(F.col("units1"), kept).alias("units1"),
        total(F.col("made1") - at_old_price, kept).alias("price"), total(at_old_price, kept).alias("at_old_price"),
        total(F.col("made1"), ~kept).alias("gained"), total(F.col("made0"), ~kept).alias("lost"),
    )
    average = F.coalesce(F.try_divide("kept0", "units0"), F.lit(0.0))
    effects = {
        "base_revenue": F.col("base"), "current_revenue": F.col("current"), "price_effect": F.col("price"),
        "volume_effect": average * (F.col("units1") - F.col("units0")), "mix_effect": F.col("at_old_price") - average * F.col("units1"),
        "gained_revenue": F.col("gained"), "lost_revenue": 0 - F.col("lost"),
    }
    return sums.select("category", *[(F.round(value) / 100).alias(name) for name, value in effects.items()])


def price_elasticity(clean: DataFrame, price_history: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """By how many percent each product's sales change when its price rises by
    one percent, with the standard error.

    A line is fitted through the product's price and its share of all sales on
    each trading day from ``first`` to ``last`` on which it has a price above 0,
    days without a sale included. Shares instead of counts keep busy seasons
    out. The sums of the fit merge across tasks, so no product is ever gathered.
    Only the list of days goes to every task; prices by day and sales by product
    and day grow with the catalogue and are joined where they are.
    """
    sold = clean.where("quantity > 0").withColumn("day", F.col("sale_date").cast("date"))
    sold = sold.where(F.col("day").between(F.lit(first), F.lit(last)))
    days = sold.groupBy("day").agg(F.count(F.lit(1)).alias("all_sales"))
    counts = sold.where("product_id IS NOT NULL").groupBy("product_id", "day").agg(F.count(F.lit(1)).alias("n"))
    begin = F.greatest("valid_from", F.lit(first))
    end = F.least(F.coalesce(F.date_sub("valid_to", 1), F.lit(last)), F.lit(last))
    priced = price_periods(price_history).where((F.col("price") > 0) & ~F.isnan("price") & (begin <= end))
    points = (
        priced.select("product_id", "price", F.explode(F.sequence(begin, end)).alias("day"))
        .join(F.broadcast(days), "day").join(counts.hint("merge"), ["product_id", "day"], "left")
        .withColumn("n", F.coalesce("n", F.lit(0))).withColumn("share", F.col("n") / F.col("all_sales"))
    )
    fits = points.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("days"), F.sum("n").alias("sales"), (F.min("price") < F.max("price")).alias("moved"),
        (F.avg("price") / F.nullif(F.avg("share"), F.lit(0.0))).alias("scale"),
        F.regr_sxx("share", "price").alias("sxx"), F.regr_sxy("share", "price").alias("sxy"), F.regr_syy("share", "price").alias("syy"),
    )
    slope = F.try_divide("sxy", "sxx")
    error = F.sqrt(F.greatest(F.col("syy") - slope * F.col("sxy"), F.lit(0.0)) / F.nullif(F.col("days") - 2, F.lit(0)) / F.col("sxx"))
    known = (F.col("days") >= 3) & F.col("moved") & (F.col("sales") > 0)
    return fits.select(
        "product_id", "days", "sales",
        F.when(known, F.round(slope * F.col("scale"), 4)).alias("elasticity"),
        F.when(known, F.round(error * F.col("scale"), 4)).alias("std_error"),
    )


# Reference SQL (DuckDB dialect).
DATED_WIDE_CTES = WIDE_TABLE_CTES + """
, dated AS (
    SELECT w.* REPLACE (h.price AS price, round_even(w.quantity * h.price * 100, 0) / 100 AS total_revenue)
    FROM wide w ASOF LEFT JOIN (SELECT DISTINCT product_id, valid_from, price FROM price_history) h
      ON w.product_id = h.product_id AND w.sale_date >= h.valid_from
)
"""
DATED_PRICE_FACT_SQL = DATED_WIDE_CTES + "SELECT * FROM dated"
PROMO_LIFT_BY_CATEGORY_SQL = DATED_WIDE_CTES + """
, steps AS (
    SELECT product_id, valid_from, price, row_number() OVER w AS place, lag(price) OVER w AS before
    FROM (SELECT DISTINCT product_id, valid_from, price FROM price_history)
    WINDOW w AS (PARTITION BY product_id ORDER BY valid_from)
),
changes AS (
    SELECT DISTINCT product_id, date_trunc('week', valid_from) AS week
    FROM steps WHERE place > 1 AND price IS DISTINCT FROM before
),
weeks AS (
    SELECT category, product_id, date_trunc('week', sale_date) AS week, sum(CAST(total_revenue AS DECIMAL(18, 2))) AS made,
           (product_id, date_trunc('week', sale_date)) IN (SELECT (product_id, week) FROM changes) AS changed
    FROM dated WHERE total_revenue IS NOT NULL GROUP BY ALL
),
products AS (
    SELECT category, product_id, count(*) FILTER (changed) AS cw, coalesce(sum(made) FILTER (changed), 0) AS cr,
           count(*) FILTER (NOT changed) AS sw, coalesce(sum(made) FILTER (NOT changed), 0) AS sr
    FROM weeks GROUP BY ALL
)
SELECT category, CAST(sum(cw) AS BIGINT) AS changed_weeks, CAST(sum(cr) AS DOUBLE) AS changed_revenue,
       CAST(sum(sw) AS BIGINT) AS steady_weeks, CAST(sum(sr) AS DOUBLE) AS steady_revenue,
       100 * (CAST(sum(cr) FILTER (cw > 0 AND sw > 0) AS DOUBLE)
              / nullif(sum(cw * CAST(sr AS DOUBLE) / sw) FILTER (cw > 0 AND sw > 0), 0) - 1) AS lift_pct
FROM products GROUP BY category
"""
REVENUE_CHANGE_DRIVERS_SQL = DATED_WIDE_CTES + """
, products AS (
    SELECT category, product_id,
           coalesce(sum(total_revenue) FILTER (early), 0) AS r0, coalesce(sum(total_revenue) FILTER (NOT early), 0) AS r1,
           coalesce(sum(quantity) FILTER (early), 0) AS u0, coalesce(sum(quantity) FILTER (NOT early), 0) AS u1
    FROM (SELECT *, sale_date < DATE '2026-04-01' AS early FROM dated
          WHERE total_revenue IS NOT NULL AND sale_date BETWEEN DATE '2026-01-01' AND DATE '2026-06-30')
    GROUP BY category, product_id
),
marked AS (SELECT *, u0 > 0 AND u1 > 0 AS kept FROM products),
sums AS (
    SELECT category, sum(r0) AS base, sum(r1) AS now, coalesce(sum(u0) FILTER (kept), 0) AS u0, coalesce(sum(u1) FILTER (kept), 0) AS u1,
           coalesce(sum(r0) FILTER (kept) / sum(u0) FILTER (kept), 0) AS average,
           coalesce(sum(r1 - u1 * r0 / u0) FILTER (kept), 0) AS price, coalesce(sum(u1 * r0 / u0) FILTER (kept), 0) AS old_price,
           coalesce(sum(r1) FILTER (NOT kept), 0) AS gained, coalesce(sum(r0) FILTER (NOT kept), 0) AS lost
    FROM marked GROUP BY category
)
SELECT category, round(base, 2) AS base_revenue, round(now, 2) AS current_revenue, round(price, 2) AS price_effect,
       round(average * (u1 - u0), 2) AS volume_effect, round(old_price - average * u1, 2) AS mix_effect,
       round(gained, 2) AS gained_revenue, round(0 - lost, 2) AS lost_revenue
FROM sums
"""
PRICE_ELASTICITY_SQL = WIDE_TABLE_CTES + """
, s AS (
    SELECT product_id, CAST(sale_date AS DATE) AS day FROM cleaned
    WHERE quantity > 0 AND CAST(sale_date AS DATE) BETWEEN DATE '2025-07-01' AND DATE '2026-06-30'
),
days AS (SELECT day, count(*) AS n FROM s GROUP BY day),
day_prices AS (
    SELECT p.product_id, d.day, d.n, h.price
    FROM (SELECT DISTINCT product_id FROM price_history) p CROSS JOIN days d
    ASOF JOIN (SELECT DISTINCT product_id, valid_from, price FROM price_history) h
      ON p.product_id = h.product_id AND d.day >= h.valid_from
),
points AS (
    SELECT p.product_id, p.price AS x, coalesce(c.m, 0) AS m, coalesce(c.m, 0) / p.n AS y
    FROM day_prices p LEFT JOIN (SELECT product_id, day, count(*) AS m FROM s GROUP BY ALL) c
      ON c.product_id = p.product_id AND c.day = p.day
    WHERE p.price > 0 AND NOT isnan(p.price)
),
fits AS (
    SELECT product_id, count(*) AS days, CAST(sum(m) AS BIGINT) AS sales, count(DISTINCT x) > 1 AND count(*) > 2 AND sum(m) > 0 AS known,
           regr_sxx(y, x) AS sxx, regr_sxy(y, x) AS sxy, regr_syy(y, x) AS syy, avg(x) AS mx, avg(y) AS my
    FROM points GROUP BY product_id
)
SELECT product_id, days, sales, CASE WHEN known THEN round(sxy / sxx * mx / my, 4) END AS elasticity,
       CASE WHEN known THEN round(sqrt(greatest(syy - sxy * sxy / sxx, 0) / (days - 2) / sxx) * mx / my, 4) END AS std_error
FROM fits
"""
