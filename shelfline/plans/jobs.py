"""Report and check jobs over the input tables in one folder.

Each job reads ``sales_feed``, ``store_list``, ``product_list`` (and, for the
file checks, ``feed_files`` and ``feed_lines``) from ``data_dir`` as Parquet,
builds what it needs and returns a lazy DataFrame.  Jobs that need the wide
revenue table build it from the raw inputs with ``build_fact``, unless
``data_dir`` is a folder that nightly loads save to: then they report from
the newest saved table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators import approx, baskets, clean, enrich, feeds, keys, models, pricing, profile, quality, reports, stores, trends
from shelfline.operators.wide_sql import WIDE_TABLE_CTES
from shelfline.plans import history, incremental, nightly, upkeep
from shelfline.schemas import SALE_COLUMNS, Rules
from shelfline.session import new_run_dir
from shelfline.sources import catalog
from shelfline.sources.table_store import Snapshots
from shelfline.sources.tables import (
    InputPaths,
    Star,
    load_star,
    read_feed_files,
    read_feed_lines,
    read_price_history,
    read_store_openings,
)

# The day these reports are made for; the command line sets today or another day.
RULES = Rules(as_of=dt.datetime(2026, 7, 1))


#: First and last day of the trading year that yearly reports cover.
TRADING_YEAR = (dt.date(2025, 7, 1), dt.date(2026, 6, 30))


def _run_day() -> dt.date | None:
    return RULES.as_of and RULES.as_of.date()


def inputs(spark: SparkSession, data_dir: str) -> Star:
    return load_star(spark, InputPaths.in_folder(data_dir))


def wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest wide table that a nightly load saved under ``data_dir``, or
    else the one built from the input tables there."""
    if Snapshots(spark, data_dir, marker=nightly.RUN_REPORT_MARKER).current():
        return nightly.saved_wide_table(spark, data_dir)
    star = inputs(spark, data_dir)
    return enrich.build_fact(star.sales, star.stores, star.products, RULES)


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs(spark, data_dir).sales


# --- profiles and rules on the raw inputs ---------------------------------

def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    star = inputs(spark, data_dir)
    return profile.table_shape(
        {"sales": star.sales.select(SALE_COLUMNS), "stores": star.stores, "products": star.products}
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.preview_rows(_sales(spark, data_dir), 5)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    star = inputs(spark, data_dir)
    return profile.null_profile(
        {"sales": star.sales.select(SALE_COLUMNS), "stores": star.stores, "products": star.products}
    )


def clamp_negative_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.clamp_negative_quantity(_sales(spark, data_dir), RULES)


def coerce_sale_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.coerce_sale_date(_sales(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.amount_outliers(_sales(spark, data_dir), RULES)


def large_quantity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.large_quantity_rows(_sales(spark, data_dir), RULES)


def future_dated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.future_dated_sales(_sales(spark, data_dir), RULES)


def invalid_price_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invalid_price_products(inputs(spark, data_dir).products)


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    star = inputs(spark, data_dir)
    return quality.validation_summary(star.sales, star.products, RULES)


# --- cleaning and enrichment ------------------------------------------------

def dedup_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.dedup_sales(_sales(spark, data_dir), RULES)


def fill_null_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.fill_null_quantity(clean.dedup_sales(_sales(spark, data_dir), RULES))


def drop_null_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.drop_null_amount(clean.fill_null_quantity(clean.dedup_sales(_sales(spark, data_dir), RULES)))


def cast_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_sales(_sales(spark, data_dir), RULES)


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned rows; what the cleaning removed is saved beside them."""
    return clean.save_clean_sales(_sales(spark, data_dir), new_run_dir(spark, "clean_sales"), RULES).rows


def clean_sales_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many duplicates and rows without an amount the cleaning removes."""
    return clean.save_clean_sales(_sales(spark, data_dir), new_run_dir(spark, "clean_sales"), RULES).counts


def join_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    star = inputs(spark, data_dir)
    return enrich.join_stores(clean.clean_sales(star.sales, RULES), star.stores)


def join_products(spark: SparkSession, data_dir: str) -> DataFrame:
    star = inputs(spark, data_dir)
    return enrich.join_products(enrich.join_stores(clean.clean_sales(star.sales, RULES), star.stores), star.products)


def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    star = inputs(spark, data_dir)
    joined = enrich.join_products(enrich.join_stores(clean.clean_sales(star.sales, RULES), star.stores), star.products)
    return enrich.add_line_revenue(joined)


def build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide_table(spark, data_dir)


def unknown_key_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    star = inputs(spark, data_dir)
    return keys.unknown_key_sales(clean.clean_sales(star.sales, RULES), star.stores, star.products)


def sale_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return keys.sale_id_conflicts(_sales(spark, data_dir))


def store_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return keys.store_key_conflicts(inputs(spark, data_dir).stores)


def product_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return keys.product_key_conflicts(inputs(spark, data_dir).products)


def product_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return keys.product_name_collisions(inputs(spark, data_dir).products)


def dormant_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    star = inputs(spark, data_dir)
    return trends.dormant_stores(clean.clean_sales(star.sales, RULES), star.stores)


# --- reports over the wide table ---------------------------------------------

def total_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.total_transactions(wide_table(spark, data_dir))


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.total_revenue(wide_table(spark, data_dir))


def revenue_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_stats(wide_table(spark, data_dir))


def city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.city_revenue(wide_table(spark, data_dir))


def known_city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.known_city_revenue(wide_table(spark, data_dir))


def region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.region_revenue(wide_table(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_trend(wide_table(spark, data_dir))


def store_day_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.store_day_revenue(wide_table(spark, data_dir))


def top3_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top3_products(wide_table(spark, data_dir))


def top_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_city(wide_table(spark, data_dir))


def top_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_product(wide_table(spark, data_dir))


def top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_category(wide_table(spark, data_dir))


def top7_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top7_products(wide_table(spark, data_dir))


def region_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.region_share(wide_table(spark, data_dir))


def kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.kpi_report(wide_table(spark, data_dir))


def dashboard_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dashboard_series(wide_table(spark, data_dir))


def chart_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.chart_labels(reports.dashboard_series(wide_table(spark, data_dir)))


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_reconciliation(wide_table(spark, data_dir))


# --- trends, rankings and shares ------------------------------------------------

def store_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.store_running_revenue(wide_table(spark, data_dir))


def store_moving_avg_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.store_moving_avg_7d(wide_table(spark, data_dir))


def region_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.region_week_over_week(wide_table(spark, data_dir))


def daily_trend_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.daily_trend_filled(wide_table(spark, data_dir))


def region_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.region_month_pivot(wide_table(spark, data_dir))


def region_category_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.region_category_month_rollup(wide_table(spark, data_dir))


def product_sale_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.product_sale_span(wide_table(spark, data_dir))


def distinct_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.distinct_products_per_store(wide_table(spark, data_dir))


def store_day_quantity_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.store_day_quantity_percentiles(wide_table(spark, data_dir))


def weekday_revenue_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.weekday_revenue_profile(wide_table(spark, data_dir))


def store_revenue_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.store_revenue_by_id(wide_table(spark, data_dir))


def top_products_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.top_products_per_region(wide_table(spark, data_dir))


def store_rank_in_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.store_rank_in_region(wide_table(spark, data_dir))


def category_share_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.category_share_by_city(wide_table(spark, data_dir))


def pareto_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.pareto_products(wide_table(spark, data_dir))


def dated_price_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide table with each sale at the catalogue price of its day."""
    return pricing.price_by_day(wide_table(spark, data_dir), read_price_history(spark, _paths(data_dir)))


def promo_lift_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.promo_lift_by_category(dated_price_fact(spark, data_dir), read_price_history(spark, _paths(data_dir)))


def comparable_store_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth from the first to the second quarter of 2026."""
    openings = read_store_openings(spark, _paths(data_dir))
    return stores.comparable_store_growth(wide_table(spark, data_dir), openings, dt.date(2026, 1, 1), dt.date(2026, 4, 1))


def assortment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    star = inputs(spark, data_dir)
    return stores.assortment_gaps(enrich.build_fact(star.sales, star.stores, star.products, RULES), star.stores, star.products)


def assortment_gaps_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    star = inputs(spark, data_dir)
    wide = enrich.build_fact(star.sales, star.stores, star.products, RULES)
    return stores.assortment_gaps_by_season(wide, star.stores, star.products, as_of=_run_day())


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed revenue from the first to the second quarter of 2026."""
    return pricing.revenue_change_drivers(dated_price_fact(spark, data_dir), dt.date(2026, 1, 1), dt.date(2026, 4, 1))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How sales reacted to prices in the trading year from July 2025."""
    sales = clean.clean_sales(_sales(spark, data_dir), RULES)
    return pricing.price_elasticity(sales, read_price_history(spark, _paths(data_dir)), *TRADING_YEAR)


def products_sold_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.products_sold_together(wide_table(spark, data_dir), inputs(spark, data_dir).products)


def unknown_id_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    star = inputs(spark, data_dir)
    return keys.unknown_id_suggestions(clean.clean_sales(star.sales, RULES), star.stores, star.products)


# --- approximate summaries -----------------------------------------------------

def approx_distinct_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_products_per_store(wide_table(spark, data_dir))


def approx_daily_distinct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_distinct_sales(wide_table(spark, data_dir))


def quarterly_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated different products each store sold per quarter, merged from
    sketches that are saved per day."""
    path = new_run_dir(spark, "daily_product_sketches")
    approx.daily_sketches(wide_table(spark, data_dir), "store_id", "product_id").write.parquet(path)
    quarter = F.to_date(F.date_trunc("quarter", "sale_date"))
    return approx.distinct_by_period(spark.read.parquet(path), "store_id", quarter, "products_est")


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_revenue_quantiles(wide_table(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_products(wide_table(spark, data_dir))


# --- delivered files ---------------------------------------------------------------

def _paths(data_dir: str) -> InputPaths:
    return InputPaths.in_folder(data_dir)


def file_arrival_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.file_arrival_status(read_feed_files(spark, _paths(data_dir)))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.late_arrivals(_sales(spark, data_dir))


def delivery_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.delivery_bursts(_sales(spark, data_dir))


def input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _paths(data_dir)
    return feeds.input_check(read_feed_files(spark, p), read_feed_lines(spark, p))


def feed_csv_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered lines into a typed table and a quarantine; return the rows."""
    target = new_run_dir(spark, "feed_csv_parse")
    return feeds.load_feed_lines(spark, read_feed_lines(spark, _paths(data_dir)), target).rows


# --- saved tables and incremental loads ------------------------------------------

LATE_CUTOFF = dt.datetime(2026, 5, 1)
BUSY_MONTHS_SQL = """
SELECT region, CAST(date_trunc('month', sale_date) AS DATE) AS month, count(DISTINCT store_id) AS stores,
       round(sum(total_revenue), 2) AS revenue
FROM retail_sales
WHERE sale_date IS NOT NULL
GROUP BY region, CAST(date_trunc('month', sale_date) AS DATE)
HAVING count(*) >= 100
"""


def nightly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly load into a fresh folder and return the saved wide table."""
    target = new_run_dir(spark, "nightly_load")
    return nightly.run_nightly(spark, InputPaths.in_folder(data_dir), target, RULES).wide


def nightly_load_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly load from ``sales_feed.csv``, ``store_list.csv`` and ``product_list.csv``."""
    target = new_run_dir(spark, "nightly_load")
    return nightly.run_nightly(spark, InputPaths.in_folder(data_dir, "csv"), target, RULES, "csv").wide


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load into one folder at the end of each quarter and report on every run."""
    runs = nightly.load_quarters(spark, inputs(spark, data_dir), new_run_dir(spark, "load_history"))
    return runs.select(
        "as_of", "rows_in", "duplicates_removed", "nulls_dropped", "rows_out", "warning_count", "status", "total_revenue"
    )


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every load recorded in a folder that nightly loads save to, newest first."""
    return nightly.run_history(spark, data_dir).orderBy(F.desc("started_at"))


def delivered_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly load from the delivered files' text and return the saved wide table."""
    paths, star = _paths(data_dir), inputs(spark, data_dir)
    files, lines = read_feed_files(spark, paths), read_feed_lines(spark, paths)
    target = new_run_dir(spark, "delivered_files_load")
    return nightly.load_delivered_files(spark, files, lines, star.stores, star.products, target, RULES).wide


def corrected_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide table in which a corrected sale replaces its earlier version."""
    star = inputs(spark, data_dir)
    return enrich.build_fact(clean.latest_versions(star.sales), star.stores, star.products, RULES)


def restated_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the load of the end of May 2026 and the latest one as tables, and
    report from them which days have changed."""
    star, root = inputs(spark, data_dir), new_run_dir(spark, "restated_days")
    early = star.sales.where(F.col("received_at") < F.lit("2026-06-01 00:00:00").cast("timestamp_ntz"))
    for name, sales in (("retail_sales_earlier", early), ("retail_sales_latest", star.sales)):
        wide = enrich.build_fact(sales, star.stores, star.products, RULES)
        catalog.replace_catalog_table(spark, wide, f"spark_catalog.default.{name}", f"{root}/{name}")
    return reports.restated_days(spark.table("retail_sales_earlier"), spark.table("retail_sales_latest"))


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return nightly.run_report_for(inputs(spark, data_dir), RULES)


def saved_table_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the wide table, reopen it and run a statement on it: each
    region's months with at least 100 sales."""
    path = f"{new_run_dir(spark, 'saved_table_sql')}/wide"
    wide_table(spark, data_dir).write.parquet(path)
    return nightly.query_wide_table(spark.read.parquet(path), BUSY_MONTHS_SQL)


def wide_table_db_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the wide table as the catalog table ``retail_sales``."""
    root = new_run_dir(spark, "wide_table_db_export")
    return catalog.replace_catalog_table(spark, wide_table(spark, data_dir), "spark_catalog.default.retail_sales", root)


def late_day_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "late_day_refresh")
    return incremental.late_day_refresh(spark, inputs(spark, data_dir), root, LATE_CUTOFF, RULES)


def incremental_day_load(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "incremental_day_load")
    return incremental.load_files_incrementally(spark, inputs(spark, data_dir), root, 128, RULES).read()


def sales_version_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "sales_version_upsert")
    return incremental.sales_version_upsert(spark, _sales(spark, data_dir), root, 128)


def report_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in the feed's files step by step and return the totals kept so."""
    return upkeep.update_totals(spark, inputs(spark, data_dir), new_run_dir(spark, "report_upkeep"), rules=RULES)


def sales_as_known_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the history of all sale versions and report from it for each month end."""
    star, root = inputs(spark, data_dir), new_run_dir(spark, "sales_as_known_on")
    return history.monthly_sales_as_known(history.save_sale_history(star.sales, f"{root}/history"), star.stores, star.products, RULES)


# Reference SQL (DuckDB dialect) for the saved-table query above.
SAVED_TABLE_SQL_SQL = WIDE_TABLE_CTES + BUSY_MONTHS_SQL.replace("FROM retail_sales", "FROM wide")


# --- models and samples ------------------------------------------------------------

def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.stratified_sample(wide_table(spark, data_dir), 0.01, 7)


def store_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'store_clusters')}/features"
    models.store_features(wide_table(spark, data_dir)).write.parquet(path)
    return models.store_clusters(spark.read.parquet(path))


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.daily_revenue_forecast(wide_table(spark, data_dir), as_of=RULES.as_of)


def consistent_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit stores and regions once, save both, and make them add up."""
    wide, folder = wide_table(spark, data_dir), new_run_dir(spark, "consistent_forecasts")
    for name, keys_of in (("stores", ("region", "store_id")), ("regions", ("region",))):
        models.daily_revenue_forecast(wide, as_of=RULES.as_of, keys=keys_of).write.parquet(f"{folder}/{name}")
    return models.consistent_forecasts(spark.read.parquet(f"{folder}/stores"), spark.read.parquet(f"{folder}/regions"))


def revenue_shift_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.revenue_shift_days(wide_table(spark, data_dir), *TRADING_YEAR)


def amount_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.amount_anomaly_scores(clean.clean_sales(_sales(spark, data_dir), RULES))


def store_sale_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.store_sale_gaps(wide_table(spark, data_dir))
