"""Attaching store and product attributes and computing line revenue.

Both lookups are left joins on the exact key text, where a null key matches a
master row with a null key, a key listed k times gives k rows, and an unknown
key keeps the sale with null attributes.

A master list is broadcast only when its size is known to be small.  By
default Spark decides: it broadcasts a side whose estimated size (from the
files' metadata, or measured at run time under adaptive execution) is below
``spark.sql.autoBroadcastJoinThreshold``, and otherwise joins with a shuffle,
where adaptive execution splits the partitions of hot keys (one store may
hold a large share of all sales).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.money import line_revenue
from shelfline.operators.clean import clean_sales
from shelfline.operators.wide_sql import WIDE_TABLE_CTES
from shelfline.schemas import PRODUCT_COLUMNS, STORE_COLUMNS, WIDE_COLUMNS, Rules


def lookup_join(
    left: DataFrame,
    dim: DataFrame,
    key: str,
    attributes: list[str],
) -> DataFrame:
    """Left join ``dim``'s attributes onto ``left`` by null-safe equality of ``key``."""
    clash = [c for c in attributes if c in left.columns]
    if clash:
        raise ValueError(f"attribute columns already present on the left side: {clash}")
    right = dim.select(F.col(key).alias("_lookup_key"), *attributes)
    joined = left.join(right, left[key].eqNullSafe(right["_lookup_key"]), "left")
    return joined.select(*[left[c] for c in left.columns], *[right[c] for c in attributes])


def join_stores(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Attach store_name, city and region to each sale."""
    return lookup_join(sales, stores, "store_id", STORE_COLUMNS[1:])


def join_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Attach product_name, category and catalogue price to each sale."""
    return lookup_join(sales, products, "product_id", PRODUCT_COLUMNS[1:])


def add_line_revenue(enriched: DataFrame) -> DataFrame:
    """total_revenue = units times catalogue price, rounded to cents."""
    return enriched.withColumn("total_revenue", line_revenue(F.col("quantity"), F.col("price")))


def to_wide(enriched_with_revenue: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The published 13-column layout, with sale_date kept as a calendar day, and
    the columns to ``keep``."""
    return enriched_with_revenue.withColumn("sale_date", F.col("sale_date").cast("date")).select(*WIDE_COLUMNS, *keep)


def enrich(
    clean: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Cleaned sales to the wide revenue table."""
    joined = join_products(join_stores(clean, stores), products)
    return to_wide(add_line_revenue(joined), keep)


def build_fact(
    sales: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    rules: Rules = Rules(),
) -> DataFrame:
    """Raw sales feed plus master lists to the 13-column wide revenue table."""
    return enrich(clean_sales(sales, rules), stores, products)


BUILD_FACT_SQL = WIDE_TABLE_CTES + "SELECT * FROM wide"
CORRECTED_SALES_LOAD_SQL = BUILD_FACT_SQL.replace(
    "FROM sales_feed",
    "FROM (SELECT * FROM sales_feed QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY received_at DESC) = 1)",
)
JOIN_STORES_SQL = WIDE_TABLE_CTES + "SELECT * FROM with_stores"
JOIN_PRODUCTS_SQL = WIDE_TABLE_CTES + "SELECT * FROM with_products"
LINE_REVENUE_SQL = WIDE_TABLE_CTES + "SELECT * FROM priced"
