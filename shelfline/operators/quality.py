"""Data-quality rules on the raw inputs.

Rules count raw rows, before de-duplication, so every delivered copy counts.
No rule removes a row; only the quantity clamp changes a value.  Null and NaN
never violate a rule (Spark orders NaN above every number, so the upper-bound
rules exclude it explicitly).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.dates import parse_sale_ts
from shelfline.operators.wide_sql import AS_OF_SQL, SALE_TS_SQL
from shelfline.schemas import SALE_COLUMNS, Rules


def as_of_literal(rules: Rules) -> Column:
    if rules.as_of is None:
        return F.current_date().cast("timestamp_ntz")
    return F.lit(rules.as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def clamped_quantity(quantity: Column, rules: Rules) -> Column:
    """Quantities below the lower bound become 0; null and NaN stay as they are."""
    return F.when(quantity < F.lit(rules.min_quantity), F.lit(0.0)).otherwise(quantity)


def negative_quantity(quantity: Column, rules: Rules) -> Column:
    return quantity < F.lit(rules.min_quantity)


def amount_outlier(amount: Column, rules: Rules) -> Column:
    return (amount > F.lit(rules.max_amount)) & ~F.isnan(amount)


def large_quantity(quantity: Column, rules: Rules) -> Column:
    return (quantity > F.lit(rules.max_quantity)) & ~F.isnan(quantity)


def future_date(sale_ts: Column, rules: Rules) -> Column:
    return sale_ts > as_of_literal(rules)


def bad_date(sale_date_text: Column) -> Column:
    """Delivered date text that is present but unreadable."""
    return sale_date_text.isNotNull() & parse_sale_ts(sale_date_text).isNull()


def invalid_price(price: Column) -> Column:
    return price <= F.lit(0)


def clamp_negative_quantity(sales: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The six sale columns with negative quantities set to 0."""
    return sales.select(SALE_COLUMNS).withColumn(
        "quantity", clamped_quantity(F.col("quantity"), rules)
    )


def coerce_sale_date(sales: DataFrame) -> DataFrame:
    """The six sale columns with sale_date read as a timestamp (null if unreadable)."""
    return sales.select(SALE_COLUMNS).withColumn("sale_date", parse_sale_ts(F.col("sale_date")))


def amount_outliers(sales: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Raw feed rows whose till amount exceeds the outlier bound."""
    return sales.where(amount_outlier(F.col("amount"), rules))


def large_quantity_rows(sales: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Raw feed rows with an implausibly large quantity."""
    return sales.where(large_quantity(F.col("quantity"), rules))


def future_dated_sales(sales: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Raw sale rows dated after the start of the run day, with the read date."""
    return (
        sales.select(SALE_COLUMNS)
        .withColumn("sale_ts", parse_sale_ts(F.col("sale_date")))
        .where(future_date(F.col("sale_ts"), rules))
    )


def invalid_price_products(products: DataFrame) -> DataFrame:
    """Catalogue rows with a zero or negative price (they still price sales)."""
    return products.where(invalid_price(F.col("price")))


def _rule_rows(source: str, counts: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Turn a one-row frame of rule counts into one row per rule."""
    return counts.select(
        F.inline(
            F.array(*[
                F.struct(
                    F.lit(source).alias("source"),
                    F.lit(rule).alias("rule"),
                    F.lit(action).alias("action"),
                    F.col(rule).cast("long").alias("violations"),
                )
                for rule, action in rules
            ])
        )
    )


SALES_RULES = [
    ("negative_quantity", "set to 0"),
    ("amount_outlier", "flagged"),
    ("large_quantity", "flagged"),
    ("future_sale_date", "flagged"),
]
PRODUCT_RULES = [("invalid_price", "flagged")]


def rule_counts(sales: DataFrame, products: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Every rule with its count, fired or not: (source, rule, action, violations).

    One aggregate pass per input computes all of its rules at once.
    """
    return rules_from(sales.agg(*sales_rule_counts(rules)), products.agg(*product_rule_counts()))


def sales_rule_counts(rules: Rules = Rules()) -> list[Column]:
    """Aggregates for how many sales break each rule."""
    q, a = F.col("quantity"), F.col("amount")
    return [
        F.count_if(negative_quantity(q, rules)).alias("negative_quantity"),
        F.count_if(amount_outlier(a, rules)).alias("amount_outlier"),
        F.count_if(large_quantity(q, rules)).alias("large_quantity"),
        F.count_if(future_date(parse_sale_ts(F.col("sale_date")), rules)).alias("future_sale_date"),
    ]


def product_rule_counts() -> list[Column]:
    """Aggregates for how many products break each rule."""
    return [F.count_if(invalid_price(F.col("price"))).alias("invalid_price")]


def rules_from(sale_counts: DataFrame, product_counts: DataFrame) -> DataFrame:
    """``rule_counts`` from one row of counts for each input."""
    return _rule_rows("sales", sale_counts, SALES_RULES).unionByName(
        _rule_rows("products", product_counts, PRODUCT_RULES)
    )


def validation_summary(sales: DataFrame, products: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """One row per rule that fired at least once."""
    return rule_counts(sales, products, rules).where(F.col("violations") > 0)


# Reference SQL (DuckDB dialect) for the rule reports, with the default
# thresholds and run day.
CLAMP_NEGATIVE_QUANTITY_SQL = """
SELECT sale_id, store_id, product_id, CASE WHEN quantity < 0 THEN 0.0 ELSE quantity END AS quantity,
       sale_date, amount
FROM sales_feed
"""
COERCE_SALE_DATE_SQL = f"""
SELECT sale_id, store_id, product_id, quantity, {SALE_TS_SQL} AS sale_date, amount FROM sales_feed
"""
AMOUNT_OUTLIERS_SQL = "SELECT * FROM sales_feed WHERE amount > 500000 AND NOT isnan(amount)"
LARGE_QUANTITY_ROWS_SQL = "SELECT * FROM sales_feed WHERE quantity > 10000 AND NOT isnan(quantity)"
FUTURE_DATED_SALES_SQL = f"""
SELECT * FROM (
    SELECT sale_id, store_id, product_id, quantity, sale_date, amount, {SALE_TS_SQL} AS sale_ts
    FROM sales_feed
) WHERE sale_ts > {AS_OF_SQL}
"""
INVALID_PRICE_PRODUCTS_SQL = "SELECT * FROM product_list WHERE price <= 0"
VALIDATION_SUMMARY_SQL = f"""
SELECT * FROM (
    SELECT 'sales' AS source, 'negative_quantity' AS rule, 'set to 0' AS action,
           count(*) FILTER (WHERE quantity < 0) AS violations FROM sales_feed
    UNION ALL
    SELECT 'sales', 'amount_outlier', 'flagged', count(*) FILTER (WHERE amount > 500000 AND NOT isnan(amount)) FROM sales_feed
    UNION ALL
    SELECT 'sales', 'large_quantity', 'flagged', count(*) FILTER (WHERE quantity > 10000 AND NOT isnan(quantity)) FROM sales_feed
    UNION ALL
    SELECT 'sales', 'future_sale_date', 'flagged', count(*) FILTER (WHERE ({SALE_TS_SQL}) > {AS_OF_SQL}) FROM sales_feed
    UNION ALL
    SELECT 'products', 'invalid_price', 'flagged', count(*) FILTER (WHERE price <= 0) FROM product_list
) WHERE violations > 0
"""
