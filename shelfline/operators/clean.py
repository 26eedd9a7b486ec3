"""Cleaning the sales feed into typed, de-duplicated sale rows.

The order matters and is fixed: clamp negative quantities, read dates,
de-duplicate whole records, fill missing quantities, drop rows without an
amount, cast.  Two rows that differ only by two negative quantities therefore
merge, while a missing and a zero quantity stay apart.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.dates import parse_sale_ts
from shelfline.operators.quality import clamped_quantity
from shelfline.operators.wide_sql import WIDE_TABLE_CTES
from shelfline.schemas import SALE_COLUMNS, Rules


def missing_number(c):
    return c.isNull() | F.isnan(c)


def normalize_records(sales: DataFrame, rules: Rules = Rules(), keep: tuple[str, ...] = ()) -> DataFrame:
    """The six sale columns with quantity clamped and sale_date read as a
    timestamp, and the columns to ``keep``."""
    return sales.select(
        "sale_id",
        "store_id",
        "product_id",
        clamped_quantity(F.col("quantity"), rules).alias("quantity"),
        parse_sale_ts(F.col("sale_date")).alias("sale_date"),
        "amount",
        *keep,
    )


def dedup_records(records: DataFrame) -> DataFrame:
    """One row per distinct six-column record.

    Spark groups null with null and NaN with NaN, and combines map-side
    before the shuffle, so a heavily repeated record costs little.
    """
    return records.select(SALE_COLUMNS).dropDuplicates()


def dedup_sales(sales: DataFrame, rules: Rules = Rules()) -> DataFrame:
    return dedup_records(normalize_records(sales, rules))


def dedup_arrivals(sales: DataFrame, arrived: Column, rules: Rules = Rules()) -> DataFrame:
    """``dedup_sales`` with the smallest value of ``arrived`` among the copies of
    each record. Filtered by it, this gives the distinct records of any earlier
    time without another shuffle."""
    records = normalize_records(sales.withColumn("arrived", arrived), rules, ("arrived",))
    return records.groupBy(SALE_COLUMNS).agg(F.min("arrived").alias("arrived"))


def fill_null_quantity(records: DataFrame) -> DataFrame:
    """A missing (null or NaN) quantity counts as 0 units."""
    q = F.col("quantity")
    return records.withColumn("quantity", F.when(missing_number(q), F.lit(0.0)).otherwise(q))


def latest_versions(sales: DataFrame) -> DataFrame:
    """The record of each sale id that was received last, before any cleaning,
    so that a correction replaces the sale it corrects."""
    newest = F.max(F.struct("received_at", *SALE_COLUMNS)).alias("_newest")
    return sales.groupBy(F.col("sale_id").alias("_id")).agg(newest).select("_newest.*")


def drop_null_amount(records: DataFrame) -> DataFrame:
    """Drop rows whose till amount is null or NaN."""
    return records.where(~missing_number(F.col("amount")))


def cast_types(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Whole-unit quantity (truncated toward zero), double amount, timestamp date."""
    return records.select(
        "sale_id",
        "store_id",
        "product_id",
        F.col("quantity").cast("long").alias("quantity"),
        F.col("sale_date").cast("timestamp_ntz").alias("sale_date"),
        F.col("amount").cast("double").alias("amount"),
        *keep,
    )


def finish_records(unique_records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fill, drop and cast de-duplicated records."""
    return cast_types(drop_null_amount(fill_null_quantity(unique_records)), keep)


def clean_sales(sales: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The whole cleaning, giving typed sale rows."""
    return finish_records(dedup_sales(sales, rules))


@dataclass(frozen=True)
class CleanedSales:
    rows: DataFrame
    counts: DataFrame


def save_clean_sales(sales: DataFrame, folder: str, rules: Rules = Rules()) -> CleanedSales:
    """Clean ``sales`` into ``folder``: the distinct records (``unique_records``)
    and a one-row table of what the cleaning removed (``counts``).

    counts: rows_in, duplicates_removed (rows in minus distinct records) and
    nulls_dropped (distinct records without an amount).  The rows are finished
    from the saved records, so that these are computed only once.
    """
    spark = sales.sparkSession
    dedup_sales(sales, rules).write.parquet(f"{folder}/unique_records")
    unique = spark.read.parquet(f"{folder}/unique_records")
    rows_in = sales.agg(F.count(F.lit(1)).alias("rows_in"))
    after = unique.agg(
        F.count(F.lit(1)).alias("unique_rows"),
        F.count_if(missing_number(F.col("amount"))).alias("nulls_dropped"),
    )
    rows_in.withColumn("_one", F.lit(1)).join(after.withColumn("_one", F.lit(1)), "_one").select(
        "rows_in", (F.col("rows_in") - F.col("unique_rows")).alias("duplicates_removed"), "nulls_dropped"
    ).write.parquet(f"{folder}/counts")
    return CleanedSales(finish_records(unique), spark.read.parquet(f"{folder}/counts"))


# Reference SQL (DuckDB dialect) for each cleaning stage; the stages are the
# CTEs of the wide-table reference SQL.
def _stage(name: str) -> str:
    return WIDE_TABLE_CTES + f"SELECT * FROM {name}"


DEDUP_SALES_SQL = _stage("unique_records")
FILL_NULL_QUANTITY_SQL = _stage("filled")
DROP_NULL_AMOUNT_SQL = _stage("kept")
CAST_TYPES_SQL = _stage("cleaned")
CLEAN_SALES_SQL = _stage("cleaned")
