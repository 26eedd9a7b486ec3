"""Read the input tables by column name with their declared types."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.schemas import PRODUCT_TYPES, SALE_COLUMNS, SALES_TYPES, STORE_TYPES


def typed(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Select the named columns with the given types, failing on a missing one."""
    missing = [c for c in types if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks required columns: {missing}")
    return df.select([F.col(c).cast(t).alias(c) for c, t in types.items()])


def read_parquet(spark: SparkSession, path: str, types: dict[str, str]) -> DataFrame:
    return typed(spark.read.parquet(path), types)


@dataclass(frozen=True)
class InputPaths:
    """Where the load finds its inputs."""

    sales: str
    stores: str
    products: str
    feed_files: str | None = None
    feed_lines: str | None = None
    price_history: str | None = None
    store_openings: str | None = None

    @classmethod
    def in_folder(cls, folder: str, kind: str = "parquet") -> "InputPaths":
        """The standard table names inside one folder of Parquet or CSV tables."""
        folder = folder.rstrip("/")
        return cls(
            sales=f"{folder}/sales_feed.{kind}",
            stores=f"{folder}/store_list.{kind}",
            products=f"{folder}/product_list.{kind}",
            feed_files=f"{folder}/feed_files.{kind}",
            feed_lines=f"{folder}/feed_lines.{kind}",
            price_history=f"{folder}/price_history.{kind}",
            store_openings=f"{folder}/store_openings.{kind}",
        )


def read_sales(spark: SparkSession, paths: InputPaths) -> DataFrame:
    """The delivered sales feed: six sale columns plus received_at and source_file."""
    return read_parquet(spark, paths.sales, SALES_TYPES)


def read_stores(spark: SparkSession, paths: InputPaths) -> DataFrame:
    return read_parquet(spark, paths.stores, STORE_TYPES)


def read_products(spark: SparkSession, paths: InputPaths) -> DataFrame:
    return read_parquet(spark, paths.products, PRODUCT_TYPES)


def read_feed_files(spark: SparkSession, paths: InputPaths) -> DataFrame:
    return spark.read.parquet(paths.feed_files).select(
        "file_name", "business_date", "expected_at", "arrived_at", "size_bytes"
    )


def read_feed_lines(spark: SparkSession, paths: InputPaths) -> DataFrame:
    return spark.read.parquet(paths.feed_lines).select("line_id", "file_name", "line_no", "line")


def read_price_history(spark: SparkSession, paths: InputPaths) -> DataFrame:
    return read_parquet(spark, paths.price_history, {"product_id": "string", "valid_from": "date", "price": "double"})


def read_store_openings(spark: SparkSession, paths: InputPaths) -> DataFrame:
    return read_parquet(spark, paths.store_openings, {"store_id": "string", "opened_on": "date"})


@dataclass(frozen=True)
class Star:
    """The three inputs of the nightly load."""

    sales: DataFrame
    stores: DataFrame
    products: DataFrame


def load_star(spark: SparkSession, paths: InputPaths, file_format: str = "parquet") -> Star:
    """The three inputs with their declared types, from Parquet or CSV files."""
    if file_format == "csv":
        from shelfline.sources.csv_files import read_csv

        return Star(
            read_csv(spark, paths.sales, {c: t for c, t in SALES_TYPES.items() if c in SALE_COLUMNS}),
            read_csv(spark, paths.stores, STORE_TYPES),
            read_csv(spark, paths.products, PRODUCT_TYPES),
        )
    if file_format != "parquet":
        raise ValueError(f"unsupported input format: {file_format}")
    return Star(read_sales(spark, paths), read_stores(spark, paths), read_products(spark, paths))
