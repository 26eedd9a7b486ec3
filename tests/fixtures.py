"""Small hand-made inputs.  All names and values are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.sources.tables import Star

SALES_DDL = (
    "sale_id string, store_id string, product_id string, quantity double, sale_date string, "
    "amount double, received_at timestamp_ntz, source_file string"
)
STORES_DDL = "store_id string, store_name string, city string, region string"
PRODUCTS_DDL = "product_id string, product_name string, category string, price double"

EDGE_SALES = [
    ("t1", "A", "X", 2.0, "2025-03-01", 21.0),
    ("t1", "A", "X", 2.0, "2025-03-01", 21.0),
    ("t2", "A", "X", -1.0, "2025-03-01", 5.0),
    ("t2", "A", "X", -3.0, "2025-03-01", 5.0),
    ("t3", "B", "X", None, "2025-03-02", 7.0),
    ("t3", "B", "X", 0.0, "2025-03-02", 7.0),
    ("t4", "B", "X", 4.0, "2025-03-02", None),
    ("t5", "B", "Y", 1.0, "2025-03-02", 500000.0),
    ("t6", "B", "Z", 10001.0, "2025-03-10", 500000.01),
    ("t7", "Q", "X", 2.9, "2025-03-11", 30.0),
    ("t8", "A", "W", 3.0, "junk", 9.0),
    ("t9", None, "N", 10000.0, "2025-03-01", -4.0),
]
EDGE_STORES = [
    ("A", "Alpha", "Ashby", "North"),
    ("B", "Beta", "Brook", "South"),
    (None, "Ghost", "Nowhere", "South"),
]
EDGE_PRODUCTS = [
    ("X", 'Panel 32" wide', "Tech", 10.5),
    ("Y", "Tea tin", "Food", 0.125),
    ("Z", "Free sample", "Food", 0.0),
    ("N", "No price", "Misc", None),
]


def edge_star(spark: SparkSession) -> Star:
    import datetime as dt

    at = dt.datetime(2025, 3, 12, 9, 0, 0)
    sales = spark.createDataFrame([r + (at, "edge.csv") for r in EDGE_SALES], SALES_DDL)
    return Star(
        sales,
        spark.createDataFrame(EDGE_STORES, STORES_DDL),
        spark.createDataFrame(EDGE_PRODUCTS, PRODUCTS_DDL),
    )


def rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
