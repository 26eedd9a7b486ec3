"""Column layouts, rule thresholds and run parameters shared by all jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# The six columns that make up one sale record as the load reads it.
SALE_COLUMNS = ["sale_id", "store_id", "product_id", "quantity", "sale_date", "amount"]

# The full delivered feed row: the sale record plus delivery metadata.
FEED_COLUMNS = SALE_COLUMNS + ["received_at", "source_file"]

STORE_COLUMNS = ["store_id", "store_name", "city", "region"]
PRODUCT_COLUMNS = ["product_id", "product_name", "category", "price"]

# The wide revenue table, in its published column order.
WIDE_COLUMNS = [
    "sale_id", "store_id", "product_id", "quantity", "sale_date", "amount",
    "store_name", "city", "region",
    "product_name", "category", "price", "total_revenue",
]

WIDE_SCHEMA_DDL = (
    "sale_id string, store_id string, product_id string, quantity bigint, sale_date date, "
    "amount double, store_name string, city string, region string, product_name string, "
    "category string, price double, total_revenue double"
)

# Declared types of the inputs, used to read them by name with fixed types.
SALES_TYPES = {
    "sale_id": "string", "store_id": "string", "product_id": "string",
    "quantity": "double", "sale_date": "string", "amount": "double",
    "received_at": "timestamp_ntz", "source_file": "string",
}
STORE_TYPES = {c: "string" for c in STORE_COLUMNS}
PRODUCT_TYPES = {
    "product_id": "string", "product_name": "string", "category": "string", "price": "double",
}

# Text tokens that mean "missing" in delivered text files (besides the empty field).
FEED_NULL_TOKENS = ["NA", "null", "NaN", "N/A", "None", "nan", "#N/A"]

# Tokens that a spreadsheet-style CSV reader treats as missing by default.
CSV_NULL_TOKENS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Text that counts as a number; a cast alone would also take 12d or 0x1p3.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


@dataclass(frozen=True)
class Rules:
    """Data-quality thresholds and the run day.

    min_quantity: quantities below it are set to 0.
    max_amount:   till amounts above it are flagged as outliers.
    max_quantity: quantities above it are flagged as implausible.
    as_of:        midnight starting the run day; later sale dates are "future".
                  If not given, it is the current day of each run, and a stream
                  follows the calendar.
    """

    min_quantity: float = 0
    max_amount: float = 500_000
    max_quantity: float = 10_000
    as_of: dt.datetime | None = None
