"""Sales on two time axes: when they were made, and when they were known.

The saved history has every version of every sale with the time span in which
it was the latest one known. So the state of any past moment, and any report
made of it, can be read again without a new load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.money import cents
from shelfline.operators import clean, enrich
from shelfline.operators.wide_sql import WIDE_TABLE_CTES
from shelfline.schemas import SALE_COLUMNS, Rules

SPAN = ("known_from", "known_to")


def save_sale_history(sales: DataFrame, path: str) -> DataFrame:
    """Write every version of ``sales`` to ``path`` and read it back: the six sale
    columns as delivered, ``known_from`` (its arrival) and ``known_to`` (the
    arrival of the next version; null for the latest). Copies count once."""
    versions = sales.groupBy("sale_id", "received_at").agg(F.max(F.struct(*SALE_COLUMNS)).alias("_sale"))
    following = F.lead("received_at").over(Window.partitionBy("sale_id").orderBy("received_at"))
    versions.select("_sale.*", F.col("received_at").alias("known_from"), following.alias("known_to")).write.parquet(path)
    return sales.sparkSession.read.parquet(path)


def _wide(history: DataFrame, stores: DataFrame, products: DataFrame, rules: Rules, keep: tuple[str, ...] = ()) -> DataFrame:
    return enrich.enrich(clean.finish_records(clean.normalize_records(history, rules, keep), keep), stores, products, keep)


def wide_table_known_before(
    history: DataFrame, moment: dt.datetime, stores: DataFrame, products: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """The wide table of what was known just before ``moment``, each sale in its
    latest version by then."""
    at = F.lit(str(moment)).cast("timestamp_ntz")
    known = history.where((F.col("known_from") < at) & (F.col("known_to").isNull() | (F.col("known_to") >= at)))
    return _wide(known, stores, products, rules)


def monthly_sales_as_known(history: DataFrame, stores: DataFrame, products: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Sales by month as they were known at the end of each month with deliveries.

    A version adds to its sale month when it arrives and takes its share back when
    the next version does. These changes are added up by month of arrival first,
    so the reports of all months cost one pass, however many months there are.
    """
    arrived, replaced = (F.trunc(c, "month") for c in SPAN)
    changes = F.array(F.struct(arrived.alias("month"), F.lit(1).alias("sign")), F.struct(replaced.alias("month"), F.lit(-1).alias("sign")))
    made, sign = cents(F.col("total_revenue")), F.col("sign")
    monthly = (
        _wide(history, stores, products, rules, SPAN)
        .select(F.trunc("sale_date", "month").alias("sale_month"), "quantity", "total_revenue", F.inline(changes)).where("month IS NOT NULL")
        .groupBy("month", "sale_month").agg(
            F.sum(sign).alias("n"), F.sum(sign * F.col("quantity")).alias("units"),
            F.coalesce(F.sum(sign * made), F.lit(0)).alias("cents"), F.sum(F.when(made.isNotNull(), sign).otherwise(0)).alias("priced"),
        )
    )
    months = history.select(arrived.alias("known")).distinct()
    last = months.agg(F.max("known")).scalar()
    return (
        monthly.withColumn("known", F.explode(F.sequence("month", last, F.expr("INTERVAL 1 MONTH"))))
        .join(months, "known", "left_semi")
        .groupBy("known", "sale_month").agg(*[F.sum(c).alias(c) for c in ("n", "units", "cents", "priced")])
        .where("n > 0")
        .select(
            F.last_day("known").alias("known_on"), "sale_month", F.col("n").alias("transactions"), "units",
            F.when(F.col("priced") > 0, F.col("cents") / 100).alias("revenue"),
        )
    )


# Reference SQL (DuckDB dialect): every month end's own load, told apart by the
# beginning of the sale ids.
SALES_AS_KNOWN_ON_SQL = WIDE_TABLE_CTES.replace("FROM sales_feed", """FROM (
        SELECT * REPLACE (m.known_on || sale_id AS sale_id)
        FROM sales_feed f JOIN (SELECT DISTINCT last_day(received_at) AS known_on FROM sales_feed) m
          ON f.received_at < m.known_on + INTERVAL 1 DAY
        QUALIFY row_number() OVER (PARTITION BY m.known_on, f.sale_id ORDER BY received_at DESC) = 1
    )""") + """
SELECT CAST(sale_id[:10] AS DATE) AS known_on, CAST(date_trunc('month', sale_date) AS DATE) AS sale_month,
       count(*) AS transactions, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(CAST(total_revenue AS DECIMAL(18, 2))) AS DOUBLE) AS revenue
FROM wide GROUP BY 1, 2
"""
