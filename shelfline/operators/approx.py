"""Approximate summaries that stay cheap on very large feeds.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``): a fixed-size,
mergeable state per group, combined map-side, with exact coupon lists for
small cardinalities.  Quantiles use Spark's mergeable quantile summaries.
Frequent products use Spark's mergeable frequent-items sketch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the sketch's register count: relative standard error about 0.8%.
HLL_LG_K = 14


def approx_distinct(df: DataFrame, key: str, value: str, out: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct non-null ``value``s per ``key`` (null key is a group).

    Sketches skip the empty text, so every value gets a sign in front."""
    return df.groupBy(key).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(value)), lg_k)).cast("double").alias(out)
    )


def daily_sketches(wide: DataFrame, key: str, value: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """A ``sketch`` of the distinct non-null ``value``s of each ``key`` and sale day.

    Saved once, sketches answer for any range of days without the sales."""
    marked = F.concat(F.lit("="), F.col(value))
    return wide.groupBy(key, "sale_date").agg(F.hll_sketch_agg(marked, lg_k).alias("sketch"))


def distinct_by_period(sketches: DataFrame, key: str, period: Column, out: str) -> DataFrame:
    """Estimated distinct values per ``key`` and ``period`` (an expression of
    ``sale_date``), from daily sketches. A value sold on many days counts once."""
    merged = F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double")
    return sketches.groupBy(key, period.alias("period")).agg(merged.alias(out))


def approx_distinct_products_per_store(wide: DataFrame) -> DataFrame:
    return approx_distinct(wide, "store_id", "product_id", "products_est")


def approx_daily_distinct_sales(wide: DataFrame) -> DataFrame:
    return approx_distinct(wide, "sale_date", "sale_id", "sale_ids_est")


def approx_revenue_quantiles(wide: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of line revenue per region.

    With ``accuracy`` a, the rank error is at most n / a; small groups come
    out exact (nearest-rank).
    """
    q = F.percentile_approx("total_revenue", [0.5, 0.9, 0.99], accuracy)
    return (
        wide.where(F.col("total_revenue").isNotNull())
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
        .select(
            "region",
            "lines",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def approx_top_products(wide: DataFrame, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Product ids making up at least ``share`` of all lines, from one pass.

    A sketch follows up to ``tracked`` ids. Its counts are never too low and
    too high by at most about 3 / ``tracked`` of all lines, so no id that
    reaches ``share`` is missed, and none below half of it is reported.
    """
    if tracked < 6 / share:
        raise ValueError("too few tracked ids for the requested share")
    # Fewer than 2 / share ids can reach half the share; null may be one more.
    most = int(2 / share) + 1
    summary = wide.agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(product_id, {most}, {tracked})").alias("top")
    )
    return (
        summary.select("n", F.inline("top"))
        .where(F.col("item").isNotNull() & (F.col("count") >= F.col("n") * share))
        .select(F.col("item").alias("product_id"), F.col("count").cast("double").alias("lines_est"))
    )
