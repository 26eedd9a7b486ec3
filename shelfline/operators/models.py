"""Learned views of the sales: store segments, revenue forecasts, lasting
shifts of revenue, amount anomalies and a repeatable sample.

Features and statistics are computed with Spark aggregates; models train on
the aggregated rows (one per store, or one per region and day).  The only
Python steps are the forecast fit and the search for shifts, whose input for
each region or store is bounded by the number of calendar days, not by the
number of sales.
"""

from __future__ import annotations

import datetime as dt
import heapq
import sys
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.dates import weekday_number
from shelfline.functions.money import cents
from shelfline.schemas import WIDE_COLUMNS

# Python functions of this module travel with the job, so that executors need
# no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# --- repeatable stratified sample -------------------------------------------


def _unit_hash(seed: int, cols: list[str]):
    """A uniform number in [0, 1) from a row's values and a seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(2**53)).cast("double") / float(2**53)


def stratified_sample(
    wide: DataFrame,
    fraction: float = 0.01,
    seed: int = 7,
    strata: str = "region",
    fractions: dict[str, float] | None = None,
) -> DataFrame:
    """Keep each row with the probability of its stratum (``fractions`` by
    stratum value, else ``fraction``), decided by a hash of the row and the
    seed: independent of partitioning and row order, so reruns match, and
    no stratum is ever gathered in one place. Equal rows are counted first and
    then drawn one by one."""
    p = F.lit(fraction)
    for value, f in (fractions or {}).items():
        p = F.when(F.col(strata) == F.lit(value), F.lit(f)).otherwise(p)
    copies = wide.groupBy(WIDE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    each = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return each.where(_unit_hash(seed, [*WIDE_COLUMNS, "_copy"]) < p).select(WIDE_COLUMNS)


# --- store segments -----------------------------------------------------------


MIX_GROUPS = 32


def store_features(wide: DataFrame) -> DataFrame:
    """One row per known store id: volume, category mix and weekly pattern.

    Category text is compared trimmed and in lower case, so 'pantry ' and
    'Pantry' count together; a missing category counts as 'unknown'. The mix is
    given by the revenue shares of ``MIX_GROUPS`` groups to which categories are
    hashed, so there may be any number of them. Shares of a store without
    revenue are 0.
    """
    rows = wide.where(F.col("store_id").isNotNull()).withColumn(
        "_cat", F.coalesce(F.lower(F.trim(F.col("category"))), F.lit("unknown"))
    )
    c = F.coalesce(cents(F.col("total_revenue")), F.lit(0))
    weekday = weekday_number(F.col("sale_date"))
    group = F.pmod(F.xxhash64("_cat"), F.lit(MIX_GROUPS))
    base = rows.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        (F.sum(c) / 100).alias("revenue"),
        F.count_distinct("sale_date").alias("active_days"),
        *[F.try_divide(F.sum(F.when(weekday == d, c)), F.sum(c)).alias(f"wd_{d}") for d in range(1, 8)],
        *[F.try_divide(F.sum(F.when(group == g, c)), F.sum(c)).alias(f"mix_{g}") for g in range(MIX_GROUPS)],
    )
    top = (
        rows.groupBy("store_id", "_cat").agg(F.sum(c).alias("_c"))
        .groupBy("store_id")
        .agg(F.max_by("_cat", F.struct(F.col("_c"), F.col("_cat"))).alias("top_category"))
    )
    return base.join(top, "store_id").fillna(0.0)


def store_clusters(features: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Segment stores by k-means on standardized features (``store_features``,
    which are read several times and best saved first).

    Features: log revenue, log transactions, revenue per line, active days,
    category revenue shares and weekday revenue shares.  Output: store_id,
    segment (0..k-1), and the headline features to describe each store.
    """
    features = features.withColumn("log_revenue", F.log1p(F.greatest(F.col("revenue"), F.lit(0.0))))
    features = features.withColumn("log_transactions", F.log1p(F.col("transactions"))).withColumn(
        "line_revenue", F.col("revenue") / F.col("transactions")
    )
    ignore = {"store_id", "top_category", "revenue", "transactions"}
    inputs = [c for c in features.columns if c not in ignore]
    assembled = VectorAssembler(inputCols=inputs, outputCol="_raw", handleInvalid="keep").transform(features)
    scaled = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True).fit(assembled).transform(
        assembled
    )
    n_stores = features.count()
    model = KMeans(k=max(1, min(k, n_stores)), seed=seed, featuresCol="_x", predictionCol="segment").fit(scaled)
    weekend = (F.col("wd_6") + F.col("wd_7")).alias("weekend_share")
    return model.transform(scaled).select(
        "store_id",
        F.col("segment").cast("int").alias("segment"),
        "transactions",
        "revenue",
        F.col("line_revenue").alias("revenue_per_line"),
        "active_days",
        weekend,
        "top_category",
    )


# --- region forecast -------------------------------------------------------------


def _fit_group(keys: list[str], horizon: int, half_life: int):
    def fit(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        # Sums in floating point depend on the order of the days.
        pdf = pdf.sort_values("t")
        t = pdf["t"].to_numpy(dtype=float)
        last_t, last_day = t.max(), pdf["day"].max()

        def design(tt, weekdays):
            return np.column_stack([np.ones_like(tt), tt - last_t] + [(weekdays == d).astype(float) for d in range(2, 8)])

        # Square roots, since least squares squares them again.
        weight = 0.5 ** ((last_t - t) / (2 * half_life))
        x = design(t, pdf["weekday"].to_numpy())
        coef, *_ = np.linalg.lstsq(x * weight[:, None], pdf["revenue"].to_numpy(dtype=float) * weight, rcond=None)
        days = [last_day + dt.timedelta(days=i) for i in range(1, horizon + 1)]
        ahead = design(last_t + np.arange(1.0, horizon + 1), np.array([d.isoweekday() for d in days]))
        return pd.DataFrame({**dict(zip(keys, key)), "sale_date": days, "forecast_revenue": np.maximum(ahead @ coef, 0.0)})

    return fit


def daily_revenue_forecast(
    wide: DataFrame, horizon: int = 28, half_life: int = 91, as_of: dt.datetime | None = None, keys: tuple[str, ...] = ("region",)
) -> DataFrame:
    """Forecast the daily revenue of each region, or of each group of other text
    ``keys``, for ``horizon`` days after the last sale day, from a linear trend
    plus a weekday profile.

    The whole history counts; a day weighs half as much as one ``half_life``
    days later.  Sales dated after the run day ``as_of`` (today if not given)
    are treated as clock errors and left out; days without sales count as 0.
    """
    keys = list(keys)
    run_day = F.lit(as_of.date()) if as_of else F.current_date()
    dated = wide.where(F.col("sale_date").cast("date") <= run_day)
    daily = dated.groupBy(*keys, F.col("sale_date").cast("date").alias("sale_date")).agg(
        (F.coalesce(F.sum(cents(F.col("total_revenue"))), F.lit(0)) / 100).alias("revenue")
    )
    last = daily.agg(F.max("sale_date")).scalar()
    spans = daily.groupBy(*keys).agg(F.min("sale_date").alias("lo"))
    calendar = spans.select(*keys, F.explode(F.sequence("lo", last)).alias("sale_date"))
    observed = daily.select(*[F.col(c).alias(f"_{c}") for c in keys], F.col("sale_date").alias("_d"), F.col("revenue").alias("_rev"))
    same = reduce(Column.__and__, [calendar[c].eqNullSafe(observed[f"_{c}"]) for c in keys])
    series = calendar.join(observed, same & (calendar["sale_date"] == observed["_d"]), "left").select(
        *keys, F.col("sale_date").alias("day"), F.coalesce(F.col("_rev"), F.lit(0.0)).alias("revenue")
    )
    series = series.withColumn("t", F.unix_date("day").cast("double")).withColumn("weekday", weekday_number(F.col("day")))
    schema = ", ".join(f"{c} string" for c in keys) + ", sale_date date, forecast_revenue double"
    return series.groupBy(*keys).applyInPandas(_fit_group(keys, horizon, half_life), schema)


def consistent_forecasts(store_forecasts: DataFrame, region_forecasts: DataFrame) -> DataFrame:
    """One plan for stores, regions and the whole chain that adds up to the cent.

    Both inputs come from ``daily_revenue_forecast``, by ``region`` and
    ``store_id`` and by ``region``, and are best saved first. A region's own
    history is steadier than that of its stores, so its forecast is shared out
    among them in proportion to theirs; where all of these are 0, alike.
    """
    day = ["region", "sale_date"]
    sums = store_forecasts.groupBy(*day).agg(F.sum("forecast_revenue").alias("_stores"), F.count(F.lit(1)).alias("_n"))
    sums = sums.withColumnsRenamed({c: f"_{c}" for c in day})
    regions = region_forecasts.select(*day, F.col("forecast_revenue").alias("_given")).join(
        sums, F.col("region").eqNullSafe(F.col("_region")) & (F.col("sale_date") == F.col("_sale_date"))
    ).select("_region", "_sale_date", "_given", "_stores", "_n")
    share = F.when(F.col("_stores") > 0, F.col("forecast_revenue") / F.col("_stores")).otherwise(1 / F.col("_n"))
    stores = store_forecasts.join(
        regions, F.col("region").eqNullSafe(F.col("_region")) & (F.col("sale_date") == F.col("_sale_date"))
    ).select("region", "store_id", "sale_date", F.rint(100 * F.col("_given") * share).cast("long").alias("_cents"))
    none = F.lit(None).cast("string")
    levels = {
        "store": stores,
        "region": stores.groupBy(*day).agg(F.sum("_cents").alias("_cents")).withColumn("store_id", none),
        "total": stores.groupBy("sale_date").agg(F.sum("_cents").alias("_cents")).withColumn("store_id", none).withColumn("region", none),
    }
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(level).alias("level"), "region", "store_id", "sale_date", (F.col("_cents") / 100).alias("forecast_revenue"))
        for level, rows in levels.items()
    ])


# --- lasting shifts of a store's revenue -------------------------------------------


def _stretch_costs(values: list[int], least: int) -> list[list[int]]:
    """For each first day, and each day after the last one: the sum of absolute
    differences from the median of the days between."""
    costs = []
    for first in range(len(values) - least + 1):
        low, high, low_sum, high_sum, row = [], [], 0, 0, []
        for value in values[first:]:
            # The lower half, negated, and the upper half, each with its middle on top.
            top = -heapq.heappushpop(low, -value)
            heapq.heappush(high, top)
            low_sum, high_sum = low_sum + value - top, high_sum + top
            if len(high) > len(low) + 1:
                top = heapq.heappop(high)
                heapq.heappush(low, -top)
                low_sum, high_sum = low_sum + top, high_sum - top
            row.append(high_sum - low_sum - (high[0] if len(high) > len(low) else 0))
        costs.append(row)
    return costs


def shift_days(values: list[int], least: int = 28, penalty: int = 6) -> list[int]:
    """The days on which ``values`` move to a new level: the cut into stretches of
    at least ``least`` days for which differences from each stretch's median,
    plus ``penalty`` mean differences for every stretch, are smallest. Ties go to
    fewer stretches, then to earlier shifts."""
    n = len(values)
    if n < 2 * least:
        return []
    costs = _stretch_costs(values, least)
    fee = penalty * costs[0][-1]
    # Best cut of the days from each one on, from the last day backwards. Whole
    # numbers keep ties exact, so costs are counted in n-ths.
    best: list[tuple[int, int, tuple[int, ...]] | None] = [None] * n + [(0, 0, ())]
    for first in range(n - least, -1, -1):
        ways = (
            (n * costs[first][end - first - 1] + fee + best[end][0], 1 + best[end][1], ((end,) if end < n else ()) + best[end][2])
            for end in range(first + least, n + 1) if best[end]
        )
        best[first] = min(ways)
    return list(best[0][2])


def revenue_shift_days(wide: DataFrame, first: dt.date, last: dt.date, least: int = 28) -> DataFrame:
    """The days from ``first`` to ``last`` on which a store's usual daily revenue
    moved to a lasting new level, with the medians before and after.

    Days without sales count as 0. Sales are added up by store and day first, so
    the search, one store at a time, sees one number a day.
    """
    within = wide.where(F.col("store_id").isNotNull() & F.col("sale_date").between(F.lit(first), F.lit(last)))
    daily = within.groupBy("store_id", F.date_diff("sale_date", F.lit(first)).alias("day")).agg(
        F.coalesce(F.sum(cents(F.col("total_revenue"))), F.lit(0)).alias("made")
    )
    n = (last - first).days + 1

    def search(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        values = np.zeros(n, dtype=np.int64)
        values[pdf["day"]] = pdf["made"]
        shifts = shift_days(values.tolist(), least)
        medians = [float(np.median(part)) / 100 for part in np.split(values, shifts)]
        return pd.DataFrame({
            "store_id": pd.Series([key[0]] * len(shifts), dtype=object),
            "shift_date": pd.Series([first + dt.timedelta(days=d) for d in shifts], dtype=object),
            "median_before": medians[:-1], "median_after": medians[1:],
        })

    return daily.groupBy("store_id").applyInPandas(search, "store_id string, shift_date date, median_before double, median_after double")


# --- amount anomalies ------------------------------------------------------------

# The quartiles of a normal distribution lie this many standard deviations apart.
QUARTILE_RANGE = 1.349


def _robust_stats(rows: DataFrame, keys: list[str], prefix: str, accuracy: int) -> DataFrame:
    """Number of lines, median and spread of ``amount`` per key, in one aggregate."""
    quartiles = F.percentile_approx("amount", [0.25, 0.5, 0.75], accuracy).alias("_q")
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(f"{prefix}_lines"), quartiles).select(
        *[F.col(k).alias(f"{prefix}_{k}") for k in keys],
        f"{prefix}_lines",
        F.col("_q")[1].alias(f"{prefix}_median"),
        ((F.col("_q")[2] - F.col("_q")[0]) / QUARTILE_RANGE).alias(f"{prefix}_spread"),
    )


def amount_anomaly_scores(
    clean_sales: DataFrame,
    prior_lines: int = 8,
    threshold: float = 6.0,
    accuracy: int = 1_000,
) -> DataFrame:
    """Robust z-score of each sale's till amount against its store and product.

    Baseline and spread are those of the same store and product, blended with
    those of the product across stores: the latter weigh as much as
    ``prior_lines`` lines.  Sales without a product are compared among
    themselves.  The spread comes from the quartiles and is floored at 1% of
    the baseline and at 1.0 so constant prices do not divide by zero.  Quartiles
    come from mergeable quantile sketches, so a hot store or product is
    summarised map-side.  flagged: score above ``threshold``.
    """
    rows = clean_sales.select("sale_id", "store_id", "product_id", "sale_date", "amount")
    pair = _robust_stats(rows, ["store_id", "product_id"], "pair", accuracy)
    product = _robust_stats(rows, ["product_id"], "product", accuracy)
    stats = pair.join(product, F.col("pair_product_id").eqNullSafe(F.col("product_product_id")))
    weight = F.col("pair_lines") / (F.col("pair_lines") + prior_lines)

    def blended(what: str):
        return weight * F.col(f"pair_{what}") + (1 - weight) * F.col(f"product_{what}")

    stats = stats.select("pair_store_id", "pair_product_id", blended("median").alias("baseline"), blended("spread").alias("_spread"))
    same = rows["store_id"].eqNullSafe(stats["pair_store_id"]) & rows["product_id"].eqNullSafe(stats["pair_product_id"])
    scored = rows.join(stats, same, "left").select(
        "sale_id",
        "store_id",
        "product_id",
        "sale_date",
        "amount",
        "baseline",
        F.greatest("_spread", F.abs("baseline") * 0.01, F.lit(1.0)).alias("spread"),
    )
    scored = scored.withColumn("score", F.abs(F.col("amount") - F.col("baseline")) / F.col("spread"))
    return scored.withColumn("flagged", F.col("score") > threshold)
