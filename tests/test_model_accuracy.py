"""Models checked on made-up data whose answer is known."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import statistics
from fractions import Fraction

from pyspark.sql import functions as F

from shelfline.operators import models
from shelfline.schemas import WIDE_SCHEMA_DDL


def wide_rows(spark, rows):
    return spark.createDataFrame(rows, WIDE_SCHEMA_DDL)


def _row(store, region, category, day, revenue):
    return (f"{store}-{day}-{category}", store, "P1", 1, day, revenue, "n", "c", region, "p", category, revenue, revenue)


def test_forecast_recovers_trend_and_weekday_pattern_on_held_out_days(spark):
    # made-up sales: a slow trend plus a weekend peak, 210 days of history
    start = dt.date(2026, 1, 1)
    weekday_lift = {1: 0, 2: 0, 3: 0, 4: 0, 5: 100, 6: 400, 7: 300}

    def truth(i):
        d = start + dt.timedelta(days=i)
        return 1000 + 2 * i + weekday_lift[d.isoweekday()]

    rows = [_row("S1", "North", "Food", start + dt.timedelta(days=i), float(truth(i))) for i in range(238)]
    history = wide_rows(spark, rows).where(F.col("sale_date") < F.lit(start + dt.timedelta(days=210)))
    fc = models.daily_revenue_forecast(history, horizon=28, as_of=dt.datetime(2027, 1, 1)).collect()
    assert len(fc) == 28
    errors = [abs(r.forecast_revenue - truth((r.sale_date - start).days)) for r in fc]
    assert max(errors) < 5.0
    assert [r.sale_date for r in fc][0] == start + dt.timedelta(days=210)


def test_clusters_separate_two_kinds_of_store(spark):
    # made-up stores: eight food stores busy on weekends, eight tech stores busy midweek
    start = dt.date(2026, 3, 2)  # a Monday
    rows = []
    for s in range(8):
        for i in range(28):
            d = start + dt.timedelta(days=i)
            weekend = d.isoweekday() >= 6
            rows.append(_row(f"F{s}", "South", "Food", d, 900.0 + s if weekend else 100.0))
            rows.append(_row(f"T{s}", "North", "Tech", d, 100.0 if weekend else 5000.0 + 10 * s))
    segments = {r.store_id: r.segment for r in models.store_clusters(models.store_features(wide_rows(spark, rows)), k=2).collect()}
    food = {segments[f"F{s}"] for s in range(8)}
    tech = {segments[f"T{s}"] for s in range(8)}
    assert len(food) == 1 and len(tech) == 1 and food != tech


def test_sample_fraction_holds_on_a_large_made_up_table(spark):
    rows = spark.range(200_000).select(
        F.col("id").cast("string").alias("sale_id"),
        F.lit("S1").alias("store_id"),
        F.lit("P1").alias("product_id"),
        F.lit(1).cast("long").alias("quantity"),
        F.lit(None).cast("date").alias("sale_date"),
        F.lit(1.0).alias("amount"),
        F.lit("n").alias("store_name"),
        F.lit("c").alias("city"),
        F.when(F.col("id") % 3 == 0, "East").otherwise("West").alias("region"),
        F.lit("p").alias("product_name"),
        F.lit("x").alias("category"),
        F.lit(1.0).alias("price"),
        F.lit(1.0).alias("total_revenue"),
    )
    sample = models.stratified_sample(rows, 0.01, 7)
    counts = dict(sample.groupBy("region").count().collect())
    for region, m in (("East", 66_667), ("West", 133_333)):
        assert abs(counts[region] - 0.01 * m) <= 4 * math.sqrt(0.01 * m) + 1


def test_forecast_uses_sales_of_the_run_day_and_none_after_it(spark):
    # made-up sales: 300 steady days up to the run day, then a clock error
    run_day = dt.date(2027, 5, 4)
    rows = [_row("S1", "North", "Food", run_day - dt.timedelta(days=i), 50.0) for i in range(300)]
    steady = wide_rows(spark, rows)
    late = wide_rows(spark, rows + [_row("S1", "North", "Food", dt.date(2099, 1, 1), 1e9)])
    got = [
        [tuple(r) for r in models.daily_revenue_forecast(w, as_of=dt.datetime(2027, 5, 4)).orderBy("sale_date").collect()]
        for w in (steady, late)
    ]
    assert got[0] == got[1]
    assert got[0][0][1] == run_day + dt.timedelta(days=1)
    assert all(abs(r[2] - 50) < 1e-6 for r in got[0])


def test_forecasts_of_steady_stores_add_up(spark):
    # made-up sales: stores of an unchanging revenue, one of them without a region
    day = dt.date(2026, 3, 2)
    made = {("A", "North"): 0.1, ("B", "North"): 33.33, ("C", None): 7.0, ("D", "West"): 0.0}
    rows = [_row(s, r, "Food", day + dt.timedelta(days=i), v) for (s, r), v in made.items() for i in range(60)]
    rows.append(_row("A", "North", "Food", dt.date(2099, 1, 1), 1e9))
    parts = [models.daily_revenue_forecast(wide_rows(spark, rows), as_of=dt.datetime(2026, 7, 1), keys=k) for k in (("region", "store_id"), ("region",))]
    got = models.consistent_forecasts(*parts).collect()
    assert len(got) == 28 * (4 + 3 + 1)
    for r in got:
        want = {"store": lambda: made[r.store_id, r.region], "region": lambda: sum(v for (_, g), v in made.items() if g == r.region),
                "total": lambda: sum(made.values())}[r.level]()
        assert abs(r.forecast_revenue - want) <= max(0.01 * want, 1e-9), r


def test_shift_days_equal_trying_every_cut():
    draw = random.Random(4)

    def stretch_cost(part):
        return sum(abs(v - statistics.median(part)) for v in part)

    for _ in range(150):
        n, least = draw.randint(1, 12), draw.randint(1, 4)
        values = [draw.choice([0, 1, 5, 9]) + 20 * (i > n / 2) * draw.randint(0, 1) for i in range(n)]
        ways = []
        for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, n), k) for k in range(n)):
            edges = [0, *cuts, n]
            if all(b - a >= least for a, b in zip(edges, edges[1:])):
                parts = [values[a:b] for a, b in zip(edges, edges[1:])]
                fee = Fraction(6 * int(2 * stretch_cost(values)), 2 * n)
                ways.append((sum(Fraction(stretch_cost(p)) for p in parts) + fee * len(parts), len(parts), cuts))
        assert models.shift_days(values, least) == list(min(ways, default=(0, 0, ()))[2]), (values, least)


def test_a_lasting_shift_is_found_on_its_day(spark):
    # made-up sales: one store doubles its revenue in March, one sells once, one is unknown
    first, shift = dt.date(2025, 7, 1), dt.date(2026, 3, 9)
    rows = [_row("A", "North", "Food", d, 10.0 * (1 + (d >= shift))) for d in (first + dt.timedelta(days=i) for i in range(365))]
    rows += [_row("B", "North", "Food", shift, 5.0), _row(None, "North", "Food", shift, 5.0)]
    wide = wide_rows(spark, rows)
    assert [tuple(r) for r in models.revenue_shift_days(wide, first, dt.date(2026, 6, 30)).collect()] == [("A", shift, 10.0, 20.0)]


def test_stores_without_revenue_and_any_category_name_are_clustered(spark):
    # made-up stores: one sells for nothing, one sells a category named like a column
    day = dt.date(2026, 3, 2)
    rows = [_row("A", "North", "Revenue", day, 0.0), _row("B", "North", "store_id", day, 10.0), _row("C", "North", "Food", day, 20.0)]
    assert models.store_clusters(models.store_features(wide_rows(spark, rows)), k=2).count() == 3


def test_equal_rows_are_sampled_one_by_one(spark):
    rows = wide_rows(spark, [_row("S1", "North", "Food", dt.date(2026, 3, 2), 1.0)] * 1000)
    assert 400 < models.stratified_sample(rows, 0.5).count() < 600
