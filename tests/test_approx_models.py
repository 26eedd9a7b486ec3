"""Approximate summaries within their error bounds, and the models' shapes."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from shelfline.operators import approx, models, trends
from shelfline.plans import jobs


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def wide(request, spark):
    table = jobs.wide_table(spark, request.getfixturevalue(request.param)).cache()
    yield table
    table.unpersist()


def _check_distinct(est_rows, exact_rows):
    exact = dict(exact_rows)
    est = dict(est_rows)
    assert est.keys() == exact.keys()
    for k, e in exact.items():
        if e <= 10:
            assert est[k] == e, k
        else:
            assert abs(est[k] - e) <= 0.05 * e, k


def test_distinct_products_estimate(wide):
    _check_distinct(
        approx.approx_distinct_products_per_store(wide).collect(),
        trends.distinct_products_per_store(wide).collect(),
    )


def test_sketches_of_days_merge_to_the_distinct_products_of_a_quarter(wide):
    quarter = F.date_trunc("quarter", "sale_date")
    merged = approx.distinct_by_period(approx.daily_sketches(wide, "store_id", "product_id"), "store_id", quarter, "n")
    exact = wide.groupBy("store_id", quarter).agg(F.count_distinct("product_id"))
    _check_distinct(*[[((r[0], r[1]), r[2]) for r in table.collect()] for table in (merged, exact)])


def test_distinct_sales_estimate(wide):
    exact = wide.groupBy("sale_date").agg(F.count_distinct("sale_id")).collect()
    _check_distinct(approx.approx_daily_distinct_sales(wide).collect(), exact)


def test_revenue_quantiles_rank_error(wide):
    values = {}
    for r in wide.where("total_revenue is not null").select("region", "total_revenue").collect():
        values.setdefault(r.region, []).append(r.total_revenue)
    got = {r.region: r for r in approx.approx_revenue_quantiles(wide).collect()}
    assert got.keys() == values.keys()
    for region, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[region].lines == n
        for p, v in ((0.5, got[region].p50), (0.9, got[region].p90), (0.99, got[region].p99)):
            if n <= 100:
                assert v == vs[math.ceil(p * n) - 1]
            else:
                lo = sum(1 for x in vs if x < v) + 1
                hi = sum(1 for x in vs if x <= v)
                assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_frequent_products(wide):
    n = wide.count()
    counts = dict(wide.where("product_id is not null").groupBy("product_id").count().collect())
    got = dict(approx.approx_top_products(wide).collect())
    for pid, c in counts.items():
        if c >= 0.01 * n:
            assert pid in got
        if c < 0.005 * n:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - counts[pid]) <= 0.005 * n


def test_stratified_sample_is_repeatable_and_sized(wide):
    a = models.stratified_sample(wide, 0.01, 7)
    b = models.stratified_sample(wide.repartition(3), 0.01, 7)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    sizes = dict(wide.groupBy("region").count().collect())
    picked = dict(a.groupBy("region").count().collect())
    for region, m in sizes.items():
        assert abs(picked.get(region, 0) - 0.01 * m) <= 4 * math.sqrt(0.01 * m) + 1
    assert models.stratified_sample(wide, 0.5, 7).count() < wide.count()


def test_store_clusters_cover_every_store(wide):
    segments = models.store_clusters(models.store_features(wide), k=3)
    stores = wide.where("store_id is not null").select("store_id").distinct().count()
    assert segments.count() == stores
    assert {r.segment for r in segments.collect()} <= {0, 1, 2}


def test_forecast_horizon(wide):
    fc = models.daily_revenue_forecast(wide, horizon=28)
    regions = wide.select("region").distinct().count()
    assert fc.count() == 28 * regions
    assert fc.where("forecast_revenue >= 0 and forecast_revenue < 1e12").count() == fc.count()


def test_anomaly_scores_flag_planted_amount(spark):
    # made-up sales: one till amount keyed a thousand times too high
    rows = [(f"s{i}", "S1", "P1", 1, None, 100.0 + i % 5) for i in range(40)] + [("bad", "S1", "P1", 1, None, 100000.0)]
    sales = spark.createDataFrame(
        rows, "sale_id string, store_id string, product_id string, quantity long, sale_date timestamp_ntz, amount double"
    )
    scored = {r.sale_id: r for r in models.amount_anomaly_scores(sales).collect()}
    assert scored["bad"].flagged and not any(r.flagged for k, r in scored.items() if k != "bad")


def test_sales_without_a_product_are_scored_too(spark):
    # made-up sales: none has a product, one till amount is far too high
    rows = [(f"s{i}", "S1", None, 1, None, 100.0 + i % 5) for i in range(40)] + [("bad", None, None, 1, None, 900000.0)]
    sales = spark.createDataFrame(
        rows, "sale_id string, store_id string, product_id string, quantity long, sale_date timestamp_ntz, amount double"
    )
    scored = {r.sale_id: r for r in models.amount_anomaly_scores(sales).collect()}
    assert len(scored) == 41 and scored["bad"].flagged and not scored["s1"].flagged


def test_the_empty_text_counts_as_a_value(spark):
    rows = spark.createDataFrame([("a", ""), ("a", "x"), ("a", None)], "k string, v string")
    assert approx.approx_distinct(rows, "k", "v", "n").first().n == 2
