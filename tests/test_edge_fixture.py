"""Semantics pinned by a twelve-row hand-made fixture (run day 2025-03-10)."""

from __future__ import annotations

import datetime as dt

import pytest

from shelfline.operators import clean, enrich, quality, reports
from shelfline.plans import nightly
from shelfline.schemas import Rules
from tests.fixtures import edge_star, rows

RULES = Rules(as_of=dt.datetime(2025, 3, 10))


@pytest.fixture(scope="module")
def star(spark):
    return edge_star(spark)


@pytest.fixture(scope="module")
def wide(star):
    table = enrich.build_fact(star.sales, star.stores, star.products, RULES).cache()
    yield table
    table.unpersist()


def test_rule_counts(star):
    got = {r.rule: r.violations for r in quality.validation_summary(star.sales, star.products, RULES).collect()}
    assert got == {
        "negative_quantity": 2,
        "amount_outlier": 1,
        "large_quantity": 1,
        "future_sale_date": 1,
        "invalid_price": 1,
    }


def test_run_report(star):
    (r,) = nightly.run_report_for(star, RULES).collect()
    assert (r.rows_in, r.duplicates_removed, r.nulls_dropped, r.rows_out, r.warning_count) == (12, 2, 1, 9, 5)
    assert r.status == "SUCCESS WITH WARNINGS"


def test_clamp_happens_before_dedup_and_fill_after(star):
    unique = rows(clean.dedup_sales(star.sales, RULES).where("sale_id in ('t2', 't3')"))
    assert sorted((r[0], r[3]) for r in unique if r[0] == "t2") == [("t2", 0.0)]
    assert len([r for r in unique if r[0] == "t3"]) == 2


def test_revenue_stats(wide):
    (r,) = reports.revenue_stats(wide).collect()
    assert r.mean_revenue == pytest.approx(42.12 / 7)
    assert (r.max_revenue, r.min_revenue) == (21.0, 0.0)
    assert rows(reports.total_revenue(wide)) == [(42.12,)]


def test_half_even_cents(wide):
    assert rows(wide.where("sale_id = 't5'").select("total_revenue")) == [(0.12,)]


def test_truncation_and_unknown_keys(wide):
    (t7,) = wide.where("sale_id = 't7'").collect()
    assert (t7.quantity, t7.city, t7.total_revenue) == (2, None, 21.0)
    (t9,) = wide.where("sale_id = 't9'").collect()
    assert (t9.store_name, t9.price, t9.total_revenue) == ("Ghost", None, None)
    (t8,) = wide.where("sale_id = 't8'").collect()
    assert (t8.sale_date, t8.product_name) == (None, None)


def test_city_reports(wide):
    assert dict(rows(reports.known_city_revenue(wide))) == {"Ashby": 21.0, "Brook": 0.12, "Nowhere": 0.0}
    assert dict(rows(reports.city_revenue(wide))) == {"Ashby": 21.0, None: 21.0, "Brook": 0.12, "Nowhere": None}


def test_daily_trend(wide):
    got = dict(rows(reports.daily_trend(wide)))
    assert got == {
        None: None,
        dt.date(2025, 3, 1): 21.0,
        dt.date(2025, 3, 2): 0.12,
        dt.date(2025, 3, 10): 0.0,
        dt.date(2025, 3, 11): 21.0,
    }


def test_region_share(wide):
    got = {r.region: (r.revenue, r.share_pct) for r in reports.region_share(wide).collect()}
    assert got == {"North": (21.0, 49.9), None: (21.0, 49.9), "South": (0.12, 0.3)}


def test_kpis_and_tie_breaks(wide):
    (k,) = reports.kpi_report(wide).collect()
    assert (k.total_transactions, k.total_revenue) == (9, 42.12)
    assert (k.top_city, k.top_product, k.top_category) == ("Ashby", "Free sample", "Tech")
    assert rows(reports.top7_products(wide)) == [
        (1, "Free sample", 10001),
        (2, "No price", 10000),
        (3, 'Panel 32" wide', 4),
        (4, None, 3),
        (5, "Tea tin", 1),
    ]


def test_kpis_of_an_empty_table(wide):
    (k,) = reports.kpi_report(wide.limit(0)).collect()
    assert tuple(k) == (0, None, None, None, None)


def test_chart_labels(spark):
    series = spark.createDataFrame(
        [
            ("top_products", 1, "  Panel 32 wide", 4.0),
            ("daily_trend", 1, "2025-03-01", 1690556.0),
            ("city_revenue", 1, None, 2345678.125),
            ("region_revenue", 1, "North", None),
        ],
        "panel string, position int, label string, value double",
    )
    got = {r.panel: tuple(r)[2:] for r in reports.chart_labels(series).collect()}
    assert got["top_products"] == ("Panel", "Rs 0K", "Rs 4.00")
    assert got["daily_trend"] == ("03-01", "Rs 1691K", "Rs 1,690,556.00")
    assert got["city_revenue"][0] is None and got["city_revenue"][1] == "Rs 2346K"
    assert got["region_revenue"] == ("North", None, None)
