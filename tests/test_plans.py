"""Physical plans: one shuffle for cleaning, broadcast lookups of small master
lists, pruned and filtered scans, top-k without a full sort, no Python in
the report paths."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from shelfline.plans import jobs


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def fact_plan(spark, small_dir):
    return plan(jobs.build_fact(spark, small_dir))


def test_cleaning_is_one_shuffle_and_lookups_broadcast(fact_plan):
    joins = [line for line in fact_plan.splitlines() if line.startswith("(") and ") BroadcastHashJoin" in line]
    assert len(joins) in (2, 4)  # an adaptive plan may list its final and initial forms
    assert "SortMergeJoin" not in fact_plan
    shuffles = {
        re.sub(r"#\d+|plan_id=\d+", "", line)
        for line in fact_plan.splitlines()
        if line.startswith("Arguments: hashpartitioning")
    }
    assert len(shuffles) == 1


def test_scan_reads_only_the_sale_columns(fact_plan):
    feed_scan = [line for line in fact_plan.splitlines() if line.startswith("ReadSchema: struct<sale_id")]
    assert feed_scan and all("received_at" not in line and "source_file" not in line for line in feed_scan)


def test_rule_filters_reach_the_scan(spark, small_dir):
    text = plan(jobs.amount_outliers(spark, small_dir))
    assert "PushedFilters: [IsNotNull(amount), GreaterThan(amount,500000.0)]" in text


def test_top_k_uses_take_ordered(spark, small_dir):
    assert "TakeOrderedAndProject" in plan(jobs.top_city(spark, small_dir))
    assert "TakeOrderedAndProject" in plan(jobs.top3_products(spark, small_dir))


def test_top_k_per_region_limits_before_the_shuffle(spark, small_dir):
    assert "WindowGroupLimit" in plan(jobs.top_products_per_region(spark, small_dir))


@pytest.mark.parametrize(
    "name",
    ["kpi_report", "dashboard_series", "store_day_revenue", "region_category_month_rollup",
     "store_moving_avg_7d", "validation_summary", "input_check", "approx_distinct_products_per_store"],
)
def test_reports_run_without_python_workers(spark, small_dir, name):
    text = plan(getattr(jobs, name)(spark, small_dir))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in text


def test_reports_over_several_breakdowns_clean_the_feed_once(spark, small_dir):
    spark.catalog.clearCache()
    df = jobs.dashboard_series(spark, small_dir)
    df.collect()
    text = plan(df)  # the executed, final adaptive plan
    assert "isFinalPlan=true" in text
    assert "ReusedExchange" in text


def test_prices_by_day_stay_off_the_driver(spark, small_dir):
    text = plan(jobs.price_elasticity(spark, small_dir))
    joins = re.findall(r"(\w+Join) (\w+)(?: (Build\w+))? \(", text)
    assert ("BroadcastHashJoin", "Inner", "BuildRight") in joins  # the list of days
    assert ("SortMergeJoin", "LeftOuter", "") in joins
    assert not any(build == "BuildLeft" for _, _, build in joins)
