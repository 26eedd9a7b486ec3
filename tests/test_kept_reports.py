"""Totals kept by differences, and states read from the history of sale versions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfline.operators import clean, enrich
from shelfline.plans import history, jobs, upkeep
from shelfline.sources.table_store import ChangeTable, new_attempt_id
from shelfline.sources.tables import Star
from tests.compare import assert_same_rows
from tests.conftest import duck


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def star(spark, small_dir):
    return jobs.inputs(spark, small_dir)


def test_totals_survive_stops_and_folds(spark, star, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(upkeep, "ChangeTable", lambda spark, root: ChangeTable(spark, root, fold_after=3))
    root = str(tmp_path / "totals")
    early = Star(star.sales.where("received_at < '2026-01-01'"), star.stores, star.products)
    upkeep.update_totals(spark, early, root, files_per_step=200)
    # A step that was stopped before its commit counts for nothing.
    table = ChangeTable(spark, root)
    table.write("totals", new_attempt_id(), spark.createDataFrame([("city", "Nowhere", 1, 1, 1, 1)], upkeep.TOTALS_SCHEMA))
    want = duck(small_dir).execute(upkeep.REPORT_UPKEEP_SQL).fetchall()
    assert_same_rows(rows(upkeep.update_totals(spark, star, root, files_per_step=200)), want)
    assert len(table.attempts()) < 3
    assert_same_rows(rows(upkeep.update_totals(spark, star, root)), want)


def test_a_correction_takes_its_earlier_share_back(spark, tmp_path):
    # Made-up sales: T1 is corrected, T2 loses its amount, T3 arrives again unchanged and late.
    def sale(sale_id, quantity, amount, day, file):
        return (sale_id, "S1", "P1", quantity, "2026-01-05", amount, dt.datetime(2026, 1, day), file)

    sales = spark.createDataFrame(
        [sale("T1", 1.0, 9.0, 6, "a"), sale("T2", 1.0, 9.0, 6, "a"), sale("T3", 2.0, 9.0, 8, "b"),
         sale("T1", 5.0, 9.0, 9, "c"), sale("T2", 1.0, None, 9, "c"), sale("T3", 7.0, 9.0, 7, "z")],
        "sale_id string, store_id string, product_id string, quantity double, sale_date string, amount double, received_at timestamp_ntz, source_file string",
    )
    star = Star(
        sales, spark.createDataFrame([("S1", "Corner", "Oslo", "North")], "store_id string, store_name string, city string, region string"),
        spark.createDataFrame([("P1", "Tea", "Food", 2.5)], "product_id string, product_name string, category string, price double"),
    )
    totals = upkeep.update_totals(spark, star, str(tmp_path / "totals"), files_per_step=1)
    assert rows(totals.where("report = 'city'")) == [("city", "Oslo", 2, 7, 17.5)]


def test_all_pending_steps_search_the_known_versions_once(spark, star, small_dir, tmp_path, monkeypatch):
    searched, replacements = [], upkeep._replacements
    monkeypatch.setattr(upkeep, "_replacements", lambda *args: searched.append(1) or replacements(*args))
    totals = upkeep.update_totals(spark, star, str(tmp_path / "totals"), files_per_step=300)
    assert len(ChangeTable(spark, str(tmp_path / "totals")).attempts()) > 1
    assert len(searched) == 1
    assert_same_rows(rows(totals), duck(small_dir).execute(upkeep.REPORT_UPKEEP_SQL).fetchall())


def test_any_moment_is_read_from_the_history(spark, star, tmp_path):
    saved = history.save_sale_history(star.sales, str(tmp_path / "history"))
    for moment in (dt.datetime(2025, 7, 1), dt.datetime(2025, 11, 3, 12), dt.datetime(2027, 1, 1)):
        known = star.sales.where(F.col("received_at") < F.lit(str(moment)).cast("timestamp_ntz"))
        want = enrich.build_fact(clean.latest_versions(known), star.stores, star.products)
        assert_same_rows(rows(history.wide_table_known_before(saved, moment, star.stores, star.products)), rows(want))
