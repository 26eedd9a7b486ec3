"""Nightly loads from files: comma-separated inputs and delivered lines."""

from __future__ import annotations

import datetime as dt

import pytest

from shelfline.operators import clean, enrich
from shelfline.plans import jobs, nightly
from shelfline.schemas import WIDE_SCHEMA_DDL
from shelfline.session import new_run_dir
from shelfline.sources.errors import InputEmpty, InputMalformed, InputMissing
from shelfline.sources.table_store import DayTable, new_attempt_id
from shelfline.sources.tables import InputPaths
from tests.compare import assert_same_rows

# Made-up inputs for these tests.
SALES = "sale_id,store_id,product_id,quantity,sale_date,amount\nT1,S1,P1,2,2026-01-05,9.5\nT1,S1,P1,2,2026-01-05,9.5\nT2,S9,P1,-1,2026-01-06,3\n"
STORES = "store_id,store_name,city,region\nS1,Corner,Oslo,North\n"
PRODUCTS = 'product_id,product_name,category,price\nP1,"5"" pipe, short",Tools,4.25\n'


@pytest.fixture
def csv_paths(tmp_path):
    for name, text in (("sales", SALES), ("stores", STORES), ("products", PRODUCTS)):
        (tmp_path / f"{name}.csv").write_text(text)
    return InputPaths(*[str(tmp_path / f"{name}.csv") for name in ("sales", "stores", "products")])


def test_nightly_load_from_csv(spark, csv_paths, tmp_path):
    nightly.run_nightly(spark, csv_paths, str(tmp_path / "out"), file_format="csv")
    assert_same_rows([tuple(r) for r in nightly.saved_wide_table(spark, str(tmp_path / "out")).collect()], [
        ("T1", "S1", "P1", 2, dt.date(2026, 1, 5), 9.5, "Corner", "Oslo", "North", '5" pipe, short', "Tools", 4.25, 8.5),
        ("T2", "S9", "P1", 0, dt.date(2026, 1, 6), 3.0, None, None, None, '5" pipe, short', "Tools", 4.25, 0.0),
    ])


@pytest.mark.parametrize("text, error", [
    (None, InputMissing), ("", InputEmpty), ("store_id,city\nS1,Oslo\n", InputMalformed), (STORES + "S2,a,b,c,d\n", InputMalformed),
])
def test_unusable_csv_stops_the_load_before_it_writes(spark, csv_paths, tmp_path, text, error):
    stores = str(tmp_path / "other.csv")
    if text is not None:
        (tmp_path / "other.csv").write_text(text)
    with pytest.raises(error):
        nightly.run_nightly(spark, InputPaths(csv_paths.sales, stores, csv_paths.products), str(tmp_path / "out"), file_format="csv")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_delivered_files_give_the_wide_table_of_their_lines(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    star = jobs.inputs(spark, data_dir)
    want = enrich.build_fact(jobs.feed_csv_parse(spark, data_dir), star.stores, star.products).collect()
    assert want
    assert_same_rows([tuple(r) for r in jobs.delivered_files_load(spark, data_dir).collect()], [tuple(r) for r in want])


def test_a_writer_that_ends_after_a_day_was_replaced_keeps_its_rows(spark, tmp_path):
    table = DayTable(spark, str(tmp_path / "days"), WIDE_SCHEMA_DDL)
    day = dt.date(2026, 1, 5)

    def write(sale_id, attempt):
        row = (sale_id, "S1", "P1", 1, day, 1.0, None, None, None, None, None, None, None)
        table.write_rows(spark.createDataFrame([row], WIDE_SCHEMA_DDL), attempt)
        return spark.createDataFrame([(day,)], "sale_date date")

    first, slow, refresh = new_attempt_id(), new_attempt_id(), new_attempt_id()
    table.commit(first, added_days=write("replaced", first))
    added = write("slow", slow)
    table.commit(refresh, replaced_days=write("refreshed", refresh))
    table.commit(slow, added_days=added)
    assert {r.sale_id for r in table.read().collect()} == {"refreshed", "slow"}


def test_reports_read_the_newest_saved_table(spark, small_dir, tmp_path):
    target = str(tmp_path / "nightly")
    nightly.run_nightly(spark, InputPaths.in_folder(small_dir), target, jobs.RULES)
    got = [tuple(r) for r in jobs.city_revenue(spark, target).collect()]
    assert_same_rows(got, [tuple(r) for r in jobs.city_revenue(spark, small_dir).collect()])


def test_cleaning_saves_what_it_removed(spark):
    # Made-up sales: a repeated one, and two without an amount.
    rows = [("T1", 1.0), ("T1", 1.0), ("T2", None), ("T3", float("nan")), ("T4", 2.0)]
    sales = spark.createDataFrame(rows, "sale_id string, amount double").selectExpr(
        "sale_id", "'S1' AS store_id", "'P1' AS product_id", "1.0D AS quantity", "'2026-01-05' AS sale_date", "amount"
    )
    cleaned = clean.save_clean_sales(sales, new_run_dir(spark, "clean_sales"))
    assert [tuple(r) for r in cleaned.counts.collect()] == [(5, 1, 2)]
    assert sorted(r.sale_id for r in cleaned.rows.collect()) == ["T1", "T4"]
