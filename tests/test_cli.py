"""The command line: report jobs by name, nightly loads into a lasting folder."""

import datetime as dt

import pytest

from shelfline.__main__ import job_names, main
from shelfline.operators import enrich, reports
from shelfline.plans import jobs, nightly
from shelfline.schemas import Rules
from shelfline.sources.tables import InputPaths, Star
from tests.compare import assert_same_rows


def test_jobs_are_offered_by_name():
    names = job_names()
    for name in ("kpi_report", "build_fact", "nightly_load", "feed_csv_parse", "store_sale_gaps"):
        assert name in names
    assert "wide_table" not in names and "inputs" not in names


def test_loads_go_where_the_user_says_and_are_reported_from_there(spark, small_dir, tmp_path, capsys):
    target = str(tmp_path / "retail")
    for day in ("2026-07-01", "2026-07-02"):
        main(["nightly_load", small_dir, "--target", target, "--run-day", day])
    assert f"saved in {target}" in capsys.readouterr().out
    main(["city_revenue", target, "--out", str(tmp_path / "cities")])
    assert_same_rows(
        [tuple(r) for r in spark.read.parquet(str(tmp_path / "cities")).collect()],
        [tuple(r) for r in jobs.city_revenue(spark, small_dir).collect()],
    )
    runs = jobs.run_history(spark, target).collect()
    assert [str(r.as_of) for r in runs] == ["2026-07-02", "2026-07-01"]
    assert all(r.seconds > 0 and r.rows_in == 3000 and r.error is None for r in runs)


def test_a_failed_load_is_recorded_and_keeps_the_table(spark, small_dir, tmp_path):
    target = str(tmp_path / "retail")
    main(["nightly_load", small_dir, "--target", target])
    before = nightly.saved_wide_table(spark, target).inputFiles()
    with pytest.raises(Exception):
        main(["nightly_load", str(tmp_path / "nowhere"), "--target", target])
    failed, done = jobs.run_history(spark, target).collect()
    assert failed.status == "FAILED" and "nowhere" in failed.error and done.error is None
    assert nightly.saved_wide_table(spark, target).inputFiles() == before


def test_saved_counts_give_the_profile_of_the_inputs(spark, small_dir, tmp_path):
    nightly.run_nightly(spark, InputPaths.in_folder(small_dir), str(tmp_path), jobs.RULES)
    saved = nightly.saved_profile(spark, str(tmp_path))
    for got, want in (
        (saved.table_shape, jobs.table_shape), (saved.null_profile, jobs.null_profile),
        (saved.rule_counts.where("violations > 0"), jobs.validation_summary),
    ):
        assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want(spark, small_dir).collect()])


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_quarterly_loads_report_what_had_arrived(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    star = jobs.inputs(spark, data_dir)
    history = nightly.load_quarters(spark, star, str(tmp_path)).orderBy("as_of").collect()
    for run in history:
        arrived = star.sales.where(star.sales.received_at < str(run.as_of))
        day = dt.datetime.combine(run.as_of, dt.time())
        want = nightly.run_report_for(Star(arrived, star.stores, star.products), Rules(as_of=day)).first()
        assert tuple(run)[4:10] == tuple(want)
    assert history[-1].rows_in == star.sales.count()
    assert nightly.load_quarters(spark, star, str(tmp_path)).count() == len(history)
    assert_same_rows(
        [tuple(r) for r in nightly.saved_wide_table(spark, str(tmp_path)).collect()],
        [tuple(r) for r in jobs.build_fact(spark, data_dir).collect()],
    )


def test_quarterly_loads_clean_each_sale_once(spark, small_dir, tmp_path):
    star, target = jobs.inputs(spark, small_dir), str(tmp_path)
    runs = nightly.load_quarters(spark, star, target).orderBy("as_of").collect()
    assert len(runs) > 2
    assert len(list(tmp_path.glob("**/unique_records"))) == len(list(tmp_path.glob("**/wide"))) == 1
    for run in (runs[0], runs[-1]):
        arrived = star.sales.where(star.sales.received_at < str(run.as_of))
        wide = enrich.build_fact(arrived, star.stores, star.products)
        snapshot = f"{target}/v={run.run.removeprefix('v=')}"
        for saved, want in (
            (nightly.snapshot_wide_table(spark, target, snapshot), wide),
            (spark.read.parquet(f"{snapshot}/kpi_report"), reports.kpi_report(wide)),
            (spark.read.parquet(f"{snapshot}/dashboard_series"), reports.dashboard_series(wide)),
        ):
            assert saved.columns == want.columns
            assert_same_rows([tuple(r) for r in saved.collect()], [tuple(r) for r in want.collect()])
