"""Saved-table jobs: atomic replacement, incremental loads, refreshes, merges."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from shelfline.operators import enrich
from shelfline.plans import nightly
from shelfline.sources.table_store import new_attempt_id
from shelfline.sources.tables import InputPaths, load_star
from shelfline.schemas import WIDE_SCHEMA_DDL
from tests.compare import assert_same_rows


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def star(spark, small_dir):
    return load_star(spark, InputPaths.in_folder(small_dir))


@pytest.fixture(scope="module")
def expected(star):
    return rows(enrich.build_fact(star.sales, star.stores, star.products))


def test_nightly_load_replaces_the_table(spark, small_dir, tmp_path, expected):
    target = str(tmp_path / "nightly")
    first = nightly.run_nightly(spark, InputPaths.in_folder(small_dir), target)
    assert_same_rows(rows(first.wide), expected)
    second = nightly.run_nightly(spark, InputPaths.in_folder(small_dir), target)
    assert second.snapshot > first.snapshot
    assert nightly.saved_wide_table(spark, target).inputFiles()[0].find(os.path.basename(second.snapshot)) >= 0
    assert_same_rows(rows(nightly.saved_wide_table(spark, target)), expected)
    # a run stopped before its report is written stays invisible
    stopped = f"{target}/v={new_attempt_id()}"
    spark.createDataFrame([], WIDE_SCHEMA_DDL).write.parquet(f"{stopped}/wide")
    assert nightly.saved_wide_table(spark, target).inputFiles()[0].find(os.path.basename(second.snapshot)) >= 0
    (report,) = second.run_report.collect()
    (direct,) = nightly.run_report_for(load_star(spark, InputPaths.in_folder(small_dir))).collect()
    assert tuple(report) == tuple(direct)
    assert report.rows_out == len(expected)
