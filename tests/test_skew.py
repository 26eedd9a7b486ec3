"""The shuffle-join path gives the same wide table as the broadcast path, also
when one store holds a third of the sales."""

from __future__ import annotations

import contextlib

from pyspark.sql import functions as F

from shelfline.operators import enrich, reports
from shelfline.sources.tables import InputPaths, load_star
from tests.compare import assert_same_rows
from tests.test_plans import plan


@contextlib.contextmanager
def no_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_shuffle_join_matches_broadcast_join_on_a_hot_store(spark, small_dir):
    star = load_star(spark, InputPaths.in_folder(small_dir))
    # made-up skew for the test: every third sale is moved to one store
    hot = star.sales.withColumn(
        "store_id",
        F.when(F.abs(F.hash("sale_id", "received_at")) % 3 == 0, F.lit("S00001")).otherwise(F.col("store_id")),
    )
    wide = enrich.build_fact(hot, star.stores, star.products)
    want = [tuple(r) for r in wide.collect()]
    with no_broadcast(spark):
        shuffled = enrich.build_fact(hot, star.stores, star.products)
        text = plan(shuffled)
        got = [tuple(r) for r in shuffled.collect()]
        totals = [tuple(r) for r in reports.store_day_revenue(shuffled).collect()]
    assert "SortMergeJoin" in text
    assert_same_rows(got, want)
    assert_same_rows(totals, [tuple(r) for r in reports.store_day_revenue(wide).collect()])
