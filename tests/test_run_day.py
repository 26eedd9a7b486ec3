"""The default run day is the day of each run, not the day the rules were made."""

from __future__ import annotations

import datetime as dt

import pytest

from shelfline.operators import quality
from shelfline.schemas import Rules

RULES = Rules()


@pytest.fixture
def zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    yield lambda name: spark.conf.set("spark.sql.session.timeZone", name)
    spark.conf.set("spark.sql.session.timeZone", before)


def test_rules_made_once_follow_the_day(spark, zone):
    # A made-up sale of the day that has begun in the zone farthest east; in
    # the zone farthest west, 26 hours behind, that day is always to come.
    day = dt.datetime.now(dt.timezone(dt.timedelta(hours=14))).strftime("%Y-%m-%d")
    sales = spark.createDataFrame(
        [("T1", "S1", "P1", 1.0, day, 2.0)],
        "sale_id string, store_id string, product_id string, quantity double, sale_date string, amount double",
    )
    found = []
    for name in ("-12:00", "+14:00"):
        zone(name)
        found.append(quality.future_dated_sales(sales, RULES).count())
    assert found == [1, 0]
