"""The nightly load: read, profile, check, clean, enrich, save, report.

Each run writes a complete new snapshot of the saved table together with its
reports (``Snapshots``).  The run report is written last and marks the
snapshot committed, so readers switch to the new table in one step; a stopped
run leaves no visible trace and a rerun gives the same table.

The de-duplicated records are written once inside the snapshot: the wide
table and the cleaning counts are both read from them, so the costly
de-duplication shuffle runs once, its counts are exact even when tasks are
retried, and a failure in the joins does not redo it.  Loads as of several
days (``load_quarters``) share one cleaned table, of which each snapshot has
the rows that had arrived by its day.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.money import revenue_sum
from shelfline.operators import clean, enrich, feeds, profile, quality, reports
from shelfline.schemas import PRODUCT_TYPES, SALE_COLUMNS, SALES_TYPES, STORE_TYPES, WIDE_SCHEMA_DDL, Rules
from shelfline.sources import fs
from shelfline.sources.csv_files import check_csv_inputs
from shelfline.sources.errors import InputEmpty, InputMalformed, InputMissing
from shelfline.sources.table_store import Snapshots, new_attempt_id
from shelfline.sources.tables import InputPaths, Star, load_star

RUN_REPORT_MARKER = "run_report"
#: In a snapshot whose wide table is part of one that several snapshots share:
#: where that is, and the last arrivals that belong to this snapshot.
SHARED = "shared_wide"
SHARED_SCHEMA = "folder string, arrived date"
REPORT_SCHEMA = (
    "rows_in long, duplicates_removed long, nulls_dropped long, rows_out long, warning_count int, status string"
)
HISTORY_SCHEMA = f"run string, as_of date, started_at timestamp_ntz, seconds double, {REPORT_SCHEMA}, total_revenue double, error string"


def _one_row(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row frames side by side."""
    out = frames[0].withColumn("_one", F.lit(1))
    for f in frames[1:]:
        out = out.join(f.withColumn("_one", F.lit(1)), "_one")
    return out.drop("_one")


def run_report(rows_in: DataFrame, unique_records: DataFrame, wide: DataFrame, rule_rows: DataFrame) -> DataFrame:
    """One-row account of a load; ``rows_in`` is a row with the number of raw sales.

    rows_in: raw sales rows; duplicates_removed: rows in minus distinct
    records; nulls_dropped: distinct records without an amount; rows_out:
    rows of the wide table; warning_count: rules that fired; status.
    """
    counts = _one_row(
        rows_in,
        unique_records.agg(
            F.count(F.lit(1)).alias("_unique"),
            F.count_if(clean.missing_number(F.col("amount"))).alias("nulls_dropped"),
        ),
        wide.agg(F.count(F.lit(1)).alias("rows_out")),
        rule_rows.agg(F.count_if(F.col("violations") > 0).cast("int").alias("warning_count")),
    )
    status = F.when(F.col("warning_count") == 0, "SUCCESS").otherwise("SUCCESS WITH WARNINGS")
    return counts.select(
        "rows_in",
        (F.col("rows_in") - F.col("_unique")).alias("duplicates_removed"),
        "nulls_dropped",
        "rows_out",
        "warning_count",
        status.alias("status"),
    )


def run_report_for(star: Star, rules: Rules = Rules()) -> DataFrame:
    """The run report computed directly from the inputs, without saving."""
    unique = clean.dedup_sales(star.sales, rules)
    wide = enrich.enrich(clean.finish_records(unique), star.stores, star.products)
    rows_in = star.sales.agg(F.count(F.lit(1)).alias("rows_in"))
    return run_report(rows_in, unique, wide, quality.rule_counts(star.sales, star.products, rules))


@dataclass(frozen=True)
class NightlyRun:
    snapshot: str
    wide: DataFrame
    run_report: DataFrame
    warnings: DataFrame
    kpis: DataFrame
    dashboard: DataFrame


def run_nightly(
    spark: SparkSession,
    paths: InputPaths,
    target: str,
    rules: Rules = Rules(),
    file_format: str = "parquet",
) -> NightlyRun:
    """Run the whole load into a new snapshot under ``target`` and return its parts.

    CSV inputs are checked first: a missing, empty or malformed one raises its
    own ``InputError`` before anything is written.
    """
    if file_format == "csv":
        require_csv_inputs(spark, paths)
    return save_nightly(spark, load_star(spark, paths, file_format), target, rules)


def require_csv_inputs(spark: SparkSession, paths: InputPaths) -> None:
    """Raise the error of the first CSV input that can't be loaded."""
    sales = {c: t for c, t in SALES_TYPES.items() if c in SALE_COLUMNS}
    inputs = {"sales": (paths.sales, sales), "stores": (paths.stores, STORE_TYPES), "products": (paths.products, PRODUCT_TYPES)}
    errors = {"missing": InputMissing, "empty": InputEmpty, "malformed": InputMalformed}
    for checked in check_csv_inputs(spark, inputs).collect():
        if checked.status in errors:
            raise errors[checked.status](f"{checked.source} input is {checked.status}: {inputs[checked.source][0]}")


def load_delivered_files(
    spark: SparkSession, feed_files: DataFrame, feed_lines: DataFrame, stores: DataFrame, products: DataFrame,
    target: str, rules: Rules = Rules(),
) -> NightlyRun:
    """The nightly load from the text of the delivered sales files.

    Each expected file's state (``input_check``) is saved first, then the
    readable lines and the quarantine (``lines``), all in a folder of this run
    under ``target``. Unusable files add no rows and don't stop the others.
    """
    delivery = f"{target}/deliveries/{new_attempt_id()}"
    feeds.input_check(feed_files, feed_lines).write.parquet(f"{delivery}/input_check")
    lines = feeds.load_feed_lines(spark, feed_lines, f"{delivery}/lines")
    return save_nightly(spark, Star(lines.rows.select(SALE_COLUMNS), stores, products), target, rules)


@dataclass(frozen=True)
class CleanedStar:
    """What a load reports on, already saved in ``folder`` under its target: the
    distinct records, the totals that reports are made from, and the wide table,
    which has the rows that had ``arrived`` by then."""

    folder: str
    arrived: dt.date
    unique: DataFrame
    groups: DataFrame
    days: DataFrame


def save_nightly(
    spark: SparkSession, star: Star, target: str, rules: Rules = Rules(), cleaned: Callable[[], CleanedStar] | None = None
) -> NightlyRun:
    """Profile, check, clean, enrich and report on ``star`` in a new snapshot.

    ``cleaned`` gives what was already cleaned and enriched of the same ``star``.
    """
    snapshots = Snapshots(spark, target, marker=RUN_REPORT_MARKER)
    snap = snapshots.new_version()

    inputs = {"sales": star.sales.select(SALE_COLUMNS), "stores": star.stores, "products": star.products}
    # One pass over each input counts its rows, its gaps and what breaks a rule;
    # profiles of the inputs are read from these counts (``saved_profile``).
    broken = {"sales": quality.sales_rule_counts(rules), "products": quality.product_rule_counts()}
    counts = {}
    for name, df in inputs.items():
        df.agg(*profile.gap_counts(df), *broken.get(name, [])).write.parquet(f"{snap}/counts/{name}")
        counts[name] = spark.read.parquet(f"{snap}/counts/{name}")
    rule_rows = quality.rules_from(counts["sales"], counts["products"])
    warnings = rule_rows.where(F.col("violations") > 0)

    if cleaned:
        known = cleaned()
        unique = known.unique
        spark.createDataFrame([(known.folder, known.arrived)], SHARED_SCHEMA).coalesce(1).write.parquet(f"{snap}/{SHARED}")
        saved = snapshot_wide_table(spark, target, snap)
        kpis, dashboard = reports.kpis_from(known.groups), reports.dashboard_from(known.days, reports.units_from(known.groups))
    else:
        clean.dedup_sales(star.sales, rules).write.parquet(f"{snap}/unique_records")
        unique = spark.read.parquet(f"{snap}/unique_records")
        enrich.enrich(clean.finish_records(unique), star.stores, star.products).write.parquet(f"{snap}/wide")
        saved = snapshot_wide_table(spark, target, snap)
        kpis, dashboard = reports.kpi_report(saved), reports.dashboard_series(saved)
    kpis.write.parquet(f"{snap}/kpi_report")
    dashboard.write.parquet(f"{snap}/dashboard_series")
    rows_in = counts["sales"].select(F.col("rows").alias("rows_in"))
    run_report(rows_in, unique, saved, rule_rows).write.parquet(f"{snap}/{RUN_REPORT_MARKER}")

    return NightlyRun(
        snapshot=snap,
        wide=saved,
        run_report=spark.read.parquet(f"{snap}/{RUN_REPORT_MARKER}"),
        warnings=warnings,
        kpis=spark.read.parquet(f"{snap}/kpi_report"),
        dashboard=spark.read.parquet(f"{snap}/dashboard_series"),
    )


@dataclass(frozen=True)
class SavedProfile:
    table_shape: DataFrame
    null_profile: DataFrame
    rule_counts: DataFrame


def saved_profile(spark: SparkSession, target: str) -> SavedProfile:
    """Size, gaps and rule violations of the inputs of the newest nightly load."""
    snapshots = Snapshots(spark, target, marker=RUN_REPORT_MARKER)
    columns = {"sales": SALE_COLUMNS, "stores": list(STORE_TYPES), "products": list(PRODUCT_TYPES)}
    inputs = {name: spark.createDataFrame([], ", ".join(f"{c} string" for c in own)) for name, own in columns.items()}
    counts = {name: snapshots.read(f"counts/{name}") for name in inputs}
    return SavedProfile(
        profile.shape_from(inputs, counts), profile.gaps_from(inputs, counts), quality.rules_from(counts["sales"], counts["products"])
    )


def recorded(spark: SparkSession, target: str, rules: Rules, load: Callable[[], NightlyRun]) -> NightlyRun:
    """Run ``load``, which saves into ``target``, and add a record of it to the
    history there: when it started, how long it took, its run report and the
    revenue of the saved table.

    A load that fails is recorded with its error, which is then raised again;
    the table saved before stays the current one. Records are only ever added.
    """
    started, clock = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), time.monotonic()
    as_of = spark.range(1).select(quality.as_of_literal(rules).cast("date")).first()[0]

    def record(run: str | None, report: tuple, revenue: float | None, error: str | None) -> None:
        row = (run, as_of, started, time.monotonic() - clock, *report, revenue, error)
        spark.createDataFrame([row], HISTORY_SCHEMA).coalesce(1).write.mode("append").parquet(f"{target}/history")

    try:
        run = load()
    except Exception as error:
        record(None, (None, None, None, None, None, "FAILED"), None, f"{type(error).__name__}: {error}")
        raise
    revenue = run.wide.agg(revenue_sum(F.col("total_revenue"))).first()[0]
    record(run.snapshot.rsplit("/", 1)[-1], tuple(run.run_report.first()), revenue, None)
    return run


def run_history(spark: SparkSession, target: str) -> DataFrame:
    """One row for every recorded load into ``target``; see ``recorded``."""
    if not fs.exists(spark, f"{target}/history"):
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return spark.read.schema(HISTORY_SCHEMA).parquet(f"{target}/history")


def _quarter_end() -> Column:
    """The first day after the calendar quarter in which a sale arrived."""
    return F.add_months(F.date_trunc("quarter", "received_at"), 3)


class QuarterlyArrivals:
    """All sales of ``star``, cleaned, enriched and summed up once in ``folder`` under
    ``target``, by the quarter in which each record first arrived."""

    def __init__(self, spark: SparkSession, star: Star, target: str, folder: str):
        def saved(name: str, df: DataFrame, *parts: str) -> DataFrame:
            df.write.partitionBy(*parts).parquet(f"{target}/{folder}/{name}")
            return spark.read.schema(df.schema).parquet(f"{target}/{folder}/{name}")

        by = ("arrived",)
        self.folder = folder
        self.unique = saved("unique_records", clean.dedup_arrivals(star.sales, _quarter_end()))
        wide = saved("wide", enrich.enrich(clean.finish_records(self.unique, by), star.stores, star.products, by), *by)
        self.groups = saved("group_totals", reports.group_totals(wide, *by))
        self.days = saved("day_totals", reports.day_totals(wide, *by))

    def until(self, as_of: dt.date) -> CleanedStar:
        """What had arrived before ``as_of``, the end of a quarter."""
        unique, groups, days = (_until(df, as_of) for df in (self.unique, self.groups, self.days))
        return CleanedStar(f"{self.folder}/wide", as_of, unique, reports.add_up(groups), days)


def load_quarters(spark: SparkSession, star: Star, target: str) -> DataFrame:
    """Run the nightly load into ``target`` as of the end of each calendar quarter
    in which sales arrived, over what had arrived by then; returns the history.

    ``target`` ends with the table of all sales. Run again, it adds only the
    quarters that have no successful record yet. The sales are cleaned, enriched
    and written once for all these loads; each snapshot says which of them it has.
    """
    ends = star.sales.select(_quarter_end().alias("as_of")).distinct()
    done = run_history(spark, target).where("error IS NULL").select("as_of")
    # Made by the first load, so that an error in it is recorded.
    arrivals = cache(lambda: QuarterlyArrivals(spark, star, target, f"arrivals/{new_attempt_id()}"))
    for row in ends.join(done, "as_of", "left_anti").orderBy("as_of").collect():
        day = dt.datetime.combine(row.as_of, dt.time())
        arrived = Star(star.sales.where(F.col("received_at") < F.lit(str(day)).cast("timestamp_ntz")), star.stores, star.products)
        rules = Rules(as_of=day)
        recorded(spark, target, rules, lambda: save_nightly(spark, arrived, target, rules, lambda: arrivals().until(row.as_of)))
    return run_history(spark, target)


def _until(df: DataFrame, as_of: dt.date) -> DataFrame:
    return df.where(F.col("arrived") <= F.lit(as_of)).drop("arrived")


def snapshot_wide_table(spark: SparkSession, target: str, snapshot: str) -> DataFrame:
    """The wide table of one snapshot under ``target``."""
    if not fs.exists(spark, f"{snapshot}/{SHARED}"):
        return spark.read.parquet(f"{snapshot}/wide")
    shared = spark.read.parquet(f"{snapshot}/{SHARED}").first()
    return _until(spark.read.schema(f"{WIDE_SCHEMA_DDL}, arrived date").parquet(f"{target}/{shared.folder}"), shared.arrived)


def saved_wide_table(spark: SparkSession, target: str) -> DataFrame:
    """The wide table of the newest committed nightly snapshot."""
    snapshot = Snapshots(spark, target, marker=RUN_REPORT_MARKER).current()
    if snapshot is None:
        raise FileNotFoundError(f"no committed snapshot under {target}")
    return snapshot_wide_table(spark, target, snapshot)


def query_saved_table(spark: SparkSession, target: str, sql: str, view: str = "retail_sales") -> DataFrame:
    """Run ``sql`` over the saved wide table, which it knows as ``view``."""
    return query_wide_table(saved_wide_table(spark, target), sql, view)


def query_wide_table(wide: DataFrame, sql: str, view: str = "retail_sales") -> DataFrame:
    wide.createOrReplaceTempView(view)
    return wide.sparkSession.sql(sql)


# Reference SQL (DuckDB dialect) for the run report with the default rules.
def _run_report_sql() -> str:
    from shelfline.operators.quality import VALIDATION_SUMMARY_SQL
    from shelfline.operators.wide_sql import WIDE_TABLE_CTES

    return WIDE_TABLE_CTES + f"""
, fired AS ({VALIDATION_SUMMARY_SQL})
SELECT rows_in, rows_in - uniq AS duplicates_removed, nulls_dropped, rows_out, warning_count,
       CASE WHEN warning_count = 0 THEN 'SUCCESS' ELSE 'SUCCESS WITH WARNINGS' END AS status
FROM (SELECT (SELECT count(*) FROM sales_feed) AS rows_in,
             (SELECT count(*) FROM unique_records) AS uniq,
             (SELECT count(*) FROM unique_records WHERE amount IS NULL OR isnan(amount)) AS nulls_dropped,
             (SELECT count(*) FROM wide) AS rows_out,
             (SELECT CAST(count(*) AS INTEGER) FROM fired) AS warning_count)
"""


RUN_REPORT_SQL = _run_report_sql()
