"""Report totals that are kept current instead of being computed anew.

Each step takes some newly delivered source files. Of their sales, some are new
and some replace an earlier version; the step adds to the saved totals only the
difference: the share of what is new, less the share of what is replaced. The
changes and the totals' differences of a step are committed together with the
names of its files, so a stopped step leaves nothing behind and no file counts
twice.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.functions.money import cents
from shelfline.operators import clean, enrich
from shelfline.operators.enrich import CORRECTED_SALES_LOAD_SQL
from shelfline.plans.incremental import stage_pending
from shelfline.schemas import SALE_COLUMNS, SALES_TYPES, Rules
from shelfline.sources.table_store import ChangeTable, new_attempt_id
from shelfline.sources.tables import Star

#: The column that each report groups the sales by.
REPORTS = {"city": "city", "region": "region", "product": "product_name", "category": "category", "day": "sale_date"}
VERSION_COLUMNS = [*SALE_COLUMNS, "received_at"]
#: A version that counts has sign 1; a version that one replaces has -1.
VERSIONS_SCHEMA = ", ".join(f"{c} {SALES_TYPES[c]}" for c in VERSION_COLUMNS) + ", sign int"
TOTALS_SCHEMA = "report string, label string, transactions long, units long, cents long, priced long"


def _newest(versions: DataFrame) -> DataFrame:
    newest = F.max_by(F.struct(*VERSION_COLUMNS), F.col("received_at")).alias("_row")
    return versions.groupBy("sale_id").agg(newest).select("_row.*")


def _replacements(table: ChangeTable, pending: DataFrame) -> DataFrame:
    """For each step (``_load``) of the ``pending`` rows, the versions that are newer
    than all known before it, and those known versions that they replace.

    A sale's versions are put in the order of the steps once, behind the one that
    the table knows, so that no step has to search the table.
    """
    version = F.struct(*VERSION_COLUMNS)
    dated = pending.where("received_at IS NOT NULL")
    new = dated.groupBy("sale_id", "_load").agg(F.max_by(version, F.col("received_at")).alias("new")).select("new", "_load")
    ids = dated.select(F.col("sale_id").alias("_id")).distinct()
    known = table.read("versions", VERSIONS_SCHEMA).where("sign = 1")
    known = _newest(known.join(ids, F.col("sale_id").eqNullSafe(F.col("_id")), "left_semi"))
    steps = new.unionByName(known.select(version.alias("new"), F.lit(-1).alias("_load")))
    before = Window.partitionBy("new.sale_id").orderBy("_load").rowsBetween(Window.unboundedPreceding, -1)
    both = steps.withColumn("old", F.max_by("new", F.col("new.received_at")).over(before))
    changed = both.where("_load >= 0 AND (old IS NULL OR new.received_at > old.received_at)")
    signed = F.array(F.struct(F.col("new").alias("row"), F.lit(1).alias("sign")), F.struct(F.col("old").alias("row"), F.lit(-1).alias("sign")))
    return changed.select("_load", F.inline(signed)).where("row IS NOT NULL").select("row.*", "sign", "_load")


def _differences(versions: DataFrame, stores: DataFrame, products: DataFrame, rules: Rules) -> DataFrame:
    """What signed ``versions`` add to the totals of each report's groups."""
    records = clean.finish_records(clean.normalize_records(versions, rules, ("sign",)), ("sign",))
    wide = enrich.enrich(records, stores, products, ("sign",))
    sign, made = F.col("sign"), cents(F.col("total_revenue"))
    # Sales of equal groups are added up before each is counted in every report.
    sums = wide.groupBy(*REPORTS.values()).agg(
        F.sum(sign).alias("transactions"), F.sum(sign * F.col("quantity")).alias("units"),
        F.coalesce(F.sum(sign * made), F.lit(0)).alias("cents"), F.sum(F.when(made.isNotNull(), sign).otherwise(0)).alias("priced"),
    )
    labels = F.array(*[F.struct(F.lit(r).alias("report"), F.col(c).cast("string").alias("label")) for r, c in REPORTS.items()])
    return _added_up(sums.select(F.inline(labels), "transactions", "units", "cents", "priced"))


def _added_up(differences: DataFrame) -> DataFrame:
    return differences.groupBy("report", "label").agg(*[F.sum(c).alias(c) for c in ("transactions", "units", "cents", "priced")])


def update_totals(
    spark: SparkSession, star: Star, root: str, files_per_step: int = 128, rules: Rules = Rules()
) -> DataFrame:
    """Take in all source files of ``star.sales`` that the totals at ``root`` don't
    have yet, in order of their first arrival, and return the totals.

    Sales are placed and priced by the master lists of the step that takes them
    in, so after a change of these lists the totals are best begun anew.
    """
    table = ChangeTable(spark, root)
    changes = partial(_replacements, table)
    for batch, files in stage_pending(star.sales, table.loaded_files(), root, files_per_step, changes):
        attempt = new_attempt_id()
        versions = table.write("versions", attempt, batch)
        table.write("totals", attempt, _differences(versions, star.stores, star.products, rules))
        table.commit(attempt, files)
        table.fold(
            versions=_newest(table.read("versions", VERSIONS_SCHEMA).where("sign = 1")).withColumn("sign", F.lit(1)),
            totals=_added_up(table.read("totals", TOTALS_SCHEMA)),
        )
    return saved_totals(spark, root)


def saved_totals(spark: SparkSession, root: str) -> DataFrame:
    """Transactions, units and revenue of each city, region, product, category and
    day, as far as files were taken in. Groups without a sale left are gone."""
    totals = _added_up(ChangeTable(spark, root).read("totals", TOTALS_SCHEMA))
    revenue = F.when(F.col("priced") > 0, F.col("cents") / 100)
    return totals.where("transactions > 0").select("report", "label", "transactions", "units", revenue.alias("revenue"))


# Reference SQL (DuckDB dialect).
REPORT_UPKEEP_SQL = f"""
WITH current_sales AS ({CORRECTED_SALES_LOAD_SQL})
""" + "\nUNION ALL\n".join(
    f"SELECT '{report}' AS report, CAST({column} AS VARCHAR) AS label, count(*) AS transactions, CAST(sum(quantity) AS BIGINT) AS units, "
    f"CAST(sum(CAST(total_revenue AS DECIMAL(18, 2))) AS DOUBLE) AS revenue FROM current_sales GROUP BY {column}"
    for report, column in REPORTS.items()
)
