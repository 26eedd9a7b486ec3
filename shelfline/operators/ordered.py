"""Running totals over a global order, computed without a single-task window.

A window with no partition key would pull every row into one task.  Here the
rows are range-partitioned on the order instead, each slice computes its own
running sums, and a small table of slice totals (one row per slice) supplies
each slice's offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.session import work_root


def global_running_sum(
    df: DataFrame,
    order: list[Column],
    value: str,
    running_col: str = "running",
    position_col: str = "position",
    total_col: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Add ``running_col`` (sum of ``value`` up to and including the row) and
    ``position_col`` (1-based row number) under a total order ``order``, and
    optionally ``total_col``, the sum of ``value`` over all rows.

    ``order`` must be total (unique per row) for the result to be defined.
    The range-partitioned rows are checkpointed to the shared work folder so
    that both passes see the same slices.
    """
    spark = df.sparkSession
    work_root(spark)
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .withColumn("_slice", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = ranged.groupBy("_slice").agg(
        F.sum(value).alias("_slice_sum"), F.count(F.lit(1)).alias("_slice_rows")
    )
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_slice",
        F.coalesce(F.sum("_slice_sum").over(before), F.lit(0)).alias("_sum_before"),
        F.coalesce(F.sum("_slice_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.sum("_slice_sum").over(Window.partitionBy()).alias("_grand"),
    )
    within = Window.partitionBy("_slice").orderBy(*order)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = (
        ranged.join(F.broadcast(offsets), "_slice")
        .withColumn(running_col, F.col("_sum_before") + F.sum(value).over(upto))
        .withColumn(position_col, F.col("_rows_before") + F.row_number().over(within))
    )
    out = out.withColumnRenamed("_grand", total_col) if total_col else out.drop("_grand")
    return out.drop("_slice", "_sum_before", "_rows_before")
