"""Intermediate tables, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.session import new_run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    What follows no longer depends on the steps before it, so a lost executor
    costs only the running step.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, f"llm/{name}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def look_up(rows: DataFrame, table: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join ``rows`` with a ``table`` of one row per ``key``; a null key finds nothing.

    The key's hash is a second join key: it makes Spark shuffle both sides
    afresh even where one is already grouped by ``key``, and adaptive
    execution can split only partitions that come straight from a shuffle. A
    key that holds a large share of ``rows`` is then dealt to several tasks.
    """
    again = "_again"
    left = rows.withColumn(again, F.xxhash64(key))
    right = table.withColumn(again, F.xxhash64(key))
    return left.join(right, [key, again], how).drop(again)


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to ``fold`` of ``folds``, by the CRC-32 of its id
    as text. A null id belongs to none."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))
