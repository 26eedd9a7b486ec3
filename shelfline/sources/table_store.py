"""Saved tables that are replaced or extended without ever exposing a
half-written state and without deleting files.

Data files are immutable.  Every write goes to a fresh attempt folder, and
a small append-only log names the attempts that are committed.  A reader
sees only committed attempts, so a write stopped midway (a lost driver, a
killed job) leaves nothing visible, and rerunning it simply writes a new
attempt.  Three layouts are offered:

* ``Snapshots``: each committed attempt is a complete copy of the table; the
  newest committed one is current (nightly replacement, keyed merges).
* ``DayTable``: a table partitioned by sale day where each attempt adds rows
  to some days or replaces whole days; the log says which (incremental loads,
  late-day refreshes).
* ``ChangeTable``: each attempt adds only what changed, and readers combine
  the attempts; now and then they are folded into one (keyed merges, totals).
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.sources import fs


def new_attempt_id() -> str:
    """Time-ordered, unique attempt name."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + f"{time.time() % 1:.6f}"[1:] + "-" + uuid.uuid4().hex[:8]


class Snapshots:
    """A table kept as complete snapshots ``<root>/v=<attempt>/<part>``.

    A snapshot is committed once its marker part has Spark's ``_SUCCESS``
    file; the caller writes the marker part last.
    """

    def __init__(self, spark: SparkSession, root: str, marker: str = "data"):
        self.spark, self.root, self.marker = spark, root.rstrip("/"), marker

    def new_version(self) -> str:
        return f"{self.root}/v={new_attempt_id()}"

    def committed(self) -> list[str]:
        out = []
        for name in fs.list_dirs(self.spark, self.root):
            if name.startswith("v=") and fs.exists(self.spark, f"{self.root}/{name}/{self.marker}/_SUCCESS"):
                out.append(f"{self.root}/{name}")
        return out

    def current(self) -> str | None:
        versions = self.committed()
        return versions[-1] if versions else None

    def read(self, part: str | None = None) -> DataFrame:
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"no committed snapshot under {self.root}")
        return self.spark.read.parquet(f"{version}/{part or self.marker}")


CHANGE_LOG_SCHEMA = "attempt string, file_name string, folded boolean"


class ChangeTable:
    """Changes in ``<root>/<part>/attempt=<id>``, a folder for each attempt and part.

    One log file for each attempt commits all its parts together with the source
    files it took in. An attempt that is ``folded`` holds everything committed
    before it, so that readers need only it and those after it.
    """

    def __init__(self, spark: SparkSession, root: str, fold_after: int = 16):
        self.spark, self.root, self.fold_after = spark, root.rstrip("/"), fold_after

    def log(self) -> DataFrame:
        if not fs.exists(self.spark, f"{self.root}/log"):
            return self.spark.createDataFrame([], CHANGE_LOG_SCHEMA)
        return self.spark.read.schema(CHANGE_LOG_SCHEMA).parquet(f"{self.root}/log")

    def loaded_files(self) -> DataFrame:
        return self.log().where("file_name IS NOT NULL").select("file_name").distinct()

    def attempts(self) -> list[str]:
        """The attempts that make up the table now, oldest first."""
        names = self.log().groupBy("attempt").agg(F.max("folded").alias("folded")).orderBy("attempt").collect()
        last = max((i for i, row in enumerate(names) if row.folded), default=0)
        return [row.attempt for row in names[last:]]

    def write(self, part: str, attempt: str, rows: DataFrame) -> DataFrame:
        """Write a part of an attempt, invisible until ``commit``, and read it back."""
        path = f"{self.root}/{part}/attempt={attempt}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def read(self, part: str, schema: str) -> DataFrame:
        """All changes of ``part`` since the last fold, uncombined."""
        paths = [f"{self.root}/{part}/attempt={attempt}" for attempt in self.attempts()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def commit(self, attempt: str, files: list[str], folded: bool = False) -> None:
        rows = [(attempt, name, folded) for name in files or [None]]
        self.spark.createDataFrame(rows, CHANGE_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    def fold(self, **parts: DataFrame) -> None:
        """Once there are many attempts, commit their combined ``parts`` as one.

        The attempts since the last fold must have grown to its size first. So a
        large table isn't written again for a few small changes, and readers
        never read much more than twice the table.
        """
        attempts = self.attempts()
        if len(attempts) < self.fold_after:
            return
        sizes = [sum(fs.size(self.spark, f"{self.root}/{part}/attempt={attempt}") for part in parts) for attempt in attempts]
        if sum(sizes[1:]) >= sizes[0]:
            attempt = new_attempt_id()
            for part, rows in parts.items():
                self.write(part, attempt, rows)
            self.commit(attempt, [], folded=True)


LOG_SCHEMA = "attempt string, kind string, sale_date date, file_name string, replace boolean, committed string"


class DayTable:
    """A table partitioned by ``sale_date`` whose contents a log defines.

    Layout: ``<root>/data/sale_date=<day>/attempt=<id>/`` for rows,
    ``<root>/log/`` for the append-only commit log with rows
    (attempt, kind, sale_date, file_name, replace, committed):

    * kind 'day': the attempt wrote rows for sale_date; with replace=true it
      supersedes every attempt of that day committed before it (even with no rows);
    * kind 'file': the attempt loaded this source file.

    Each commit appends its log rows as one file, which makes it atomic.
    """

    def __init__(self, spark: SparkSession, root: str, schema_ddl: str):
        """``schema_ddl``: the table's columns as a DDL string; it must hold sale_date."""
        self.spark, self.root, self.schema_ddl = spark, root.rstrip("/"), schema_ddl
        self.columns = [part.strip().split(" ")[0] for part in schema_ddl.split(",")]
        self.data, self.log_path = f"{self.root}/data", f"{self.root}/log"

    def log(self) -> DataFrame:
        if not fs.exists(self.spark, self.log_path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)

    def loaded_files(self) -> DataFrame:
        return self.log().where(F.col("kind") == "file").select("file_name").distinct()

    def replaced_since(self, attempt: str) -> bool:
        """Whether days were replaced after ``attempt`` began."""
        return not self.log().where(F.col("replace") & (F.coalesce("committed", "attempt") > attempt)).isEmpty()

    def changed_since(self, attempt: str, own: list[str]) -> bool:
        """Whether others than the attempts ``own`` were committed after ``attempt`` began."""
        return not self.log().where((F.coalesce("committed", "attempt") > attempt) & ~F.col("attempt").isin(own)).isEmpty()

    def write_rows(self, rows: DataFrame, attempt: str) -> None:
        """Write an attempt's rows; invisible until ``commit``."""
        (
            rows.select(self.columns)
            .withColumn("attempt", F.lit(attempt))
            .hint("rebalance", F.col("sale_date"))
            .write.mode("append")
            .partitionBy("sale_date", "attempt")
            .parquet(self.data)
        )

    def written_days(self, attempt: str) -> DataFrame:
        """Days that an attempt wrote rows for, from the partition folders."""
        if not fs.exists(self.spark, self.data):
            return self.spark.createDataFrame([], "sale_date date")
        return self._raw().where(F.col("attempt") == attempt).select("sale_date").distinct()

    def commit(
        self,
        attempt: str,
        added_days: DataFrame | None = None,
        replaced_days: DataFrame | None = None,
        files: list[str] | None = None,
    ) -> None:
        parts = []
        if added_days is not None:
            parts.append(added_days.select(
                F.lit(attempt).alias("attempt"), F.lit("day").alias("kind"), "sale_date",
                F.lit(None).cast("string").alias("file_name"), F.lit(False).alias("replace"),
            ))
        if replaced_days is not None:
            parts.append(replaced_days.select(
                F.lit(attempt).alias("attempt"), F.lit("day").alias("kind"), "sale_date",
                F.lit(None).cast("string").alias("file_name"), F.lit(True).alias("replace"),
            ))
        if files:
            parts.append(self.spark.createDataFrame(
                [(attempt, "file", None, f, False, None) for f in files], LOG_SCHEMA
            ).drop("committed"))
        if not parts:
            return
        entries = parts[0]
        for p in parts[1:]:
            entries = entries.unionByName(p)
        # The order counts from here, not from when the attempt began: a writer that
        # began before another one and ends after it must not lose its rows.
        entries = entries.withColumn("committed", F.lit(new_attempt_id()))
        entries.coalesce(1).write.mode("append").parquet(self.log_path)

    def _raw(self) -> DataFrame:
        return (
            self.spark.read.schema(self.schema_ddl + ", attempt string")
            .option("basePath", self.data)
            .parquet(self.data)
        )

    def current_attempts(self) -> DataFrame:
        """(sale_date, attempt) pairs that make up the table now."""
        days = self.log().where(F.col("kind") == "day")
        committed = F.coalesce("committed", "attempt")
        last_replace = F.max(F.when(F.col("replace"), committed)).over(Window.partitionBy("sale_date"))
        return (
            days.withColumn("_last_replace", last_replace)
            .where(F.col("_last_replace").isNull() | (committed >= F.col("_last_replace")))
            .select("sale_date", "attempt")
            .distinct()
        )

    def read(self) -> DataFrame:
        """The committed contents, in the table's column order."""
        if not fs.exists(self.spark, self.data):
            return self.spark.createDataFrame([], self.schema_ddl)
        current = self.current_attempts()
        raw = self._raw()
        joined = raw.join(
            current.withColumnRenamed("sale_date", "_d").withColumnRenamed("attempt", "_a"),
            raw["sale_date"].eqNullSafe(F.col("_d")) & (raw["attempt"] == F.col("_a")),
            "left_semi",
        )
        return joined.select(self.columns)
