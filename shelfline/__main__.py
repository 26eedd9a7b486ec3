"""Run one job from the command line.

    python -m shelfline JOB DATA_DIR [--target DIR] [--run-day DAY] [--out PATH] [--show N] [--master URL]

JOB is a function name from ``shelfline.plans.jobs`` (for example
``kpi_report`` or ``nightly_load``); DATA_DIR holds the input tables as
Parquet (``nightly_load_csv`` reads them as CSV).  The result is shown, or
written to PATH as Parquet.

The nightly loads save into the folder DIR, replace the table saved there
before, and add a record of the run to its history.  Reports take that folder
as DATA_DIR and read its newest table; ``run_history`` lists its runs.

Sales dated after the run day, which is today unless given, count as clock
errors.
"""

from __future__ import annotations

import argparse
import dataclasses
import datetime as dt
import inspect

from pyspark.sql import DataFrame, SparkSession

from shelfline.plans import jobs, nightly
from shelfline.session import build_session, new_run_dir
from shelfline.sources.tables import InputPaths

#: Jobs that save a table for later reports, with the format of their inputs.
LOADS = {"nightly_load": "parquet", "nightly_load_csv": "csv"}


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        signature = inspect.signature(fn)
        if (
            fn.__module__ == jobs.__name__
            and not name.startswith("_")
            and list(signature.parameters) == ["spark", "data_dir"]
            and signature.return_annotation in ("DataFrame", "pyspark.sql.DataFrame")
        ):
            names.append(name)
    return sorted(n for n in names if n != "wide_table")


def load(spark: SparkSession, data_dir: str, target: str, kind: str) -> DataFrame:
    """Run the nightly load into ``target`` and return its run report."""
    paths = InputPaths.in_folder(data_dir, kind)
    run = nightly.recorded(spark, target, jobs.RULES, lambda: nightly.run_nightly(spark, paths, target, jobs.RULES, kind))
    print(f"saved in {target}")
    return run.run_report


def main(argv: list[str] | None = None) -> None:
    """Runs in the active session, if there is one, and else in one of its own."""
    parser = argparse.ArgumentParser(prog="shelfline", description="Run a shelfline job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir")
    parser.add_argument("--target", help="folder that nightly loads save to (default: a new one)")
    parser.add_argument("--run-day", type=dt.datetime.fromisoformat, help="YYYY-MM-DD (default: today)")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    active = SparkSession.getActiveSession()
    spark = active or build_session(app_name=f"shelfline-{args.job}", master=args.master)
    usual, jobs.RULES = jobs.RULES, dataclasses.replace(jobs.RULES, as_of=args.run_day)
    try:
        if args.job in LOADS:
            target = (args.target or new_run_dir(spark, args.job)).rstrip("/")
            result = load(spark, args.data_dir, target, LOADS[args.job])
        else:
            result = getattr(jobs, args.job)(spark, args.data_dir)
        if args.out:
            result.write.parquet(args.out)
        else:
            result.show(args.show, truncate=False)
    finally:
        jobs.RULES = usual
        if active is None:
            spark.stop()


if __name__ == "__main__":
    main()
