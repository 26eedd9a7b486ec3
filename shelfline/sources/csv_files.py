"""Reading comma-separated sales, store and product files.

Files are read with a header, by column name, every field as text first:
a doubled quote inside a quoted field is one quote, line ends may be LF or
CRLF, and an empty field or one of the configured missing-value tokens is
null.  The required columns are then cast to their declared types (a number
column that holds anything but decimal numbers fails the read); extra columns
pass through as text after them.  A short row is padded with nulls; a row
with more fields than the header fails the read when it is reached.  Records
never span lines unless ``multi_line`` is set, so large files still split
across tasks.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.schemas import CSV_NULL_TOKENS, NUMBER_PATTERN
from shelfline.sources.errors import InputEmpty, InputMalformed, InputMissing

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
CORRUPT = "_unreadable_row"


def _field_count(text):
    """Fields of a CSV line: 1 + the commas outside double-quoted sections."""
    unquoted = F.regexp_replace(F.regexp_replace(text, "[\\r\\n]+$", ""), '"[^"]*"', "")
    return F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1


def _reader(spark: SparkSession, multi_line: bool):
    return (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .option("mode", "PERMISSIVE")
    )


def _read_raw(spark: SparkSession, path: str, types: dict[str, str], multi_line: bool = False) -> DataFrame:
    """Every column as text, plus ``_too_long``: the row has more fields than the header."""
    try:
        header = _reader(spark, multi_line).csv(path).columns
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e):
            raise InputMissing(path) from e
        raise
    if not header:
        raise InputEmpty(path)
    missing = [c for c in types if c not in header]
    if missing:
        raise InputMalformed(f"{path} lacks required columns: {missing}")
    schema = ", ".join(f"`{c}` string" for c in header) + f", `{CORRUPT}` string"
    raw = _reader(spark, multi_line).option("columnNameOfCorruptRecord", CORRUPT).schema(schema).csv(path)
    # The check names every data column too: Spark parses a row completely,
    # and so notices extra fields, only when all columns are read, and it
    # refuses queries that read nothing but the unreadable-row column.
    unreadable = F.coalesce(F.col(CORRUPT), F.concat_ws(",", *[F.col(f"`{c}`") for c in header]))
    too_long = F.col(CORRUPT).isNotNull() & (_field_count(unreadable) > len(header))
    return raw.withColumn("_too_long", too_long).drop(CORRUPT)


def read_csv(
    spark: SparkSession,
    path: str,
    types: dict[str, str],
    null_tokens: list[str] | None = None,
    multi_line: bool = False,
) -> DataFrame:
    tokens = CSV_NULL_TOKENS if null_tokens is None else null_tokens
    raw = _read_raw(spark, path, types, multi_line)
    raw = raw.where(
        F.when(F.col("_too_long"), F.raise_error(F.lit(f"a row of {path} has more fields than its header")))
        .otherwise(F.lit(True))
    ).drop("_too_long")

    def cleaned(c: str):
        col = F.col(f"`{c}`")
        return F.when(col.isin(tokens) | (col == ""), F.lit(None).cast("string")).otherwise(col)

    def typed(c: str, t: str):
        text = cleaned(c)
        if t == "timestamp_ntz":
            return F.to_timestamp_ntz(text, F.lit(TIMESTAMP_TEXT))
        if t == "double":
            no_number = F.raise_error(F.concat(F.lit(f"column {c} of {path} holds a value that is no number: "), text))
            return F.when(text.isNull() | text.rlike(NUMBER_PATTERN), text.cast(t)).otherwise(no_number)
        return text.cast(t)

    extras = [c for c in raw.columns if c not in types]
    return raw.select(*[typed(c, t).alias(c) for c, t in types.items()], *[cleaned(c).alias(c) for c in extras])


CHECK_SCHEMA = "source string, status string, rows bigint, malformed_rows bigint"


def check_csv_inputs(spark: SparkSession, inputs: dict[str, tuple[str, dict[str, str]]]) -> DataFrame:
    """Tell each CSV input apart as missing, empty, malformed or ok.

    ``inputs`` maps a source name to (path, required column types).  One row
    per source: status, data rows, and rows with more fields than the header
    (null when the file cannot be read at all).  The row counts of all
    readable inputs come from one aggregate each; nothing is raised.
    """
    frames = []
    for source, (path, types) in inputs.items():
        try:
            df = _read_raw(spark, path, types)
        except InputMissing:
            frames.append(spark.createDataFrame([(source, "missing", None, None)], CHECK_SCHEMA))
            continue
        except InputEmpty:
            frames.append(spark.createDataFrame([(source, "empty", 0, 0)], CHECK_SCHEMA))
            continue
        except InputMalformed:
            frames.append(spark.createDataFrame([(source, "malformed", None, None)], CHECK_SCHEMA))
            continue
        counts = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_too_long")).alias("malformed_rows"))
        frames.append(counts.select(
            F.lit(source).alias("source"),
            F.when(F.col("malformed_rows") > 0, "malformed").otherwise("ok").alias("status"),
            "rows",
            "malformed_rows",
        ))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV files with a header that ``read_csv`` reads back."""
    (
        df.write.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(path)
    )
