"""Exact de-duplication of documents as a stateful stream.

New files of a documents folder are read as a stream. For every different
text, keyed by the SHA-256 digest of its characters without white space, the
stream keeps state on disk and without expiry: how many documents have the
text, the id of the one to keep, and where its content lies (file and row).
Run again with the same ``state_dir``, only files that are new are read into
the state.

Equal digests count as a hit. A second look compares the full texts of all
hits; should two texts ever share a digest, they are told apart by the texts
themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.staging import look_up
from shelfline.session import new_run_dir

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def without_spaces(text_col: str = "text") -> Column:
    """The text without blanks, tabs and line ends; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), r"[\x20\x09-\x0D]+", "")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def _rows(docs: DataFrame, id_col: str, text_col: str, digest) -> DataFrame:
    text = without_spaces(text_col)
    return docs.select(
        F.col(id_col).alias("id"),
        text.alias("text"),
        digest(text).alias("digest"),
        # The smallest of these belongs to the document that stays.
        F.struct(
            (-F.length(F.coalesce(F.col(text_col), F.lit("")))).alias("shortness"),
            F.col(id_col).isNull().alias("unnamed"),
            F.col(id_col).alias("id"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        ).alias("entry"),
    )


def update_state(spark: SparkSession, path: str, state_dir: str, id_col: str, text_col: str, digest=sha256) -> DataFrame:
    """Bring the state up to date with the Parquet files under ``path`` and
    return it: ``digest``, ``keep`` (the entry that stays) and ``group_size``."""
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    # Else every partition of the state reserves several MB, however little it holds.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    # A pattern lets the stream take a single file as well as a folder.
    arriving = session.readStream.schema(spark.read.parquet(path).schema).parquet(f"{path[:-1]}[{path[-1]}]")
    groups = (
        _rows(arriving, id_col, text_col, digest).groupBy("digest")
        .agg(F.min("entry").alias("keep"), F.count(F.lit(1)).alias("group_size"))
    )
    run = (
        groups.writeStream.outputMode("update").format("noop")
        .option("checkpointLocation", state_dir).trigger(availableNow=True).start()
    )
    run.awaitTermination()
    state = spark.read.format("statestore").load(state_dir)
    return state.select(
        F.col("key").getField(state.schema["key"].dataType.names[0]).alias("digest"),
        F.col("value.min").alias("keep"),
        F.col("value.count").alias("group_size"),
    )


def exact_copies(
    spark: SparkSession,
    path: str,
    state_dir: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest=sha256,
) -> DataFrame:
    """One row per document under ``path``: its id, ``keep_id`` (the document of
    its group that stays), ``group_size``, ``kept`` and ``digest``.

    Of equal texts, the one with the most characters as written stays, then
    the one with the smallest id; a null id comes last. A repeated row counts
    as a copy of its own, of which one is kept.
    """
    state = update_state(spark, path, state_dir or new_run_dir(spark, "llm/exact_copies"), id_col, text_col, digest)
    rows = _rows(spark.read.parquet(path), id_col, text_col, digest)
    texts = rows.groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high"))
    shared = texts.where("low <> high").select("digest")
    found = look_up(rows.drop("text"), state, "digest")
    if shared.count():
        apart = rows.join(shared, "digest", "left_semi")
        groups = apart.groupBy("text").agg(F.min("entry").alias("keep"), F.count(F.lit(1)).alias("group_size"))
        told = look_up(apart, groups, "text").select(found.columns)
        found = found.join(shared, "digest", "left_anti").select(told.columns).unionByName(told)
    return found.select(
        F.col("id").alias(id_col),
        F.col("keep.id").alias("keep_id"),
        "group_size",
        (F.col("entry") == F.col("keep")).alias("kept"),
        "digest",
    )
