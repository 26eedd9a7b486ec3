"""Near-duplicate documents by SimHash fingerprints and ball hashing.

A document's fingerprint has 64 bits; two documents are linked when their
fingerprints differ in at most ``distance`` bits. Two such fingerprints always
have a value between them that is within half that distance of both. So every
fingerprint emits all values within half the distance, and fingerprints that
meet at a value are linked: all of them differ by at most ``distance``, which
lets one link each to the smallest of them stand for all their pairs.

A ball of radius 2 has 2,081 values, far too many to shuffle for documents
that have no near copy at all. A first round therefore finds the fingerprints
that can have one, by the same meeting in the middle on two thirds of the
bits: of three blocks of bits, some two hold at most two thirds of the
differing bits. That takes 131 values each and loses no link.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.components import connected_components
from shelfline.llm.staging import look_up, saved

SEED = 42
ALL_BITS = range(64)
BLOCKS = (range(0, 22), range(22, 43), range(43, 64))
LOW_BIT_OF_BYTES = np.uint64(0x0101010101010101)


def simhash(text: bytes, shingle: int) -> int:
    """The fingerprint of a text: each bit is set if more than half of the
    hashes of its word shingles have it set. Text of fewer words is one shingle;
    text without words has fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[min(shingle, len(words)) - 1 :]
    first = np.concatenate(([0], ends[: len(last) - 1] + 1))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(first.tolist(), last.tolist())], dtype=np.uint64)
    # Each byte of a sum counts one bit of up to 255 hashes.
    groups = np.arange(0, len(hashes), 255)
    counts = np.empty((8, 8), dtype=np.int64)
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & LOW_BIT_OF_BYTES, groups)
        counts[:, bit] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    bits = (2 * counts.ravel() > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, text_col: str = "text", out: str = "fingerprint") -> DataFrame:
    """``docs`` with the SimHash of each whole text as a signed 64-bit number.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case. Null and empty texts get 0.
    """

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(bytes(t), shingle) for t in texts], dtype="int64")

    return docs.withColumn(out, of(F.coalesce(F.col(text_col), F.lit("")).cast("binary")))


def ball(bits, radius: int) -> list[int]:
    """Every way to flip at most ``radius`` of ``bits``, as signed 64-bit masks."""
    flips = [sum(1 << b for b in some) for r in range(radius + 1) for some in combinations(bits, r)]
    return [_signed(f) for f in flips]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _longs(values: list[int]):
    return F.lit(np.array(values, dtype=np.int64))


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column ``f``)
    differing by at most ``distance`` bits, without listing all their pairs."""
    if distance % 2:
        raise ValueError("the distance must be even, so that both halves are equal")
    masks, flips = [], []
    for pair in combinations(BLOCKS, 2):
        bits = [b for block in pair for b in block]
        some = ball(bits, (2 * distance // 3 + 1) // 2)
        masks += [_signed(sum(1 << b for b in bits))] * len(some)
        flips += some
    near = (
        prints.select("f", F.explode(F.arrays_zip(_longs(masks).alias("mask"), _longs(flips).alias("flip"))).alias("v"))
        .select("f", F.col("f").bitwiseAND(F.col("v.mask")).bitwiseXOR(F.col("v.flip")).alias("v"))
    )
    meeting = Window.partitionBy("v")
    able = (
        near.select("f", (F.min("f").over(meeting) != F.max("f").over(meeting)).alias("meets"))
        .where("meets").select("f").distinct()
    )
    able = saved(able, "able")
    around = able.select("f", F.explode(_longs(ball(ALL_BITS, distance // 2))).alias("v"))
    around = around.select("f", F.col("f").bitwiseXOR(F.col("v")).alias("v"))
    return (
        around.select(F.col("f").alias("a"), F.min("f").over(meeting).alias("b"))
        .where("a <> b").distinct()
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    )


def near_copies(
    docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``, the
    smallest id among all documents that links lead to, itself included.

    Documents without words share fingerprint 0 and are linked like others. A
    null id keeps its row and never names a component unless all ids are null.
    """
    rows = fingerprints(docs.select(id_col, text_col), shingle, text_col, "f").select(F.col(id_col).alias("id"), "f")
    rows = saved(rows, "fingerprints")
    prints = rows.groupBy("f").agg(F.min("id").alias("first"))
    roots = connected_components(links(prints.select("f"), distance)).select(F.col("node").alias("f"), "root")
    placed = look_up(prints, roots, "f").select("f", "first", F.coalesce("root", "f").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    named = look_up(placed.select("f", "root"), smallest, "root").select("f", "component_id")
    return look_up(rows, named, "f").select(
        F.col("id").alias(id_col), F.col("f").alias("fingerprint"), "component_id"
    )


def one_of_each(
    docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with only one row of each group of near copies: the one with the
    smallest id. Ids may repeat or be null: of rows with the same id one is
    taken, and one without an id only if no other has any."""
    rows = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "near_copies_rows")
    groups = near_copies(rows, shingle, distance, "_row", text_col).select("_row", "component_id")
    ids = rows.select("_row", F.col(id_col).alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "_row"))
    kept = groups.join(ids, "_row").groupBy("component_id").agg(first.alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").drop("_row")
