"""Finds the nearest vectors by cosine in a forest of hash prefixes.

A vector's hash string in a tree has a bit for each of several random planes:
the side on which it lies. Each tree is a sorted array of such strings, so
vectors with a common beginning are next to each other. A query descends in
every tree to the longest beginning that it shares with any vector there. Then
it ascends in all trees at once, one bit at a time, and takes in all vectors
that share the remaining beginning, until it has enough candidates. Those are
compared exactly.

Vectors are dealt to blocks by a hash of their ids, and each block has its own
forest. Neighbours may lie in any block, so all blocks are searched, for a
bounded round of queries at a time, and the best of all blocks count. Since a
query looks at a fixed share of every block, recall does not fall as the table
grows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.staging import saved

TREES = 48
BITS = 32
#: Vectors of a block, on average.
BLOCK = 8192
#: Bytes of query vectors that all tasks hold at a time.
ROUND_BYTES = 32 << 20
INDEX = "dims int, ids binary, ends binary, vectors binary, strings binary, places binary"
FOUND = "query_id long, vec_id long, score double"


def usable(vector: str | Column) -> Column:
    """Whether a vector has a direction: it is not null and not zero, and none of
    its components is null or not finite."""
    column = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(column, lambda x: x != 0), F.lit(False))


def hash_strings(vectors: np.ndarray, trees: int, seed: int) -> np.ndarray:
    """The hash strings of ``vectors`` in each tree (trees, vectors), as numbers
    whose highest bit comes first."""
    planes = np.random.default_rng(seed).normal(size=(vectors.shape[1], trees * BITS)).astype(np.float32)
    worth = np.uint64(1) << np.arange(BITS - 1, -1, -1, dtype=np.uint64)
    strings = np.empty((trees, len(vectors)), dtype=np.uint64)
    for start in range(0, len(vectors), 4096):
        part = vectors[start : start + 4096].astype(np.float32) @ planes > 0
        strings[:, start : start + 4096] = (part.reshape(-1, trees, BITS) @ worth).T
    return strings


@dataclass(frozen=True)
class Forest:
    blocks: DataFrame
    trees: int
    seed: int


def build_forest(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", trees: int = TREES, seed: int = 11) -> Forest:
    """The forest over all ``vectors`` that have an id and a direction. Equal
    vectors of a block are one entry that lists all their ids."""
    usable_rows = vectors.where(usable(vector_col) & F.col(id_col).isNotNull())
    blocks = max(1, ceil(vectors.count() / BLOCK))
    rows = usable_rows.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
        F.size(vector_col).alias("dims"), F.pmod(F.xxhash64(F.col(id_col).cast("long")), F.lit(blocks)).alias("block"),
    )

    def plant(batch: pd.DataFrame) -> pd.DataFrame:
        all_vectors, ids = np.stack(batch["vector"].to_numpy()), batch["id"].to_numpy()
        # Zero has a sign that must not tell equal vectors apart.
        own, entry = np.unique(all_vectors + 0.0, axis=0, return_inverse=True)
        order = np.lexsort([ids, entry.ravel()])
        strings = hash_strings(own, trees, seed)
        places = np.argsort(strings, axis=1, kind="stable")
        return pd.DataFrame({
            "dims": [own.shape[1]], "ids": [ids[order].astype("<i8").tobytes()],
            "ends": [np.cumsum(np.bincount(entry.ravel())).astype("<i8").tobytes()],
            "vectors": [own.tobytes()],
            "strings": [np.take_along_axis(strings, places, axis=1).astype("<u4").tobytes()],
            "places": [places.astype("<u4").tobytes()],
        })

    return Forest(saved(rows.groupBy("dims", "block").applyInPandas(plant, INDEX), "forest"), trees, seed)


class Block:
    """One block of a forest, as a task reads it."""

    def __init__(self, row, trees: int):
        self.ids, self.ends = np.frombuffer(row.ids, "<i8"), np.frombuffer(row.ends, "<i8")
        self.vectors = np.frombuffer(row.vectors, "<f8").reshape(len(self.ends), row.dims)
        self.lengths = np.sqrt((self.vectors * self.vectors).sum(axis=1))
        self.strings = np.frombuffer(row.strings, "<u4").reshape(trees, -1).astype(np.uint64)
        self.places = np.frombuffer(row.places, "<u4").reshape(trees, -1)

    def candidates(self, strings: np.ndarray, enough: int) -> Iterator[np.ndarray]:
        """For each query (its strings are a column), the entries that share the
        longest beginnings with it in any tree, at least ``enough`` of them."""
        dropped = np.arange(BITS + 1, dtype=np.uint64)
        begin, end = (np.empty((strings.shape[1], BITS + 1, len(strings)), np.int64) for _ in range(2))
        for tree, own in enumerate(self.strings):
            low = (strings[tree][:, None] >> dropped) << dropped
            begin[:, :, tree] = np.searchsorted(own, low)
            end[:, :, tree] = np.searchsorted(own, low + ((np.uint64(1) << dropped) - np.uint64(1)), side="right")
        sizes = (end - begin).sum(axis=2)
        for query in range(strings.shape[1]):
            # Entries may be met in several trees, so fewer bits than these can't be enough.
            bits = int(np.searchsorted(sizes[query], enough))
            while True:
                met = np.zeros(len(self.ends), dtype=bool)
                for tree, (a, b) in enumerate(zip(begin[query, min(bits, BITS)].tolist(), end[query, min(bits, BITS)].tolist())):
                    met[self.places[tree, a:b]] = True
                found = np.flatnonzero(met)
                if len(found) >= enough or bits >= BITS:
                    yield found
                    break
                bits += 1

    def nearest(self, entries: np.ndarray, query: np.ndarray, query_id: int, k: int) -> list[tuple[float, int]]:
        """(minus the cosine, id) of the ``k`` nearest vectors among ``entries``."""
        length = np.sqrt((query * query).sum())
        rough = (self.vectors[entries] @ query) / self.lengths[entries]
        least = np.partition(rough, -k - 1)[-k - 1] if len(rough) > k + 1 else -np.inf
        entries = entries[rough >= least - 1e-9 * length]
        # Summed alike in all blocks, so that equal vectors have equal cosines.
        cosines = (self.vectors[entries] * query).sum(axis=1) / (self.lengths[entries] * length)
        near = []
        for entry, cosine in zip(entries.tolist(), cosines.tolist()):
            first = self.ends[entry - 1] if entry else 0
            ids = self.ids[first : self.ends[entry]]
            near += [(-cosine, i) for i in ids[ids != query_id][:k].tolist()]
        return sorted(near)[:k]


def find_nearest(
    queries: DataFrame,
    forest: Forest,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    share: float = 0.4,
    least: int = 1024,
) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``, the cosine. Equal cosines go by the smaller id.

    A query looks at ``share`` of the vectors of each block, and at ``least`` so
    many, so small tables are searched completely. Vectors with the query's own
    id, without a direction or with another number of components are no
    neighbours; a query without a direction finds nothing.
    """
    spark = queries.sparkSession
    queries = queries.where(usable(vector_col) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    size = queries.agg(F.sum(8 * F.size("vector"))).first()[0] or 0
    rounds, found = max(1, ceil(size / ROUND_BYTES)), []
    for number in range(rounds):
        asked = queries.where(F.pmod(F.xxhash64("id"), F.lit(rounds)) == number).distinct().toPandas()
        sent = spark.sparkContext.broadcast({
            dims: (some["id"].to_numpy(), np.stack(some["vector"].to_numpy())) for dims, some in asked.groupby(asked["vector"].map(len))
        })
        search = _searcher(sent, forest, k, share, least)
        found.append(saved(_best(forest.blocks.mapInPandas(search, FOUND), k), "neighbours"))
        sent.destroy()
    return reduce(DataFrame.unionByName, found)


def _searcher(sent, forest: Forest, k: int, share: float, least: int):
    trees, seed = forest.trees, forest.seed

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[int, dict[int, list]] = {}
        strings: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.itertuples():
                if row.dims not in sent.value:
                    continue
                block, (ids, vectors) = Block(row, trees), sent.value[row.dims]
                if row.dims not in strings:
                    strings[row.dims] = hash_strings(vectors, trees, seed)
                enough = min(len(block.ends), max(least, ceil(share * len(block.ends))))
                own = best.setdefault(row.dims, {})
                for start in range(0, len(ids), 256):
                    some = block.candidates(strings[row.dims][:, start : start + 256], enough)
                    for query, entries in enumerate(some, start):
                        near = block.nearest(entries, vectors[query], ids[query], k)
                        own[query] = sorted(own.get(query, []) + near)[:k]
        for dims, own in best.items():
            ids = sent.value[dims][0]
            rows = [(ids[query], vec_id, -cosine) for query, near in own.items() for cosine, vec_id in near]
            yield pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    return search


def _best(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
