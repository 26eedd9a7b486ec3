"""Packs documents into shards of nearly equal size.

Documents of equal text are one group and stay together. Groups are packed by
best-fit decreasing: the largest first, each into the shard with the least
room that still holds it, found in a balanced tree of the shards' rooms.

Packing is one sequential pass, so it is given sizes instead of groups: the
tightest shard stays the tightest while it takes groups of one size, so it takes
as many of them as it can hold at once. The driver thus sees one row for each
different size. Spark then numbers the groups of each size and reads off their
shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.staging import look_up, saved

#: Documents of a shard that one task numbers.
ROWS_PER_SLICE = 20_000
#: Groups of one size that one task numbers.
GROUPS_PER_SLICE = 2_000


class Rooms:
    """Shards ordered by the room they have left, in a tree balanced by random
    but repeatable priorities (a treap). Nodes are (priority, key, left, right)."""

    def __init__(self, keys: list[tuple[int, int]]):
        self.root = None
        for key in keys:
            self.add(key)

    def add(self, key: tuple[int, int]) -> None:
        low, high = self._split(self.root, key)
        self.root = self._join(self._join(low, (self._priority(key), key, None, None)), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the smallest (room, shard) with room for ``size``."""
        low, high = self._split(self.root, (size, -1))
        node = high
        while node and node[2]:
            node = node[2]
        if node:
            _, high = self._split(high, (node[1][0], node[1][1] + 1))
        self.root = self._join(low, high)
        return node[1] if node else None

    @staticmethod
    def _priority(key: tuple[int, int]) -> int:
        return (key[0] * 0x9E3779B97F4A7C15 + key[1] * 0xC2B2AE3D27D4EB4F) >> 7 & 0xFFFFFFFF

    def _split(self, node, key):
        """The nodes below ``key`` and the rest."""
        if node is None:
            return None, None
        priority, own, left, right = node
        if own < key:
            low, high = self._split(right, key)
            return (priority, own, left, low), high
        low, high = self._split(left, key)
        return low, (priority, own, high, right)

    def _join(self, low, high):
        if low is None or high is None:
            return low or high
        if low[0] > high[0]:
            return (*low[:3], self._join(low[3], high))
        return (*high[:2], self._join(low, high[2]), high[3])


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """A bin for each size, opening as few bins of ``capacity`` as best fit
    manages. A size above the capacity gets a bin of its own."""
    bins, opened, rooms = [0] * len(sizes), 0, Rooms([])
    for unit in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        room = rooms.take_tightest(sizes[unit])
        if room is None:
            room = (max(capacity, sizes[unit]), opened)
            opened += 1
        bins[unit] = room[1]
        rooms.add((room[0] - sizes[unit], room[1]))
    return bins


def _packed(counts: list[tuple[int, int]], capacity: int, shards: int) -> list[tuple[int, int, int, int]] | None:
    """Best fit for ``counts`` (size, number of groups; largest size first): the
    runs (size, first, end, shard) of the groups of each size, counted from 0.
    None if ``shards`` of ``capacity`` are not enough."""
    runs, opened, rooms = [], 0, Rooms([])
    for size, count in counts:
        first = 0
        while first < count:
            room = rooms.take_tightest(size)
            if room is None:
                if opened == shards:
                    return None
                room, opened = (max(capacity, size), opened), opened + 1
            end = min(count, first + room[0] // size)
            runs.append((size, first, end, room[1]))
            rooms.add((room[0] - (end - first) * size, room[1]))
            first = end
    return runs


def pack_evenly(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int]]:
    """Where the groups of each size go, as runs (size, first, end, shard):
    best-fit decreasing with nearly the smallest capacity for which ``shards``
    are enough. ``counts`` has the number of groups by size.

    Groups larger than an even share get a shard each, and the others share the
    shards that are left.
    """
    rest, left = sorted(counts.items(), reverse=True), sum(size * n for size, n in counts.items())
    alone: list[tuple[int, int, int, int]] = []
    taken: dict[int, int] = {}
    while rest and shards - len(alone) > 1 and rest[0][0] * (shards - len(alone)) >= left:
        size, count = rest[0]
        alone.append((size, taken.get(size, 0), taken.get(size, 0) + 1, len(alone)))
        taken[size] = taken.get(size, 0) + 1
        left -= size
        rest = [(size, count - 1), *rest[1:]] if count > 1 else rest[1:]
    if not rest:
        return alone
    even = -(-left // (shards - len(alone)))
    slack = max(1, even >> 14)
    while (runs := _packed(rest, even + slack, shards - len(alone))) is None:
        slack *= 2
    return alone + [(size, first + taken.get(size, 0), end + taken.get(size, 0), shard + len(alone)) for size, first, end, shard in runs]


def text_size(text_col: str = "text") -> Column:
    """Bytes of the text in UTF-8, and 8 more for its length."""
    return F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 8


def assign_shards(docs: DataFrame, shards: int, text_col: str = "text") -> DataFrame:
    """``docs`` with ``shard``, from 0 to ``shards`` - 1.

    Null and empty texts form one group. A group larger than an even share has
    a shard for itself, which is then larger than the others; with fewer groups
    than shards some shards stay empty.
    """
    columns = [c for c in docs.columns if c != "shard"]
    docs = docs.drop("shard").withColumn("_group", F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))))
    groups = saved(docs.groupBy("_group").agg(F.sum(text_size(text_col)).alias("_bytes")), "shard_groups")
    counts = {row["_bytes"]: row["count"] for row in groups.groupBy("_bytes").count().toLocalIterator()}
    runs = docs.sparkSession.createDataFrame(pack_evenly(counts, shards), "_size long, _first long, _end long, shard int")
    numbered = _numbered(groups, "_bytes", [F.col("_group")], 1 + max(counts.values(), default=0) // GROUPS_PER_SLICE, "_number")
    within = (F.col("_bytes") == F.col("_size")) & (F.col("_number") >= F.col("_first")) & (F.col("_number") < F.col("_end"))
    return look_up(docs, numbered.join(runs, within).select("_group", "shard"), "_group").select(*columns, "shard")


def _numbered(rows: DataFrame, key: str, order: list[Column], slices: int, out: str) -> DataFrame:
    """``rows`` with ``out``, their place among those of equal ``key``, counted from
    0 without gaps. The first column of ``order`` must be an even hash.

    Rows are numbered slice by slice, so that no task has to order all rows of a
    key: a slice begins where those before it end.
    """
    rows = rows.withColumn("_slice", F.pmod(order[0], F.lit(slices)))
    before = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    begins = (
        rows.groupBy(key, "_slice").agg(F.count(F.lit(1)).alias("_rows"))
        .select(key, "_slice", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_begin"))
    )
    place = F.row_number().over(Window.partitionBy(key, "_slice").orderBy(*order)) - 1
    numbered = rows.withColumn("_place", place).join(begins, [key, "_slice"])
    return numbered.withColumn(out, (F.col("_begin") + F.col("_place")).cast("long")).drop("_slice", "_begin", "_place")


def number_slots(placed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``placed`` (with a ``shard``) with ``slot``, the row's place in its shard,
    counted from 0 without gaps in an order that is mixed but repeatable."""
    columns = [c for c in placed.columns if c != "slot"]
    size = placed.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("shard").alias("shards")).first()
    slices = 1 + size["rows"] // (ROWS_PER_SLICE * max(1, size["shards"]))
    order = [F.xxhash64(F.col(id_col).cast("string")), F.col(id_col)]
    return _numbered(placed.select(*columns), "shard", order, slices, "slot").select(*columns, "slot")


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with their ``shard`` and their ``slot`` in it."""
    return number_slots(assign_shards(docs, shards, text_col), id_col)
