"""Finds passages of benchmark items inside documents.

An item is cut into windows of ``window`` consecutive words; an item with
fewer words is one window. A document that holds all words of a window in
order was exposed to the item, and those words count as hit.

This is a set join with a prefix filter. A document that holds a window holds
each of its word shingles, so it is enough to look for one of them: the one
that is rarest over all documents. Where a rare shingle occurs, its place in
the window gives the only place where the window can begin; that place must
leave room for the whole window, and then the words are compared exactly.

The windows are the stated side and are sent to every task, in blocks of at
most about ``block`` windows. Each block is a pass of its own over the
documents, so that a long benchmark takes more time but no more memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.staging import look_up, saved

SHINGLE = 3
WORD_BYTES = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])
MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)
STEP = np.uint64(0xC2B2AE3D27D4EB4F)
FILTER_BITS = 22
FOUND = "n_words long, hit_from array<int>, hit_to array<int>, items array<string>"


class Words:
    """The words of a text, lower-cased A-Z: runs of letters, digits and all
    characters beyond ASCII. Holds where each begins and ends and its hash."""

    def __init__(self, text: bytes):
        self.text = text.lower()
        codes = np.frombuffer(self.text, dtype=np.uint8)
        inside = np.zeros(len(codes) + 2, dtype=bool)
        inside[1:-1] = WORD_BYTES[codes]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        # The hash of a word is the sum of its bytes times rising powers,
        # taken from running sums over the text and moved back to power 0.
        sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum((codes + np.uint64(1)) * _powers(MULTIPLIER, len(codes)), out=sums[1:])
        hashes = (sums[self.ends] - sums[self.starts]) * _powers(INVERSE, len(codes) + 1)[self.starts]
        self.hashes = _mixed(hashes)

    def __len__(self) -> int:
        return len(self.starts)

    def shingles(self, size: int) -> np.ndarray:
        """A hash for each run of ``size`` words."""
        n = len(self) - size + 1
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        total = self.hashes[:n].copy()
        for k in range(1, size):
            total = total * STEP + self.hashes[k : k + n]
        return _mixed(total)

    def run(self, first: int, size: int) -> bytes:
        """``size`` words from the given one on, separated by blanks."""
        places = zip(self.starts[first : first + size].tolist(), self.ends[first : first + size].tolist())
        return b" ".join([self.text[a:b] for a, b in places])


_kept_powers: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    have = _kept_powers.get(base)
    if have is None or len(have) < n:
        factors = np.full(max(2 * n, 1 << 16), base, dtype=np.uint64)
        factors[0] = 1
        have = _kept_powers[base] = np.cumprod(factors, dtype=np.uint64)
    return have[:n]


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * STEP
    return hashes ^ (hashes >> np.uint64(29))


class HashFilter:
    """Tells quickly which of many hashes may be among a known set."""

    def __init__(self, known: np.ndarray):
        self.known = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.known[self._slot(known)] = True

    def places(self, hashes: np.ndarray) -> np.ndarray:
        return np.flatnonzero(self.known[self._slot(hashes)])

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def item_windows(items: DataFrame, window: int, id_col: str, text_col: str) -> DataFrame:
    """Each different window once: its words (``words``, binary), their number
    (``size``) and the ids of the items that hold it, as text (``items``)."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, text in zip(batch["item"], batch["text"]):
                words = Words(bytes(text))
                size = min(window, len(words))
                if size:
                    runs = sorted({words.run(i, size) for i in range(len(words) - size + 1)})
                    yield pd.DataFrame({"item": item, "words": runs, "size": size})

    rows = items.select(
        F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
    )
    cuts = rows.mapInPandas(cut, "item string, words binary, size int")
    return cuts.groupBy("words", "size").agg(F.sort_array(F.collect_set("item")).alias("items"))


def _shingle_counts(docs: DataFrame, text_col: str, wanted: dict[int, np.ndarray]) -> dict[int, int]:
    """How often each wanted shingle (hashes by shingle size) occurs in all documents."""
    known = np.unique(np.concatenate(list(wanted.values())))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        may_be, counts = HashFilter(known), np.zeros(len(known) + 1, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                words = Words(bytes(text))
                for size in wanted:
                    hashes = words.shingles(size)
                    found = hashes[may_be.places(hashes)]
                    at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                    np.add.at(counts, at[known[at] == found], 1)
        seen = np.flatnonzero(counts)
        yield pd.DataFrame({"shingle": known[seen].view(np.int64), "n": counts[seen]})

    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    counted = texts.mapInPandas(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    return {row["shingle"] & (1 << 64) - 1: row["n"] for row in counted.toLocalIterator()}


def _finder(windows: list[tuple[bytes, list[str]]], docs: DataFrame, text_col: str):
    """A function that looks for a block of windows in a text and adds what it
    finds to what earlier blocks found."""
    shingled = []
    for run, _ in windows:
        words = Words(run)
        size = min(SHINGLE, len(words))
        shingled.append((size, words.shingles(size)))
    wanted = {size: np.concatenate([h for s, h in shingled if s == size]) for size in sorted({s for s, _ in shingled})}
    counts = _shingle_counts(docs, text_col, wanted) if wanted else {}
    # (shingle size, shingle) -> [(its place in the window, window)]
    prefix: dict[tuple[int, int], list[tuple[int, int]]] = {}
    for number, (size, hashes) in enumerate(shingled):
        place = min(range(len(hashes)), key=lambda i: (counts.get(int(hashes[i]), 0), int(hashes[i])))
        prefix.setdefault((size, int(hashes[place])), []).append((place, number))
    lengths = [run.count(b" ") + 1 for run, _ in windows]
    rarest = {size: np.array([h for s, h in prefix if s == size], dtype=np.uint64) for size in wanted}

    def find(text: bytes, filters: dict[int, HashFilter], hits: list[tuple[int, int]], items: set[str]):
        words = Words(text)
        hit = np.zeros(len(words) + 1, dtype=bool)
        for a, b in hits:
            hit[a:b] = True
        for size, may_be in filters.items():
            hashes = words.shingles(size)
            for at in may_be.places(hashes).tolist():
                for place, number in prefix.get((size, int(hashes[at])), ()):
                    first, length = at - place, lengths[number]
                    if 0 <= first <= len(words) - length and words.run(first, length) == windows[number][0]:
                        hit[first : first + length] = True
                        items.update(windows[number][1])
        edges = np.flatnonzero(np.diff(hit, prepend=False))
        return len(words), edges[::2].tolist(), edges[1::2].tolist(), sorted(items)

    def found(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        filters = {size: HashFilter(hashes) for size, hashes in rarest.items()}
        for texts, before in batches:
            rows = [
                find(bytes(text), filters, list(zip(a, b)), set(items))
                for text, a, b, items in zip(texts, before["hit_from"], before["hit_to"], before["items"])
            ]
            yield pd.DataFrame(rows, columns=["n_words", "hit_from", "hit_to", "items"])

    return found


def benchmark_overlap(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    out: str = "overlap",
    block: int = 200_000,
) -> DataFrame:
    """``docs`` with a struct column ``out``:

    - ``n_words``: words of the document,
    - ``hit_from``, ``hit_to``: the stretches of words that lie in any
      occurrence of a window (first word, and the word after the last),
    - ``items``: the ids, as text and sorted, of the items with a window here.

    Null texts have no words. Equal items are all named; an item with a null
    id is named by the empty text.
    """
    windows = item_windows(items, window, item_id_col, item_text_col)
    windows = saved(windows, "windows")
    blocks = max(1, ceil(windows.count() / block))
    texts = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    nothing = F.struct(
        F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("hit_from"),
        F.array().cast("array<int>").alias("hit_to"), F.array().cast("array<string>").alias("items"),
    )

    def overlap(number: int, before: Column) -> Column:
        part = windows.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == number)
        held = [(bytes(row["words"]), row["items"]) for row in part.toLocalIterator()]
        return F.pandas_udf(_finder(held, docs, text_col), FOUND)(texts, before)

    if blocks == 1:
        return docs.withColumn(out, overlap(0, nothing))
    # What a block finds is saved by the text's digest, so that tasks hold the
    # windows of one block at a time. The last block adds to what others found.
    digest = F.sha2(texts, 256)
    earlier = [
        saved(_finds(docs.select(digest.alias("_digest"), overlap(number, nothing).alias("found"))), "overlap")
        for number in range(blocks - 1)
    ]
    both = reduce(DataFrame.unionByName, earlier).groupBy("_digest").agg(F.collect_list("found").alias("_finds"))
    before = F.struct(
        F.lit(0).cast("long").alias("n_words"),
        *[F.coalesce(F.flatten(f"_finds.{c}"), nothing[c]).alias(c) for c in ("hit_from", "hit_to", "items")],
    )
    known = look_up(docs.withColumn("_digest", digest), both, "_digest")
    return known.withColumn(out, overlap(blocks - 1, before)).drop("_digest", "_finds")


def _finds(found: DataFrame) -> DataFrame:
    """One row for each different text in which a window was found."""
    return found.where(F.size("found.items") > 0).groupBy("_digest").agg(F.any_value("found").alias("found"))


def hit_words(overlap: str = "overlap"):
    """How many words of a document lie in a window that it shares with an item."""
    lengths = F.zip_with(f"{overlap}.hit_from", f"{overlap}.hit_to", lambda a, b: (b - a).cast("long"))
    return F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n)


def without_benchmark_text(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the documents that hold any window of an item."""
    marked = benchmark_overlap(docs, items, window, out="_overlap")
    return marked.where(F.size("_overlap.items") == 0).drop("_overlap")
