"""Finds stretches of text that repeat themselves with a fixed period.

A run is a stretch of words in which every word equals the one ``period``
words before it, at least two periods long and as long as it can be. Such
stretches come from stuck generators, copied table rows and footers.

The last two periods of a run are a square whose halves go on differently.
Sorted with all others, the suffixes that begin at the two halves therefore
share exactly one period of words, and they part at one border of the LCP
array (common beginnings of neighbouring suffixes). So for each border, the
suffixes on its smaller side are asked whether the place one depth before or
after them lies on the other side. Each square found is then rotated to the
left as far as it goes, which gives the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pairs of suffixes looked at in one go.
PAIRS = 1 << 20
FOUND = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


#: Factors that turn a stretch of words into one number.
FACTORS = np.random.default_rng(5).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def word_numbers(words: list[bytes]) -> np.ndarray:
    """A number for each word; equal words have equal numbers."""
    numbers = dict(zip(dict.fromkeys(words), range(len(words))))
    return np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words))


def _repeated_places(words: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in a stretch of ``size`` words that occurs more than once,
    or up to ``size`` words after one."""
    marked = np.zeros(len(words), dtype=bool)
    if len(words) <= size:
        return marked
    keys = np.convolve(words.astype(np.uint64), FACTORS[:size], "valid")
    ordered = np.sort(keys)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if len(again):
        places = np.flatnonzero(np.isin(keys, again))
        change = np.bincount(places, minlength=len(words) + 1)
        change -= np.bincount(np.minimum(places + 2 * size, len(words)), minlength=len(words) + 1)
        marked = np.cumsum(change[:-1]) > 0
    return marked


def _ranks(words: np.ndarray) -> list[np.ndarray]:
    """For 1, 2, 4, ... words: the rank of the stretch of that length at each
    place. What ends with the text comes before what goes on. The last ranks
    are those of whole suffixes."""
    ranks, size = [np.unique(words, return_inverse=True)[1].astype(np.int64) + 1], 1
    while ranks[-1].max() < len(words):
        after = np.zeros(len(words), dtype=np.int64)
        after[:-size] = ranks[-1][size:]
        keys = ranks[-1] * (len(words) + 1) + after
        order = np.argsort(keys, kind="stable")
        new = np.ones(len(words), dtype=np.int64)
        new[1:] = keys[order[1:]] != keys[order[:-1]]
        rank = np.empty(len(words), dtype=np.int64)
        rank[order] = np.cumsum(new)
        ranks.append(rank)
        size *= 2
    return ranks


def _common(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the suffixes at ``a`` and at ``b`` have in common."""
    a, b, n = a.copy(), b.copy(), len(ranks[0])
    common = np.zeros(len(a), dtype=np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        inside = (a < n) & (b < n)
        same = inside & (ranks[level][np.minimum(a, n - 1)] == ranks[level][np.minimum(b, n - 1)])
        step = same * (1 << level)
        a, b, common = a + step, b + step, common + step
    return common


def _spans(lcp: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each border between neighbours, the first suffix of its left side and
    the last of its right side, as far as no border is lower. Borders of equal
    depth divide their interval from left to right."""
    first, last, waiting = [0] * len(lcp), [len(lcp)] * len(lcp), []
    for k, depth in enumerate(lcp):
        while waiting and lcp[waiting[-1]] > depth:
            last[waiting.pop()] = k
        first[k] = waiting[-1] + 1 if waiting else 0
        waiting.append(k)
    return np.array(first, dtype=np.int64), np.array(last, dtype=np.int64)


def _squares(words: np.ndarray, places: np.ndarray) -> Iterator[tuple[int, int]]:
    """(start, period) of each square within ``places`` whose halves go on differently."""
    ranks = _ranks(words)
    suffixes = np.empty(len(words), dtype=np.int64)
    suffixes[ranks[-1] - 1] = np.arange(len(words))
    suffixes = suffixes[places[suffixes]]
    where = np.full(len(words), -1, dtype=np.int64)
    where[suffixes] = np.arange(len(suffixes))
    lcp = _common(ranks, suffixes[:-1], suffixes[1:])
    first, last = _spans(lcp.tolist())
    border = np.arange(len(lcp))
    left_smaller = border - first < last - border
    begin = np.where(left_smaller, first, border + 1)
    count = np.where(left_smaller, border + 1 - first, last - border)
    count[lcp == 0] = 0
    upto = np.cumsum(count)
    at = 0
    while at < len(count):
        end = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + PAIRS, side="right")))
        k = np.repeat(border[at:end], count[at:end])
        within = np.arange(len(k)) - np.repeat(np.cumsum(count[at:end]) - count[at:end], count[at:end])
        suffix, depth = suffixes[begin[k] + within], lcp[k]
        low = np.where(left_smaller[k], k + 1, first[k])
        high = np.where(left_smaller[k], last[k], k)
        for other in (suffix + depth, suffix - depth):
            inside = (other >= 0) & (other < len(words))
            rank = where[np.where(inside, other, 0)]
            hit = inside & (rank >= low) & (rank <= high)
            yield from zip(np.minimum(suffix, other)[hit].tolist(), depth[hit].tolist())
        at = end


def _rotated(words: np.ndarray, start: int, period: int) -> int:
    """Where the run begins whose last square begins at ``start``."""
    block = 8
    while start:
        block = min(2 * block, start)
        differ = np.flatnonzero(words[start - block : start] != words[start - block + period : start + period])
        if len(differ):
            return start - block + int(differ[-1]) + 1
        start -= block
    return 0


def runs_of(words: np.ndarray, least: int = 12) -> list[tuple[int, int, int]]:
    """(start, length, period) of each run of at least ``least`` words and two
    periods, in order. ``words`` are numbers; equal words have equal numbers."""
    # Half of the shortest run, or more, comes again one period later.
    places = _repeated_places(words, min(len(FACTORS), max(1, least // 2)))
    if not places.any():
        return []
    by_end: dict[int, list[tuple[int, int]]] = {}
    for period, start in sorted({(period, start) for start, period in _squares(words, places)}):
        runs = by_end.setdefault(start + 2 * period, [])
        # Several periods of a long run are a period too; only the smallest counts.
        if not any(begin <= start and period % smaller == 0 for begin, smaller in runs):
            runs.append((_rotated(words, start, period), period))
    found = [(begin, end - begin, period) for end, runs in by_end.items() for begin, period in runs]
    return sorted(run for run in found if run[1] >= least)


def _kept(n: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    kept = np.ones(n, dtype=bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return kept


def find_repetitions(docs: DataFrame, text_col: str = "text", out: str = "repetitions", least: int = 12) -> DataFrame:
    """``docs`` with a struct column ``out``:

    - ``runs``: the ``start`` (word number from 0), ``length`` and ``period`` of
      each run of at least ``least`` words, by start, then period,
    - ``collapsed``: the text with only the first period of each run, its words
      separated by single blanks.

    Words are what ASCII white space separates. Null and empty texts have no
    runs and collapse to the empty text. Texts are read whole, one by one.
    """

    @F.pandas_udf(FOUND)
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = bytes(text).split()
            runs = runs_of(word_numbers(words), least)
            if runs:
                words = [words[i] for i in np.flatnonzero(_kept(len(words), runs))]
            listed = [{"start": start, "length": length, "period": period} for start, length, period in runs]
            rows.append((listed, b" ".join(words).decode()))
        return pd.DataFrame(rows, columns=["runs", "collapsed"])

    return docs.withColumn(out, found(F.coalesce(F.col(text_col), F.lit("")).cast("binary")))


def longest_run(repetitions: str = "repetitions"):
    """The run with the most words, of equal ones the first, then that of the
    smallest period; null if there is none."""
    ordered = F.array_sort(F.transform(
        F.col(f"{repetitions}.runs"), lambda r: F.struct((-r.length).alias("shortness"), r.start.alias("start"), r.period.alias("period"))
    ))
    best = F.get(ordered, F.lit(0))
    return F.when(best.isNotNull(), F.struct(best.start.alias("start"), (-best.shortness).alias("length"), best.period.alias("period")))
