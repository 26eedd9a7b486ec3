"""Scores texts by a language model that is learned from the corpus itself.

The model is an automaton. Its states are the runs of up to two words that the
corpus holds. An arc leads from a state along each word that follows it there,
and weighs the word's log probability: its count, lowered by a discount, and its
part of what the discounts free, shared out as after the shorter run. A word
that never follows a state has no arc. Then the failure arc leads to the state
without its first word, at the weight of what the discounts free.

A text is read once from left to right: the state is carried from word to word,
and the weights add up to the log probability of the text.

The automaton of a large corpus fits into no task, so texts are scored in blocks.
Each block names its different runs of three words, dealt by their beginning to
parts of the automaton. A part counts the runs of all blocks and sends each block
the counts it needs, in the order it was asked. Words have numbers, small ones if
they are frequent; so runs that are sorted and compressed take a few bytes each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.staging import saved

#: Numbers of what follows the end of a text, of that end, which counts as a
#: word, and of the most frequent word.
NOTHING, END, FIRST = range(3)
#: Words that have small numbers, known to every task.
BY_HEART = 200_000
#: The runs that begin with a word go to one more part for so many of them.
WIDE = 1_000_000
#: Bytes of text in a block.
BLOCK = 6_000_000
DISCOUNT = 0.5
COUNTS = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"}


def _text(text_col: str) -> Column:
    return F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("_text")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, lower-cased A-Z and split at ASCII white space, and the text each is from."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.view(pa.string())))
    words, text = split.flatten().view(pa.binary()), pc.list_parent_indices(split)
    real = pc.greater(pc.binary_length(words), 0)  # white space around a text leaves empty ones
    return words.filter(real), text.filter(real).to_numpy()


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n) for every different word of all documents; null is the end of a text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            counts = split_words(batch["_text"])[0].value_counts()
            words = pa.concat_arrays([counts.field("values"), pa.nulls(1, pa.binary())])
            yield pa.record_batch({"word": words, "n": pa.concat_arrays([counts.field("counts"), pa.array([len(batch)])])})

    return docs.select(_text(text_col)).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def pack(*columns: np.ndarray) -> bytes:
    """Compress columns of whole numbers, byte by byte, since high bytes are mostly zero."""
    widths = [(int(c.max()).bit_length() + 7) // 8 for c in columns]
    planes = [(c >> np.uint64(8 * byte)).astype(np.uint8) for c, width in zip(columns, widths) for byte in range(width)]
    data = np.concatenate([np.empty(0, dtype=np.uint8), *planes])
    return len(columns[0]).to_bytes(8, "little") + bytes(widths) + pa.compress(data, "zstd", asbytes=True)


def unpack(data: bytes, columns: int) -> np.ndarray:
    rows, widths = int.from_bytes(data[:8], "little"), data[8 : 8 + columns]
    planes = np.frombuffer(pa.decompress(data[8 + columns :], rows * sum(widths), "zstd"), dtype=np.uint8).reshape(-1, rows)
    numbers, at = np.zeros((columns, rows), dtype=np.uint64), 0
    for column, width in zip(numbers, widths):
        for byte in range(width):
            column |= planes[at].astype(np.uint64) << np.uint64(8 * byte)
            at += 1
    return numbers


@dataclass
class Vocabulary:
    """Numbers of words: small ones for the most frequent, hashes for others."""

    frequent: pa.Array  # from the most frequent on
    spread: np.ndarray  # by number, over how many parts the runs beginning with a word are spread; else 1

    def numbers(self, words: pa.Array) -> np.ndarray:
        found = pc.index_in(words, value_set=self.frequent)
        numbers = found.fill_null(0).to_numpy().astype(np.uint64) + np.uint64(FIRST)
        rare = found.is_null()
        numbers[rare.to_numpy(zero_copy_only=False)] = [xxhash.xxh64_intdigest(w, 42) | 1 << 63 for w in words.filter(rare).to_pylist()]
        return numbers

    def parts(self, first: np.ndarray, second: np.ndarray, parts: int) -> np.ndarray:
        """The part that holds the runs beginning with these two words."""
        one, two = ((n + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33) for n in (first, second))
        wide = np.flatnonzero(first < len(self.spread))
        one[wide] += two[wide] % self.spread[first[wide].astype(np.int64)]
        return (one % np.uint64(parts)).astype(np.int64)


def _number(texts: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different numbers in the texts, in order; the places among them of all
    words in turn; and where each text stops. An end of text stands before each
    text too, and nothing follows the end."""
    words, text = split_words(texts)
    coded = words.dictionary_encode()
    numbers = np.concatenate([np.array([NOTHING, END], dtype=np.uint64), vocabulary.numbers(coded.dictionary)])
    order = np.argsort(numbers)
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    size = np.bincount(text, minlength=len(texts)) + 3
    stops = np.cumsum(size)
    flat = np.empty(stops[-1], dtype=np.int64)
    flat[np.arange(len(text)) + 3 * text.astype(np.int64) + 1] = place[coded.indices.to_numpy() + 2]
    flat[stops - size] = flat[stops - 2] = place[END]
    flat[stops - 1] = place[NOTHING]
    return numbers[order], flat, stops


def _keys(size: int, first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
    """One key for three places below ``size``, in the same order."""
    pairs = first * size + second
    if size >= 1 << 21:
        pairs = np.unique(pairs, return_inverse=True)[1]
    return pairs * size + third


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Whether a row differs from the one before it."""
    changes = np.ones(len(columns[0]), dtype=bool)
    changes[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return changes


class Runs:
    """The different runs of three words in some texts, sorted by part and number.
    Each word and each pair of words begins a run."""

    def __init__(self, texts: pa.Array, vocabulary: Vocabulary, parts: int):
        self.numbers, flat, stops = _number(texts, vocabulary)
        self.ends = stops - 2 * np.arange(1, len(stops) + 1)  # of each text's runs
        begins = np.ones(len(flat), dtype=bool)
        begins[stops - 1] = begins[stops - 2] = False
        at = np.flatnonzero(begins)
        words = self.first, self.second, _ = flat[at], flat[at + 1], flat[at + 2]
        keys = _keys(len(self.numbers), *words)
        steps = np.argsort(keys)
        new = _changes(keys[steps])
        columns = [self.numbers[w[steps[new]]] for w in words]
        part = vocabulary.parts(columns[0], columns[1], parts).astype(np.min_scalar_type(parts))
        order = np.argsort(part, kind="stable")
        self.columns = np.stack([column[order] for column in columns])
        size = np.bincount(part)
        self.parts = np.flatnonzero(size)
        self.starts = np.concatenate([[0], np.cumsum(size[self.parts])[:-1]])
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.run = np.empty_like(steps)  # of each step through the texts
        self.run[steps] = place[np.cumsum(new) - 1]


def _steps(numbers: np.ndarray) -> np.ndarray:
    return np.diff(numbers, prepend=np.uint64(0))


def _places(numbers: np.ndarray) -> tuple[np.ndarray, int]:
    """Numbers in the same order, but without the wide gaps between hashes, and what they stay below."""
    rare = numbers >> np.uint64(63) > 0
    places, frequent = numbers.astype(np.int64), int(numbers[~rare].max(initial=0)) + 1
    different, place = np.unique(numbers[rare], return_inverse=True)
    places[rare] = frequent + place
    return places, frequent + len(different)


def count_runs(packed: list[bytes]) -> list[bytes]:
    """Answers to what blocks ask of one part: for each run, how often the corpus
    has it, its first two words and its first word, and how many different words
    follow these two, and this one."""
    asked = [unpack(data, 4) for data in packed]
    ends = np.cumsum([some.shape[1] for some in asked])
    for some in asked:
        some[0] = np.cumsum(some[0])
    asked = np.concatenate(asked, axis=1)
    places, size = _places(asked[:3])
    order = np.argsort(_keys(size, *places))
    n = asked[3, order]
    del asked
    first, second, third = places[:, order]
    del places
    word, pair = _changes(first), _changes(first, second)
    run = pair | _changes(third)

    def total(of: np.ndarray, group: np.ndarray) -> np.ndarray:
        return np.add.reduceat(of, np.flatnonzero(group))[np.cumsum(group) - 1]

    of_run, of_pair, of_word = (total(n, group) for group in (run, pair, word))
    after_pair = total((run & (of_run > 0) & (third != NOTHING)).astype(np.uint64), pair)
    after_word = total((pair & (of_pair > 0)).astype(np.uint64), word)
    answers = np.empty((5, len(order)), dtype=np.uint64)
    for answer, column in zip(answers, (of_run, of_pair, after_pair, of_word, after_word)):
        answer[order] = column
    return [pack(*some) for some in np.split(answers, ends[:-1], axis=1)]


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in turn, about a block at a time."""
    step = max(1, len(texts) * BLOCK // (texts.nbytes + 1))
    return (texts.slice(start, step) for start in range(0, len(texts), step))


def _followers(docs: DataFrame, vocabulary: Vocabulary, parts: int) -> np.ndarray:
    """By number, how many different words follow each word whose runs are spread."""
    spread = vocabulary.spread

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (some for batch in batches for some in _slices(batch["_text"])):
            numbers, flat, _ = _number(texts, vocabulary)
            wide = np.zeros(len(numbers), dtype=bool)
            few = numbers[: np.searchsorted(numbers, len(spread))].astype(np.int64)
            wide[: len(few)] = spread[few] > 1
            at = np.flatnonzero(wide[flat[:-1]] & (flat[1:] != NOTHING))
            first, second = (numbers[w] for w in np.divmod(np.unique(flat[at] * len(numbers) + flat[at + 1]), len(numbers)))
            part = vocabulary.parts(first, second, parts)
            found = [(p, part == p) for p in np.unique(part).tolist()]
            data = [pack(_steps(first[own]), second[own]) for _, own in found]
            yield pa.record_batch({"part": pa.array([p for p, _ in found], pa.int64()), "data": pa.array(data, pa.binary())})

    def count(table: pa.Table) -> pa.Table:
        found = [unpack(data, 2) for data in table["data"].to_pylist()]
        first = np.concatenate([np.cumsum(some[0]) for some in found]).astype(np.int64)
        second, size = _places(np.concatenate([some[1] for some in found]))
        words, n = np.unique(np.unique(first * size + second) // size, return_counts=True)
        return pa.table({"word": words, "n": n})

    found = docs.mapInArrow(pairs, "part long, data binary").groupBy("part").applyInArrow(count, "word long, n long")
    found = found.groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    followers = np.zeros(len(spread))
    followers[found["word"].to_numpy()] = found["n"].to_numpy()
    return followers


def _least(counts: DataFrame, most: int) -> int | None:
    """The count from which on there are up to ``most`` rows, if there are any."""
    room, least = most, None
    for row in counts.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        room -= row["count"]
        if room < 0:
            break
        least = row["n"]
    return least


@dataclass
class WordWeights:
    """What every task knows of the corpus."""

    n_tokens: int
    n_words: int
    counts: np.ndarray  # by number, of words whose runs are spread; else 0
    followers: np.ndarray  # the different words after each of them

    def chance(self, n: np.ndarray | int) -> np.ndarray | float:
        """Probability of a word that stands alone, by its count."""
        return (n + 0.5) / (self.n_tokens + 0.5 * (self.n_words + 1))

    def ways(self, runs: Runs, answers: list[bytes]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Arcs and failure arcs for each step through the texts, as ``walk`` takes them."""
        of_run, of_pair, after_pair, of_word, after_word = np.concatenate([unpack(data, 5).T.astype(np.float64, order="C") for data in answers])[runs.run].T
        n, after = np.zeros((2, len(runs.numbers)))
        n[runs.first], after[runs.first] = of_word, after_word
        few = runs.numbers[: np.searchsorted(runs.numbers, len(self.counts))].astype(np.int64)
        spread = np.flatnonzero(self.counts[few])
        n[spread], after[spread] = self.counts[few[spread]], self.followers[few[spread]]

        with np.errstate(divide="ignore", invalid="ignore"):
            freed_word, freed_pair = after * DISCOUNT / n, after_pair * DISCOUNT / of_pair
            one = self.chance(n)[runs.second]
            two = (of_pair - DISCOUNT) / n[runs.first] + freed_word[runs.first] * one
            # The run of a step also has the next word; the one before it ends with this word.
            three, leave = np.full((2, len(two)), np.nan)
            three[1:] = np.where(of_run[:-1] > 0, (of_run[:-1] - DISCOUNT) / of_pair[:-1] + freed_pair[:-1] * two[1:], np.nan)
            leave[1:] = np.log10(freed_pair[:-1])
            starts = np.concatenate([[0], runs.ends[:-1]])
            three[starts] = leave[starts] = np.nan
            alone = np.log10(np.where(n > 0, self.chance(n), np.nan))[runs.second]
            arcs = [alone, np.log10(np.where(of_pair > 0, two, np.nan)), np.log10(three)]
            leaves = [np.log10(freed_word)[runs.first], leave]
        return arcs, [np.where(np.isfinite(some), some, 0.0) for some in leaves]


def walk(arcs: list[list[float]], leaves: list[list[float]], unknown: float) -> float:
    """The weight of the way through the automaton. For each word, ``arcs`` has the
    arcs from the states of 0, 1 and 2 words before it, NaN where there is none, and
    ``leaves`` the failure arcs from those of 1 and 2 words, 0 where there is no state."""
    total, state = 0.0, 1
    for alone, after_one, after_two, leave_one, leave_two in zip(*arcs, *leaves):
        if state == 2:
            if after_two == after_two:
                total += after_two
                continue
            total += leave_two
            state = 1
        if state == 1:
            if after_one == after_one:
                total += after_one
                state = 2
                continue
            total += leave_one
        # The word joins the state it was reached from.
        state = int(alone == alone)
        total += alone if state else unknown
    return total


@dataclass
class LanguageModelScores:
    texts: DataFrame  # what the automaton is learned from
    vocabulary: Vocabulary
    words: WordWeights

    @property
    def n_tokens(self) -> int:
        return self.words.n_tokens


def train_scores(docs: DataFrame, text_col: str = "text") -> LanguageModelScores:
    """Learn the words of all ``docs``. Their runs are counted when texts are scored."""
    texts = docs.select(_text(text_col))
    counts = saved(word_counts(docs, text_col), "word_counts")
    n_tokens, n_words, n_texts = counts.agg(F.sum("n"), F.count(F.lit(1)), F.sum(F.when(F.col("word").isNull(), F.col("n")))).first()
    words = counts.where("word IS NOT NULL")
    least = _least(words, BY_HEART)
    held = words.where(F.lit(False) if least is None else F.col("n") >= least).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    n = held["n"].to_numpy()
    n = np.concatenate([[0, n_texts or 0], n[n > WIDE]])
    vocabulary = Vocabulary(held["word"].combine_chunks(), (1 + n // WIDE).astype(np.uint64))
    spread = vocabulary.spread > 1
    followers = _followers(texts, vocabulary, 1 + n_tokens // WIDE) if spread.any() else np.zeros(len(n))
    return LanguageModelScores(texts, vocabulary, WordWeights(n_tokens or 0, n_words, np.where(spread, n, 0), followers))


def score_texts(
    docs: DataFrame,
    model: LanguageModelScores,
    keep: list[str | Column],
    text_col: str = "text",
    learned: Column | None = None,
) -> DataFrame:
    """The columns ``keep`` of ``docs`` with, for each whole text:

    - ``n_tokens``: its words and its end; ``n_known``: those in the corpus,
    - ``base_score``: log10 probability if every token stood alone, with 0.5
      added to all counts and to that of one unknown word,
    - ``score``: log10 probability of each token after the two before it.

    Null and empty texts have only their end. If ``docs`` include all those that
    the model learned from, ``learned`` can tell which; they are read only once then.
    """
    flags = {"_learned": F.lit(False) if learned is None else F.coalesce(learned, F.lit(False)), "_scored": F.lit(True)}
    texts = docs.select(*keep, _text(text_col), *[flag.alias(name) for name, flag in flags.items()])
    kept = texts.columns[:-3]
    if learned is None:
        more = model.texts.withColumns({"_learned": F.lit(True), "_scored": F.lit(False)})
        texts = texts.unionByName(more, allowMissingColumns=True)
    parts = 1 + (texts.agg(F.sum(F.octet_length("_text"))).first()[0] or 0) // BLOCK
    texts = texts.withColumn("_block", F.pmod(F.xxhash64(*kept, "_text"), F.lit(parts)))
    vocabulary, words = model.vocabulary, model.words
    unknown = float(np.log10(words.chance(0)))

    def ask(table: pa.Table) -> pa.Table:
        runs = Runs(table["_text"].combine_chunks(), vocabulary, parts)
        times = np.repeat(table["_learned"].to_numpy(), np.diff(runs.ends, prepend=0))
        n = np.bincount(runs.run, weights=times, minlength=runs.columns.shape[1]).astype(np.uint64)
        asked = np.split(np.vstack([runs.columns, n]), runs.starts[1:], axis=1)
        data = [pack(_steps(first), *others) for first, *others in asked]
        return pa.table({"block": pa.repeat(table["_block"][0], len(data)), "part": runs.parts, "data": pa.array(data, pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        return table.set_column(2, "data", pa.array(count_runs(table["data"].to_pylist()), pa.binary()))

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        runs = Runs(table["_text"].combine_chunks(), vocabulary, parts)
        arcs, leaves = words.ways(runs, answers.sort_by("part")["data"].to_pylist())
        known = ~np.isnan(arcs[0])
        starts = np.concatenate([[0], runs.ends[:-1]])
        totals = [
            walk([w[start:end].tolist() for w in arcs], [w[start:end].tolist() for w in leaves], unknown)
            for start, end in zip(starts, runs.ends)
        ]
        scores = [
            runs.ends - starts,
            np.add.reduceat(known.astype(np.int64), starts),
            np.add.reduceat(np.where(known, arcs[0], unknown), starts),
            totals,
        ]
        scored = table.select(kept)
        for name, values in zip(COUNTS, scores):
            scored = scored.append_column(name, pa.array(values))
        return scored.filter(table["_scored"])

    packed = "block long, part long, data binary"
    answers = texts.groupBy("_block").applyInArrow(ask, packed).groupBy("part").applyInArrow(answer, packed)
    schema = texts.select(*kept).schema
    for name, kind in COUNTS.items():
        schema = schema.add(name, kind)
    return texts.groupBy("_block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)
