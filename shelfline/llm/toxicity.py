"""Scores how toxic a text is with a small convolutional network.

Words are hashed to embeddings: one for the whole word and one for its first
letters, so that unseen forms of a known word still say something. Filters
over one, two and three consecutive words slide over the whole text, the
strongest response of each filter counts, and a logistic layer weighs them.

Insults are rarer or harder to tell in some languages, so each language gets
the decision threshold that worked best on all labelled rows that the network
was not fitted to.
Scores are shifted so that this threshold is always 0.5. The language itself
is guessed from the words of the text.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.staging import saved

WORD = re.compile(rb"[a-z0-9\x80-\xff]+")
ROWS = 1 << 15
SIZE = 16
WIDTHS = (1, 2, 3)
FILTERS = 12
STEM = 5
CHUNK = 1 << 16
SEEN_WORDS = 400_000
#: Log-odds are counted in steps of 1 / STEPS, up to MOST either way.
STEPS = 100
MOST = 30


class WordRows:
    """Embedding rows of words, remembered for words that come again."""

    def __init__(self):
        self.seen: dict[bytes, int] = {}

    def of(self, text: str | None) -> np.ndarray:
        """A pair of rows for each word: of the word and of its beginning. An
        empty text has one word, the empty one."""
        words = WORD.findall((text or "").lower().encode("utf-8", "replace")) or [b""]
        if len(self.seen) > SEEN_WORDS:
            self.seen.clear()
        seen = self.seen
        for word in set(words).difference(seen):
            seen[word] = (zlib.crc32(word) % ROWS) << 16 | zlib.crc32(word[:STEM], 1) % ROWS
        both = np.fromiter(map(seen.__getitem__, words), dtype=np.int64, count=len(words))
        return np.stack([both >> 16, both & 0xFFFF], axis=1)


@dataclass
class ToxicityModel:
    words: np.ndarray  # embeddings
    filters: list[np.ndarray]  # for each width: (width * SIZE, FILTERS)
    bias: np.ndarray  # of all filters
    weights: np.ndarray
    offset: float
    languages: list[str] = field(default_factory=lambda: [""])
    language_words: np.ndarray = field(default_factory=lambda: np.zeros((ROWS, 1), np.float32))
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(1))  # log-odds

    def responses(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of each filter and the word where it begins."""
        x = self.words[rows[:, 0]] + self.words[rows[:, 1]]
        x = np.vstack([x, np.zeros((max(WIDTHS) - 1, SIZE), np.float32)])
        best, where = [], []
        for width, filters in zip(WIDTHS, self.filters):
            out = sum(x[k : k + len(rows)] @ filters[k * SIZE : (k + 1) * SIZE] for k in range(width))
            at = out.argmax(axis=0)
            best.append(out[at, np.arange(FILTERS)])
            where.append(at)
        return np.concatenate(best) + self.bias, np.concatenate(where)

    def log_odds(self, rows: np.ndarray) -> float:
        """Long texts are read piece by piece; the pieces overlap by a filter's width."""
        best = np.full(len(self.bias), -np.inf, dtype=np.float32)
        for start in range(0, len(rows), CHUNK):
            best = np.maximum(best, self.responses(rows[start : start + CHUNK + max(WIDTHS) - 1])[0])
        return float(np.maximum(best, 0) @ self.weights + self.offset)

    def language(self, rows: np.ndarray) -> int:
        return int(self.language_words[rows[:, 0]].sum(axis=0).argmax())

    def score(self, rows: np.ndarray) -> float:
        """The probability of toxic, moved so that 0.5 is the language's threshold."""
        odds = self.log_odds(rows) - self.thresholds[self.language(rows)]
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def _fit(texts: list[np.ndarray], toxic: np.ndarray, steps: int, seed: int = 3) -> ToxicityModel:
    """Gradient descent on balanced batches, with step sizes that shrink for
    parameters that have already moved much (AdaGrad)."""
    chance = np.random.default_rng(seed)
    model = ToxicityModel(
        words=chance.normal(0, 0.02, (ROWS, SIZE)).astype(np.float32),
        filters=[chance.normal(0, 0.3, (w * SIZE, FILTERS)).astype(np.float32) for w in WIDTHS],
        bias=np.zeros(len(WIDTHS) * FILTERS, np.float32),
        weights=chance.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32),
        offset=0.0,
    )
    moved_words = np.full(ROWS, 1e-3, np.float32)
    moved_filters = [np.full_like(f, 1e-3) for f in model.filters]
    moved_top = np.full((3, len(model.bias)), 1e-3, np.float32)
    sides = [np.flatnonzero(toxic == side) for side in (0, 1)]
    rate, batch = 0.05, 32
    for _ in range(steps):
        picked = np.concatenate([chance.choice(side, batch // 2) for side in sides])
        touched, d_touched = [], []
        d_filters = [np.zeros_like(f) for f in model.filters]
        d_top = np.zeros_like(moved_top)
        for i in picked:
            rows = texts[i]
            best, where = model.responses(rows)
            active = np.maximum(best, 0)
            odds = np.clip(active @ model.weights + model.offset, -30, 30)
            error = (1 / (1 + np.exp(-odds)) - toxic[i]) / batch
            back = error * model.weights * (best > 0)
            d_top += np.stack([error * active, back, np.full_like(back, error)])
            # Only the words under each filter's strongest response have a gradient.
            for w, width in enumerate(WIDTHS):
                units = slice(w * FILTERS, (w + 1) * FILTERS)
                for k in range(width):
                    part, at = slice(k * SIZE, (k + 1) * SIZE), where[units] + k
                    signal = back[units] * (at < len(rows))
                    pairs = rows[np.minimum(at, len(rows) - 1)]
                    d_filters[w][part] += (model.words[pairs].sum(axis=1) * signal[:, None]).T
                    touched.append(pairs.ravel())
                    d_touched.append(np.repeat(signal[:, None] * model.filters[w][part].T, 2, axis=0))
        rows, group = np.unique(np.concatenate(touched), return_inverse=True)
        d_words = np.zeros((len(rows), SIZE), np.float32)
        np.add.at(d_words, group, np.concatenate(d_touched))
        moved_words[rows] += (d_words * d_words).sum(axis=1)
        model.words[rows] -= rate * d_words / np.sqrt(moved_words[rows])[:, None]
        for f, d, moved in zip(model.filters, d_filters, moved_filters):
            d = d + 1e-5 * f
            moved += d * d
            f -= rate * d / np.sqrt(moved)
        moved_top += d_top * d_top
        step = rate * d_top / np.sqrt(moved_top)
        model.weights -= step[0]
        model.bias -= step[1]
        model.offset -= float(step[2, 0])
    return model


def _learn_languages(model: ToxicityModel, docs: DataFrame) -> None:
    """How much each word speaks for each language, from counts of all ``docs``
    (``text``, ``lang``). Languages with few texts are taken to be like all
    together where they say nothing else."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordRows()
        holds: defaultdict[str, np.ndarray] = defaultdict(lambda: np.zeros(ROWS, np.int64))
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                holds[lang][np.unique(words.of(text)[:, 0])] += 1
        for lang, n in holds.items():
            seen = np.flatnonzero(n)
            yield pd.DataFrame({"lang": lang, "row": seen, "n": n[seen]})

    counts = docs.mapInPandas(count, "lang string, row int, n long")
    table = counts.groupBy("lang", "row").agg(F.sum("n").alias("n")).toPandas()
    model.languages = sorted(set(table["lang"]))
    holds = np.zeros((ROWS, len(model.languages)))
    holds[table["row"], np.searchsorted(model.languages, table["lang"].to_numpy(dtype=str))] = table["n"]
    overall = holds.sum(axis=1, keepdims=True) + 0.5
    holds += ROWS / 2 * overall / overall.sum()
    shares = np.log(holds / holds.sum(axis=0))
    model.language_words = (shares - shares.mean(axis=1, keepdims=True)).astype(np.float32)


def _calibrate(model: ToxicityModel, unseen: DataFrame, share: float) -> None:
    """Set each language's threshold to the log-odds with the fewest errors, at
    the true share of toxic texts, on all judged rows not trained on. Ties go to
    the middle; one error's worth of pull keeps thresholds near the common one."""
    step = F.floor((F.greatest(F.least("odds", F.lit(MOST)), F.lit(-MOST)) + MOST) * STEPS).cast("int")
    table = unseen.groupBy("language", "toxic", step.alias("step")).count().toPandas()
    errors = np.zeros((len(model.languages), 2, 2 * MOST * STEPS + 1))
    errors[table["language"], table["toxic"], table["step"]] = table["count"]
    sizes = errors.sum(axis=(0, 2))
    model.thresholds = np.zeros(len(model.languages))
    if sizes.min() == 0:
        return
    cost = np.array([1 - share, share]) / sizes
    errors *= cost[:, None]

    def best(some: np.ndarray, near: float, pull: float) -> float:
        """Cuts lie at the lower ends of steps: below are the toxic texts missed, the others called toxic lie above."""
        steps = np.flatnonzero(some.sum(axis=0))
        at = np.arange(steps[0], steps[-1] + 2)
        missed, wrong = (np.concatenate([[0], np.cumsum(side)]) for side in (some[1], some[0]))
        cuts = at / STEPS - MOST
        total = missed[at] + wrong[-1] - wrong[at] + pull * np.tanh(np.abs(cuts - near))
        return float(np.median(cuts[total <= total.min() + 1e-12]))

    everyone = best(errors.sum(axis=0), 0.0, 0.0)
    model.thresholds = np.array([best(some, everyone, cost.min()) if some[1].any() else everyone for some in errors])


def _judged(docs: DataFrame, model: ToxicityModel, text: Column) -> DataFrame:
    """``docs`` with the ``odds`` of each whole text and the number of its ``language``."""

    @F.pandas_udf("odds double, language int")
    def judge(texts: pd.Series) -> pd.DataFrame:
        words = WordRows()
        rows = (words.of(text) for text in texts)
        return pd.DataFrame([(model.log_odds(r), model.language(r)) for r in rows], columns=["odds", "language"])

    return docs.withColumn("_judged", judge(text)).select(*docs.columns, "_judged.*")


def learn_and_score(
    docs: DataFrame,
    labels: DataFrame,
    text_col: str = "text",
    toxic_col: str = "toxic",
    lang_col: str = "lang",
    id_col: str = "doc_id",
    held_out: Column | None = None,
    rows_per_class: int = 2000,
    steps: int = 300,
) -> tuple[ToxicityModel, DataFrame]:
    """A model learned from ``docs`` and their ``labels`` (0 or 1 by id), and the
    ``score`` of every row of ``docs`` by its id (with ``held_out``, if given).

    The network is fitted to the texts of up to ``rows_per_class`` labels of each
    class, drawn by a hash of their ids; a fifth of all labels is never drawn.
    Languages are learned from all documents, and thresholds from all labels but
    those fitted to. Nothing is learned from documents that are ``held_out``.
    Texts are never shuffled: each is judged where it is read, and the labels
    are joined with the narrow table of what came out.

    Rows without an id or a label are scored but not learned from. Without
    labels of both classes, everything gets the share of toxic labels.
    """
    held = F.lit(False) if held_out is None else held_out
    key = F.col(id_col).cast("string")
    docs = docs.select(
        F.col(id_col), key.alias("_id"), F.col(text_col).alias("text"), held.alias("held_out"),
        F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang"),
    )
    labels = (
        labels.where(F.col(toxic_col).isin(0, 1) & F.col(id_col).isNotNull())
        .groupBy(key.alias("_id")).agg(F.max(toxic_col).cast("int").alias("toxic"))
        .select("*", F.xxhash64("_id").alias("_draw"), (F.pmod(F.xxhash64("_id", F.lit(1)), F.lit(5)) == 0).alias("_aside"))
    )
    learned = docs.where("NOT held_out")
    labels = saved(labels.join(learned.select("_id").distinct(), "_id", "left_semi"), "toxicity_labels")
    sizes = {row[0]: row[1] for row in labels.groupBy("toxic").count().collect()}
    share = sizes.get(1, 0) / max(1, sum(sizes.values()))
    drawn = [labels.where((F.col("toxic") == side) & ~F.col("_aside")).orderBy("_draw", "_id").limit(rows_per_class) for side in (0, 1)]
    drawn = saved(drawn[0].unionByName(drawn[1]), "toxicity_sample")

    # The sample has at most twice ``rows_per_class`` rows; so has what is fetched
    # of it, even where ids repeat.
    texts = learned.join(F.broadcast(drawn), "_id").select(F.crc32("_id").alias("order"), "text", "toxic")
    rows = texts.orderBy("order", F.xxhash64("text")).limit(2 * rows_per_class).collect()
    words = WordRows()
    toxic = np.array([r["toxic"] for r in rows], dtype=np.int64)
    if len(set(toxic.tolist())) < 2:
        model = _fit([np.zeros((1, 2), np.int64)] * 2, np.array([0, 1]), 0)
        model.weights[:] = 0
        model.offset = float(np.log((share + 1e-6) / (1 - share + 1e-6)))
    else:
        model = _fit([words.of(r["text"]) for r in rows], toxic, steps)
        _learn_languages(model, learned.select("text", "lang"))
    judged = saved(_judged(docs, model, F.col("text")).drop("text", "lang"), "toxicity_judged")
    if len(model.languages) > 1 or model.weights.any():
        unseen = labels.join(drawn.select("_id"), "_id", "left_anti")
        _calibrate(model, judged.where("NOT held_out").join(unseen, "_id"), share)
    thresholds = F.array(*[F.lit(float(t)) for t in model.thresholds])
    odds = F.col("odds") - F.get(thresholds, F.col("language"))
    score = 1 / (1 + F.exp(-F.greatest(F.least(odds, F.lit(30.0)), F.lit(-30.0))))
    return model, judged.select(id_col, *(["held_out"] if held_out is not None else []), score.alias("score"))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", out: str = "toxicity") -> DataFrame:
    """``docs`` with the toxicity of each whole text, from 0 to 1; texts from
    0.5 on are called toxic. Null and empty texts get the score of no words."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        words = WordRows()
        return pd.Series([model.score(words.of(text)) for text in texts], dtype="float64")

    return docs.withColumn(out, scored(F.col(text_col)))
