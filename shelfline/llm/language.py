"""Names the language of a text by the nearest centroid.

A text becomes a TF-IDF vector of its character n-grams, hashed to a fixed
number of dimensions and scaled to length 1. Each language has several
centroids, found by clustering its training texts, since prose, tables or
shouted headlines of one language differ. A text gets the language of the
centroid with the largest cosine. A text that is farther from every centroid
than nearly all labelled texts of that language and length is rejected.

Centroids are fitted on a bounded sample of each language. How rare an n-gram
is, and how near a text has to be, comes from all labelled texts.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
DIMENSIONS = 1 << 14
CHUNK = 1 << 20
LETTER = re.compile(r"[^\W\d_]")
RESULT = "lang_pred string, score double, rejected boolean"
#: Share of the labelled texts of a language and length that may lie farther
#: away than the limit, and the part of their cosine that still suffices.
OUTLIERS = 0.001
SLACK = 0.8
BANDS = 16


def has_letter(text: str | None) -> bool:
    """Digits that are no decimal ones, such as ² or Ⅷ, are no letters either."""
    return any(found[0].isalpha() for found in LETTER.finditer(text or ""))


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram of 1 to 3 characters occurs in the text.
    Everything that is no letter counts as one blank between words."""
    counts = np.zeros(DIMENSIONS, dtype=np.int64)
    for start in range(0, len(text), CHUNK):
        piece = f" {text[start : start + CHUNK].lower()} "
        codes = np.frombuffer(piece.encode("utf-32-le", "replace"), dtype="<u4").astype(np.uint32)
        codes = np.where((codes >= 97) & (codes <= 122) | (codes >= 0xC0), codes, np.uint32(32))
        codes = codes[np.concatenate(([True], (codes[1:] != 32) | (codes[:-1] != 32)))]
        one, two = codes[codes != 32], codes[:-1] * np.uint32(0x01000193) + codes[1:]
        three = two[:-1] * np.uint32(0x01000193) + codes[2:]
        for grams in (one, two, three):
            mixed = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            counts += np.bincount(mixed >> np.uint32(32 - 14), minlength=DIMENSIONS)
    return counts


@dataclass
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    rarity: np.ndarray
    floors: dict[str, np.ndarray]  # smallest accepted cosine of each language, by the length of the text

    def vector(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.sqrt(counts) * self.rarity)

    def nearest(self, counts: np.ndarray) -> tuple[int, float]:
        cosines = self.centroids @ self.vector(counts).astype(np.float32)
        best = int(np.argmax(cosines))
        return best, float(min(1.0, max(0.0, cosines[best])))

    def judge(self, text: str | None) -> tuple[str, float, bool]:
        if not has_letter(text) or not self.languages:
            return UNKNOWN, 0.0, True
        counts = ngram_counts(text)
        best, cosine = self.nearest(counts)
        lang = self.languages[best]
        return lang, cosine, bool(cosine < self.floors[lang][_band(counts)])


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def _band(counts: np.ndarray) -> int:
    """Texts are compared with labelled texts of up to twice their length."""
    return min(BANDS - 1, int(counts.sum()).bit_length())


def _clusters(vectors: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``k`` clusters by cosine. Each starts at the vector farthest
    from those before it."""
    centres = _unit(vectors.mean(axis=0, keepdims=True))
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack([centres, vectors[np.argmin((vectors @ centres.T).max(axis=1))]])
    for _ in range(rounds):
        member = np.argmax(vectors @ centres.T, axis=1)
        used = np.unique(member)
        centres = _unit(np.stack([vectors[member == c].mean(axis=0) for c in used]))
    return centres


def train_language_model(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    id_col: str = "doc_id",
    rows_per_language: int = 400,
    centroids: int = 4,
) -> LanguageModel:
    """Fit centroids on about ``rows_per_language`` texts of each language, drawn
    by a hash of their ids and texts, and never on more than twice as many. The
    rarity of n-grams and the limits for rejection come from all labelled
    texts. Rows without a language or a text are left out.

    The languages are the distinct values of ``lang_col``, which must be few:
    the model holds a few vectors for each.
    """
    labelled = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {row[0]: row[1] for row in labelled.groupBy(lang_col).count().toLocalIterator()}
    draw = F.pmod(F.xxhash64(F.col(id_col).cast("string"), text_col), F.lit(1 << 30)) / float(1 << 30)

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([
            zlib.compress(np.minimum(ngram_counts(t), 65535).astype("<u2").tobytes(), 1) if has_letter(t) else None
            for t in texts
        ], dtype=object)

    keep = F.lit(False)
    for lang, n in sizes.items():
        keep = keep | ((F.col(lang_col) == lang) & (draw * n < rows_per_language))
    # Equal rows are drawn together, however many there are.
    place = F.row_number().over(Window.partitionBy(lang_col).orderBy(draw))
    some = labelled.where(keep).select(lang_col, text_col, id_col).withColumn("_place", place).where(F.col("_place") <= 2 * rows_per_language)
    drawn = some.select(F.col(lang_col).alias("lang"), packed(text_col).alias("counts"))
    rows = sorted((r["lang"], bytes(r["counts"])) for r in drawn.toLocalIterator() if r["counts"] is not None)
    counts = [np.frombuffer(zlib.decompress(c), dtype="<u2") for _, c in rows]
    langs = np.array([lang for lang, _ in rows], dtype=object)
    model = LanguageModel([], np.zeros((0, DIMENSIONS), np.float32), np.ones(DIMENSIONS), {})
    if not rows:
        return model
    model.rarity = _rarity(labelled.select(F.col(text_col).alias("text")))
    for lang in sorted(sizes):
        own = [model.vector(c).astype(np.float32) for c, of in zip(counts, langs) if of == lang]
        if own:
            centres = _clusters(np.stack(own), centroids)
            model.languages += [lang] * len(centres)
            model.centroids = np.vstack([model.centroids, centres.astype(np.float32)])
    model.floors = _floors(model, labelled.select(F.col(text_col).alias("text")))
    return model


def _rarity(texts: DataFrame) -> np.ndarray:
    """The weight of each n-gram, by how many of all ``texts`` hold it."""

    def holders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(DIMENSIONS + 1, dtype=np.int64)  # the last one counts the texts
        for batch in batches:
            for text in filter(has_letter, batch["text"]):
                held[:-1] += ngram_counts(text) > 0
                held[-1] += 1
        yield pd.DataFrame({"gram": np.flatnonzero(held), "texts": held[held > 0]})

    held = np.zeros(DIMENSIONS + 1)
    sums = texts.mapInPandas(holders, "gram int, texts long").groupBy("gram").agg(F.sum("texts").alias("texts"))
    for row in sums.toLocalIterator():
        held[row["gram"]] = row["texts"]
    return np.log((1 + held[-1]) / (1 + held[:-1])) + 1


def _shortened(counts: np.ndarray) -> np.ndarray:
    """A few n-grams drawn from a text, as a text of a much smaller length would
    have them. Equal texts give equal draws."""
    n = int(counts.sum())
    chance = np.random.default_rng(zlib.crc32(counts.tobytes()))
    size = 1 << int(chance.integers(1, max(2, min(BANDS - 1, n.bit_length()))))
    return np.bincount(chance.choice(DIMENSIONS, size, p=counts / n), minlength=DIMENSIONS)


def _floors(model: LanguageModel, texts: DataFrame) -> dict[str, np.ndarray]:
    """The smallest accepted cosine by language and length: a little below what
    all but a few of all ``texts`` reach. Each text also stands for a shorter
    one, since few labelled texts are short."""

    @F.pandas_udf("array<struct<lang: string, band: int, percent: int>>")
    def reached(batch: pd.Series) -> pd.Series:
        found = []
        for text in batch:
            counts = ngram_counts(text) if has_letter(text) else np.zeros(1, dtype=np.int64)
            near = [(some, *model.nearest(some)) for some in (counts, _shortened(counts))] if counts.any() else []
            found.append([
                {"lang": model.languages[best], "band": _band(some), "percent": int(100 * cosine)}
                for some, best, cosine in near
            ])
        return pd.Series(found)

    tally = texts.select(F.inline(reached("text"))).groupBy("lang", "band", "percent").count()
    reach = {lang: np.zeros((BANDS, 101)) for lang in model.languages}
    for row in tally.toLocalIterator():
        reach[row["lang"]][row["band"], row["percent"]] = row["count"]
    floors = {}
    for lang, counted in reach.items():
        upto = counted.cumsum(axis=1)
        lowest = np.argmax(upto > OUTLIERS * upto[:, -1:], axis=1) / 100
        # Where no text has a length, the limit of the next smaller one holds.
        seen = np.maximum.accumulate(np.where(upto[:, -1] > 0, np.arange(BANDS), 0))
        floors[lang] = lowest[seen] * SLACK
    return floors


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", out: str = "language") -> DataFrame:
    """``docs`` with a struct column ``out``: ``lang_pred``, ``score`` (cosine
    with the nearest centroid, 0 to 1) and ``rejected``.

    A rejected text still names its nearest language; a text that is null or
    has no letter gets ``und``, score 0, and is rejected.
    """

    @F.pandas_udf(RESULT)
    def judged(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.judge(t) for t in texts], columns=["lang_pred", "score", "rejected"])

    return docs.withColumn(out, judged(F.col(text_col)))


def in_known_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` without those that the model rejects."""
    return identify_language(docs, model, text_col, "_language").where("NOT _language.rejected").drop("_language")
