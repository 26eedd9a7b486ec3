"""Runs of repeated words against trying every period. All texts are made up."""

import random

import numpy as np

from shelfline.llm import repetitions


def plain_runs(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_trying_every_period():
    draw = random.Random(3)
    for trial in range(3000):
        words = [draw.randrange(draw.randint(1, 5)) for _ in range(draw.randint(0, 80))]
        if trial % 3 == 0 and words:
            start, period = draw.randrange(len(words)), draw.randint(1, 20)
            words = [words[start + (i - start) % period] if i >= start + period else w for i, w in enumerate(words)]
        least = draw.choice([2, 5, 12])
        assert repetitions.runs_of(np.array(words, dtype=np.int64), least) == plain_runs(words, least), words


def test_long_texts_of_one_word_and_of_one_long_period():
    assert repetitions.runs_of(np.zeros(100_000, dtype=np.int64)) == [(0, 100_000, 1)]
    assert repetitions.runs_of(np.tile(np.arange(40_000), 3)) == [(0, 120_000, 40_000)]


def test_columns_on_odd_texts(spark):
    stuck = "so it goes " * 5
    texts = [None, "", " \n", "a b c", "One word " + stuck + "and on", "é ß " * 6, "x " * 11]
    docs = spark.createDataFrame([(i, t, "replaced") for i, t in enumerate(texts)], "id long, text string, repetitions string")
    found = repetitions.find_repetitions(docs).withColumn("longest", repetitions.longest_run()).orderBy("id").collect()
    assert [[tuple(run) for run in r.repetitions.runs] for r in found] == [[], [], [], [], [(1, 15, 3)], [(0, 12, 2)], []]
    assert [r.repetitions.collapsed for r in found] == [
        "", "", "", "a b c", "One word so it goes and on", "é ß", " ".join("x" * 11),
    ]
    assert [r.longest and tuple(r.longest) for r in found] == [None] * 4 + [(1, 15, 3), (0, 12, 2), None]


def test_empty_table(spark):
    assert repetitions.find_repetitions(spark.createDataFrame([], "id long, text string")).count() == 0
