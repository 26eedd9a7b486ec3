"""The stages from raw documents to shards, on made-up documents with planted cases."""

import random

import pytest

import corpus_pipeline

WORDS = {
    "en": "the house and water with small light from river people often walk where green morning",
    "de": "das haus und wasser mit klein licht vom fluss leute gehen oft wohin gruen morgen schon",
}
ITEM = "which planet has the largest number of known moons in our solar system today"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tokens string, domain string, epoch string"


def prose(lang, seed, n=120):
    draw = random.Random(f"{lang}{seed}")
    return " ".join(draw.choice(WORDS[lang].split()) + draw.choice(["", "", "s", str(draw.randrange(99))]) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = [(prose(lang, i), lang) for i in range(60) for lang in WORDS]
    texts += [(prose("en", 1), "en"), (prose("en", 2) + " end", "en"), (None, "en"), ("12 34", "en")]
    texts += [(f"{prose('en', 900, 30)} {ITEM.upper()} {prose('en', 901, 30)}", "en")]
    rows = [(i, t, lang, f"s{i % 3}", len(t or ""), "own", "own", "own") for i, (t, lang) in enumerate(texts)]
    path = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("q1", ITEM)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_drops_its_own_cases_and_keeps_all_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        before = {r.doc_id for r in docs.select("doc_id").collect()}
        docs = corpus_pipeline.saved(stage(spark, docs, folder), f"test_{name}")
        rows = docs.collect()
        kept[name] = before - {r.doc_id for r in rows}
        assert docs.columns[: len(columns)] == columns
        assert {(r.tokens, r.domain, r.epoch) for r in rows} == {("own", "own", "own")}
    assert kept["language"] == {122, 123}
    # The copy of document 2, and the near copy of document 4.
    assert kept["near_copies"] >= {120} and kept["near_copies"] <= {120, 121, 4}
    assert kept["benchmark"] == {124}
    assert 0 < len(kept["mixture"]) < 60 and kept["shards"] == set()
    assert len({(r.shard, r.slot) for r in rows}) == len(rows)


def test_an_empty_table_passes_through(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
    assert docs.count() == 0
