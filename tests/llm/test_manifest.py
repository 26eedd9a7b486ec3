"""The manifest's tree and proofs against a plain Merkle tree. All rows are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

from shelfline.llm import manifest

SCHEMA = "doc_id long, lang string, text string, tree string, other int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])


def plain_levels(digests):
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def plain_proofs(rows):
    """(id, root, digest of all siblings) of each row."""
    groups = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    own = {g: sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for g in groups}
    trees = {g: plain_levels([leaf(r) for r in own[g]]) for g in groups}
    top = plain_levels([trees[g][-1][0] for g in groups])
    for number, group in enumerate(groups):
        for place, row in enumerate(own[group]):
            beside = []
            for levels, at in ((trees[group], place), (top, number)):
                for level in levels[:-1]:
                    beside += [level[i] for i in range(at // 8 * 8, min(at // 8 * 8 + 8, len(level))) if i != at]
                    at //= 8
            yield row[0], top[-1][0], digest(*beside)


def made_rows():
    sizes = {None: 3, "": 1, "de": 64, "en": 700, "é": 9, "zz": 8}
    rows = [(i, lang, f"text {i} of {lang}") for lang, n in sizes.items() for i in range(n)]
    rows += [(None, "en", None), (None, "en", ""), (5, "de", "text 5 of de"), (5, "de", "x" * 300_000)]
    return [(*row, "kept?", 1) for row in rows]


def manifest_of(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", manifest.row_digest(["doc_id", "lang", "text"]))
    return manifest.build_manifest(table.drop("text"), "lang", "doc_id")


@pytest.fixture(scope="module")
def made(spark):
    return manifest_of(spark, made_rows())


def test_every_proof_equals_the_plain_tree_and_leads_to_the_root(made):
    proved = manifest.prove(made).select("doc_id", manifest.folded_root("leaf"), manifest.proof_digest()).collect()
    assert sorted(map(tuple, proved), key=str) == sorted(plain_proofs(made_rows()), key=str)
    assert {r[1] for r in proved} == {made.root}


def test_some_rows_are_proved_alone(made):
    some = made.rows.where("doc_id % 97 = 5 OR doc_id IS NULL")
    got = manifest.prove(made, some).select("lang", "doc_id", "other", manifest.folded_root("leaf").alias("root")).collect()
    assert len(got) == some.count() > 5
    assert {(r.root, r.other) for r in got} == {(made.root, 1)}


def test_a_changed_row_does_not_lead_to_the_root(made):
    changed = manifest.prove(made).withColumn("leaf", F.sha2(F.col("leaf").cast("binary"), 256))
    assert changed.where(manifest.folded_root("leaf") == made.root).isEmpty()


def test_the_root_does_not_depend_on_storage(spark, made):
    assert manifest_of(spark, made_rows()[::-1]).root == made.root


def test_empty_and_single_row_datasets(spark):
    nothing = manifest_of(spark, [])
    assert nothing.root is None and manifest.prove(nothing).count() == 0
    one = manifest_of(spark, [(1, "en", "a", "", 1)])
    assert one.root == leaf((1, "en", "a"))
    assert [r.proof for r in manifest.prove(one).collect()] == [[]]
