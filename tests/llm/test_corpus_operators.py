"""Operators that compare or count over a whole corpus, against brute force.

All texts here are made up for the tests.
"""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from shelfline.llm import benchmark_overlap, components, exact_copies, mixture, near_copies, scoring, shards


def table(spark, texts, extra="kept"):
    return spark.createDataFrame([(i, t, extra) for i, t in enumerate(texts)], "doc_id long, text string, f string")


def words(n, seed, pool=400):
    draw = random.Random(seed)
    return [f"w{draw.randrange(pool)}" for _ in range(n)]


def plain_simhash(text, size=4):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not tokens:
        return 0
    runs = [" ".join(tokens[i : i + size]) for i in range(max(1, len(tokens) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_near_copies_equal_comparing_all_pairs(spark):
    texts = [None, "", "  \n", "One", "one ", "ÄB c", "äb c"]
    for family in range(12):
        base = words(120 + 40 * family, family, 10_000)
        for copy in range(6):
            changed = list(base)
            for _ in range(copy // 2):
                changed[random.Random(f"{family}{copy}").randrange(len(base))] = f"new{copy}"
            texts.append(" ".join(changed))
    prints = [plain_simhash(t) for t in texts]
    linked = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    want = groups_of(linked, range(len(texts)))
    docs = table(spark, texts)
    got = {r["doc_id"]: r for r in near_copies.near_copies(docs).collect()}
    assert {i: r["fingerprint"] % (1 << 64) for i, r in got.items()} == dict(enumerate(prints))
    assert {i: r["component_id"] for i, r in got.items()} == want
    assert len(set(want.values())) < len(texts) - 20
    kept = near_copies.one_of_each(docs)
    assert {r["doc_id"] for r in kept.collect()} == set(want.values())
    assert near_copies.near_copies(docs.where("false")).count() == 0


def test_one_row_stays_of_each_group_whatever_its_id(spark):
    one, two, three, four = (" ".join(words(50, f"text{i}", 10_000)) for i in range(4))
    rows = [(1, one), (1, one), (5, one), (None, one), (None, two), (None, two), (5, three), (7, four), (7, four.upper())]
    kept = near_copies.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["text"].lower(), r["doc_id"]) for r in kept) == sorted([(one, 1), (two, None), (three, 5), (four, 7)])


def test_links_connect_all_fingerprints_within_the_distance(spark):
    draw = random.Random(9)
    values = set()
    for _ in range(60):
        value = draw.getrandbits(64)
        for _ in range(5):
            values.add(value - (1 << 64) if value >> 63 else value)
            for bit in draw.sample(range(64), draw.randint(1, 6)):
                value ^= 1 << bit
    values = sorted(values)
    close = [(a, b) for a in values for b in values if a < b and (a ^ b) % (1 << 64) and ((a ^ b) % (1 << 64)).bit_count() <= 4]
    got = [(r["a"], r["b"]) for r in near_copies.links(spark.createDataFrame([(v,) for v in values], "f long"), 4).collect()]
    assert all(((a ^ b) % (1 << 64)).bit_count() <= 4 for a, b in got)
    assert groups_of(got, values) == groups_of(close, values)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    got = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r["node"]: r["root"] for r in got.collect()} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_exact_copies_equal_grouping_by_text(spark, tmp_path):
    texts = [None, "", " \t", "a b", "ab", "a  b\n", "A b", "é", "é", "x" * 50_000, "x" * 49_999 + " x", "a b c"] + ["hot"] * 30
    path = str(tmp_path / "docs.parquet")
    table(spark, texts).repartition(3).write.parquet(path)
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append(i)
    want = {}
    for members in groups.values():
        keep = min(members, key=lambda i: (-len(texts[i] or ""), i))
        want |= {i: (keep, len(members), i == keep) for i in members}

    def weak(text):
        """Only the length, so that different texts share digests."""
        return F.length(text).cast("string").cast("binary")

    for digest in (exact_copies.sha256, weak):
        got = exact_copies.exact_copies(spark, path, digest=digest).collect()
        assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in got} == want
        assert len(got) == len(texts)


def test_exact_copies_read_only_new_files_into_the_state(spark, tmp_path):
    path, state = str(tmp_path / "docs.parquet"), str(tmp_path / "state")
    table(spark, ["a", "b"]).write.parquet(path)
    assert exact_copies.exact_copies(spark, path, state).where("kept").count() == 2
    spark.createDataFrame([(7, "a ", "kept")], "doc_id long, text string, f string").write.mode("append").parquet(path)
    got = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in exact_copies.exact_copies(spark, path, state).collect()}
    assert got == {0: (7, 2), 7: (7, 2), 1: (1, 1)}


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("block", [200_000, 40])
def test_benchmark_overlap_equals_looking_for_every_window(spark, block):
    items = [(i, " ".join(words(n, f"item{i}", 60))) for i, n in enumerate([0, 1, 2, 3, 9, 10, 11, 40, 40])]
    items += [(8, items[8][1]), (20, items[7][1]), (21, None), (None, "lonely item é")]
    texts = [None, "", "?!", "W1, w2", "a Lonely-item é!"]
    for k in range(40):
        text = words(80, f"doc{k}", 60)
        cut = items[k % 9][1].split()[k % 7 :]
        texts.append(", ".join(text[:30] + cut + text[30:]).upper())
    windows = defaultdict(set)
    for name, text in items:
        found = plain_words(text)
        for i in range(max(1, len(found) - 9) if found else 0):
            windows[tuple(found[i : i + 10])].add("" if name is None else str(name))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    marked = benchmark_overlap.benchmark_overlap(table(spark, texts), benchmark, block=block)
    for row in marked.select("text", "overlap.*", benchmark_overlap.hit_words().alias("n_hit")).collect():
        found, hit, names = plain_words(row["text"]), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(found) - size + 1):
                if tuple(found[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    names |= windows[tuple(found[i : i + size])]
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(found), len(hit), sorted(names))


def test_no_benchmark_leaves_all_documents(spark):
    docs = table(spark, ["a b", None])
    assert benchmark_overlap.without_benchmark_text(docs, spark.createDataFrame([], "item_id long, text string")).count() == 2


def test_best_fit_equals_trying_all_open_bins():
    draw = random.Random(1)
    for _ in range(30):
        sizes = [draw.randint(1, 60) for _ in range(draw.randint(0, 80))]
        room, want = [], {}
        for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
            fits = [(r, b) for b, r in enumerate(room) if r >= sizes[i]]
            want[i] = min(fits)[1] if fits else len(room)
            if not fits:
                room.append(50 if sizes[i] <= 50 else sizes[i])
            room[want[i]] -= sizes[i]
        assert shards.best_fit_decreasing(sizes, 50) == [want[i] for i in range(len(sizes))]


def test_packing_sizes_equals_packing_groups_one_by_one():
    draw = random.Random(2)
    for _ in range(60):
        sizes = [draw.choice([1, 3, 7, 8, 20, draw.randint(1, 60)]) for _ in range(draw.randint(1, 90))]
        capacity = draw.randint(60, 200)
        runs = shards._packed(sorted(Counter(sizes).items(), reverse=True), capacity, len(sizes))
        got = sorted((size, shard) for size, first, end, shard in runs for _ in range(first, end))
        assert got == sorted(zip(sizes, shards.best_fit_decreasing(sizes, capacity)))


def test_shards_are_even_and_keep_equal_texts_together(spark):
    draw = random.Random(3)
    texts = ["x" * draw.randint(0, 3000) + str(i % 700) for i in range(1500)] + ["copy"] * 200 + [None, ""]
    got = shards.shard_documents(table(spark, texts), 8).collect()
    sizes, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for row in got:
        sizes[row["shard"]] += len(row["text"] or "") + 8
        slots[row["shard"]].append(row["slot"])
        homes[row["text"] or ""].add(row["shard"])
    assert len(got) == len(texts) and set(sizes) == set(range(8))
    assert max(sizes.values()) - min(sizes.values()) < 0.01 * sum(sizes.values()) / 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())


def test_one_group_larger_than_a_shard(spark):
    texts = ["same text " * 50] * 100 + [f"{i} " * 60 for i in range(200)]
    sizes = Counter()
    for row in shards.shard_documents(table(spark, texts), 5).collect():
        sizes[row["shard"]] += len(row["text"]) + 8
    rest = sorted(sizes.values())[:-1]
    assert max(sizes.values()) == 100 * 508 and max(rest) < 1.1 * min(rest)
    assert shards.shard_documents(table(spark, []), 5).count() == 0


def share_out(budget, children):
    """Weights and supplies of children: give by weight, again and again, what some can't use."""
    given, open_ = {c: 0.0 for c in children}, {c for c, (w, s) in children.items() if w > 0}
    while open_ and budget > 1e-9:
        total = sum(children[c][0] for c in open_)
        step = min([budget / total] + [(children[c][1] - given[c]) / children[c][0] for c in open_])
        for c in open_:
            given[c] += step * children[c][0]
        budget -= step * total
        open_ = {c for c in open_ if children[c][1] - given[c] > 1e-9}
    return given


def test_budgets_pass_shortages_to_siblings_first(spark):
    draw = random.Random(8)
    leaves = [(d, lang, draw.randint(0, 900)) for d in "xyz" for lang in ("en", "de", "fr", None)]
    weights = {"d": {"x": 5, "y": 1}, "l": {"en": 3, "fr": 0}}
    own = {d: {lang: (weights["l"].get(lang, 1), s) for dd, lang, s in leaves if dd == d} for d in "xyz"}
    for total in (100, 2500, 99_999):
        top = share_out(total, {d: (weights["d"].get(d, 1), sum(s for w, s in own[d].values() if w)) for d in "xyz"})
        want = {(d, lang): g for d in "xyz" for lang, g in share_out(top[d], own[d]).items() if lang != "fr"}
        got = mixture.budgets(spark.createDataFrame(leaves, "d string, l string, supply long"), ["d", "l"], weights, total)
        assert {(r["d"], r["l"]): r["budget"] for r in got.collect()} == pytest.approx(want, abs=1e-3)


def test_mix_meets_its_budgets(spark, monkeypatch):
    monkeypatch.setattr(mixture, "ROWS_PER_SLICE", 30)
    rows = [(i, " ".join(["w"] * (i % 9)), "ab"[i % 10 == 0]) for i in range(1000)] + [(None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, f string")
    got = mixture.mix(docs, ["f"], {"f": {"a": 1, "b": 1}}, epochs=3).collect()
    tokens, uses = Counter(), Counter()
    for row in got:
        tokens[row["f"]] += row["tokens"]
        uses[row["doc_id"], row["epoch"]] += 1
    supply = {k: sum(i % 9 for i in range(1000) if (i % 10 == 0) == (k == "b")) for k in "ab"}
    b = min(3 * supply["b"], sum(supply.values()) / 2)
    assert b - 9 < tokens["b"] <= b
    a = sum(supply.values()) - b
    assert a - 9 < tokens["a"] <= a
    assert max(uses.values()) == 1 and {e for _, e in uses} <= {0, 1, 2}
    again = mixture.mix(docs, ["f"], {"f": {"a": 1, "b": 1}}, epochs=3).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    assert mixture.mix(docs.where("false"), ["f"], {}).count() == 0


def test_what_a_source_cannot_use_goes_to_its_siblings(spark):
    """Made-up sources: ``one`` has a document far longer than its budget and a
    short one, ``few`` only long ones."""
    texts = [("x", "one", 900), ("x", "one", 20)] + [("x", "few", 700)] * 2 + [("x", "many", 5)] * 400 + [("y", "far", 5)] * 400
    rows = [(i, d, s, " ".join(["w"] * n)) for i, (d, s, n) in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, domain string, source string, text string")
    total = sum(n for _, _, n in texts)
    for seed in range(3):
        mixed = mixture.mix(docs, ["domain", "source"], {}, total_share=1800 / total, epochs=1, seed=seed)
        got = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.sum("tokens").alias("n")).collect()}
        # 900 for each domain; in x, "one" uses 20 of its 300 and "few" none.
        assert got == {"one": 20, "many": 880, "far": 900}


def test_scores_equal_exact_counts(spark, monkeypatch):
    monkeypatch.setattr(scoring, "BY_HEART", 20)
    texts = [" ".join(words(60, i, 90)) for i in range(40)] + [None, "", "W1\tw1 unheard é"]
    docs = table(spark, texts)
    train = [i for i in range(len(texts)) if i % 3]
    model = scoring.train_scores(docs.where("doc_id % 3 <> 0"))
    split = {i: (t or "").lower().split() + ["\n"] for i, t in enumerate(texts)}
    counts = Counter(w for i in train for w in split[i])
    total = sum(counts.values())
    for row in scoring.score_texts(docs, model, ["doc_id"]).collect():
        tokens = split[row["doc_id"]]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens)
        assert row["base_score"] == pytest.approx(base)
        assert (row["n_tokens"], row["n_known"]) == (len(tokens), sum(counts[w] > 0 for w in tokens))
        assert row["score"] < 0


def plain_chance(grams, word, history):
    """By counts of all runs of words: each count lowered by a half, the rest shared as after the shorter history."""
    if not history:
        counts = grams[()]
        return (counts[word] + 0.5) / (sum(counts.values()) + 0.5 * (len(counts) + 1))
    after, shorter = grams.get(history, {}), plain_chance(grams, word, history[1:])
    if not after:
        return shorter
    return (max(after.get(word, 0) - 0.5, 0) + 0.5 * len(after) * shorter) / sum(after.values())


@pytest.mark.parametrize("by_heart", [0, 50, 1_000_000])
def test_scores_know_every_run_of_words(spark, monkeypatch, by_heart):
    monkeypatch.setattr(scoring, "BY_HEART", by_heart)
    texts = [" ".join(words(90, i % 30, 700)) for i in range(45)] + [None, "", "w1", "w1 unheard w2 w3"]
    grams = defaultdict(Counter)
    for i, text in enumerate(texts):
        run = ["\n", *(text or "").split(), "\n"]
        for at in range(1, len(run)) if i % 3 else ():
            for size in range(min(at, 2) + 1):
                grams[tuple(run[at - size : at])][run[at]] += 1
    assert len(grams[()]) > 600
    model = scoring.train_scores(table(spark, texts).where("doc_id % 3 <> 0"))
    for row in scoring.score_texts(table(spark, texts), model, ["text"]).collect():
        run = ["\n", *(row["text"] or "").split(), "\n"]
        want = sum(math.log10(plain_chance(grams, run[at], tuple(run[max(0, at - 2) : at]))) for at in range(1, len(run)))
        assert row["score"] == pytest.approx(want, rel=1e-5)
    for history in [("\n",), *list(grams)[1:40]]:
        chances = [plain_chance(grams, word, history) for word in [*grams[()], "unheard"]]
        assert sum(chances) == pytest.approx(1)


def test_scores_stay_the_same_in_many_blocks(spark, monkeypatch):
    """Runs of frequent words are spread over several parts; white space and nulls anywhere."""
    texts = [" ".join(words(90, i % 30, 40)) for i in range(60)] + [None, "", " \x0b W1\tw1  unheard é\n", "w1\x1cw2 w1"]
    docs = table(spark, texts).selectExpr("IF(doc_id = 7, NULL, doc_id) AS doc_id", "text", "doc_id % 3 <> 0 AS learned")

    def scores(**how):
        model = scoring.train_scores(docs.where("learned"))
        rows = scoring.score_texts(docs, model, ["doc_id", "text"], **how).collect()
        assert len(rows) == len(texts)
        return {(r["doc_id"], r["text"], name): r[name] for r in rows for name in scoring.COUNTS}

    whole = scores()
    assert scores(learned=F.col("learned")) == pytest.approx(whole)
    monkeypatch.setattr(scoring, "BLOCK", 2000)
    monkeypatch.setattr(scoring, "WIDE", 20)
    assert scores() == pytest.approx(whole)
    assert scores(learned=F.col("learned")) == pytest.approx(whole)


def test_what_blocks_ask_and_hear_of_runs_is_small():
    """All runs of a corpus pass between tasks, so each may take only a few bytes."""
    rng = np.random.default_rng(1)
    text = " ".join(f"w{n}" for n in rng.zipf(1.3, 200_000) % 50_000).encode()
    frequent = scoring.split_words(pa.array([text]))[0].value_counts()
    order = np.argsort(-frequent.field("counts").to_numpy())[:10_000]
    vocabulary = scoring.Vocabulary(frequent.field("values").take(pa.array(order)), np.ones(2, dtype=np.uint64))
    runs = scoring.Runs(pa.array([text]), vocabulary, 4)
    asked = [
        scoring.pack(np.diff(first, prepend=np.uint64(0)), *others, np.ones_like(first))
        for first, *others in np.split(runs.columns, runs.starts[1:], axis=1)
    ]
    assert sum(map(len, asked)) < 8 * 200_000
    assert sum(map(len, scoring.count_runs(asked))) < 3 * 200_000


def test_the_score_favours_text_in_the_order_of_the_corpus(spark):
    line = "the cat sat on the mat and the dog lay by the door"
    model = scoring.train_scores(table(spark, [line] * 50))
    mixed = " ".join(sorted(line.split()))
    got = {r["text"]: r["score"] for r in scoring.score_texts(table(spark, [line, mixed]), model, ["text"]).collect()}
    assert got[line] > got[mixed] + 3
