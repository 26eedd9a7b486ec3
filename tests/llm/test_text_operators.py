"""Operators that look at one text at a time, against plain readings of it.

All texts, addresses and numbers here are made up for the tests.
"""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfline.llm import language, personal, toxicity, url_rules

SCHEMA = "doc_id long, text string, lang string, score string"


def docs(spark, texts, langs=None):
    langs = langs or [None] * len(texts)
    return spark.createDataFrame([(i, t, lang, "kept") for i, (t, lang) in enumerate(zip(texts, langs))], SCHEMA)


def passes_luhn(digits):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda m: 14 <= len(re.sub("[ -]", "", m)) <= 19 and passes_luhn(re.sub("[ -]", "", m)),
    ),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub(r"\D", "", m)) <= 15),
}


def test_personal_spans_equal_a_search_with_regular_expressions():
    parts = ["1", "55", "0", ".", "@", "+", "-", " ", "(", "a", "é", "b.", "4242 4242 4242 4242", "192.168.0.1", "x@y.z", "+1 (555) 0"]
    draw = random.Random(5)
    for _ in range(5000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 16)))
        plain = sorted(
            (m.start(), personal.KINDS.index(kind), m.end())
            for kind, (pattern, valid) in PLAIN.items() for m in re.finditer(pattern, text) if valid(m[0])
        )
        assert [s for s in personal.find_spans(text) if s[1] < 4] == plain, text


def test_logins_and_account_numbers():
    text = "at ftp://bob:pw@files.example.org/x IBAN: DE89 3704 0044 0532 0130 00, IBAN DE11 3704 0044 0532 0130 00, account no. 12345678"
    found = [(personal.KINDS[k], text[a:b]) for a, k, b in personal.find_spans(text)]
    assert ("login", "ftp://bob:pw@files.example.org/x") in found
    assert [t for k, t in found if k == "account"] == ["DE89 3704 0044 0532 0130 00", "12345678"]


def test_personal_columns_on_odd_texts(spark):
    rows = personal.find_personal_data(docs(spark, [None, "", "é a@b.cd 10.0.0.1", "x" * 200_000 + " a@b.cd"]))
    got = rows.select(personal.span_list("personal"), personal.count_of("personal", "email"), "score").collect()
    assert [tuple(r) for r in got] == [
        ("", 0, "kept"), ("", 0, "kept"), ("email:2:8,ip:9:17", 1, "kept"), ("email:200001:200007", 1, "kept"),
    ]


def plain_verdict(url, sites):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.split(r"[/?#]", rest)[0]
    path = re.split(r"[?#]", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = []
    for site in sites:
        name, _, start = site.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fits.append(site)
    return host, path, max(fits, key=len, default=None)


def test_url_rules_equal_trying_every_rule(spark):
    sites = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    draw = random.Random(2)
    urls = [None, "", "no scheme", "http://", "https://NET", "http://net/", "http://a.net?x=/", "x://y://example.net/en/1", "http://xexample.net/en/"]
    urls += [
        draw.choice(["http://", "https://", ""]) + draw.choice(["", "www.", "A.b."]) + draw.choice(["example.net", "example.com", "example.org", "net", "org", "nets"])
        + draw.choice(["", "/", "/en/", "/EN/", "/de/x", "/fr/?q", "/en", "#/en/"]) for _ in range(300)
    ]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = url_rules.judge_urls(pages, [url_rules.site_rule(s, v) for s, v in sites.items()], default="none")
    assert got.count() == len(urls)
    for row in got.collect():
        host, path, rule = plain_verdict(row["url"], sites)
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == (host, path, rule, sites.get(rule, "none"))


def test_pattern_rules_decide_where_no_site_is_listed(spark):
    pages = spark.createDataFrame([("http://cheap-pills.example.com/a",), ("http://x.spam-farm.net/",), ("http://ok.com/pills",)], "url string")
    rules = [url_rules.site_rule("net/", "allow"), *url_rules.SPAM_RULES, url_rules.UrlRule("any .exe", "block", r"\.exe$")]
    got = {r["url"]: r["verdict"] for r in url_rules.judge_urls(pages, rules).collect()}
    assert list(got.values()).count("block") == 1 and got["http://cheap-pills.example.com/a"] == "block"


WORDS = {"en": "the of and with house water over ship thing every", "de": "der und mit haus über wasser schiff jede durch zwischen",
         "fr": "le de et avec maison eau navire chaque où être"}


def sentences(lang, n, seed=1):
    draw = random.Random(f"{lang}{seed}")
    return [" ".join(draw.choices(WORDS[lang].split(), k=draw.randint(5, 60))) for _ in range(n)]


def test_language_of_held_out_texts(spark):
    train = [(t, lang) for lang in WORDS for t in sentences(lang, 40)]
    labelled = docs(spark, [t for t, _ in train] + [None, "untold"], [lang for _, lang in train] + ["en", None])
    model = language.train_language_model(labelled)
    for lang in WORDS:
        judged = [model.judge(t) for t in sentences(lang, 30, seed=2)]
        assert sum(name == lang for name, _, _ in judged) >= 29
        assert not any(rejected for _, _, rejected in judged)
    assert model.judge("Привет, это совсем другой язык и другие буквы")[2]
    odd = language.identify_language(docs(spark, [None, "", "12 !?", "the " * 300_000]), model)
    got = [tuple(r) for r in odd.select("language.*").collect()]
    assert got[:3] == [("und", 0.0, True)] * 3
    assert got[3][0] == "en" and 0 <= got[3][1] <= 1
    assert odd.where("false").count() == 0


def test_languages_of_the_same_alphabet_are_rejected_unless_learned(spark):
    for absent in WORDS:
        known = [(t, lang) for lang in WORDS if lang != absent for t in sentences(lang, 400)]
        model = language.train_language_model(docs(spark, [t for t, _ in known], [lang for _, lang in known]))
        assert sum(model.judge(" ".join(sentences(absent, 4, seed=s)))[2] for s in range(20)) >= 18
        for lang in set(WORDS) - {absent}:
            assert sum(model.judge(t)[2] for t in sentences(lang, 200, seed=3)) <= 2


def test_rarity_counts_all_labelled_texts(spark):
    texts = [t for lang in WORDS for t in sentences(lang, 30)] + ["12", ""]
    table = docs(spark, texts, ["en"] * len(texts)).repartition(5)
    model = language.train_language_model(table, rows_per_language=10)
    held = sum((language.ngram_counts(t) > 0).astype(int) for t in texts if language.has_letter(t))
    want = np.log((1 + len(texts) - 2) / (1 + held)) + 1
    assert np.allclose(model.rarity, want)


def test_language_model_without_rows(spark):
    model = language.train_language_model(docs(spark, []))
    assert model.judge("text")[0] == "und"


def test_texts_without_a_letter_and_samples_of_repeated_rows(spark, monkeypatch):
    """Made-up texts of which most share an id or have none."""
    assert [language.has_letter(t) for t in (None, "", "12 ²½ Ⅷ _", "² a", "é", "語")] == [False] * 3 + [True] * 3
    counted = []
    clusters = language._clusters
    monkeypatch.setattr(language, "_clusters", lambda vectors, k: counted.append(len(vectors)) or clusters(vectors, k))
    rows = [(i, None if i % 2 else 7, "the same words", "en") for i in range(3000)]
    table = spark.createDataFrame(rows, "row long, doc_id long, text string, lang string")
    model = language.train_language_model(table, rows_per_language=20)
    assert counted == [] or counted[0] <= 40
    assert model.judge("½ ²")[0] == "und"


def test_hosts_are_blocked_by_any_spam_word(spark):
    """Made-up hosts."""
    urls = ["https://m.casino-win.example.com/a", "http://best-casino.example", "http://ads.example.org", "http://x.example/casino", "http://roads.example"]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r.url: r.verdict for r in url_rules.judge_urls(pages, list(url_rules.SPAM_RULES)).collect()}
    assert [got[u] for u in urls] == ["block"] * 3 + ["allow"] * 2


def test_toxicity_of_held_out_texts(spark):
    """Made-up texts in which two invented insults mark the toxic ones."""
    draw = random.Random(4)

    def text(toxic):
        words = draw.choices(WORDS["en"].split(), k=draw.randint(8, 40))
        for _ in range(2 * toxic):
            words.insert(draw.randrange(len(words)), draw.choice(["zonkhead", "blurgface"]))
        return " ".join(words)

    rows = [(i, text(i % 2), i % 2, "en") for i in range(300)] + [(900, None, 0, None), (901, "the", None, "en")]
    # The labels' column is also one of the documents, and says nothing there.
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int, lang string")
    model, scored = toxicity.learn_and_score(labelled.withColumn("toxic", F.lit(1)), labelled.select("doc_id", "toxic"), steps=150)
    read = toxicity.WordRows()
    own = {r.doc_id: r.score for r in scored.collect()}
    assert own == {i: pytest.approx(model.score(read.of(t)), abs=1e-9) for i, t, _, _ in rows}
    fresh = [text(i % 2) for i in range(100)] + [None, "", "the " * 100_000 + "zonkhead"]
    scores = [r[0] for r in toxicity.score_toxicity(docs(spark, fresh), model).select("toxicity").collect()]
    assert all(0 <= s <= 1 for s in scores)
    assert sum((s >= 0.5) == bool(i % 2) for i, s in enumerate(scores[:100])) >= 95
    assert scores[100] == scores[101] < 0.5 <= scores[102]


def test_a_rare_language_gets_a_threshold_from_all_its_rows(spark):
    """Made-up texts; the rare language has another form of the invented insult."""
    draw = random.Random(6)

    def text(lang, toxic):
        words = draw.choices(WORDS[lang].split(), k=20)
        return " ".join(words + [{"en": "zonkhead", "de": "zonkhaupt"}[lang]] * toxic)

    rows = [(i, text(lang, i % 2), i % 2, lang) for i in range(3000) for lang in [("en", "de")[i % 100 < 2]]]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int, lang string")
    model, _ = toxicity.learn_and_score(labelled, labelled, rows_per_class=20, steps=60)
    assert model.languages == ["de", "en"]
    fresh = [(lang, i % 2, text(lang, i % 2)) for i in range(60) for lang in ("en", "de")]
    read = toxicity.WordRows()
    assert all(model.languages[model.language(read.of(t))] == lang for lang, _, t in fresh)
    for lang in ("en", "de"):
        right = [(model.score(read.of(t)) >= 0.5) == bool(toxic) for of, toxic, t in fresh if of == lang]
        assert sum(right) >= 0.9 * len(right)


@pytest.mark.parametrize("labels", [[], [0, 0, 0]])
def test_toxicity_without_both_classes(spark, labels):
    rows = spark.createDataFrame([(i, "a b", x, "en") for i, x in enumerate(labels)], "doc_id long, text string, toxic int, lang string")
    model, scored = toxicity.learn_and_score(rows, rows)
    assert 0 <= model.score(toxicity.WordRows().of("a")) < 0.5
    assert scored.count() == len(labels)


def test_repeated_and_missing_ids_do_not_enlarge_the_sample(spark, monkeypatch):
    """Made-up texts of which most share an id or have none."""
    rows = [(1, f"zonk {i}", 1, "en") for i in range(500)] + [(None, "a b", 0, "en")] * 500 + [(i, "a b", 0, "en") for i in range(2, 9)]
    docs_table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, lang string")
    fitted = []
    fit = toxicity._fit
    monkeypatch.setattr(toxicity, "_fit", lambda texts, *rest: fitted.append(len(texts)) or fit(texts, *rest))
    _, scored = toxicity.learn_and_score(docs_table, docs_table, rows_per_class=10, steps=5)
    assert scored.count() == len(rows) and fitted[0] <= 20
