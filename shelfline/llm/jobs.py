"""Each corpus operator run over a folder of tables.

Every function takes a session and the folder that holds ``documents.parquet``
(``doc_id``, ``text``, ``lang``, ``source``) and the other tables it names, and
returns one row per document or page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import (
    benchmark_overlap,
    exact_copies,
    language,
    mixture,
    near_copies,
    neighbours,
    personal,
    scoring,
    shards,
    toxicity,
    url_rules,
)
from shelfline.llm.staging import in_fold, saved

#: Sites listed by hand; URLs they don't cover are judged by the spam rules.
SITE_RULES = (
    url_rules.site_rule("net/", "block"),
    url_rules.site_rule("example.net/en/", "allow"),
    url_rules.site_rule("example.com/de/", "block"),
    url_rules.site_rule("org/fr/", "allow"),
)
SHARDS = 24
BASE_KINDS = ("email", "ip", "card", "phone")
#: Half of the tokens from long documents, and languages by these weights;
#: the sources of a language weigh the same.
MIX_LEVELS = ["domain", "lang", "source"]
MIX_WEIGHTS = {"domain": {"long": 1, "short": 1}, "lang": {"en": 5, "de": 2, "fr": 2, "es": 1}}
LONG_TEXT = 4000


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of them.

    A text without letters is ``und``; other texts always get the nearest
    language, and ``rejected`` says whether it is too far away to be trusted."""
    docs = _documents(spark, data_dir).withColumn("held_out", in_fold("doc_id", 3, 1))
    model = language.train_language_model(docs.where("NOT held_out"))
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "language.lang_pred", "language.score", "language.rejected"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts of e-mail addresses, IP addresses,
    payment cards and phone numbers, a digest of where those are, and the list
    of all spans, logins in URLs and account numbers included."""
    found = personal.find_personal_data(_documents(spark, data_dir).select("doc_id", "text"))
    return found.select(
        "doc_id",
        *[personal.count_of("personal", kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(personal.span_list("personal", BASE_KINDS).cast("binary"), 256).alias("base_sha256"),
        personal.span_list("personal").alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and the listed site that
    decided it, if any."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    judged = url_rules.judge_urls(pages, [*SITE_RULES, *url_rules.SPAM_RULES])
    return judged.select("page_id", "host", "path", F.when(F.col("rank") == 1, F.col("rule")).alias("rule"), "verdict")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard and a slot for each document, with equal bytes in all shards and
    documents of equal text together."""
    docs = _documents(spark, data_dir).select(
        "doc_id",
        "text",
        shards.text_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
    )
    # Saved, since slots are numbered in several passes; the texts stay behind.
    placed = saved(shards.assign_shards(docs, SHARDS).drop("text"), "shards")
    return shards.number_slots(placed).select(
        *placed.columns,
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of each document, learned from four fifths of ``labels``."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    _, scored = toxicity.learn_and_score(_documents(spark, data_dir), labels, held_out=in_fold("doc_id", 5, 0))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is also in ``benchmark``, in runs of ten words,
    and a digest of the items concerned."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = benchmark_overlap.benchmark_overlap(_documents(spark, data_dir).select("doc_id", "text"), items, window=10)
    return found.select("doc_id", "overlap", benchmark_overlap.hit_words("overlap").alias("n_hit")).select(
        "doc_id",
        "overlap.n_words",
        "n_hit",
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint, from runs of four words, and the smallest id
    that links of at most four differing bits lead to."""
    found = near_copies.near_copies(_documents(spark, data_dir), shingle=4, distance=4)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def with_domain(docs: DataFrame) -> DataFrame:
    """Documents with their domain: long texts, or short ones."""
    is_long = F.length("text") >= LONG_TEXT
    return docs.withColumn("domain", F.when(is_long, "long").otherwise("short"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a mix with as many words as the corpus, each used at most
    twice, with the epoch it is used in."""
    mixed = mixture.mix(with_domain(_documents(spark, data_dir)), MIX_LEVELS, MIX_WEIGHTS, total_share=1.0, epochs=2)
    return mixed.select("doc_id", *MIX_LEVELS, "epoch", "tokens")


def corpus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document, learned from four fifths of them."""
    docs = _documents(spark, data_dir).withColumn("held_out", in_fold("doc_id", 5, 1))
    model = scoring.train_scores(docs.where("NOT held_out"))
    scored = scoring.score_texts(docs, model, ["doc_id", "held_out"], learned=~F.col("held_out"))
    return scored.withColumn("train_tokens", F.lit(model.n_tokens).cast("long"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays, white space aside."""
    found = exact_copies.exact_copies(spark, f"{data_dir}/documents.parquet")
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest others of every fiftieth vector of ``embeddings``."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return neighbours.find_nearest(vectors.where("vec_id % 50 = 0"), neighbours.build_forest(vectors))
