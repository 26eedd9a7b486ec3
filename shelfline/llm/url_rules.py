"""Judges URLs by many pattern rules while running few regular expressions.

Every rule is filed under the rarest of the literal tokens that a matching URL
must contain, by how many URLs hold each token. The tokens of a URL fetch the
rules filed under them, and only those run their regular expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.staging import look_up

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlRule:
    """A rule on the address of a URL, which is its host and path.

    ``literal`` is text that every matching address contains as whole words;
    a rule without any is tried on all URLs. Of the rules that match, the one
    with the largest ``rank`` decides, then the longest name.
    """

    name: str
    verdict: str
    pattern: str
    literal: str = ""
    rank: int = 0


def site_rule(site: str, verdict: str) -> UrlRule:
    """A rule for a host with all its subdomains and a path, like
    ``example.net/en/``: it fits URLs whose path begins with that path."""
    return UrlRule(site, verdict, rf"^([^/]*\.)?{re.escape(site)}", site[: site.rindex("/") + 1], rank=1)


def host_word_rule(word: str) -> UrlRule:
    """Blocks hosts that have ``word`` between dots, hyphens or their ends."""
    return UrlRule(word, "block", rf"^[^/]*\b{re.escape(word)}\b", word)


#: Words in the names of hosts that sell, advertise or show adult content rather than carry text.
SPAM_WORDS = (
    "ad adserver adult bet betting bingo casino clickbait dating escort gambling jackpot loan lottery nude pharmacy pill poker porn replica "
    "sex slot spam sportsbook torrent tracker viagra warez xxx"
).split()
SPAM_RULES = tuple(host_word_rule(form) for word in SPAM_WORDS for form in (word, f"{word}s"))


def host_of(url: Column) -> Column:
    """From behind the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z
    in lower case; empty for null and for text without ``://``."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, CAPITALS, CAPITALS.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(text: str) -> Column:
    """The different words of a text; the empty token stands for any text."""
    return F.array_union(F.array(F.lit("")), F.split(F.lower(text), r"[^\p{L}\p{N}]+"))


def judge_urls(pages: DataFrame, rules: list[UrlRule], url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (name of the deciding rule or
    null), ``rank`` (its rank) and ``verdict`` (the rule's, else ``default``).

    Each different URL is judged once. A null URL has an empty host and path.
    """
    spark = pages.sparkSession
    listed = spark.createDataFrame(
        [(r.name, r.verdict, r.pattern, r.literal, r.rank) for r in rules],
        "name string, verdict string, pattern string, literal string, rank int",
    )
    url = F.col("_url")
    urls = (
        pages.select(F.col(url_col).alias("_url")).where(url.isNotNull()).distinct()
        .select("_url", F.concat(host_of(url), path_of(url)).alias("address"))
    )
    words = urls.select("_url", "address", F.explode(_tokens("address")).alias("token"))

    terms = listed.select("*", F.explode(_tokens("literal")).alias("token"))
    used = terms.select("token").distinct()
    usage = words.join(used, "token").groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    filed = (
        terms.join(usage, "token", "left").groupBy("name", "verdict", "pattern", "rank")
        .agg(F.min_by("token", F.struct(F.coalesce("n", F.lit(0)), "token")).alias("token"))
    )
    deciding = (
        words.join(filed, "token").where(F.rlike("address", F.col("pattern"))).groupBy("_url")
        .agg(F.max(F.struct("rank", F.length("name").alias("length"), "name", "verdict")).alias("_best"))
    )
    judged = look_up(pages.withColumn("_url", F.col(url_col)), deciding, "_url")
    return judged.withColumns({
        "host": host_of(url),
        "path": path_of(url),
        "rule": F.col("_best.name"),
        "rank": F.col("_best.rank"),
        "verdict": F.coalesce("_best.verdict", F.lit(default)),
    }).drop("_url", "_best")
