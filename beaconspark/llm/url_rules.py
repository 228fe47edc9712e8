"""URL filters: each rule is filed under its rarest word, and a URL only meets the rules of its own words."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULE_SCHEMA = "rule string, pattern string, literal string, verdict string, rank int"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SPLIT = "[^0-9A-Za-z]+"

# Host and path prefixes with their verdicts.
ADDRESS_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
                 ("net/es/", "block"), ("net/fr/", "block")]
# Patterns of advertising and spam hosts, each with a text that every match contains.
PATTERN_RULES = [(r"^[^/]*\bads-track\.", "ads-track."), (r"^[^/]*\bcheap-pills\.", "cheap-pills."),
                 (r"^[^/]*\b(?:online-)?casino\.", ".casino."), (r"^[^/]*\bfree-prizes\.", "free-prizes.")]


def address_rule(address: str, verdict: str) -> tuple:
    """A rule for a host with its subdomains and a path prefix; longer ones outrank shorter ones."""
    return (address, rf"^(?:[^/]*\.)?{re.escape(address)}", address, verdict, len(address))


def pattern_rule(pattern: str, literal: str, verdict: str = "block") -> tuple:
    """A regular expression over host and path that only speaks where no address rule fits.

    ``literal`` is a text that every match contains; its words must be whole words of the URL.
    """
    return (pattern, pattern, literal, verdict, 0)


def with_address(pages: DataFrame) -> DataFrame:
    """Add host and path; both are empty for a null URL and one without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    return pages.withColumns({"host": F.translate(F.regexp_extract(url, parts, 1), _UPPER, _LOWER),
                              "path": F.regexp_extract(url, parts, 2)})


def _tokens(address: Column) -> Column:
    return F.array_distinct(F.split(address, _SPLIT))


def _index(rules: DataFrame, addresses: DataFrame) -> DataFrame:
    """Each rule once, beside the word of its literal that the fewest addresses hold.

    The last word counts only if the literal goes on after it, since a longer
    word may stand there in a URL. A rule without a whole word is filed under
    the empty word, which every address has.
    """
    whole = F.regexp_replace("literal", "[0-9A-Za-z]+$", "")
    held = rules.withColumn("token", F.explode(F.array_distinct(F.array_append(
        F.array_remove(F.split(whole, _SPLIT), ""), F.lit("")))))
    counts = addresses.select(F.explode(_tokens(F.concat("host", "path"))).alias("token")).join(
        held.select("token").distinct(), "token", "left_semi").groupBy("token").count()
    weight = F.when(F.col("token") == "", F.lit(2**62)).otherwise(F.coalesce("count", F.lit(0)))
    return held.join(counts, "token", "left").groupBy(*rules.columns).agg(F.min_by("token", F.struct(weight, "token")).alias("token"))


def judge_urls(pages: DataFrame, rules: Iterable[tuple]) -> DataFrame:
    """``page_id`` and ``url`` of every row with host, path, the rule that decided and the verdict.

    The fitting rule with the highest rank wins (equal ranks: the first by
    text); a URL that no rule fits is allowed. Equal URLs are judged once.
    """
    spark = pages.sparkSession
    parsed = with_address(pages.select("page_id", "url"))
    addresses = parsed.select("host", "path").distinct()
    index = _index(spark.createDataFrame(list(rules), RULE_SCHEMA), addresses)
    address = F.concat("host", "path")
    candidates = addresses.withColumn("token", F.explode(F.array_union(_tokens(address), F.array(F.lit(""))))).join(index, "token")
    fitting = candidates.where(F.regexp_like(address, F.col("pattern")))
    best = fitting.groupBy("host", "path").agg(F.min(F.struct(
        (-F.col("rank")).alias("order"), "rule", "verdict")).alias("best"))
    return parsed.join(best, ["host", "path"], "left").select(
        *parsed.columns, F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit("allow")).alias("verdict"), (F.col("best.order") < 0).alias("by_address"))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL."""
    rules = [address_rule(*r) for r in ADDRESS_RULES] + [pattern_rule(*r) for r in PATTERN_RULES]
    judged = judge_urls(spark.read.parquet(f"{root.rstrip('/')}/pages.parquet"), rules)
    return judged.select("page_id", "host", "path", F.when(F.col("by_address"), F.col("rule")).alias("rule"), "verdict",
                         F.when(~F.col("by_address"), F.col("rule")).alias("pattern"))
