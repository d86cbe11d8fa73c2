"""URL rules found through their rarest literal token.

Rules and URLs are split into the same tokens: the labels of the host and the
segments of the path. A rule is indexed under the one of its tokens that the
fewest URLs contain, so a URL fetches only the rules that share that token with
it, and only those run their regular expression."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Verdict of a URL that no rule fits.
DEFAULT_VERDICT = "allow"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path. The host runs from the first ``://`` to
    the next ``/``, ``?``, ``#`` or the end; the path goes on to ``?``, ``#`` or
    the end. Null and URLs without ``://`` have both empty."""
    rest = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, rest, 1),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, rest, 2)


def _url_tokens(host: Column, path: Column) -> Column:
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("."), x))
    segments = F.transform(F.split(path, "/"), lambda x: F.concat(F.lit("/"), x))
    return F.array_distinct(F.concat(labels, segments))


def _rule_tokens(rule: str) -> list[str]:
    """Tokens that every URL of the rule has: host labels and whole segments
    without a wildcard (the text after the last ``/`` may be half a segment)."""
    host, _, path = rule.partition("/")
    whole = [f".{x}" for x in host.split(".")] + [f"/{x}" for x in path.split("/")[:-1]]
    return [x for x in whole if "*" not in x]


def _pattern(rule: str) -> str:
    """Regular expression over host and path: the host itself or a subdomain,
    then a path that starts with the rule's. ``*`` stands for any text."""
    body = ".*".join(re.escape(x) for x in rule.split("*"))
    return rf"(?s)^(?:[^/]*\.)?{body}"


def apply_url_rules(pages: DataFrame, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """One row per row of ``pages`` (page_id, url): page_id, host, path, rule, verdict.

    ``rules`` are pairs of verdict and rule, such as ``("block", "example.com/ads/")``.
    Of the rules that fit a URL the longest wins, then the first in text order.
    Without a fitting rule ``rule`` is null and the verdict is ``allow``. Equal
    URLs are judged once, so a very common one costs no more than a rare one."""
    spark = pages.sparkSession
    rules = sorted(set(rules))
    listed = spark.createDataFrame([(v, r, _pattern(r), _rule_tokens(r)) for v, r in rules],
                                   "verdict string, rule string, pattern string, tokens array<string>")
    host, path = url_parts(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    found = (parsed.select("host", "path").distinct()
             .withColumn("token", F.explode(_url_tokens(F.col("host"), F.col("path")))))

    tokens = listed.select("verdict", "rule", "pattern", F.explode("tokens").alias("token"))
    seen = found.join(tokens.select("token").distinct(), "token").groupBy("token").count()
    index = (tokens.join(seen, "token", "left").groupBy("verdict", "rule", "pattern")
             .agg(F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token")))
    matched = (found.join(index, "token")
               .where(F.expr("concat(host, path) rlike pattern"))
               .groupBy("host", "path")
               .agg(F.min_by(F.struct("rule", "verdict"),
                             F.struct(-F.length("rule"), "rule", "verdict")).alias("best")))
    return parsed.join(matched, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"))
