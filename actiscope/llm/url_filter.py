"""URL filtering with pattern rules that are found by their rarest literal token.

A rule names a host and a path, such as ``example.net/en/``, and blocks or allows.
Trying every rule's pattern on every URL does not scale, so each rule is filed under
one literal token that a matching URL must contain: of its host labels and whole path
segments, the one that the fewest URLs have. The tokens of a URL then fetch the few
rules filed under them, and only those run as regular expressions. Everything is a
built-in Spark expression.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """Block or allow a host, its subdomains, and on them every path that begins with ``path``."""

    verdict: str
    host: str
    path: str = "/"


#: Sites that are known to be unwanted, and parts of sites judged otherwise.
RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(host: Column, path: Column) -> Column:
    """Host labels, and path segments closed by a slash, told apart by a prefix."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("h:"), x))
    segments = F.transform(F.split(F.regexp_replace(path, r"[^/]*\z", ""), "/"), lambda x: F.concat(F.lit("p:"), x))
    return F.array_distinct(F.filter(F.concat(labels, segments), lambda x: F.length(x) > 2))


def _rule_table(spark: SparkSession, rules: tuple[UrlRule, ...] | DataFrame) -> DataFrame:
    if isinstance(rules, DataFrame):
        host, path = F.translate("host", UPPER, LOWER), F.coalesce("path", F.lit("/"))
        quoted = F.replace(F.concat(host, path), F.lit(r"\E"), F.lit(r"\E\\E\Q"))
        pattern = F.concat(F.lit(r"(?s)\A(?:[^/]*\.)?\Q"), quoted, F.lit(r"\E"))
        return rules.select(
            F.concat(host, path).alias("rule"), "verdict", host.alias("host"), path.alias("path"), pattern.alias("pattern")
        ).where("host > '' AND verdict IS NOT NULL")
    rows = [
        F.struct(
            F.lit(r.host + r.path).alias("rule"),
            F.lit(r.verdict).alias("verdict"),
            F.lit(r.host).alias("host"),
            F.lit(r.path).alias("path"),
            F.lit(r"(?s)\A(?:[^/]*\.)?" + re.escape(r.host + r.path)).alias("pattern"),
        )
        for r in rules
    ]
    return spark.range(1).select(F.inline(F.array(*rows)))


def filter_urls(
    pages: DataFrame, url: str = "url", rules: tuple[UrlRule, ...] | DataFrame = RULES, otherwise: str = "allow"
) -> DataFrame:
    """Every row of ``pages`` with ``host``, ``path``, the ``rule`` that decided and its ``verdict``.

    Of several rules that fit, the longest wins (then the one with the longer host). A
    URL that no rule fits, a null URL and one without ``://`` get a null rule and the
    verdict ``otherwise``. Repeated rows stay; columns of ``pages`` that have the names
    of the four new ones are replaced.

    A long list of rules is best given as a table of ``verdict, host, path``, which Spark joins like
    any other. A null path means the whole host; rows without host or verdict are no rules.
    """
    spark = pages.sparkSession
    new = ("host", "path", "rule", "verdict")
    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in new]
    link = F.col(f"`{url}`")
    if not isinstance(rules, DataFrame) and not rules:
        return pages.select(
            *kept, url_host(link).alias("host"), url_path(link).alias("path"),
            F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"),
        )
    # One row for each distinct URL: its tokens look up rules, however often it occurs.
    urls = pages.where(link.contains("://")).groupBy(link.alias("_url")).agg(F.count(F.lit(1)).alias("_n"))
    urls = urls.select("_url", "_n", url_host(F.col("_url")).alias("_host"), url_path(F.col("_url")).alias("_path"))
    url_tokens = urls.select("*", F.explode(_tokens(F.col("_host"), F.col("_path"))).alias("token"))

    table = _rule_table(spark, rules)
    rule_tokens = table.select("*", F.explode(_tokens(F.col("host"), F.col("path"))).alias("token"))
    usage = (
        url_tokens.join(rule_tokens.select("token").distinct(), "token", "left_semi")
        .groupBy("token").agg(F.sum("_n").alias("urls"))
    )
    rarest = F.min_by("token", F.struct(F.coalesce("urls", F.lit(0)), "token"))
    index = rule_tokens.join(usage, "token", "left").groupBy("rule", "verdict", "host", "pattern").agg(
        rarest.alias("token")
    )

    best = F.struct(F.length("rule").alias("size"), F.length("host").alias("host_size"), "rule", "verdict")
    decided = (
        url_tokens.join(index, "token")
        .where(F.regexp_like(F.concat("_host", "_path"), F.col("pattern")))
        .groupBy("_url").agg(F.max(best).alias("_best"))
    )
    return pages.join(decided, link == F.col("_url"), "left").select(
        *kept,
        url_host(link).alias("host"),
        url_path(link).alias("path"),
        F.col("_best.rule").alias("rule"),
        F.coalesce("_best.verdict", F.lit(otherwise)).alias("verdict"),
    )


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict")
