"""URL filter: path rules, and decisions that carry over to redirects and aliases.

A rule names a host and a path. It fits its host and every subdomain, for paths
that start with its own; the longest fitting rule wins. Addresses without a rule
follow the other addresses of the same page: redirects, canonical links and
plain spelling variants join them to groups, and a group with a blocked address
is blocked unless a rule allows the address itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.llm.components import connected_components
from bankpulse.sources.tables import read_table

RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
_TRACKING = "(?i)(?:^|&)(?:utm_[a-z]+|gclid|fbclid)=[^&]*"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """Host with A-Z lower-cased; empty without a scheme."""
    return F.coalesce(_ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """Path up to the query or fragment; empty without a scheme."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule as a struct (rule, verdict), or null."""
    choice = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit(slash + start))
        choice = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(choice)
    return choice


def page_address(url: Column) -> Column:
    """One spelling for the variants of a page's address.

    Leaves out the scheme, a leading ``www.`` or ``m.``, the fragment, a trailing
    slash and ``.html``. The query tells pages apart, but for parameters that only
    say where a visitor came from.
    """
    host = F.regexp_replace(host_of(url), r"^(?:www|m)\.", "")
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), _TRACKING, "")
    query = F.regexp_replace(query, "^&+|&+$", "")
    path = F.regexp_replace(path_of(url), r"(?:/|\.html)$", "")
    return F.when(host != "", F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def resolve(page: str, target: str) -> str | None:
    """The absolute address that a link in a page leads to; None if it is no valid address."""
    try:
        return urljoin(page, unescape(target))
    except ValueError:
        return None


def _resolved(links: DataFrame) -> DataFrame:
    """(address, url, target) with each target resolved against its page: (address, target)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            targets = [resolve(*pair) for pair in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(targets, pa.string())], names=["address", "target"])

    return links.mapInArrow(run, "address long, target string")


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Judge every page: (key, host, path, rule, verdict, decided_by).

    ``decided_by`` is ``rule``, ``alias`` (blocked with its group) or ``default``
    (allowed: nothing speaks against it). Links from one address to another come
    from canonical links and refresh redirects in the page, whose targets may be
    relative to the page's URL (a ``<base>`` element is not read). Null or scheme-less
    URLs have no host, fit no rule and are allowed. Repeated rows are judged
    alike and stay; other columns are not read.
    """
    judged = pages.select(key, F.col(url).alias("url"), F.col(html).alias("html"))
    judged = judged.select(
        key,
        "url",
        host_of(F.col("url")).alias("host"),
        path_of(F.col("url")).alias("path"),
        F.xxhash64(page_address(F.col("url"))).alias("address"),
        F.array(F.regexp_extract("html", _CANONICAL, 1), F.regexp_extract("html", _REFRESH, 1)).alias("targets"),
    ).withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))

    links = _resolved(judged.filter("host <> ''").select("address", "url", F.explode("targets").alias("target")).filter("target <> ''"))
    links = links.select(F.col("address").alias("a"), F.xxhash64(page_address(F.col("target"))).alias("b"), "target")
    groups = connected_components(links.filter(host_of(F.col("target")) != "").select("a", "b"))

    blocked = judged.filter("fit.verdict = 'block' AND host <> ''").select(F.col("address").alias("node")).distinct()
    blocked = blocked.join(groups, "node", "left").select(F.coalesce("component", "node").alias("component")).distinct()
    members = blocked.join(groups, "component", "left").select(F.coalesce("node", "component").alias("address")).distinct()
    result = judged.join(members.withColumn("alias_blocked", F.lit(True)), "address", "left")
    by_alias = F.coalesce("alias_blocked", F.lit(False)) & (F.col("host") != "")
    return result.select(
        key,
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(by_alias, "block").otherwise("allow")).alias("verdict"),
        F.when(F.col("fit").isNotNull(), "rule").when(by_alias, "alias").otherwise("default").alias("decided_by"),
    )


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page."""
    return filter_urls(read_table(spark, data_dir, "pages"))
