"""Judging URLs by host rules and by a list of canonical URLs.

A blocked Bloom filter of the list lets most URLs pass without a shuffle; possible hits reach the exact join that removes false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odoframe.llm.bloom import split_by_list


def url_host(url: Column) -> Column:
    """Lower-cased text between the first ``://`` and the next ``/``, ``?``, ``#`` or the end; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Text from the end of the host to the next ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling for the addresses of a page: host without ``www.`` or default port, path
    without a closing slash, sorted parameters without tracking ones, no scheme, no fragment.
    Null for null and for text without ``://``."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda x: (x != "") & ~x.rlike(r"^(utm_[a-z]+|ref|fbclid|gclid)(=|$)")))
    host = F.regexp_replace(url_host(url), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(url_path(url), r"/$", "")
    return F.when(url.contains("://"), F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise("")))


def match_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule (verdict, host, path) that fits, as a struct of ``rule`` and ``verdict``, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, on, below in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == on) | host.endswith(f".{on}")) & path.startswith(below)
        found = F.when(fits, F.struct(F.lit(on + below).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def flag_listed(pages: DataFrame, listed: DataFrame, *, url_col: str = "url", listed_col: str = "url") -> DataFrame:
    """Returns ``pages`` with ``is_listed``: whether the canonical form of the URL is on the list.

    ``listed`` holds URLs in any spelling; repeats and nulls don't matter.  A null URL
    isn't listed.  An input column named ``is_listed`` is replaced.
    """
    pages = pages.drop("is_listed")
    names = listed.select(canonical_url(F.col(listed_col)).alias("_listed")).where("_listed is not null").distinct()
    passed, possible = split_by_list(pages.withColumn("_canonical", canonical_url(F.col(url_col))), F.col("_canonical"), names, "_listed")
    hits = possible.join(names, F.col("_canonical") == F.col("_listed"), "left")
    return passed.select(*pages.columns, F.lit(False).alias("is_listed")).unionByName(hits.select(*pages.columns, F.col("_listed").isNotNull().alias("is_listed")))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], listed: DataFrame, *, url_col: str = "url") -> DataFrame:
    """Returns ``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    A rule fits its host and all subdomains if the path starts with the rule's path;
    the longest decides.  Where none fits, listed URLs are blocked and others allowed.
    Null URLs and text without ``://`` have an empty host and path and are allowed.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    ruled = F.struct(url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    return (
        flag_listed(pages, listed, url_col=url_col).withColumn("_at", ruled)
        .withColumn("_rule", match_rule(F.col("_at.host"), F.col("_at.path"), rules))
        .select(*pages.columns, "_at.host", "_at.path", "_rule.rule",
                F.coalesce("_rule.verdict", F.when(F.col("is_listed"), "block").otherwise("allow")).alias("verdict"))
    )
