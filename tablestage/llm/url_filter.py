"""URL filtering: allow and block rules for sites, and a list of single URLs looked up through a Bloom filter.

The list may be far larger than memory. A blocked Bloom filter of it, whose size is bounded by a parameter, is
broadcast, and every URL is tested against the one 256-bit block its hash selects. Most URLs are cleared there and
never shuffled; only possible hits go on to a hash join with the list itself, which removes the false positives. A list
too long for the filter makes it less selective, never wrong.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablestage.llm.membership import MAX_BLOCKS, split_by_filter
from tablestage.llm.text import lower_ascii, text_or_empty

#: Query parameters that say where a visitor came from, not which page is meant.
TRACKING = r"(?:utm_[^=&]*|ref|fbclid|gclid|source)(?:=[^&]*)?"


class Rule(NamedTuple):
    """``verdict`` for a host, its subdomains, and every path that starts with ``path``."""

    host: str
    path: str
    verdict: str


def host(url: Column) -> Column:
    """The host in lower case; empty for null or a URL without ``://``."""
    return lower_ascii(F.regexp_extract(text_or_empty(url), r"(?s)^.*?://([^/?#]*)", 1))


def path(url: Column) -> Column:
    """The path, up to the query or fragment; empty for null or a URL without ``://``."""
    return F.regexp_extract(text_or_empty(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """One spelling for URLs of the same page: no scheme, ``www.``, default port, fragment, tracking or last slash."""
    name = F.regexp_replace(F.regexp_replace(host(url), r":(80|443)$", ""), r"^www\.", "")
    query = F.regexp_extract(text_or_empty(url), r"(?s)^.*?://[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(f"^{TRACKING}$")))
    tail = F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise("")
    return F.concat(name, F.regexp_replace(path(url), r"/+$", ""), tail)


def matching_rule(name: Column, where: Column, rules: Sequence[Rule]) -> Column:
    """A struct of the longest fitting rule's text and verdict, null where none fits."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((name == rule.host) | name.endswith("." + rule.host)) & where.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def listed(urls: DataFrame, key: str, listing: DataFrame, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """``urls`` with the boolean ``listed``: whether the text in column ``key`` is in the one column of ``listing``.

    Rows and other columns of ``urls`` are kept as they are; a column ``listed`` is replaced. Null is never listed; nulls and repeats in the listing
    do not matter.
    """
    urls = urls.drop("listed")
    keys = listing.toDF("listed_key").dropna().distinct()
    clear, hits = split_by_filter(urls, key, keys, max_blocks)
    checked = hits.join(keys, hits[key] == keys["listed_key"], "left")
    found = checked.select(*urls.columns, F.col("listed_key").isNotNull().alias("listed"))
    return clear.withColumn("listed", F.lit(False)).union(found)


def url_verdicts(pages: DataFrame, blocked: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages(page_id, url)``.

    The longest fitting rule decides. Where none fits, a URL is blocked exactly if its canonical form
    is in the one column of ``blocked``. A null or malformed URL fits no rule and is allowed. Repeated rows are kept.
    """
    url = F.col("url")
    named = pages.select("page_id", host(url).alias("host"), path(url).alias("path"), canonical_url(url).alias("canonical"))
    judged = listed(named, "canonical", blocked).withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    fallback = F.when(F.col("listed"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", fallback).alias("verdict"), "listed")
