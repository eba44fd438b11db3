"""URL verdicts from host rules and a large list of blocked URLs.

The longest fitting rule decides. Where no rule fits, a URL is blocked when its canonical form is
on the list. A blocked Bloom filter of the list, small enough to send to every task, passes the few
URLs that may be listed to an exact join, which removes its false positives. All work is done by
built-in functions.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.session import stored

#: Words of 64 bits in a block. Each URL sets one bit in every word of its block.
WORDS = 4
#: Bits of the filter for each listed URL, and the most blocks: the filter then holds 4 MB. A longer
#: list makes more false positives, never wrong verdicts.
URL_BITS = 16
MAX_BLOCKS = 1 << 17

TRACKING = ("utm_source", "utm_medium", "utm_campaign", "utm_term", "utm_content", "gclid", "fbclid", "ref")

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Fits ``host`` and its subdomains where the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical(url: Column) -> Column:
    """One form for URLs of the same page: no scheme, default port, fragment, closing slash or
    tracking parameters, and the other parameters in order."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.filter(F.split(query, "&"), lambda x: (x != "") & ~F.substring_index(x, "=", 1).isin(*TRACKING))
    return F.concat_ws(
        "?", F.concat(F.regexp_replace(host_of(url), ":(80|443)$", ""), F.regexp_replace(path_of(url), "/+$", "")),
        F.when(F.size(kept) > 0, F.array_join(F.array_sort(kept), "&")),
    )


def _rule(rules: tuple[Rule, ...]) -> Column:
    """The longest fitting rule as (rule, verdict), or null."""
    cases = []
    for rule in sorted(rules, key=lambda x: -len(x.host + x.path)):
        fits = (F.col("host") == rule.host) | F.endswith("host", F.lit("." + rule.host))
        answer = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        cases.append(F.when(fits & F.startswith("path", F.lit(rule.path)), answer))
    return F.coalesce(*cases)


def _block(key: str, blocks: int) -> Column:
    return F.xxhash64(key).bitwiseAND(F.lit(blocks - 1))


def _bit(key: str, word: int) -> Column:
    """The bit that a URL sets in one word of its block; the block comes from lower bits of the hash."""
    place = F.shiftrightunsigned(F.xxhash64(key), 20 + 6 * word).bitwiseAND(F.lit(63)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def bloom_blocks(listed: DataFrame, blocks: int) -> DataFrame:
    """The filter of ``listed`` (key): one row for each block with bits, ``block, w0, w1, ...``."""
    words = [F.bit_or(_bit("key", word)).alias(f"w{word}") for word in range(WORDS)]
    return listed.groupBy(_block("key", blocks).alias("block")).agg(*words)


def judge_urls(pages: DataFrame, listed: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """One row per row of ``pages`` (page_id, url): ``page_id, host, path, rule, verdict``.

    ``listed`` (url) holds the URLs to block; nulls in it count for nothing. A null URL or one
    without ``://`` has an empty host and path, fits no rule and is never listed."""
    keys = stored(
        listed.where(F.contains("url", F.lit("://"))).select(canonical(F.col("url")).alias("key")).distinct()
    )
    wanted = keys.count() * URL_BITS // (64 * WORDS)
    blocks = min(MAX_BLOCKS, 1 << wanted.bit_length())
    judged = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = judged.withColumn("own", _rule(rules)).withColumn(
        "key", F.when(F.col("own").isNull() & F.contains("url", F.lit("://")), canonical(F.col("url")))
    )
    hit = reduce(Column.__and__, [F.col(f"w{word}").bitwiseAND(_bit("key", word)) != 0 for word in range(WORDS)])
    probed = stored(
        judged.withColumn("block", _block("key", blocks)).join(F.broadcast(bloom_blocks(keys, blocks)), "block", "left")
        .select("page_id", "host", "path", "own", F.when(hit, F.col("key")).alias("key"))
    )
    free = probed.where("key is null").withColumn("listed", F.lit(False))
    maybe = probed.where("key is not null").join(keys.withColumnRenamed("key", "on_list"), F.col("key") == F.col("on_list"), "left")
    every = free.unionByName(maybe.withColumn("listed", F.col("on_list").isNotNull()).drop("on_list"))
    verdict = F.coalesce("own.verdict", F.when(F.col("listed"), "block").otherwise("allow"))
    return every.select("page_id", "host", "path", F.col("own.rule").alias("rule"), verdict.alias("verdict"))
