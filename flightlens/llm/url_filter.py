"""Allow or block pages by URL: path rules first, then a list of blocked canonical URLs.

The list is probed in two steps. A blocked Bloom filter (one 64-bit word per key, four bits of it set) has a fixed
number of words, so it can be broadcast however long the list grows; a longer list only lets more URLs through to the
second step. That step joins the possible hits with the list itself, which removes every false positive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FILTER_WORDS = 1 << 17  # the broadcast filter has at most this many (word number, bits) rows: about 2 MB


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; empty without ``://``."""
    rest = F.substring_index(url, "://", 1)
    after = F.when(F.instr(url, "://") > 0, F.substr(url, F.char_length(rest) + 4)).otherwise(F.lit(""))
    return F.coalesce(F.translate(F.regexp_extract(after, r"\A([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    rest = F.substring_index(url, "://", 1)
    after = F.when(F.instr(url, "://") > 0, F.substr(url, F.char_length(rest) + 4)).otherwise(F.lit(""))
    return F.coalesce(F.regexp_extract(after, r"\A[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(host: Column, path: Column) -> Column:
    """One spelling per page: no ``www.``, default port, trailing slash, query or fragment. Empty without a host."""
    bare = F.regexp_replace(F.regexp_replace(host, r"\Awww\.", ""), r":(80|443)\z", "")
    return F.when(host == "", F.lit("")).otherwise(F.concat(bare, F.regexp_replace(path, r"/+\z", "")))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest (host, path, verdict) rule whose host is this host or a parent domain and whose path begins this path."""
    rule = F.lit(None).cast("struct<rule:string,verdict:string>")
    for domain, prefix, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(prefix)
        rule = F.when(fits, F.struct(F.lit(domain + prefix).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(rule)
    return rule


def _place(key: Column, words: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(words))


def _bits(key: Column) -> Column:
    h = F.xxhash64(key, F.lit("bits"))
    mask = F.lit(0).cast("long")
    for i in range(4):
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(h, 6 * i).bitwiseAND(63).cast("int")))
    return mask


def bloom_words(listed: DataFrame, words: int = FILTER_WORDS) -> DataFrame:
    """The blocked Bloom filter of column ``listed_url``: (word, bits), at most ``words`` rows."""
    return listed.groupBy(_place(F.col("listed_url"), words).alias("word")).agg(F.bit_or(_bits(F.col("listed_url"))).alias("bits"))


def filter_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str, str]] = (), words: int = FILTER_WORDS) -> DataFrame:
    """One row per row of ``pages`` (page_id, url): page_id, host, path, rule, verdict, listed.

    ``listed`` has a column ``url`` of canonical URLs (see ``canonical``); nulls, empty strings and repeats in it do
    not matter. The longest rule decides; without one, listed pages are blocked and all others allowed. A null or
    malformed URL has an empty host and path, fits no listed URL and is allowed. Other columns are ignored.
    """
    block = listed.select(F.col("url").alias("listed_url")).where(F.col("listed_url") != "").distinct()
    seen = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    seen = seen.withColumn("address", canonical(F.col("host"), F.col("path"))).withColumn("hit", matching_rule(F.col("host"), F.col("path"), rules))
    probed = seen.join(F.broadcast(bloom_words(block, words)), _place(F.col("address"), words) == F.col("word"), "left")
    possible = F.coalesce(F.col("bits").bitwiseAND(_bits(F.col("address"))) == _bits(F.col("address")), F.lit(False))
    # Pages that cannot be listed get a null key of their own, so they spread evenly over the join's partitions.
    key = F.when(possible, F.col("address")).otherwise(F.concat(F.lit("\n"), F.col("page_id").cast("string")))
    joined = probed.withColumn("key", key).join(block, F.col("key") == F.col("listed_url"), "left")
    is_listed = F.col("listed_url").isNotNull()
    verdict = F.coalesce(F.col("hit.verdict"), F.when(is_listed, F.lit("block")).otherwise(F.lit("allow")))
    return joined.select("page_id", "host", "path", F.col("hit.rule").alias("rule"), verdict.alias("verdict"), is_listed.alias("listed"))
