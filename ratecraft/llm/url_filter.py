"""Blocks listed URLs: a blocked Bloom filter picks possible hits, an exact join decides them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Listed URLs per 64-bit word of the filter, and its most words. A longer list fills the filter more: more rows reach the exact join, with the same result.
WORD_URLS, MOST_WORDS = 5, 1 << 20
#: Bits that a URL sets in its word.
URL_BITS = 4


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; without ``://`` empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical(url: Column) -> Column:
    """Host and path without scheme, ``www.``, port, query, fragment and closing slashes; null without a host."""
    host = F.regexp_replace(host_of(url), r"^www\.|:[0-9]*$", "")
    return F.when(host != "", F.concat(host, F.regexp_replace(path_of(url), "/+$", "")))


def rule_of(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The (host, path, verdict) rule that fits the URL with the longest text, as a struct of rule and verdict; null if none fits.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    fits = lambda h, p: ((host == h) | host.endswith("." + h)) & path.startswith(p)
    ordered = sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))
    return F.coalesce(*(F.when(fits(h, p), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))) for h, p, v in ordered))


def _mask(hashed: Column) -> Column:
    """A word with the bits that a URL sets, taken from the low bits of its hash."""
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(hashed, 6 * i).bitwiseAND(63).cast("int")) for i in range(URL_BITS)]
    return reduce(Column.bitwiseOR, bits)


def listed_urls(pages: DataFrame, listed: DataFrame, *, url_column: str = "url") -> DataFrame:
    """All rows of ``pages`` with ``listed`` (boolean): whether the canonical URL is in the ``url`` column of ``listed``.

    The filter has one word for each group of listed URLs and is small enough
    to send to every task whatever the list's length; only rows it lets pass
    are shuffled. Null URLs and URLs without a host are never listed. Repeated
    rows stay; a column ``listed`` of ``pages`` is replaced.
    """
    urls = listed.select(canonical(F.col("url")).alias("_canonical")).where("_canonical is not null").distinct()
    words = max(1, min(MOST_WORDS, urls.count() // WORD_URLS))
    hashed = F.xxhash64("_canonical")
    word = F.pmod(F.shiftright(hashed, 6 * URL_BITS), F.lit(words))
    bloom = urls.groupBy(word.alias("_word")).agg(F.bit_or(_mask(hashed)).alias("_bits"))
    pages = pages.drop("listed").withColumn("_canonical", canonical(F.col(url_column)))
    probed = pages.withColumn("_word", word).join(F.broadcast(bloom), "_word", "left")
    mask = _mask(hashed)
    possible = F.coalesce(F.col("_bits").bitwiseAND(mask) == mask, F.lit(False)) & F.col("_canonical").isNotNull()
    hits = probed.where(possible).join(urls.withColumn("listed", F.lit(True)), "_canonical", "left").withColumn("listed", F.coalesce("listed", F.lit(False)))
    return hits.unionByName(probed.where(~possible).withColumn("listed", F.lit(False))).drop("_canonical", "_word", "_bits")
