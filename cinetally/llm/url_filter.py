"""Filtering of web addresses by rules and by a list of unwanted addresses.

An address counts in canonical form: its host in lower case and its path,
without scheme, query and fragment. A rule names a host and a path; it holds for
the host and its subdomains, and for all paths that start with its own. A listed
address is a rule for that address alone.

For every address, all rules that could hold are looked up: each end of the host
at a dot, with each beginning of the path that is as long as some rule's. A
blocked Bloom filter of all rules rules out most of these without a shuffle.
Every key sets its bits in one 64-bit block, so a lookup reads one row of the
filter. The filter has a fixed largest size; what it lets through by mistake is
removed by an exact join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.sources.tables import stored_copy

KEYS_PER_BLOCK = 4  # 16 bits a key, as long as the filter has not reached its largest size
MOST_BLOCKS = 1 << 20  # 8 MB of filter
KEY_BITS = 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def key_of(host: Column, path: Column, exact: Column) -> Column:
    return F.xxhash64(host, path, exact)


def key_block(key: Column, blocks: int) -> Column:
    return F.pmod(key, F.lit(blocks))


def key_bits(key: Column) -> Column:
    """The bits that a key sets in its block, taken from a second hash."""
    spread, bits = F.xxhash64(F.lit(1), key), F.lit(0).cast("long")
    for i in range(KEY_BITS):
        place = F.shiftrightunsigned(spread, 6 * i).bitwiseAND(63).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return bits


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """``block`` and ``bits`` of a blocked Bloom filter of the column ``key``; at most ``blocks`` rows."""
    return keys.groupBy(key_block(F.col("key"), blocks).alias("block")).agg(F.bit_or(key_bits(F.col("key"))).alias("bits"))


def judge_urls(pages: DataFrame, rules: DataFrame, listed: DataFrame | None = None, url_column: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    ``rules`` has ``host``, ``path`` and ``verdict``. Of the rules that hold for
    an address the longest decides (host and path together, then the host).
    ``rule`` is its host and path. Where no rule holds, ``rule`` is NULL and the
    address is blocked if it is in ``listed`` (``host``, ``path``), else allowed.

    Rules and listed addresses with a NULL host or path hold for nothing; of rules
    that repeat a host and path, the one whose verdict sorts first counts. An
    address that is NULL or has no ``://`` has an empty host and path. Repeated
    rows are kept. Columns of ``pages`` with the names of the four results are
    replaced.
    """
    given = rules.select("host", "path", "verdict", F.lit(False).alias("exact"))
    if listed is not None:
        given = given.unionAll(listed.select("host", "path", F.lit("block"), F.lit(True)))
    given = given.dropna(subset=["host", "path"]).groupBy("host", "path", "exact").agg(F.min("verdict").alias("verdict"))
    given = stored_copy(given.withColumn("key", key_of(F.col("host"), F.col("path"), F.col("exact"))), "url-rules")
    blocks = min(MOST_BLOCKS, max(1, given.count() // KEYS_PER_BLOCK))
    # Both are bounded by the longest path and the longest host of a rule.
    lengths, most_labels = given.where("NOT exact").agg(
        F.sort_array(F.collect_set(F.length("path"))), F.coalesce(F.max(F.size(F.split("host", r"\.", -1))), F.lit(1))
    ).first()

    named = pages.withColumns({"host": url_host(F.col(url_column)), "path": url_path(F.col(url_column))})
    addresses = named.select("host", "path").distinct()
    labels = F.split("host", r"\.", -1)
    hosts = F.transform(F.sequence(F.greatest(F.lit(1), F.size(labels) - most_labels + 1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(
        F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n)
    )
    held = F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.struct(h.alias("host"), p.alias("path"), F.lit(False).alias("exact")))))
    own = F.array(F.struct(F.col("host"), F.col("path"), F.lit(True).alias("exact")))
    candidates = (
        addresses.select("host", "path", F.explode(F.concat(held, own)).alias("rule"))
        .withColumn("key", key_of(F.col("rule.host"), F.col("rule.path"), F.col("rule.exact")))
    )
    possible = (
        candidates.withColumn("block", key_block(F.col("key"), blocks)).join(F.broadcast(bloom_filter(given, blocks)), "block")
        .where(F.col("bits").bitwiseAND(key_bits(F.col("key"))) == key_bits(F.col("key"))).select("host", "path", "rule")
    )
    exact = given.select(F.struct("host", "path", "exact").alias("rule"), "verdict")
    # A listed address only decides where no rule holds.
    order = F.struct(~F.col("rule.exact"), F.length("rule.host") + F.length("rule.path"), F.length("rule.host"))
    decided = possible.join(exact, "rule").groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), order).alias("by"))
    decided = decided.select(
        "host", "path", F.when(~F.col("by.rule.exact"), F.concat("by.rule.host", "by.rule.path")).alias("rule"), "by.verdict"
    )
    return named.drop("rule", "verdict").join(decided, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit("allow")))


def copied_addresses(pages: DataFrame) -> DataFrame:
    """``host`` and ``path`` of the addresses in ``pages`` (``page_id``, ``url``, ``html``) that only hold copies.

    Of the pages with the same contents the one with the smallest id is the
    original, one without an id only if all are. Pages without contents or
    without a host do not count.
    """
    pages = pages.where("html <> ''").select(
        F.struct(F.col("page_id").isNull(), "page_id").alias("order"), F.sha2("html", 256).alias("digest"),
        url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
    ).where("host <> ''")
    originals = pages.groupBy("digest").agg(F.min_by(F.struct("host", "path"), "order").alias("first")).select("first.*")
    return pages.select("host", "path").distinct().join(originals, ["host", "path"], "left_anti")
