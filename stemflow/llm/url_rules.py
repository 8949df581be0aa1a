"""Judge URLs by a list of hosts and paths, through a filter that spares most of them the lookup.

Listed URLs are stored in canonical form. The filter is a blocked Bloom
filter: each entry sets its bits within one 64-bit block, so a single read
decides. URLs without a possible entry are done; for the others a hash join
with the list keeps true hits and drops false ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENTRIES_PER_BLOCK = 4     # about 16 bits per listed URL
MAX_BLOCKS = 1 << 20      # 8 MB; a longer list only raises the share of false hits to join away
BITS_PER_ENTRY = 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host mark."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _bits(key: Column) -> Column:
    """The bits an entry sets in its block."""
    draw, bits = F.xxhash64(key, F.lit("bits")), F.lit(0).cast("long")
    for k in range(BITS_PER_ENTRY):
        bit = F.shiftrightunsigned(draw, 6 * k).bitwiseAND(63).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return bits


def bloom_filter(rules: DataFrame, blocks: int) -> DataFrame:
    """One row with ``filter``, the blocks in order, for the keys ``host`` + ``path`` of ``rules``."""
    key = F.concat("host", "path")
    filled = rules.groupBy(_block(key, blocks).alias("block")).agg(F.bit_or(_bits(key)).alias("bits"))
    every = rules.sparkSession.range(blocks).select(F.col("id").cast("int").alias("block"))
    dense = every.join(filled, "block", "left").select("block", F.coalesce("bits", F.lit(0)).alias("bits"))
    return dense.agg(F.array_sort(F.collect_list(F.struct("block", "bits"))).alias("b")).select(
        F.col("b.bits").alias("filter"))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               unlisted: str = "allow") -> DataFrame:
    """One row per input row: ``id_col``, ``host``, ``path``, ``rule``, ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains if the URL's path starts with its own; the longest wins,
    then the one with the longer host. ``rule`` is its host and path. URLs
    that no rule fits get a null ``rule`` and the verdict ``unlisted``.

    Null URLs and those without ``://`` have an empty host and path. Rules
    repeated in the list count once, the smaller verdict holding; rules with
    nulls fit nothing. Other columns are ignored, whatever their names.
    """
    rules = (rules.select("host", "path", "verdict").where("host is not null and path is not null")
             .groupBy("host", "path").agg(F.min("verdict").alias("verdict")))
    # a path prefix is only worth a look if some rule's path is as long
    shape = rules.agg(F.count(F.lit(1)).alias("n"), F.collect_set(F.length("path")).alias("lengths")).first()
    blocks = min(MAX_BLOCKS, max(1, shape["n"] // ENTRIES_PER_BLOCK + 1))
    urls = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"),
                        url_path(F.col(url_col)).alias("path"))

    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.filter(F.array(*[F.lit(n) for n in sorted(shape["lengths"])]).cast("array<int>"),
                       lambda n: n <= F.length("path"))
    keys = F.flatten(F.transform(hosts, lambda host: F.transform(lengths, lambda n: F.struct(
        host.alias("rule_host"), F.substring(F.col("path"), F.lit(1), n).alias("rule_path")))))
    blocks_of = bloom_filter(rules, blocks).scalar()

    def possible(key: Column) -> Column:
        whole = F.concat(key["rule_host"], key["rule_path"])
        bits = _bits(whole)
        return F.get(F.col("filter"), _block(whole, blocks)).bitwiseAND(bits) == bits

    hits = (urls.select("host", "path", keys.alias("keys"), blocks_of.alias("filter"))
            .select("host", "path", F.explode(F.filter("keys", possible)).alias("key"))
            .select("host", "path", "key.*").distinct())
    listed = rules.toDF("rule_host", "rule_path", "verdict")
    best = (hits.join(listed, ["rule_host", "rule_path"])
            .groupBy("host", "path").agg(F.max(F.struct(
                F.length(F.concat("rule_host", "rule_path")), F.length("rule_host"),
                F.concat("rule_host", "rule_path").alias("rule"), "verdict")).alias("best")))
    return (urls.join(best, ["host", "path"], "left")
            .select(id_col, "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(unlisted)).alias("verdict")))
