"""Judge URLs by rules, and by a cascade of Bloom filters for listed hosts.

A Bloom filter of the listed hosts also accepts some hosts that are not listed.  As
all hosts of the corpus are known, the next filter holds just those false positives,
the one after it the listed hosts that the second accepts in error, and so on until
none is left.  The number of the first filter that rejects a host tells whether it is
listed, exactly, for every host of the corpus.

Filters are bitmaps of 4 KB in shards of bounded load.  The table of filters is small
and Spark broadcasts it when its size allows, so pages need no join on hosts.

A null URL, or one without ``://``, has an empty host and path and is allowed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanfunnel.llm.common import read_table, stage

BITS = 8 * 4096  # of one bitmap as Spark's bitmap functions build it
PROBES = 4
HOSTS_PER_SHARD = 2500  # about 13 bits a host: one in 200 accepted in error
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)

# Parts of host names that stand for spam, advertising, gambling, pills and adult content.
UNWANTED_TERMS = ("ads", "adult", "bets", "casino", "pills", "porn", "poker", "spam", "tracker")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path, both empty where there is no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return (F.translate(F.regexp_extract(text, pattern, 1), _UPPER, _LOWER),
            F.regexp_extract(text, pattern, 2))


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct of name and verdict; else null."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _shard(host: Column, n_shards: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("shard"), host), F.lit(n_shards)).cast("int")


def _position(host: Column, level: int, probe: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(level * PROBES + probe), host), F.lit(BITS)).cast("int")


def _accepts(bits: Column, host: Column, level: int) -> Column:
    """Whether the bitmap has all bits of the host; false for a missing bitmap."""
    found = bits.isNotNull()
    for probe in range(PROBES):
        at = _position(host, level, probe)
        byte = F.conv(F.hex(F.substring(bits, F.shiftright(at, 3) + 1, F.lit(1))), 16, 10)
        found = found & (F.getbit(byte.cast("long"), at % 8) == 1)
    return F.coalesce(found, F.lit(False))


@dataclass(frozen=True)
class Cascade:
    """One row per shard with the bitmap of each level in ``level_0``, ``level_1`` ..."""

    filters: DataFrame | None
    n_shards: int
    n_levels: int

    def mark(self, df: DataFrame, host: str, name: str) -> DataFrame:
        """Add ``name``: whether the host is listed.  Exact for hosts of the universe."""
        if not self.n_levels:
            return df.withColumn(name, F.lit(False))
        out = df.withColumn("_shard", _shard(F.col(host), self.n_shards)).join(self.filters, "_shard", "left")
        # Rejected first at level k: listed if k is odd.  Never rejected: by the last level.
        verdict = F.lit(self.n_levels % 2 == 1)
        for level in reversed(range(self.n_levels)):
            verdict = F.when(_accepts(F.col(f"level_{level}"), F.col(host), level), verdict).otherwise(
                F.lit(level % 2 == 1))
        return out.withColumn(name, verdict).drop("_shard", *[f"level_{k}" for k in range(self.n_levels)])


def build_cascade(universe: DataFrame) -> Cascade:
    """The filters for a table of distinct hosts: ``host`` and ``listed``."""
    known = stage(universe.select("host", "listed"), "hosts")
    n_listed = known.filter("listed").count()
    n_shards = n_listed // HOSTS_PER_SHARD + 1
    inside, outside = known.filter("listed"), known.filter("not listed")
    filters, level = None, 0
    while not inside.isEmpty():
        probes = F.array(*[_position(F.col("host"), level, p) for p in range(PROBES)])
        bitmaps = (inside.select(_shard(F.col("host"), n_shards).alias("_shard"), F.explode(probes).alias("at"))
                   .groupBy("_shard").agg(F.bitmap_construct_agg("at").alias(f"level_{level}")))
        filters = stage(bitmaps if filters is None else filters.join(bitmaps, "_shard", "left"), "filters")
        accepted = (outside.withColumn("_shard", _shard(F.col("host"), n_shards)).join(filters, "_shard")
                    .filter(_accepts(F.col(f"level_{level}"), F.col("host"), level)).select("host"))
        inside, outside = stage(accepted, "accepted"), inside
        level += 1
    return Cascade(filters, n_shards, level)


def judge_urls(pages: DataFrame, listed: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """page_id, host, path, the fitting rule's name and the verdict of each page.

    Where no rule fits, hosts in ``listed`` (column ``host``) are blocked and others allowed.
    """
    host, path = split_url(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    universe = (parts.select("host", F.lit(False).alias("listed"))
                .union(listed.select("host", F.lit(True)))
                .groupBy("host").agg(F.max("listed").alias("listed")).filter("host <> ''"))
    marked = build_cascade(universe).mark(parts, "host", "_listed")
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    other = F.when(F.col("_listed") & (F.col("host") != ""), "block").otherwise("allow")
    return marked.select("page_id", "host", "path", rule["name"].alias("rule"),
                         F.coalesce(rule["verdict"], other).alias("verdict"))


def hosts_with_terms(pages: DataFrame, terms: tuple[str, ...] = UNWANTED_TERMS) -> DataFrame:
    """The hosts whose name has one of the terms as a part between dots and hyphens."""
    host = split_url(F.col("url"))[0]
    return (pages.select(host.alias("host")).distinct()
            .filter(F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, terms)))))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page; besides the rules, hosts named for unwanted content are blocked."""
    pages = read_table(spark, folder, "pages")
    return judge_urls(pages, hosts_with_terms(pages))
