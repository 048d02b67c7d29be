"""Group near copies of a text, with DataFrame operations only.

1. A text is the set of its hashed word shingles.  The smallest shingles of ``BINS`` ranges of
   hashes stand for it.  Linked texts have half of these in common, but for less than one pair
   in 10^6.  So if each text is listed by its rarest ones, just over half of them, linked texts
   meet in at least one.  Texts that only hold the same passage don't meet, however many they are.
2. In each group that meets every text is compared with the one that has the fewest
   representatives of its own, and with another one.  The first is closest to what the others
   were copied from, so that joins nearly all near copies, however many they are.
3. Then only texts that are still apart are compared, each pair once.  Groups are split by
   set size, so that a large one is spread over tasks.

Every link is decided by intersecting the whole sets.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanfunnel.llm.common import WORD, let, stage, text_hash
from loanfunnel.llm.components import connected_components
from loanfunnel.llm.quality_rules import split_words

BINS = 64
MOST_BITS_APART = 40  # of 2 * BINS; linked texts differ in 13 at most on average


def shingles(text: Column, words: int) -> Column:
    """The sorted distinct shingles of a text, as hashes.  A text with fewer words is one shingle."""
    def runs(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(h) - words, F.lit(0))),
                           lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(words)]))

    plain = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.sort_array(F.array_distinct(let(F.transform(split_words(plain), lambda w: F.xxhash64(w)), runs)))


def _bin(shingle: Column) -> Column:
    return F.shiftrightunsigned(shingle, 64 - BINS.bit_length() + 1)


def _bits(least: Column, place: int) -> Column:
    """One bit of the smallest shingle of each range."""
    return F.aggregate(least, F.lit(0).cast("long"), lambda bits, x: bits.bitwiseOR(F.call_function(
        "shiftleft", F.shiftright(x, place).bitwiseAND(F.lit(1).cast("long")), _bin(x).cast("int"))))


def sketch_texts(docs: DataFrame, words: int) -> DataFrame:
    """id (the hash), set, size, representatives, and two signatures of each distinct text with words."""
    texts = docs.select(text_hash(docs["text"]).alias("id"), "text").dropDuplicates(["id"])
    sets = texts.filter(F.col("text").rlike(WORD)).select("id", shingles(F.col("text"), words).alias("set"))
    least = let(F.col("set"), lambda s: F.filter(s, lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(s, i - 1)))))
    return sets.withColumn("least", least).select(
        "id", "set", F.size("set").alias("size"), "least",
        _bits(F.col("least"), 0).alias("bits_a"), _bits(F.col("least"), 1).alias("bits_b"))


def meeting_keys(sets: DataFrame) -> DataFrame:
    """``id`` and ``key``: the rarest representatives of each text, just over half of them.

    Those of one text only are left out; ``own`` counts them.
    """
    held = sets.select("id", F.size("least").alias("n_least"), F.explode("least").alias("shingle"))
    shared = held.groupBy("shingle").agg(F.count("*").alias("holders")).filter("holders > 1")
    ranked = (held.join(shared, "shingle").groupBy("id", "n_least")
              .agg(F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("shared"))
              .withColumn("own", F.col("n_least") - F.size("shared")))
    more = F.floor(F.col("n_least") / 2).cast("int") + 1 - F.col("own")
    return ranked.select("id", "own", F.explode(F.slice("shared", 1, F.greatest(more, F.lit(0))).getField("shingle")).alias("key"))


def linked_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` that have ``percent`` of their shingles in common."""
    a, b = (sets.select(F.col("id").alias(side), F.col("set").alias(f"set_{side}")) for side in "ab")
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(a, "a").join(b, "b")
            .filter(both * (100 + percent) >= percent * (F.size("set_a") + F.size("set_b"))).select("a", "b"))


def may_link(x: str, y: str, percent: int) -> Column:
    """Whether two texts can be linked, by their sizes, signatures and representatives; cheap tests come first."""
    def both(name: str) -> tuple[Column, Column]:
        return F.col(f"{x}.{name}"), F.col(f"{y}.{name}")

    sizes, least = both("size"), both("least")
    apart = [F.bit_count(a.bitwiseXOR(b)) for a, b in (both("bits_a"), both("bits_b"))]
    return ((F.least(*sizes) * 100 >= F.greatest(*sizes) * percent) & (apart[0] + apart[1] <= MOST_BITS_APART)
            & (2 * F.size(F.array_intersect(*least)) >= F.greatest(F.size(least[0]), F.size(least[1]))))


def pairs_apart(placed: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of texts that share a key, are of different families and may be linked.

    ``placed`` has a row for each key of each text, with its family.
    """
    # Of two texts that are apart, one at least is outside the group's main family.
    apart = placed.groupBy("key").agg(F.mode("family").alias("main"), F.min("family").alias("low"), F.max("family").alias("high")
                                      ).filter("low < high").select("key", "main")
    # Sizes of linked texts are at most one band apart.
    band = F.floor(F.log(F.col("size")) / math.log(100 / percent + 0.001))
    mixed = stage(placed.join(apart, "key").withColumn("outside", F.col("family") != F.col("main")).withColumn("band", band)
                  .withColumn("keys", F.collect_list("key").over(Window.partitionBy("id"))), "texts-apart")
    x = mixed.filter("outside").withColumn("band", F.explode(F.array(F.col("band") - 1, "band", F.col("band") + 1))).alias("x")
    y = mixed.alias("y")
    once = (~F.col("y.outside") | (F.col("x.id") < F.col("y.id"))) & (
        F.array_min(F.array_intersect("x.keys", "y.keys")) == F.col("x.key"))
    return x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.band") == F.col("y.band"))
                  & (F.col("x.family") != F.col("y.family")) & may_link("x", "y", percent) & once
                  ).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))


def text_families(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``text_hash`` and ``family`` of each distinct text that links connect with others.

    Two texts link when ``percent`` of the shingles that either has are in both.
    """
    sets = stage(sketch_texts(docs, words), "text-sets")
    keyed = stage(meeting_keys(sets), "text-keys")
    groups = keyed.groupBy("key").agg(F.min(F.struct("own", "id"))["id"].alias("centre"), F.max("id").alias("last"), F.count("*").alias("n"),
                                      F.bit_xor(F.xxhash64("id")).alias("members")).filter("n > 1")
    # Near copies share many keys.  One is enough where the same texts share it.
    chosen = groups.groupBy("centre", "last", "n", "members").agg(F.min("key").alias("key")).select("key", "centre", "last")
    meeting = stage(keyed.join(chosen, "key"), "text-groups")

    stars = (meeting.select(F.col("id").alias("a"), F.explode(F.array("centre", "last")).alias("b")).filter("a <> b")
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    near = stage(linked_pairs(stars, sets, percent), "near-texts")
    joined = stage(connected_components(near).withColumnRenamed("component", "family"), "text-families")

    placed = stage(meeting.select("id", "key").join(sets.select("id", "size", "least", "bits_a", "bits_b"), "id")
                   .join(joined, "id", "left").withColumn("family", F.coalesce("family", "id")), "text-groups")
    links = joined.select("id", "family").union(linked_pairs(pairs_apart(placed, percent), sets, percent))
    return connected_components(links.toDF("a", "b")).select(F.col("id").alias("text_hash"), F.col("component").alias("family"))
