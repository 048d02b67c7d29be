"""Reject low-quality documents by their words and by lines that other documents share.

Two kinds of rule apply to whole texts:

* base rules: too few words, or too many words in 3-word windows that repeat;
* line frequency: normalised lines are hashed and the distinct documents of each host
  that hold a line are counted.  Lines above the limit (menus, notices, footers) are
  taken out, and a document with too little left is rejected.  Exact copies of a text
  count as one document, so copied articles do not turn into boilerplate.

Null and empty texts have no words and fail the base rules.  A null host is a host of
its own.  Repeated rows are judged one by one, all alike.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanfunnel.llm.common import SPACE, SPACE_CHARS, let, read_table, same_text, stage, text_hash

SYMBOLS = "[#*$%&|<>]"


def split_words(text: Column) -> Column:
    """The words of a text that is not null."""
    trimmed = F.btrim(text, F.lit(SPACE_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE + "+"))


def repeated_window_words(words: Column, n: Column) -> Column:
    """How many words lie in 3-word windows that occur twice or more.

    Each window becomes one number, its hash above and its position below, so that
    sorting plain numbers brings equal windows together.  In long texts positions leave
    the hash few bits, so windows with equal hashes are compared word by word.
    """
    def positions(low: Column) -> Column:
        packed = F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.xxhash64(
            words[i], words[i + 1], words[i + 2]).bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("long")))

        def repeated(s: Column) -> Column:
            def same(x: Column, y: Column) -> Column:
                apart = x.bitwiseXOR(y)
                p, q = x.bitwiseAND(low).cast("int"), y.bitwiseAND(low).cast("int")
                return F.coalesce(apart.between(0, low), F.lit(False)) & (words[p] == words[q]) & (
                    words[p + 1] == words[q + 1]) & (words[p + 2] == words[q + 2])

            # Another window with the same hash can lie between two equal ones.
            return F.filter(s, lambda x, i: same(x, F.get(s, i - 1)) | same(x, F.get(s, i + 1)) | same(
                x, F.get(s, i - 2)) | same(x, F.get(s, i + 2)))

        return F.sort_array(F.transform(let(F.sort_array(packed), repeated), lambda x: x.bitwiseAND(low)))

    # The smallest 2^b - 1 that holds every position.
    low = F.pow(F.lit(2), F.length(F.bin(n.cast("long")))).cast("long") - 1
    covered = let(let(low, positions), lambda p: F.aggregate(
        F.transform(p, lambda x, i: F.least(F.lit(3).cast("long"), F.coalesce(x - F.get(p, i - 1), F.lit(3).cast("long")))),
        F.lit(0).cast("long"), lambda a, x: a + x))
    return F.when(n < 3, F.lit(0).cast("long")).otherwise(covered)


def line_hash(line: Column) -> Column:
    """A hash of a line, whatever its case and white space."""
    return F.xxhash64(F.lower(F.btrim(F.regexp_replace(line, SPACE + "+", " "))))


def text_measures(docs: DataFrame, host: str) -> DataFrame:
    """One row per document: counts over its whole text, and its distinct lines as hash and length."""
    text = F.coalesce(F.col("text"), F.lit(""))
    with_word = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE_CHARS)) != "")
    split = docs.select(
        "doc_id", F.col(host).isNull().alias("host_missing"), F.coalesce(host, F.lit("")).alias("host"),
        text_hash(text).alias("text_hash"), split_words(text).alias("words"), with_word.alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"))

    def measures(words: Column) -> Column:
        n = F.size(words)
        return F.struct(
            n.cast("long").alias("n_words"),
            F.aggregate(words, F.lit(0).cast("long"), lambda a, w: a + F.length(w)).alias("word_chars"),
            let(n, lambda k: repeated_window_words(words, k)).alias("n_repeat_words"))

    def hashed(line: Column) -> Column:
        return F.struct(line_hash(line).alias("hash"), F.length(line).alias("chars"))

    return (split.withColumn("m", let(F.col("words"), measures))
            .select("doc_id", "host_missing", "host", "text_hash", "m.*", "n_symbols",
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                    F.transform("lines", hashed).alias("lines")))


HOST = ["host_missing", "host"]


def lines_above_limits(held: DataFrame, texts: DataFrame, least_documents: int, least_share: float,
                       many_documents: int) -> DataFrame:
    """Lines held by more distinct texts of a host than ``least_documents`` and ``least_share`` of them.

    ``held`` has a row for each line of each text, ``texts`` the number of distinct texts of each
    host.  More than ``many_documents`` holders suffice however many texts the host has.
    """
    return (held.groupBy(*HOST, "hash").agg(F.count_distinct("text_hash").alias("holders"))
            .filter(F.col("holders") > least_documents).join(texts, HOST)
            .filter((F.col("holders") > least_share * F.col("texts")) | (F.col("holders") > many_documents)).select(*HOST, "hash"))


def judge_documents(docs: DataFrame, host: str = "source", min_words: int = 50,
                    max_repeat_percent: int = 50, least_documents: int = 10,
                    least_share: float = 0.01, min_left: float = 0.5, many_documents: int = 500,
                    families: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The measures of each document, ``base_failed``, ``common_chars`` and ``kept``.

    ``families`` takes documents and returns text_hash and family of their texts.  The holders of
    one family, such as near copies, then count as one, so that copies can't make their own lines
    common.  It is asked only about texts with a line above the limits, as no other can change.

    ``common_chars`` counts the characters of lines above the limits; ``common_lines`` has
    their hashes.  A document is kept if it passes the base rules and more than ``min_left``
    of its characters stay.
    """
    measured = stage(text_measures(docs, host).withColumn("row", F.monotonically_increasing_id()), "measures")
    limits = {"least_documents": least_documents, "least_share": least_share, "many_documents": many_documents}
    texts = measured.groupBy(*HOST).agg(F.count_distinct("text_hash").alias("texts"))
    held = measured.select(*HOST, "text_hash", F.explode("lines.hash").alias("hash"))
    frequent = stage(lines_above_limits(held, texts, **limits), "common-lines")
    if families is not None:
        held = stage(held.join(frequent, [*HOST, "hash"]).distinct(), "holders")
        holders = held.select(F.col("text_hash").alias("_text_hash")).distinct()
        family = families(docs.join(holders, text_hash(docs["text"]) == holders["_text_hash"], "left_semi"))
        one_each = held.join(family, "text_hash", "left").withColumn("text_hash", F.coalesce("family", "text_hash"))
        frequent = stage(lines_above_limits(one_each, texts, **limits), "common-lines")
    line = F.explode("lines").alias("line")
    removed = (measured.select("row", "host_missing", "host", line)
               .select("row", "host_missing", "host", "line.*")
               .join(frequent, ["host_missing", "host", "hash"])
               .groupBy("row").agg(F.sum("chars").alias("common_chars"), F.collect_set("hash").alias("common_lines")))
    all_chars = F.aggregate("lines", F.lit(0).cast("long"), lambda a, x: a + x["chars"])
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    common = F.coalesce("common_chars", F.lit(0).cast("long"))
    return (measured.withColumn("all_chars", all_chars).drop("lines").join(removed, "row", "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"),
                    (~failed & (F.col("all_chars") - common > min_left * F.col("all_chars"))).alias("kept"),
                    common.alias("common_chars"), "text_hash", "common_lines",
                    F.when(~F.col("host_missing"), F.col("host")).alias("host")))


def good_documents(docs: DataFrame, host: str = "source", **options) -> DataFrame:
    """The documents that the rules keep, without their lines above the limits; other columns stay."""
    kept = judge_documents(docs, host, **options).filter("kept").select(
        F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"), F.col("host").alias("_host"),
        F.col("common_lines").alias("_common")).dropDuplicates(["_doc_id", "_text_hash", "_host"])
    joined = docs.join(kept, same_text(docs, kept) & docs[host].eqNullSafe(kept["_host"]))
    own = F.filter(F.split(docs["text"], "\n"), lambda line: ~F.array_contains(kept["_common"], line_hash(line)))
    text = F.when(kept["_common"].isNull(), docs["text"]).otherwise(F.array_join(own, "\n"))
    return joined.select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge_documents(read_table(spark, folder, "documents")).drop("common_lines", "host")
