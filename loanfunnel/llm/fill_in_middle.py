"""Fill-in-the-middle training texts: a document's middle is moved to its end.

A text is cut into units, each a word with the white space before it.  Two places between
units, drawn from the document's id, divide it into prefix, middle and suffix.  The number
of units gives each row a pattern of its own, ``unit{a}`` and ``unit{b-a}``, that captures
all three parts in one match.  Possessive quantifiers keep the matcher from going back, so
texts of any length take time in proportion and no stack.

A text stays plain if it is empty or holds one of the marks, and by chance.  Null texts are
empty ones, and a null id draws like an empty id.  Repeated rows give equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanfunnel.llm.common import let, read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
UNIT = r"(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)"


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32, always the same for an id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def _rearranged(text: Column, first: Column, second: Column, form: Column) -> Column:
    """The text with marks, its parts in the order of ``form``."""
    pattern = F.concat(F.lit(rf"(?s)\A({UNIT}{{"), first.cast("string"), F.lit(rf"}}+)({UNIT}{{"),
                       (second - first).cast("string"), F.lit(r"}+)(.*+)\z"))
    order = F.when(form == "spm", f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2").otherwise(f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2")
    return F.regexp_replace(text, pattern, order)


def parts_of(output: Column, form: Column) -> Column:
    """Prefix, middle and suffix of a rearranged text; nulls for a plain one."""
    part = lambda begin, end: F.substring_index(F.substring_index(output, begin, -1), end, 1)
    spm = F.struct(part(PREFIX, MIDDLE).alias("prefix"), part(MIDDLE, MIDDLE).alias("middle"),
                   part(SUFFIX, PREFIX).alias("suffix"))
    psm = F.struct(part(PREFIX, SUFFIX).alias("prefix"), part(MIDDLE, MIDDLE).alias("middle"),
                   part(SUFFIX, MIDDLE).alias("suffix"))
    return F.when(form == "spm", spm).when(form == "psm", psm)


def restored(output: Column, form: Column) -> Column:
    """The original text of an output and its form."""
    joined = let(parts_of(output, form), lambda p: F.concat(p["prefix"], p["middle"], p["suffix"]))
    return F.when(form == "plain", output).otherwise(joined)


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """For each row of ``docs`` doc_id, n (units), form (plain, psm or spm) and output.

    ``percent`` of the texts are rearranged, and of these ``suffix_first_percent`` begin
    with the suffix.
    """
    h1, h2, h3, h4 = _draws(F.col("doc_id"), seed)
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains("text", F.lit(mark))
    plain = (F.col("text") == "") | marked | (h3 % 100 >= percent)
    drawn = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", F.regexp_count("text", F.lit(UNIT)).cast("long").alias("n"),
        F.when(plain, "plain").when(h4 % 100 < suffix_first_percent, "spm").otherwise("psm").alias("form"))
    a, b = h1 % (F.col("n") + 1), h2 % (F.col("n") + 1)
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(
        _rearranged(F.col("text"), F.least(a, b), F.greatest(a, b), F.col("form")))
    return drawn.select("doc_id", "n", "form", output.alias("output"))


def middles_moved(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's form, sizes of its parts, and digests of its output and of the text rebuilt from that."""
    parts = parts_of(F.col("output"), F.col("form"))
    return fill_in_middle(read_table(spark, folder, "documents")).select(
        "doc_id", "n", "form", F.length(parts["prefix"]).cast("long").alias("prefix_chars"),
        F.length(parts["middle"]).cast("long").alias("middle_chars"), F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
