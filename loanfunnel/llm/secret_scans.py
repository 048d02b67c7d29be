"""Find secrets in texts: by fixed patterns, and by how random a string looks.

Patterns find assigned credentials, access keys and long hexadecimal strings.  Other
long strings are scored by two character Markov models, one of random strings and one
of ordinary identifiers.  The log of how much likelier the first makes a string decides.

The models are learned from the corpus, which the patterns label.  What they find are random
strings, beside a uniform prior; words and identifiers that several documents share are ordinary.
For the latter a sample of ``SAMPLE_DOCUMENTS`` documents is enough, as each model is a
table of character pairs of fixed size.  Without any examples both models are
uniform and no string is reported.

Spans count code points from 0 and exclude their end.  Null and empty texts have none.
Repeated rows have equal results.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanfunnel.llm.common import let, read_table, same_text, stage, text_hash

ASSIGN = (r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]"""
          r"""|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
LONG_STRING = "[A-Za-z0-9+/_=-]{16,}"
KINDS = ("assign", "access", "hex", "random")

# A model knows these characters, numbered from 1; any other is 0.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
# Documents whose words teach the ordinary model, and how often the random one has seen each pair before.
SAMPLE_DOCUMENTS = 2000
PRIOR = 10


def matches(text: Column, pattern: str, kind: int, maybe: Column, value_group: int = 0) -> Column:
    """All matches of a pattern with their sizes and the gaps before them, where ``maybe`` says that there can be any."""
    gaps, found = F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = found if value_group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))
    parts = F.struct(gaps.alias("gaps"), found.alias("found"), values.alias("values"))
    each = let(parts, lambda p: F.transform(p["found"], lambda f, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("index"), F.length(p["gaps"][i]).alias("gap"), F.length(f).alias("size"),
        p["values"][i].alias("value"))))
    return F.when(maybe, each).otherwise(F.array().cast("array<struct<kind:int,index:int,gap:int,size:int,value:string>>"))


def all_matches(docs: DataFrame) -> DataFrame:
    """Per document (``row``), what the patterns find and all other long strings."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lower = F.lower(text)
    has_word = F.lit(False)
    for word in ASSIGN_WORDS:
        has_word = has_word | F.contains(lower, F.lit(word))
    found = F.concat(matches(text, ASSIGN, 0, has_word, 1), matches(text, ACCESS, 1, F.contains(text, F.lit("AKIA"))),
                     matches(text, HEX, 2, F.rlike(text, F.lit(HEX))), matches(text, LONG_STRING, 3, F.rlike(text, F.lit(LONG_STRING))))
    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text_hash(text).alias("text_hash"), found.alias("matches"))


def spans_of(found: DataFrame) -> DataFrame:
    """row, kind, start, end and value of all matches, but of long strings only those that no pattern's match touches.

    Gaps and sizes add up to the positions.  Running sums, maxima and minima within a text take
    time in proportion to its matches.
    """
    each = found.select("row", F.explode("matches").alias("m")).select("row", "m.*")
    upto = Window.partitionBy("row", "kind").orderBy("index").rowsBetween(Window.unboundedPreceding, 0)
    spans = each.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(upto).cast("int")).select(
        "row", "kind", (F.col("end") - F.col("size")).alias("start"), "end", "value").filter("kind <> 0 OR length(value) >= 8")
    text = Window.partitionBy("row")
    begun = F.max(F.when(F.col("kind") < 3, F.col("end"))).over(
        text.orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, 0))
    # Backwards, as Spark adds up a frame that grows faster than one that shrinks.
    ahead = F.min(F.when(F.col("kind") < 3, F.col("start"))).over(
        text.orderBy(F.desc("start"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, 0))
    touched = F.coalesce(begun > F.col("start"), F.lit(False)) | F.coalesce(ahead < F.col("end"), F.lit(False))
    return spans.withColumn("touched", touched).filter("kind < 3 OR NOT touched").drop("touched")


def pair_index(string: Column) -> Column:
    """A string's neighbouring characters, each pair as one number."""
    size = len(ALPHABET) + 1
    letters = F.transform(F.split(string, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    return let(letters, lambda a: F.transform(
        F.sequence(F.lit(1), F.size(a) - 1), lambda i: a[i - 1] * size + a[i]))


def ordinary_words(docs: DataFrame, sample: int) -> DataFrame:
    """Numbers, and words and identifiers that occur in two or more, of about ``sample`` documents.

    A secret the patterns miss is in one text as a rule, so it isn't taken for ordinary.
    """
    share = sample / max(sample, docs.count())
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), text_hash(F.col("text")).alias("text_hash")).filter(
        F.pmod("text_hash", F.lit(1_000_000)) < int(share * 1_000_000))
    words = texts.select("text_hash", F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z0-9+/_=-]{2,}"), F.lit(0))).alias("value"))
    return words.groupBy("value").agg(F.min("text_hash").alias("a"), F.max("text_hash").alias("b")).filter(
        "a <> b OR value RLIKE '^[0-9]+$'")


def learn_models(random: DataFrame, ordinary: DataFrame) -> list[float]:
    """For each pair of characters, the log of how much likelier it is in a random string.

    Both tables have a string ``value`` in each row.
    """
    size = len(ALPHABET) + 1
    strings = random.select("value", F.lit(True).alias("random")).union(ordinary.select("value", F.lit(False)))
    # At most one row for each pair of characters.
    counts = strings.filter(F.length("value") > 1).select("random", F.explode(pair_index(F.col("value"))).alias("pair")).groupBy("pair").agg(
        F.count_if("random").alias("random"), F.count_if(~F.col("random")).alias("ordinary")).collect()
    tables = []
    for label, before in (("random", PRIOR), ("ordinary", 1)):
        table = [float(before)] * (size * size)
        for row in counts:
            table[row["pair"]] += row[label]
        tables.append([n / sum(table[k - k % size:k - k % size + size]) for k, n in enumerate(table)])
    return [math.log(a / b) for a, b in zip(*tables)]


def scan_secrets(docs: DataFrame, least_score: float = 12.0, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """doc_id, ``base`` spans of the patterns and ``spans``, which adds random-looking strings.

    A string is reported when its log-likelihood ratio is at least ``least_score``.
    Spans are ordered by start, then by kind.
    """
    found = stage(all_matches(docs), "strings")
    spans = stage(spans_of(found), "spans")
    weights = F.lit(learn_models(spans.filter("kind < 3"), ordinary_words(docs, sample)))
    score = F.aggregate(pair_index(F.col("value")), F.lit(0.0), lambda a, k: a + F.get(weights, k))
    span = F.struct("start", "kind", "end")
    secrets = spans.filter((F.col("kind") < 3) | (score >= least_score)).groupBy("row").agg(
        F.sort_array(F.collect_list(span)).alias("spans"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return found.drop("matches").join(secrets, "row", "left").select("doc_id", "text_hash", F.coalesce("spans", none).alias("spans")).select(
        "doc_id", "text_hash", F.filter("spans", lambda s: s["kind"] < 3).alias("base"), "spans")


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def masked_documents(docs: DataFrame, mask: str = "[secret]", **options) -> DataFrame:
    """The documents with each secret replaced by ``mask``; other columns stay.

    Overlapping spans become one.
    """
    found = scan_secrets(docs, **options).filter(F.size("spans") > 0).select(
        F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"), F.col("spans").alias("_spans")
    ).dropDuplicates(["_doc_id", "_text_hash"])

    def cut(text: Column, spans: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
        done = F.aggregate(
            spans, start,
            lambda a, s: F.struct(
                F.greatest(a["at"], s["end"]).alias("at"),
                F.when(s["start"] >= a["at"], F.concat(
                    a["text"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit(mask)))
                .otherwise(a["text"]).alias("text")),
            lambda a: F.concat(a["text"], F.substring(text, a["at"] + 1, F.length(text))))
        return done

    joined = docs.join(found, same_text(docs, found), "left")
    clean = F.when(found["_spans"].isNull(), docs["text"]).otherwise(cut(docs["text"], found["_spans"]))
    return joined.select(*[clean.alias(c) if c == "text" else docs[c] for c in docs.columns])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of their spans, and all spans."""
    found = scan_secrets(read_table(spark, folder, "documents"))

    def number(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    counts = [number(kind) for kind in range(3)]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))
