"""Group spelling variants: words that one inserted, deleted or replaced letter separates.

Every occurrence counts, then only distinct words that are long and frequent enough are
compared.  The longer word of a pair is cut into two disjoint chunks.  One edit leaves one
of them whole, and in the other word it stands at the same place or one letter before.  So
the other word gives its grams of the same lengths at these places, words meet in equal
pieces, and each meeting is verified.

A word's form is its most frequent near word, if that is much more frequent; forms lead on
to a root.  Null texts hold no words.  Repeated rows count as often as they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanfunnel.llm.common import stage

RUN = r"[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LETTERS = 6
LEAST_COUNT = 5


def small_letters(text: Column) -> Column:
    """A-Z in lower case, all other letters as they are."""
    return F.translate(text, CAPITALS, SMALL)


def document_words(docs: DataFrame) -> DataFrame:
    """doc_id and word of each run of letters."""
    runs = F.regexp_extract_all(small_letters(F.col("text")), F.lit(RUN), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def vocabulary(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Distinct words that are long and frequent enough, with their counts ``n``."""
    return (words.filter(F.length("word") >= least_letters).groupBy("word")
            .agg(F.count("*").alias("n")).filter(F.col("n") >= least_count))


def _piece(side: str, word: Column, length: Column, size: Column) -> Column:
    """Key of the first or last ``size`` letters of a word, to meet a longer word of ``length`` letters."""
    letters = F.substring(word, F.lit(1), size) if side == "first" else F.right(word, size)
    return F.struct(F.lit(side).alias("side"), length.alias("length"), letters.alias("letters"))


def near_words(vocab: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of words one edit apart, in both directions, with the counts a_n and b_n."""
    size = F.length("word")

    def pieces(length: Column) -> list[Column]:
        first = F.floor(length / 2).cast("int")
        return [_piece("first", F.col("word"), length, first), _piece("last", F.col("word"), length, length - first)]

    chunks = vocab.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.explode(F.array(*pieces(size))).alias("piece"))
    grams = vocab.select(F.col("word").alias("b"), F.col("n").alias("b_n"),
                         F.explode(F.array(*pieces(size), *pieces(size + 1))).alias("piece"))
    longer_first = (F.length("a") > F.length("b")) | (F.col("a") < F.col("b"))
    # Words that share both pieces count where they meet in the first.
    half = F.floor(F.length("a") / 2).cast("int")
    once = (F.col("piece.side") == "first") | (F.substring("a", F.lit(1), half) != F.substring("b", F.lit(1), half))
    pairs = chunks.join(grams, "piece").filter(longer_first & once & (F.levenshtein("a", "b", 1) == 1)).select(
        "a", "a_n", "b", "b_n")
    return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("b_n").alias("a_n"),
                                          F.col("a").alias("b"), F.col("a_n").alias("b_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` from ``word`` and ``form``, following forms to the last.

    Each step doubles the way that is covered.  Counts grow along the way, so it has few steps.
    """
    now = forms.select("word", F.col("form").alias("root"))
    while True:
        now = stage(now, "roots")
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if now.join(ahead, "root", "left_semi").isEmpty():
            return now
        now = now.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def group_variants(vocab: DataFrame, times: int = 5) -> DataFrame:
    """For each word its form, root, count n, number of near words and the form's count.

    ``vocab`` has word and n.  A form is at least ``times`` as frequent as the word; of
    equally frequent ones it is the first in code-point order.
    """
    vocab = stage(vocab, "vocabulary")
    best = near_words(vocab).groupBy(F.col("a").alias("word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("n"), F.col("b").alias("form"))).alias("best"))
    found = vocab.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(
        -F.col("best.n") >= times * F.col("n"), F.struct("best.form", (-F.col("best.n")).alias("n"))).alias("best"))
    found = stage(found.select("word", F.col("best.form").alias("form"), "n", "n_near", F.col("best.n").alias("form_n")), "forms")
    return found.join(_roots(found.filter("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def variants_in(docs: DataFrame) -> DataFrame:
    """Spelling variants among the words of all texts."""
    return group_variants(vocabulary(document_words(docs)))
