"""Mix sources to target weights by weighted fair queueing.

Each source's documents are shuffled and queued.  A document finishes at the
virtual time ``words queued in its source so far / the source's target``, so all
sources reach their targets at the same virtual time.  Sorted by finish time over
all sources, documents are taken until the budget is used up.  A source whose
target exceeds its size queues its documents again, up to ``max_repeats`` times.

Null texts have size 0 and are never taken.  A null source is a source of its own.
Ties in finish time are taken or left together.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanfunnel.llm.common import read_table, running_total, same_text, stage, text_hash, unused, word_count

ROWS_PER_BUCKET = 1000


def source_targets(sized: DataFrame, budget_share: float, weights: tuple[int, ...],
                   max_repeats: int) -> DataFrame:
    """Size and target of each source.

    Sources in code point order, null last, take the weights in turn.  The budget
    is shared by weight; no target exceeds ``max_repeats`` times the source's size,
    and what that leaves is shared among the others.  So a target is
    ``min(limit, level * weight)``, where the level is the largest found by filling
    up the first k sources in order of ``limit / weight``.  This works on one row
    for each source.
    """
    everything = Window.partitionBy()
    ranked = (sized.groupBy("source_missing", "source_name")
              .agg(F.sum("size").alias("source_size"))
              .withColumn("_rank", F.row_number().over(
                  everything.orderBy("source_missing", "source_name"))))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.col("_rank") - 1) % len(weights) + 1).cast("int"))
    limited = (ranked.withColumn("_weight", weight)
               .withColumn("_limit", F.lit(float(max_repeats)) * F.col("source_size")))
    earlier = (everything.orderBy(F.col("_limit") / F.col("_weight"), "_rank")
               .rowsBetween(Window.unboundedPreceding, -1))
    filled = F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0))
    later = (everything.orderBy(F.col("_limit") / F.col("_weight"), "_rank")
             .rowsBetween(0, Window.unboundedFollowing))
    budget = F.lit(budget_share) * F.sum("source_size").over(everything)
    return (limited.withColumn("_level", (budget - filled) / F.sum("_weight").over(later))
            .withColumn("_level", F.max("_level").over(everything))
            .select("source_missing", "source_name", "source_size",
                    F.least("_limit", F.col("_level") * F.col("_weight")).alias("target")))


def mix_sources(docs: DataFrame, budget_share: float = 1.5, weights: tuple[int, ...] = (5, 2, 1),
                max_repeats: int = 2, seed: int = 17) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, copies and taken.

    ``copies`` says how often the mix takes the document, ``taken`` how many words that is.
    """
    sized = stage(docs.select(
        "doc_id", F.col("source").isNull().alias("source_missing"),
        F.coalesce("source", F.lit("")).alias("source_name"), word_count(F.col("text")).alias("size"),
        text_hash(F.col("text")).alias("text_hash"), F.xxhash64(F.lit(seed), "doc_id").alias("shuffled")), "sized")
    n_buckets = sized.count() // ROWS_PER_BUCKET + 1
    targets = source_targets(sized, budget_share, weights, max_repeats)

    queued = running_total(
        sized.withColumn("bucket", F.pmod("shuffled", F.lit(n_buckets))),
        ["source_missing", "source_name"], "bucket", ["shuffled", "doc_id"], "size", "queued")
    rounds = F.sequence(F.lit(0), F.lit(max_repeats - 1))
    finish = F.transform(rounds, lambda r: (r * F.col("source_size") + F.col("queued")) / F.nullif("target", F.lit(0.0)))
    timed = stage(
        queued.join(targets, ["source_missing", "source_name"])
        .select("doc_id", "text_hash", "size", "source_size", "target",
                F.when(F.col("size") > 0, finish).otherwise(F.array().cast("array<double>")).alias("finish")),
        "finish-times")

    last = _last_finish(timed, budget_share, n_buckets)
    copies = F.size(F.filter("finish", lambda t: t <= F.lit(last)))
    return timed.select("doc_id", "text_hash", "size", "source_size", "target", copies.alias("copies"),
                        (copies * F.col("size")).cast("long").alias("taken"))


def _last_finish(timed: DataFrame, budget_share: float, n_buckets: int) -> float:
    """The finish time at which the documents in order of finish time use up the budget."""
    budget = budget_share * (timed.agg(F.sum("size")).first()[0] or 0)
    # All sources reach their targets at time 1, so the end lies near it.
    queue = (timed.select("size", F.explode("finish").alias("time"))
             .withColumn("bucket", F.floor(F.least("time", F.lit(2.0)) * n_buckets)))
    by_bucket = (queue.groupBy("bucket").agg(F.sum("size").alias("size"), F.max("time").alias("time"))
                 .withColumn("total", F.sum("size").over(Window.orderBy("bucket"))))
    full = by_bucket.filter(F.col("total") <= budget).agg(F.max("time"), F.max("total")).first()
    part = by_bucket.filter(F.col("total") > budget).agg(F.min("bucket")).first()[0]
    if part is None:
        return full[0] or 0.0
    inside = (queue.filter(F.col("bucket") == part)
              .withColumn("total", F.lit(full[1] or 0) + F.sum("size").over(Window.orderBy("time")))
              .filter(F.col("total") <= budget).agg(F.max("time")).first()[0])
    return max(full[0] or 0.0, inside or 0.0)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents that the mix takes, each as often as it takes them.

    Rows that repeat an id and its text are all taken as often as the first of them.
    """
    taken = (mix_sources(docs, **options).filter("copies > 0")
             .groupBy(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"))
             .agg(F.sequence(F.lit(1), F.max("copies")).alias("_copies")))
    name = unused(docs, "_copy")
    return docs.join(taken, same_text(docs, taken)).select(
        *[docs[c] for c in docs.columns], F.explode(taken["_copies"]).alias(name)).drop(name)


def corpus_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of 1.5 times the corpus."""
    return mix_sources(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")
