"""Loan journeys through the milestone groups.

A loan's journey is the order in which it first reached each milestone
group.  From the journeys come transition counts between consecutive
groups and, treating those as a Markov chain, the probability that a loan
sitting in a group eventually reaches funding.

Every step is grouped per loan version (a handful of groups each), so no
task ever holds more than one loan's history; the only driver-side step is
solving the absorption equations, whose size is the number of milestone
groups of the fixed milestone dimension.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanfunnel.config import GROUP_FUNDED, UNKNOWN_LOAN, FunnelConfig
from loanfunnel.operators.filters import first_occurrence
from loanfunnel.operators.joins import current_loans
from loanfunnel.sources.tables import Sources

# The chain has one state per milestone group; the milestone dimension is a
# fixed table of a few dozen rows, so the equations are solved on the driver.


def loan_journey(spark: SparkSession, source, cfg: FunnelConfig | None = None) -> DataFrame:
    """Per current numbered loan version, its milestone groups in order of first occurrence.

    Events are first reduced per (loan version, milestone) with map-side
    combine, so even a loan version holding a large share of all events (the
    unknown-loan member) is a few rows before the join to current loans.  The
    join's output is partitioned by loan, and one grouping inside that
    partitioning lists each loan's few milestones by their earliest time (ties
    by smaller group).  A group's first place in that list is its own.
    """
    t = Sources.resolve(spark, source)
    per_ms = t.milestone_fact.groupBy("loan_sk", "milestone_sk").agg(
        F.count(F.lit(1)).alias("_n"), F.min("event_ts").alias("_first"),
        F.max("event_ts").alias("_last"))
    ev = (per_ms.join(current_loans(t), "loan_sk")
          .join(t.milestone_dim.select("milestone_sk", "group_id"), "milestone_sk"))
    step = F.when(F.col("group_id").isNotNull() & F.col("_first").isNotNull(),
                  F.struct(F.col("_first").alias("ts"), F.col("group_id").alias("g")))
    per_loan = ev.groupBy("loan_sk", "loan_number").agg(
        F.sum("_n").cast("long").alias("n_events"),
        F.array_sort(F.collect_list(step)).alias("_steps"),
        F.min("_first").alias("first_event_ts"), F.max("_last").alias("last_event_ts"))
    return per_loan.select(
        "loan_sk", "loan_number", "n_events",
        F.array_distinct(F.transform("_steps", lambda s: s["g"])).alias("journey"),
        "first_event_ts", "last_event_ts")


def group_sequences(t: Sources) -> DataFrame:
    """Each loan's groups with their first time and position (1, 2, ...) in its journey.

    First time = earliest timed stored rank-1 event of the group; groups
    without one have no place in the order and are left out.  Rank-1 rows are
    about one per loan and group, so they are shuffled once by loan, and the
    grouping and the per-loan windows after it reuse that partitioning.
    """
    ms = t.milestone_dim.where(F.col("group_id").isNotNull()).select("milestone_sk", "group_id")
    firsts = (first_occurrence(t.milestone_fact)
              .where((F.col("loan_sk") != UNKNOWN_LOAN) & F.col("event_ts").isNotNull())
              .select("loan_sk", "milestone_sk", "event_ts")
              .join(ms, "milestone_sk")
              .repartition("loan_sk")
              .groupBy("loan_sk", "group_id").agg(F.min("event_ts").alias("first_ts")))
    w = Window.partitionBy("loan_sk").orderBy("first_ts", "group_id")
    return firsts.withColumn("pos", F.row_number().over(w))


def milestone_transition_counts(spark: SparkSession, source,
                                cfg: FunnelConfig | None = None) -> DataFrame:
    """How often loans move from one milestone group to the next."""
    t = Sources.resolve(spark, source)
    # In the order that the positions are numbered in, so both share one sort.
    w = Window.partitionBy("loan_sk").orderBy("first_ts", "group_id")
    pairs = (group_sequences(t).withColumn("to_group", F.lead("group_id").over(w))
             .where(F.col("to_group").isNotNull())
             .select(F.col("group_id").alias("from_group"), "to_group"))
    # A loan has each group once in its sequence, so each pair at most once.
    return pairs.groupBy("from_group", "to_group").agg(
        F.count(F.lit(1)).alias("transitions"), F.count(F.lit(1)).alias("loans"))


def absorbing_transitions(t: Sources, target: int = GROUP_FUNDED) -> DataFrame:
    """Transition counts of the journeys cut after their first ``target`` group.

    A journey that never reaches ``target`` ends in an extra END state,
    written as a null ``to_group``.
    """
    seq = group_sequences(t)
    loan = Window.partitionBy("loan_sk")
    seq = (seq.withColumn("_hit", F.min(F.when(F.col("group_id") == target, F.col("pos")))
                          .over(loan))
           .where(F.col("_hit").isNull() | (F.col("pos") <= F.col("_hit"))))
    w = Window.partitionBy("loan_sk").orderBy("pos")
    steps = (seq.withColumn("to_group", F.lead("group_id").over(w))
             .where(F.col("group_id") != target))
    return steps.groupBy(F.col("group_id").alias("from_group"), "to_group").agg(
        F.count(F.lit(1)).alias("n"))


def milestone_absorption_probability(spark: SparkSession, source,
                                     cfg: FunnelConfig | None = None,
                                     target: int = GROUP_FUNDED) -> DataFrame:
    """Probability that a loan in each group eventually reaches ``target`` (funding).

    With P(a, b) the observed share of moves from a to b (END included),
    h(target) = 1, h(END) = 0 and h(a) = sum_b P(a, b) h(b) elsewhere; the
    system (I - Q) h = r is solved for the transient groups.  The counts are
    aggregated on the cluster; only the group-by-group matrix is collected.
    """
    t = Sources.resolve(spark, source)
    counts = absorbing_transitions(t, target).collect()
    states = sorted({r["from_group"] for r in counts})
    schema = T.StructType([T.StructField("group_id", T.IntegerType()),
                           T.StructField("p_funded", T.DoubleType())])
    if not states:
        return spark.createDataFrame([], schema)
    idx = {g: i for i, g in enumerate(states)}
    q = np.zeros((len(states), len(states)))
    r = np.zeros(len(states))
    out_total = np.zeros(len(states))
    for row in counts:
        a, b, n = idx[row["from_group"]], row["to_group"], row["n"]
        out_total[a] += n
        if b == target:
            r[a] += n
        elif b is not None:
            q[a, idx[b]] += n
    q /= out_total[:, None]
    r /= out_total
    h = np.linalg.solve(np.eye(len(states)) - q, r)
    h = np.clip(h, 0.0, 1.0)
    return spark.createDataFrame([(int(g), float(h[idx[g]])) for g in states], schema)
