"""Do referral loans convert better than others, all else being equal?

``referral_lift`` compares both within each allocation month, ``referral_matched_lift``
with loans of the same month whose clients are alike.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanfunnel.config import FunnelConfig, resolve
from loanfunnel.functions.columns import ratio
from loanfunnel.operators.metrics import count_rows
from loanfunnel.plans.allocation import allocation_detail, detail_with_folder
from loanfunnel.sources.sinks import replace_table, stage_result, table_path
from loanfunnel.sources.tables import Sources

OUTCOMES = ("credited", "foldered", "closed")
# 95% of a normal distribution lie within so many standard deviations.
NORMAL_95 = 1.96


def referral_lift(spark: SparkSession, source, cfg: FunnelConfig | None = None) -> DataFrame:
    """For each outcome the rates of referral and other rows, and the difference within months.

    Months weigh by the size of both sides, so a month with few referrals counts little;
    months that lack either side are left out.  One aggregation reduces the rows to a
    line per month, and the rest works on those.
    """
    cfg = resolve(cfg)
    t = Sources.resolve(spark, source)
    rows = detail_with_folder(t, cfg).where("is_mature = 1")
    referral = F.col("is_referral")
    sums = [F.sum(F.when(referral == side, F.col(o))).cast("double").alias(f"{o}_{side}") for o in OUTCOMES for side in (0, 1)]
    months = rows.groupBy("month_key").agg(F.sum(referral).cast("double").alias("n1"), F.sum(1 - referral).cast("double").alias("n0"),
                                           *sums).where("n1 > 0 AND n0 > 0")
    outcomes = months.select("n1", "n0", F.explode(F.array(*[
        F.struct(F.lit(o).alias("outcome"), F.col(f"{o}_1").alias("r1"), F.col(f"{o}_0").alias("r0")) for o in OUTCOMES])).alias("o"))
    p1, p0, n1, n0 = F.col("o.r1") / F.col("n1"), F.col("o.r0") / F.col("n0"), F.col("n1"), F.col("n0")
    weight = n1 * n0 / (n1 + n0)
    spread = p1 * (1 - p1) / n1 + p0 * (1 - p0) / n0
    found = outcomes.groupBy("o.outcome").agg(
        F.sum(n1).cast("long").alias("referrals"), F.sum(n0).cast("long").alias("others"),
        (F.sum("o.r1") / F.sum(n1)).alias("referral_rate"), (F.sum("o.r0") / F.sum(n0)).alias("other_rate"),
        (F.sum(weight * (p1 - p0)) / F.sum(weight)).alias("lift"),
        (F.sqrt(F.sum(weight * weight * spread)) / F.sum(weight)).alias("std_error"))
    names = spark.range(1).select(F.explode(F.array(*map(F.lit, OUTCOMES))).alias("outcome"))
    error = NORMAL_95 * F.col("std_error")
    return names.join(found, "outcome", "left").select(
        "outcome", F.coalesce("referrals", F.lit(0)).alias("referrals"), F.coalesce("others", F.lit(0)).alias("others"),
        "referral_rate", "other_rate", "lift", "std_error", (F.col("lift") - error).alias("low"), (F.col("lift") + error).alias("high"))


# What a difference of one weighs: a point of credit score, a percent of debts, a unit of the loan amount.
DISTANCE_WEIGHTS = {"credit_score": 2500, "debt_ratio_pct": 10000, "loan_amount": 1}
MOST_DISTANCE = 100_000
# Matches are looked for within these shares of the greatest distance, nearest first.
SEARCH_STEPS = (1 / 64, 1 / 16, 1 / 4, 1)


def nearest_matches(loans: DataFrame, others: DataFrame, weights: dict[str, int] = DISTANCE_WEIGHTS,
                    most: int = MOST_DISTANCE, cfg: FunnelConfig | None = None) -> DataFrame:
    """Each loan of ``loans`` with all its nearest ``others`` of the same month: loan_number, match, closed, distance.

    Both have loan_number, month_key, closed and the columns of ``weights``.  The loans lie
    in a grid of cells as wide as the distance that is searched, so a match is in the same
    cell or one beside it, and a join on cells finds it.  The search starts in small cells; only
    loans without a match go on to larger ones.  So dense months don't compare all with all.
    """
    def cell(column: str, width: int) -> Column:
        return F.floor(F.col(column) * weights[column] / width)

    apart = reduce(lambda a, b: a + b, [w * F.abs(F.col(f"l.{c}") - F.col(f"o.{c}")).cast("long") for c, w in weights.items()])
    found = []
    for step in SEARCH_STEPS:
        width = max(1, int(most * step))
        cells = [f"cell_{c}" for c in weights]
        near = loans
        for c in weights:
            near = near.withColumn(f"cell_{c}", F.explode(F.sequence(cell(c, width) - 1, cell(c, width) + 1)))
        there = others.withColumns({f"cell_{c}": cell(c, width) for c in weights})
        pairs = near.alias("l").join(there.alias("o"), ["month_key", *cells]).where(apart <= width).select(
            "l.loan_number", F.col("o.loan_number").alias("match"), F.col("o.closed").alias("closed"), apart.alias("distance"))
        nearest = Window.partitionBy("loan_number").orderBy("distance")
        found.append(stage_result(pairs.withColumn("_rank", F.rank().over(nearest)).where("_rank = 1").drop("_rank"), "matches", cfg))
        loans = stage_result(loans.join(found[-1], "loan_number", "left_anti"), "unmatched", cfg)
    return reduce(DataFrame.unionByName, found)


def referral_matched_lift(spark: SparkSession, source, cfg: FunnelConfig | None = None) -> DataFrame:
    """Per month, how often referral loans closed and how often their nearest matches did.

    Replaces the table ``referral_matches``, which holds each matched referral with its
    matches and their distance.  Loans without a full profile are left out.
    """
    cfg = resolve(cfg)
    t = Sources.resolve(spark, source)
    profiles = t.loan_profile.groupBy("loan_number").agg(*[F.max(c).alias(c) for c in DISTANCE_WEIGHTS]).dropna()
    loans = stage_result(allocation_detail(spark, t, cfg).where("is_mature = 1").groupBy("loan_number").agg(
        F.min("month_key").alias("month_key"), F.max("closed").alias("closed"), F.max("is_referral").alias("is_referral")
    ).join(profiles, "loan_number"), "profiled_loans", cfg)
    referrals = loans.where("is_referral = 1")
    matches = nearest_matches(referrals, loans.where("is_referral = 0"), cfg=cfg)
    replace_table(matches, table_path(spark, "referral_matches", cfg))
    rates = matches.groupBy("loan_number").agg(F.avg("closed").alias("match_rate"), F.min("distance").alias("distance"))
    months = referrals.join(rates, "loan_number", "left").groupBy("month_key").agg(
        count_rows("referrals"), F.count("distance").alias("matched"),
        F.sum(F.when(F.col("distance").isNotNull(), F.col("closed"))).alias("closed"),
        F.avg("match_rate").alias("match_rate"), F.avg("distance").alias("mean_distance"))
    return months.select("month_key", "referrals", "matched", ratio("closed", "matched").alias("referral_rate"),
                         "match_rate", "mean_distance")
