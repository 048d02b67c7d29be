"""The allocation funnel: of the loans first allocated to a banker in a month,
how many reached a credit pull and how many closed, referral against the rest.

Outcomes are not date-bounded: a credit pull or closing counts whenever it
happened and is credited to the allocation month, so old months change when
the report is refreshed.  Only the entry event is windowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanfunnel.config import FunnelConfig, resolve
from loanfunnel.functions.columns import (
    code_flag,
    code_segment,
    elapsed_days,
    happened_after,
    maturity_flag,
    norm_code,
    ratio,
    seconds_between,
    ts_literal,
)
from loanfunnel.operators.filters import first_occurrence, known_loans
from loanfunnel.operators.joins import events_in_groups, month_of_day
from loanfunnel.operators.metrics import conversion_rate, count_rows, funnel_counts, sum_flag
from loanfunnel.operators.ranking import earliest_tagged, top_n_per_group
from loanfunnel.plans.cohorts import allocation_cohort
from loanfunnel.plans.enrichment import ENRICHED_COLUMNS, eligible_cohort
from loanfunnel.sources.sinks import publish_table, stage_result
from loanfunnel.sources.tables import Sources

DETAIL_COLUMNS = ENRICHED_COLUMNS + ["entered", "credited", "closed", "days_to_close",
                                     "is_mature", "is_referral", "segment", "is_subsegment"]
REPORT_KEYS = ["month_key", "is_mature", "is_subsegment", "segment"]
REPORT_COLUMNS = REPORT_KEYS + ["allocations", "closed", "credited", "close_rate", "refresh_ts"]


def earliest_credit_pull(spark: SparkSession, source, cfg: FunnelConfig | None = None) -> DataFrame:
    """Each loan version's true first credit pull across the credit groups.

    Every credit group has its own stored rank 1, so the first pull overall
    is the earliest of those; a null event time counts as earliest, as in a
    ranking ordered by time; equal times go to the smaller group.  One hash
    aggregation per loan with map-side combine.
    """
    cfg = resolve(cfg)
    t = Sources.resolve(spark, source)
    cand = events_in_groups(t, cfg.credit_groups, first_occurrence(t.milestone_fact))
    first = earliest_tagged(cand, "loan_sk", "event_ts", "group_id", cfg.credit_groups)
    return first.select("loan_sk", F.col("event_ts").alias("first_credit_ts"),
                        F.col("group_id").alias("credit_group"))


def folder_times(t: Sources, cfg: FunnelConfig) -> DataFrame:
    """``loan_sk`` and ``folder_times``, the distinct times of its stored first folders (one, as a rule)."""
    folders = events_in_groups(t, cfg.folder_groups, first_occurrence(known_loans(t.milestone_fact)))
    return folders.groupBy("loan_sk").agg(F.collect_set("event_ts").alias("folder_times"))


def detail_from(cohort: DataFrame, t: Sources, cfg: FunnelConfig, *extra: Column) -> DataFrame:
    """The detail rows of a cohort; ``extra`` columns may use any column that the cohort has."""
    credit = earliest_credit_pull(t.spark, t, cfg).select("loan_sk", "first_credit_ts")
    cs = cfg.case_sensitive
    referral = cfg.codes(cfg.referral_codes)
    df = eligible_cohort(cohort.join(credit, "loan_sk", "left"), t, cfg)
    return df.select(
        *ENRICHED_COLUMNS,
        F.lit(1).alias("entered"),
        happened_after("first_credit_ts", "event_ts").alias("credited"),
        happened_after("closing_ts", "event_ts").alias("closed"),
        elapsed_days("event_ts", "closing_ts").alias("days_to_close"),
        maturity_flag("event_date_key", cfg.maturity_key).alias("is_mature"),
        code_flag("web_code", referral, cs).alias("is_referral"),
        code_segment("web_code", referral, cfg.referral_label, cfg.other_label, cs).alias("segment"),
        code_flag("web_code", cfg.codes(cfg.subsegment_codes), cs).alias("is_subsegment"),
        *extra,
    )


def allocation_detail(spark: SparkSession, source, cfg: FunnelConfig | None = None) -> DataFrame:
    """Row-level allocation funnel: one row per eligible allocation row."""
    cfg = resolve(cfg)
    t = Sources.resolve(spark, source)
    return detail_from(allocation_cohort(spark, t, cfg), t, cfg)


def report_from(detail: DataFrame, cfg: FunnelConfig) -> DataFrame:
    rep = funnel_counts(detail, REPORT_KEYS, "allocations",
                        {"closed": "closed", "credited": "credited"})
    return rep.select(*REPORT_KEYS, "allocations", "closed", "credited",
                      conversion_rate("closed", "allocations", "close_rate"),
                      ts_literal(cfg.as_of).alias("refresh_ts"))


def allocation_report(spark: SparkSession, source, cfg: FunnelConfig | None = None) -> DataFrame:
    """Monthly allocation funnel by maturity, referral sub-segment and segment.

    The production path stages the cohort and the detail rows, then replaces
    the published report, so a rerun after a stop yields the same table.
    Results of earlier runs stay readable.
    """
    cfg = resolve(cfg)
    t = Sources.resolve(spark, source)
    if not cfg.stage:
        return report_from(allocation_detail(spark, t, cfg), cfg)
    cohort = stage_result(allocation_cohort(spark, t, cfg), "allocation_cohort", cfg)
    detail = stage_result(detail_from(cohort, t, cfg), "allocation_detail", cfg)
    return publish_table(report_from(detail, cfg), "allocation_report", cfg)


def allocation_report_totals(spark: SparkSession, source,
                             cfg: FunnelConfig | None = None) -> DataFrame:
    """The allocation report plus month subtotals and a grand total (one rollup pass)."""
    cfg = resolve(cfg)
    detail = allocation_detail(spark, source, cfg)
    g = (detail.rollup("month_key", F.struct(*REPORT_KEYS[1:]).alias("_k"))
         .agg(count_rows("allocations"), sum_flag("closed"), sum_flag("credited"),
              F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "month")
             .otherwise("all"))
    return g.select(
        level.alias("level"), "month_key",
        *[F.col(f"_k.{k}").alias(k) for k in REPORT_KEYS[1:]],
        "allocations", "closed", "credited",
        ratio("closed", "allocations").alias("close_rate"),
        ts_literal(cfg.as_of).alias("refresh_ts"))


def allocation_credit_rate(spark: SparkSession, source,
                           cfg: FunnelConfig | None = None) -> DataFrame:
    """Monthly share of eligible first allocations followed by a credit pull, by segment."""
    d = allocation_detail(spark, source, cfg)
    return (d.groupBy("month_key", "segment").agg(count_rows("allocations"), sum_flag("credited"))
            .withColumn("credit_rate", ratio("credited", "allocations")))


def detail_with_folder(t: Sources, cfg: FunnelConfig) -> DataFrame:
    """The allocation detail with ``folder_ts`` (first later folder) and the 0/1 flag ``foldered``.

    The cohort meets each loan version's few folder times before it is enriched, so the
    detail is built once and not joined to itself.
    """
    cohort = allocation_cohort(t.spark, t, cfg).join(folder_times(t, cfg), "loan_sk", "left")
    later = F.array_min(F.filter("folder_times", lambda ts: ts > F.col("event_ts")))
    return detail_from(cohort, t, cfg, later.alias("folder_ts")).withColumn(
        "foldered", F.when(F.col("folder_ts").isNotNull(), 1).otherwise(0))


def allocation_to_folder_conversion(spark: SparkSession, source,
                                    cfg: FunnelConfig | None = None) -> DataFrame:
    """Monthly share of eligible first allocations whose loan later reached a folder."""
    cfg = resolve(cfg)
    t = Sources.resolve(spark, source)
    d = detail_with_folder(t, cfg)
    return (d.groupBy("month_key", "segment").agg(count_rows("allocations"), sum_flag("foldered"))
            .withColumn("folder_rate", ratio("foldered", "allocations")))


def allocation_to_folder_days(spark: SparkSession, source,
                              cfg: FunnelConfig | None = None) -> DataFrame:
    """Mean days from eligible first allocation to the first later folder, per month."""
    cfg = resolve(cfg)
    t = Sources.resolve(spark, source)
    d = detail_with_folder(t, cfg).where(F.col("foldered") == 1)
    return (d.groupBy("month_key")
            .agg(count_rows("foldered"),
                 F.sum(seconds_between("event_ts", "folder_ts")).alias("_s"))
            .select("month_key", "foldered",
                    (F.col("_s").cast("double") / (F.col("foldered") * 86400.0))
                    .alias("avg_days_to_folder")))


def monthly_funnel_stages(spark: SparkSession, source,
                          cfg: FunnelConfig | None = None) -> DataFrame:
    """One funnel line per allocation month: allocations, credit, folder, closing."""
    cfg = resolve(cfg)
    t = Sources.resolve(spark, source)
    d = detail_with_folder(t, cfg)
    return d.groupBy("month_key").agg(count_rows("allocations"), sum_flag("credited"),
                                      sum_flag("foldered"), sum_flag("closed"))


def credit_timing_split(spark: SparkSession, source,
                        cfg: FunnelConfig | None = None) -> DataFrame:
    """Per month, allocations whose first credit pull came after, at/before, or unknown."""
    cfg = resolve(cfg)
    t = Sources.resolve(spark, source)
    credit = earliest_credit_pull(spark, t, cfg).select("loan_sk", "first_credit_ts")
    d = allocation_detail(spark, t, cfg).join(credit, "loan_sk", "left")
    after = F.col("first_credit_ts") > F.col("event_ts")
    not_after = F.col("first_credit_ts") <= F.col("event_ts")
    return d.groupBy("month_key").agg(
        count_rows("allocations"),
        F.count(F.when(after, 1)).alias("credit_after"),
        F.count(F.when(not_after, 1)).alias("credit_not_after"),
        F.count(F.when(~F.coalesce(after | not_after, F.lit(False)), 1)).alias("credit_unknown"))


def close_maturity_curve(spark: SparkSession, source, cfg: FunnelConfig | None = None,
                         max_days: int = 120) -> DataFrame:
    """Cumulative share of each month's allocations closed within d days, d = 0..max_days.

    Each closed row lands in one bucket (the smallest whole d with
    days_to_close <= d); per month the buckets are counted, expanded over the
    fixed 0..max_days grid and summed cumulatively, so the work is one
    aggregation plus a tiny per-month window.
    """
    d = allocation_detail(spark, source, cfg)
    bucket = F.when((F.col("closed") == 1) & (F.col("days_to_close") <= max_days),
                    F.greatest(F.lit(0), F.ceil(F.col("days_to_close")).cast("int")))
    counts = (d.where(bucket.isNotNull()).groupBy("month_key", bucket.alias("days"))
              .agg(count_rows("n")))
    months = d.groupBy("month_key").agg(count_rows("allocations"))
    grid = months.select("month_key", "allocations",
                         F.explode(F.sequence(F.lit(0), F.lit(max_days))).alias("days"))
    w = Window.partitionBy("month_key").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    curve = (grid.join(counts, ["month_key", "days"], "left")
             .withColumn("closed_within", F.sum(F.coalesce(F.col("n"), F.lit(0))).over(w).cast("long")))
    return curve.select("month_key", F.col("days").cast("int"), "allocations", "closed_within",
                        ratio("closed_within", "allocations").alias("closed_share"))


def web_code_funnel(spark: SparkSession, source, cfg: FunnelConfig | None = None) -> DataFrame:
    """Allocations, credit pulls and closings per normalised marketing code."""
    cfg = resolve(cfg)
    d = allocation_detail(spark, source, cfg)
    g = d.groupBy(norm_code("web_code", cfg.case_sensitive).alias("code")).agg(
        count_rows("allocations"), sum_flag("credited"), sum_flag("closed"),
        F.max("is_referral").alias("is_referral"))
    return g.select("code", "allocations", "credited", "closed",
                    ratio("closed", "allocations").alias("close_rate"), "is_referral")


def banker_funnel(spark: SparkSession, source, cfg: FunnelConfig | None = None) -> DataFrame:
    """Eligible first allocations, credit pulls and closings per owning person."""
    d = allocation_detail(spark, source, cfg)
    g = d.groupBy("common_id").agg(count_rows("allocations"), sum_flag("credited"),
                                   sum_flag("closed"))
    return g.withColumn("close_rate", ratio("closed", "allocations"))


def banker_top_closers(spark: SparkSession, source, cfg: FunnelConfig | None = None,
                       n: int = 10) -> DataFrame:
    """Per allocation month, the ``n`` owning persons with most closings."""
    d = allocation_detail(spark, source, cfg).where(F.col("common_id").isNotNull())
    g = d.groupBy("month_key", "common_id").agg(count_rows("allocations"), sum_flag("closed"))
    top = top_n_per_group(g, "month_key", [F.col("closed").desc(), F.col("allocations").desc(),
                                          F.col("common_id").asc()], n)
    return top.select("month_key", F.col("rank_in_month").cast("int"), "common_id",
                      "allocations", "closed")


def banker_close_rate_shrunk(spark: SparkSession, source, cfg: FunnelConfig | None = None,
                             prior_weight: float = 20.0) -> DataFrame:
    """Per owning person, the close rate shrunk toward the overall rate.

    shrunk = (closed + w * p) / (allocations + w), with p the overall rate of
    all detail rows, so small books are pulled toward p.
    """
    d = allocation_detail(spark, source, cfg)
    g = d.groupBy("common_id").agg(count_rows("allocations"), sum_flag("closed"))
    p = g.agg(F.sum("closed").cast("double") / F.sum("allocations")).scalar()
    w = F.lit(float(prior_weight))
    return (g.where(F.col("common_id").isNotNull())
            .select("common_id", "allocations", "closed",
                    ((F.col("closed") + w * p) / (F.col("allocations") + w)).alias("shrunk_rate")))


def reallocation_rate(spark: SparkSession, source, cfg: FunnelConfig | None = None) -> DataFrame:
    """Per allocation month, the share of cohort loans allocated again later (rank >= 2)."""
    cfg = resolve(cfg)
    t = Sources.resolve(spark, source)
    c = allocation_cohort(spark, t, cfg).join(month_of_day(t), "event_date_key")
    again = (events_in_groups(t, cfg.allocation_groups)
             .where(F.col("group_rank") >= 2).select("loan_sk").distinct()
             .withColumn("_again", F.lit(1)))
    loans = c.select("month_key", "loan_sk").distinct().join(again, "loan_sk", "left")
    g = loans.groupBy("month_key").agg(count_rows("loans"),
                                       F.count(F.col("_again")).alias("reallocated"))
    return g.withColumn("share", ratio("reallocated", "loans"))


def audit_sample(spark: SparkSession, source, cfg: FunnelConfig | None = None,
                 per_stratum: int = 20, seed: int = 17) -> DataFrame:
    """A stratified random sample of eligible allocation loans for file review.

    Each distinct loan number of a (month, segment) stratum gets a seeded
    hash of (seed, loan number) as its random key; the ``per_stratum``
    smallest keys are picked, which is a uniform sample without replacement
    that the same seed reproduces.
    """
    d = allocation_detail(spark, source, cfg)
    strata = d.select("month_key", "segment", "loan_number").distinct()
    keyed = strata.withColumn("_r", F.xxhash64(F.lit(seed), F.col("loan_number")))
    picked = top_n_per_group(keyed, ["month_key", "segment"],
                             [F.col("_r").asc(), F.col("loan_number").asc()], per_stratum, "_rank")
    return picked.select("month_key", "segment", "loan_number")



def referral_segment_mix(spark: SparkSession, source,
                         cfg: FunnelConfig | None = None) -> DataFrame:
    """Per month, the share of eligible allocations and folders from the referral segment.

    Months come from either funnel; a month one funnel lacks counts 0 there.
    Both sides are reduced to one row per month before they are joined.
    """
    from loanfunnel.plans.folder import folder_detail

    cfg = resolve(cfg)
    t = Sources.resolve(spark, source)
    a = allocation_detail(spark, t, cfg).groupBy("month_key").agg(
        count_rows("allocations"), sum_flag("is_referral", "referral_allocations"))
    f = folder_detail(spark, t, cfg).groupBy("month_key").agg(
        count_rows("folders"),
        F.count(F.when(F.col("segment") == cfg.referral_label, 1)).alias("referral_folders"))
    m = a.join(f, "month_key", "full")
    z = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
         for c in ("allocations", "referral_allocations", "folders", "referral_folders")]
    m = m.select("month_key", *z)
    return m.select("*", ratio("referral_allocations", "allocations")
                    .alias("referral_allocation_share"),
                    ratio("referral_folders", "folders").alias("referral_folder_share"))
