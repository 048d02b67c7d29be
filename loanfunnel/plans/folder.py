"""The folder funnel: of the loans first reaching the folder milestone in a
month, how many closed, how fast, and why the others were withdrawn or denied.

The loss reason of a loan is its latest reason event of the loss groups,
expanded through the reason bridge; it is shown only for loans with a kill
date, so the null-reason group mixes open, closed and killed-without-reason
loans.  A loan can be both killed and closed.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanfunnel.config import EVENT_STATUS_CHANGE, STATUS_DENIED, STATUS_WITHDRAWN, FunnelConfig, resolve
from loanfunnel.functions.columns import (
    code_segment,
    happened_after,
    kill_date,
    ratio,
    reason_if_killed,
    seconds_between,
    seconds_to_convert,
    ts_literal,
)
from loanfunnel.operators.joins import expand_reasons
from loanfunnel.operators.metrics import count_rows, funnel_counts, mean_days
from loanfunnel.operators.ranking import latest_per_key, top_n_per_group
from loanfunnel.plans.cohorts import folder_cohort
from loanfunnel.plans.enrichment import ENRICHED_COLUMNS, eligible_cohort
from loanfunnel.sources.sinks import publish_table, stage_result
from loanfunnel.sources.tables import Sources

DETAIL_COLUMNS = ENRICHED_COLUMNS + ["entered", "closed", "seconds_to_close", "days_to_close",
                                     "segment", "kill_ts", "kill_reason", "kill_subreason"]
REPORT_KEYS = ["segment", "month_key", "kill_reason", "kill_subreason"]
REASON_COLUMNS = ["loan_sk", "event_date_key", "event_time_key", "reason_sk", "reason",
                  "subreason_sk", "subreason"]


def reason_events_expanded(spark: SparkSession, source,
                           cfg: FunnelConfig | None = None) -> DataFrame:
    """Loss-reason events, one row per (reason, sub-reason) pair of their bridge group."""
    cfg = resolve(cfg)
    t = Sources.resolve(spark, source)
    return expand_reasons(t, cfg.loss_groups).select(
        "loan_sk", "event_name", "event_date_key", "event_time_key", "reason_sk", "reason",
        "subreason_sk", "subreason")


def latest_reason_order(date_key="event_date_key", time_key="event_time_key") -> list:
    """Ordering of reason candidates, larger wins: latest day, then latest time
    (a null time below every time of that day), then the smaller reason key,
    then the smaller sub-reason key.  Fully tied candidates are settled by
    the larger reason and sub-reason text."""
    return [F.col(date_key), F.col(time_key).isNotNull(), F.coalesce(F.col(time_key), F.lit(0)),
            -F.col("reason_sk"), -F.col("subreason_sk")]


def latest_reasons_of(candidates: DataFrame) -> DataFrame:
    payload = ["reason", "subreason", "event_date_key", "event_time_key", "reason_sk",
               "subreason_sk"]
    best = latest_per_key(candidates, "loan_sk", latest_reason_order(), payload)
    return best.select(*REASON_COLUMNS)


def latest_loss_reason(spark: SparkSession, source, cfg: FunnelConfig | None = None) -> DataFrame:
    """Each loan version's latest loss reason and sub-reason.

    Candidates are the bridge-expanded events, so an event with no bridge
    row is no candidate and an older one can win.  One partial aggregation
    per loan; no ranking window, so a loan with very many events is reduced
    inside each task before the shuffle.
    """
    cfg = resolve(cfg)
    t = Sources.resolve(spark, source)
    return latest_reasons_of(expand_reasons(t, cfg.loss_groups))


def detail_from(cohort: DataFrame, t: Sources, cfg: FunnelConfig) -> DataFrame:
    reasons = latest_loss_reason(t.spark, t, cfg).select(
        "loan_sk", F.col("reason").alias("_reason"), F.col("subreason").alias("_subreason"))
    df = eligible_cohort(cohort.join(reasons, "loan_sk", "left"), t, cfg)
    kill = kill_date("withdrawn_ts", "denied_ts")
    secs = seconds_to_convert("event_ts", "closing_ts")
    return df.select(
        *ENRICHED_COLUMNS,
        F.lit(1).alias("entered"),
        happened_after("closing_ts", "event_ts").alias("closed"),
        secs.alias("seconds_to_close"),
        (secs / F.lit(86400.0)).alias("days_to_close"),
        code_segment("web_code", cfg.codes(cfg.referral_codes), cfg.referral_label,
                     cfg.other_label, cfg.case_sensitive).alias("segment"),
        kill.alias("kill_ts"),
        reason_if_killed(kill, "_reason").alias("kill_reason"),
        reason_if_killed(kill, "_subreason").alias("kill_subreason"),
    )


def folder_detail(spark: SparkSession, source, cfg: FunnelConfig | None = None) -> DataFrame:
    """Row-level folder funnel: one row per eligible folder row."""
    cfg = resolve(cfg)
    t = Sources.resolve(spark, source)
    return detail_from(folder_cohort(spark, t, cfg), t, cfg)


def report_from(detail: DataFrame) -> DataFrame:
    return funnel_counts(detail, REPORT_KEYS, "folders", {"converted": "closed"},
                         mean_days("seconds_to_close", "avg_days_to_close"))


def folder_report(spark: SparkSession, source, cfg: FunnelConfig | None = None) -> DataFrame:
    """Monthly folder conversion and mean days to close, by segment and latest loss reason.

    As the allocation report: the cohort and detail rows are staged, and the
    published report is replaced.
    """
    cfg = resolve(cfg)
    t = Sources.resolve(spark, source)
    if not cfg.stage:
        return report_from(folder_detail(spark, t, cfg))
    cohort = stage_result(folder_cohort(spark, t, cfg), "folder_cohort", cfg)
    detail = stage_result(detail_from(cohort, t, cfg), "folder_detail", cfg)
    return publish_table(report_from(detail), "folder_report", cfg)


def kill_outcomes_by_segment(spark: SparkSession, source,
                             cfg: FunnelConfig | None = None) -> DataFrame:
    """Per month and segment, how eligible folders ended."""
    d = folder_detail(spark, source, cfg)
    return d.groupBy("month_key", "segment").agg(
        count_rows("folders"),
        F.count(F.col("withdrawn_ts")).alias("withdrawn"),
        F.count(F.when(F.col("withdrawn_ts").isNull() & F.col("denied_ts").isNotNull(), 1))
        .alias("denied_only"),
        F.count(F.when(F.col("kill_ts").isNotNull() & (F.col("closed") == 1), 1))
        .alias("killed_and_closed"),
        F.count(F.col("kill_reason")).alias("with_reason"))


def loss_reason_share(spark: SparkSession, source, cfg: FunnelConfig | None = None) -> DataFrame:
    """Among killed eligible folders, the share of each latest loss reason per month."""
    d = folder_detail(spark, source, cfg).where(F.col("kill_ts").isNotNull())
    g = d.groupBy("month_key", "kill_reason").agg(count_rows("killed"))
    w = Window.partitionBy("month_key")
    return (g.withColumn("month_killed", F.sum("killed").over(w).cast("long"))
            .withColumn("share", ratio("killed", "month_killed")))


def top_loss_reasons(spark: SparkSession, source, cfg: FunnelConfig | None = None,
                     n: int = 3) -> DataFrame:
    """The ``n`` most frequent latest reason pairs among killed eligible folders, per month."""
    d = folder_detail(spark, source, cfg).where(F.col("kill_reason").isNotNull())
    g = d.groupBy("month_key", "kill_reason", "kill_subreason").agg(count_rows("killed"))
    top = top_n_per_group(g, "month_key", [F.col("killed").desc(), F.col("kill_reason").asc(),
                                          F.col("kill_subreason").asc_nulls_first()], n)
    return top.select("month_key", F.col("rank_in_month").cast("int"), "kill_reason",
                      "kill_subreason", "killed")


def _closed_days(spark, source, cfg) -> DataFrame:
    return folder_detail(spark, source, cfg).where(F.col("closed") == 1)


def time_to_close_quantiles(spark: SparkSession, source,
                            cfg: FunnelConfig | None = None) -> DataFrame:
    """Exact median and 90th percentile of days from folder to close, per month and segment.

    The quantile is the smallest value with at least q of the group at or
    below it (an observed value).  Values are counted per distinct value
    first, so a group's work is proportional to its distinct values, and
    the cumulative count comes from a window over that reduced table.
    """
    d = _closed_days(spark, source, cfg)
    keys = ["month_key", "segment"]
    return _exact_quantiles(d, keys, "days_to_close", {"median_days": 0.5, "p90_days": 0.9},
                            "converted")


def _exact_quantiles(d: DataFrame, keys: list[str], value: str, qs: dict[str, float],
                     count_name: str) -> DataFrame:
    """Exact q-quantiles per group: the smallest value v with count(x <= v) >= q * n.

    Done in two passes so that no task holds a whole group.  Values are
    first counted per whole-unit bucket (floor of the value); cumulative
    bucket counts, a table of one row per (group, bucket), locate for each
    quantile the bucket holding its rank.  Only the values of those buckets
    are then ranked, each bucket in its own window partition.
    """
    qfrac = {name: Fraction(q).limit_denominator(10_000) for name, q in qs.items()}
    vals = (d.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(count_rows("_n"))
            .withColumn("_b", F.floor(F.col(value)).cast("long")))
    buckets = vals.groupBy(*keys, "_b").agg(F.sum("_n").alias("_nb"))
    upto = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    buckets = (buckets.withColumn("_cum", F.sum("_nb").over(upto))
               .withColumn("_tot", F.sum("_nb").over(Window.partitionBy(*keys)))
               .withColumn("_before", F.col("_cum") - F.col("_nb")))
    # Rank of each quantile: ceil(q * n) = (n * num + den - 1) div den, at least 1.
    targets = []
    for name, f in qfrac.items():
        rank = F.greatest(F.lit(1), ((F.col("_tot") * f.numerator + f.denominator - 1)
                                     / F.lit(f.denominator)).cast("long"))
        targets.append(
            buckets.withColumn("_r", rank)
            .where((F.col("_before") < F.col("_r")) & (F.col("_r") <= F.col("_cum")))
            .select(*keys, "_b", F.lit(name).alias("_q"),
                    (F.col("_r") - F.col("_before")).alias("_rin")))
    target = targets[0]
    for extra in targets[1:]:
        target = target.unionByName(extra)
    inside = Window.partitionBy(*keys, "_b").orderBy(value).rowsBetween(
        Window.unboundedPreceding, 0)
    ranked = (vals.join(target.select(*keys, "_b").distinct(), [*keys, "_b"], "left_semi")
              .withColumn("_cin", F.sum("_n").over(inside)))
    picked = (ranked.join(target, [*keys, "_b"])
              .where(F.col("_cin") >= F.col("_rin"))
              .groupBy(*keys, "_q").agg(F.min(value).alias("_v")))
    totals = buckets.groupBy(*keys).agg(F.max("_tot").cast("long").alias(count_name))
    wide = picked.groupBy(*keys).agg(*[
        F.max(F.when(F.col("_q") == name, F.col("_v"))).alias(name) for name in qs])
    return totals.join(wide, keys, "left").select(*keys, count_name, *qs)


def time_to_close_quantiles_approx(spark: SparkSession, source, cfg: FunnelConfig | None = None,
                                   accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of days from folder to close per month.

    ``percentile_approx`` keeps a bounded sketch per group and merges
    sketches across tasks, so memory does not grow with the history; with
    accuracy 10000 the rank error is at most n/10000.
    """
    d = _closed_days(spark, source, cfg)
    q = F.percentile_approx("days_to_close", [0.25, 0.5, 0.75], accuracy)
    g = d.groupBy("month_key").agg(count_rows("converted"), q.alias("_q"))
    return g.select("month_key", "converted", F.col("_q")[0].alias("q25_days"),
                    F.col("_q")[1].alias("q50_days"), F.col("_q")[2].alias("q75_days"))


def close_survival_curve(spark: SparkSession, source, cfg: FunnelConfig | None = None,
                         max_days: int = 180) -> DataFrame:
    """Kaplan-Meier probability that an eligible folder has closed within d days, per segment.

    Closed folders are events at their seconds to close; open ones are
    censored at as_of.  The product-limit estimator needs, for each event
    time u, the subjects still at risk (t >= u).  That prefix count is split
    by whole day k = floor(t / 86400): subjects of later days come from a
    small per-(segment, day) table, subjects of the same day from a window
    partitioned by (segment, day), so no task ever holds a whole segment.
    Log factors are then summed per day and accumulated over the 0..max_days
    grid.
    """
    cfg = resolve(cfg)
    d = folder_detail(spark, source, cfg).where(F.col("event_ts").isNotNull())
    t_col = F.when(F.col("closed") == 1, F.col("seconds_to_close")).otherwise(
        seconds_between(F.col("event_ts"), ts_literal(cfg.as_of)))
    subj = d.select("segment", t_col.alias("t"), F.col("closed").alias("e"))
    per_t = (subj.groupBy("segment", "t")
             .agg(count_rows("n"), F.sum("e").cast("long").alias("ev"))
             .withColumn("k", F.floor(F.col("t") / 86400).cast("long")))
    per_k = per_t.groupBy("segment", "k").agg(F.sum("n").alias("nk"))
    later_days = Window.partitionBy("segment").orderBy(F.col("k").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    per_k = per_k.withColumn("later", F.coalesce(F.sum("nk").over(later_days), F.lit(0)))
    same_day = Window.partitionBy("segment", "k").orderBy(F.col("t").desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    events = (per_t.join(per_k.select("segment", "k", "later"), ["segment", "k"])
              .withColumn("at_risk_t", F.col("later") + F.sum("n").over(same_day))
              .where(F.col("ev") > 0))
    factor = 1.0 - F.col("ev") / F.col("at_risk_t")
    bucket = F.greatest(F.lit(0), F.ceil(F.col("t") / 86400)).cast("int")
    per_b = events.groupBy("segment", bucket.alias("days")).agg(
        F.sum(F.when(factor > 0, F.log(factor)).otherwise(0.0)).alias("_log"),
        F.sum(F.when(factor <= 0, 1).otherwise(0)).alias("_zero"),
        F.sum("ev").alias("_ev"))
    gone = per_k.groupBy("segment", F.greatest(F.col("k") + 1, F.lit(0)).cast("int").alias("days")
                         ).agg(F.sum("nk").alias("_gone"))
    totals = per_k.groupBy("segment").agg(F.sum("nk").alias("_total"))
    grid = totals.select("segment", "_total",
                         F.explode(F.sequence(F.lit(0), F.lit(max_days))).alias("days"))
    upto = Window.partitionBy("segment").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    cum = (grid.join(per_b, ["segment", "days"], "left").join(gone, ["segment", "days"], "left")
           .select("segment", "days", "_total",
                   F.sum(F.coalesce("_log", F.lit(0.0))).over(upto).alias("log_s"),
                   F.sum(F.coalesce("_zero", F.lit(0))).over(upto).alias("zero_s"),
                   F.sum(F.coalesce("_ev", F.lit(0))).over(upto).alias("closed_by"),
                   F.sum(F.coalesce("_gone", F.lit(0))).over(upto).alias("gone_s")))
    surv = F.when(F.col("zero_s") > 0, F.lit(0.0)).otherwise(F.exp("log_s"))
    return cum.select(
        "segment", F.col("days").cast("int"),
        (F.col("_total") - F.col("gone_s")).cast("long").alias("at_risk"),
        F.col("closed_by").cast("long"),
        (1.0 - surv).alias("close_prob"))


# Status changes that tell how a loan was lost.
LOST_STATUSES = (STATUS_WITHDRAWN, STATUS_DENIED)


def latest_valid_status(loans: DataFrame, txns: DataFrame, bridge: DataFrame,
                        event_type: int = EVENT_STATUS_CHANGE,
                        statuses=LOST_STATUSES) -> DataFrame:
    """Each loan's latest valid status change, with its reason when one exists.

    ``txns`` holds status transactions (``loan_number, txn_ts, event_type_id,
    status_id, is_deleted, is_rolled_back, bridge_sk``); a change is valid when
    it has the event type and one of the statuses and is neither deleted nor
    rolled back (a null flag counts as not set).  Reasons come from the
    bridge by a left join, so a change without a reason can still be the
    latest; among the reason pairs of one change the smallest keys win, and of
    changes at the same time one with a reason.  Every row of ``loans`` (which needs ``loan_number``)
    is kept; loans without a valid change get nulls.
    """
    valid = txns.where(
        (F.col("event_type_id") == event_type) & F.col("status_id").isin(list(statuses))
        & (F.coalesce(F.col("is_deleted"), F.lit(0)) == 0)
        & (F.coalesce(F.col("is_rolled_back"), F.lit(0)) == 0))
    cand = valid.join(bridge.select("bridge_sk", "reason_sk", "reason", "subreason_sk",
                                    "subreason"), "bridge_sk", "left")
    order = [F.col("txn_ts").isNotNull(), F.col("txn_ts"),
             F.col("reason_sk").isNotNull(), -F.col("reason_sk"),
             F.col("subreason_sk").isNotNull(), -F.col("subreason_sk")]
    payload = ["txn_ts", "status_id", "reason_sk", "reason", "subreason_sk", "subreason"]
    best = latest_per_key(cand.where(F.col("loan_number").isNotNull()), "loan_number",
                          order, payload)
    return loans.join(best, "loan_number", "left")


def latest_valid_status_change(spark: SparkSession, source, cfg: FunnelConfig | None = None,
                               statuses=LOST_STATUSES) -> DataFrame:
    """Each folder loan's latest valid status change, with its reason when one exists.

    Folder loans are the distinct (loan number, loan version) pairs of the
    folder cohort.  Changes are reduced to one row per loan number
    by a partial aggregation before they meet the loans, so a loan with many
    changes never travels whole through one task.
    """
    cfg = resolve(cfg)
    t = Sources.resolve(spark, source)
    loans = folder_cohort(spark, t, cfg).select("loan_number", "loan_sk").distinct()
    return latest_valid_status(loans, t.status_txn_fact, t.reason_bridge, cfg.status_change_event, statuses).select(
        "loan_number", "loan_sk", "txn_ts", "status_id", "reason_sk", "reason",
        "subreason_sk", "subreason")
