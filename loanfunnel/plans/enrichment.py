"""Enrichment and the four eligibility rules shared by both funnels.

A cohort row is joined to its lead (inner, by loan number), the lead's
lead-type web code (left), the loan's channel (left, by loan_sk), its status
snapshot (left, by loan number) and the calendar (inner).  Every match
multiplies rows; counts downstream are of these joined rows.  The rules then
keep a row only when

* the status flag ``is_excluded`` is 0 or null (a missing status row passes),
* the normalised channel equals the configured channel (null fails),
* the purpose is present and not the excluded purpose,
* the web code is present and not an excluded code, so a lead without a
  lead-type code is dropped rather than counted as non-referral.

The joins on ``loan_sk`` run before the joins on ``loan_number`` so each key
is shuffled once; Catalyst turns the channel and code left joins into inner
joins (their rules reject nulls) and pushes those rules into the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanfunnel.config import FunnelConfig, resolve
from loanfunnel.functions.columns import code_flag, code_segment, kill_date, norm_code
from loanfunnel.operators.filters import (
    channel_is,
    code_not_excluded,
    flag_off_or_missing,
    not_value,
)
from loanfunnel.operators.joins import current_loans, lead_type_codes, leads_by_number, month_of_day
from loanfunnel.plans.cohorts import COHORT_COLUMNS, allocation_cohort, folder_cohort
from loanfunnel.sources.tables import Sources

ENRICHED_COLUMNS = COHORT_COLUMNS + ["lead_id", "web_code", "channel_name", "closing_ts",
                                     "withdrawn_ts", "denied_ts", "month_key"]

STATUS_COLUMNS = ["loan_number", "closing_ts", "withdrawn_ts", "denied_ts", "is_excluded"]


def join_enrichment(cohort: DataFrame, t: Sources, calendar: str = "inner") -> DataFrame:
    """Attach lead, code, channel, status and month; keeps every extra cohort column."""
    return (cohort
            .join(t.loan_channel.select("loan_sk", "channel_name"), "loan_sk", "left")
            .join(leads_by_number(t), "loan_number")
            .join(t.loan_status.select(*STATUS_COLUMNS), "loan_number", "left")
            .join(lead_type_codes(t), "web_code_id", "left")
            .join(month_of_day(t), "event_date_key", calendar))


def eligibility_rules(cfg: FunnelConfig) -> dict:
    """The four rules, in the order they are applied, as named Column predicates."""
    return {
        "status": flag_off_or_missing("is_excluded"),
        "channel": channel_is("channel_name", cfg.channel, cfg.case_sensitive),
        "purpose": not_value("purpose_id", cfg.excluded_purpose),
        "code": code_not_excluded("web_code", cfg.codes(cfg.excluded_codes), cfg.case_sensitive),
    }


def eligible_cohort(cohort: DataFrame, t: Sources, cfg: FunnelConfig) -> DataFrame:
    """Enriched cohort rows that pass all four rules (all columns kept)."""
    rules = eligibility_rules(cfg)
    cond = rules["status"] & rules["channel"] & rules["purpose"] & rules["code"]
    return join_enrichment(cohort, t).where(cond)


def eligible_allocations(spark: SparkSession, source, cfg: FunnelConfig | None = None) -> DataFrame:
    """Allocation cohort rows that are enriched and pass the eligibility rules."""
    cfg = resolve(cfg)
    t = Sources.resolve(spark, source)
    return eligible_cohort(allocation_cohort(spark, t, cfg), t, cfg).select(*ENRICHED_COLUMNS)


def eligible_folders(spark: SparkSession, source, cfg: FunnelConfig | None = None) -> DataFrame:
    """Folder cohort rows that are enriched and pass the eligibility rules."""
    cfg = resolve(cfg)
    t = Sources.resolve(spark, source)
    return eligible_cohort(folder_cohort(spark, t, cfg), t, cfg).select(*ENRICHED_COLUMNS)


def eligibility_attrition(spark: SparkSession, source,
                          cfg: FunnelConfig | None = None) -> DataFrame:
    """Rows left after each enrichment step and rule, in the order applied.

    All seven counts come from one pass: the calendar join is made a left
    join with a match marker (day keys are unique in the calendar, so it
    cannot fan out), and each later step is a running conjunction of rules.
    """
    cfg = resolve(cfg)
    t = Sources.resolve(spark, source)
    cohort = allocation_cohort(spark, t, cfg)
    cohort_rows = cohort.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(1).alias("step_no"), F.lit("cohort").alias("step_name"), F.col("n"))
    cal = t.date_dim.select(F.col("date_key").alias("event_date_key"),
                            F.lit(True).alias("_in_calendar"))
    joined = (cohort
              .join(t.loan_channel.select("loan_sk", "channel_name"), "loan_sk", "left")
              .join(leads_by_number(t), "loan_number")
              .join(t.loan_status.select(*STATUS_COLUMNS), "loan_number", "left")
              .join(lead_type_codes(t), "web_code_id", "left")
              .join(cal, "event_date_key", "left"))
    rules = eligibility_rules(cfg)
    steps = [("joined", F.lit(True)), ("calendar", F.col("_in_calendar").isNotNull())]
    running = steps[-1][1]
    for name in ("status", "channel", "purpose", "code"):
        running = running & F.coalesce(rules[name], F.lit(False))
        steps.append((name, running))
    counts = joined.agg(*[F.count(F.when(c, 1)).alias(f"s{i}") for i, (_, c) in enumerate(steps)])
    later = counts.select(F.explode(F.array(*[
        F.struct(F.lit(i + 2).alias("step_no"), F.lit(name).alias("step_name"),
                 F.col(f"s{i}").alias("n"))
        for i, (name, _) in enumerate(steps)])).alias("s")).select("s.*")
    return (cohort_rows.unionByName(later)
            .select(F.col("step_no").cast("int"), "step_name",
                    F.col("n").cast("long").alias("rows_remaining")))


def loan_leads(spark: SparkSession, source, cfg: FunnelConfig | None = None) -> DataFrame:
    """Current numbered loan versions with their leads (exact loan-number match, fan-out kept)."""
    t = Sources.resolve(spark, source)
    return (current_loans(t).join(leads_by_number(t), "loan_number")
            .select("loan_sk", "loan_number", "lead_id", "web_code_id", "purpose_id"))


def lead_web_codes(spark: SparkSession, source, cfg: FunnelConfig | None = None) -> DataFrame:
    """Each lead's lead-type web code with referral, sub-segment and exclusion flags."""
    cfg = resolve(cfg)
    t = Sources.resolve(spark, source)
    cs = cfg.case_sensitive
    df = t.leads.select("lead_id", "web_code_id").join(lead_type_codes(t), "web_code_id", "left")
    return df.select(
        "lead_id", "web_code",
        code_flag("web_code", cfg.codes(cfg.referral_codes), cs).alias("is_referral"),
        code_flag("web_code", cfg.codes(cfg.subsegment_codes), cs).alias("is_subsegment"),
        code_flag("web_code", cfg.codes(cfg.excluded_codes), cs).alias("is_excluded_code"),
        code_segment("web_code", cfg.codes(cfg.referral_codes), cfg.referral_label,
                     cfg.other_label, cs).alias("segment"),
    )


def core_purchase_loans(spark: SparkSession, source, cfg: FunnelConfig | None = None) -> DataFrame:
    """Current loan versions whose channel is the configured one (normalised match)."""
    cfg = resolve(cfg)
    t = Sources.resolve(spark, source)
    ch = t.loan_channel.where(channel_is("channel_name", cfg.channel, cfg.case_sensitive))
    return (current_loans(t, numbered=False).join(ch, "loan_sk")
            .select("loan_sk", "loan_number", "channel_name"))


def loan_outcomes(spark: SparkSession, source, cfg: FunnelConfig | None = None) -> DataFrame:
    """Current numbered loans with their status snapshot, kill date and exclusion check."""
    t = Sources.resolve(spark, source)
    df = current_loans(t).join(t.loan_status.select(*STATUS_COLUMNS), "loan_number", "left")
    return df.select(
        "loan_sk", "loan_number", "closing_ts", "withdrawn_ts", "denied_ts",
        kill_date("withdrawn_ts", "denied_ts").alias("kill_ts"), "is_excluded",
        F.when(flag_off_or_missing("is_excluded"), 1).otherwise(0).alias("passes"),
    )


def channel_mix(spark: SparkSession, source, cfg: FunnelConfig | None = None) -> DataFrame:
    """Allocation cohort rows per normalised channel, before the channel rule."""
    cfg = resolve(cfg)
    t = Sources.resolve(spark, source)
    df = (allocation_cohort(spark, t, cfg)
          .join(t.loan_channel.select("loan_sk", "channel_name"), "loan_sk", "left")
          .join(month_of_day(t), "event_date_key"))
    return (df.groupBy("month_key", norm_code("channel_name", cfg.case_sensitive).alias("channel"))
            .agg(F.count(F.lit(1)).alias("allocations")))

