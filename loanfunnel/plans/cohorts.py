"""First-occurrence cohorts and the event views they are built from.

A cohort is the set of stored first occurrences (rank 1) of an entry
milestone inside a day-key window, for current numbered loan versions with
an owner.  The rank is the warehouse's own: a loan that entered before the
window stays out, and ranks are never recomputed.  Nothing is deduplicated;
repeated fact rows and repeated matches give repeated cohort rows.

The window filter is on the stored day key, so it reaches the Parquet scan
of the fact as a pushed filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanfunnel.config import FunnelConfig, GROUP_ALLOCATION, GROUP_FOLDER, resolve
from loanfunnel.operators.filters import first_occurrence, in_date_window, known_loans
from loanfunnel.operators.joins import (
    banker_owners,
    current_loans,
    current_team_members,
    milestones_in,
)
from loanfunnel.sources.sinks import stage_clustered
from loanfunnel.sources.tables import Sources

COHORT_COLUMNS = ["loan_number", "loan_sk", "event_ts", "group_name", "common_id",
                  "event_date_key", "group_id", "group_rank"]


def milestone_cohort(t: Sources, groups, start_key: int, end_key: int,
                     owner: str) -> DataFrame:
    """First entry events of ``groups`` between two day keys, inclusive.

    ``owner`` is ``"banker"`` (resolve ``banker_key`` through the banker
    dimension) or ``"team_member"`` (resolve ``employee_id`` through current
    team-member versions).  The owner join is a filter: an unknown owner
    drops the event, an owner with two current versions doubles it.
    """
    fact = in_date_window(first_occurrence(known_loans(t.milestone_fact)), "event_date_key",
                          start_key, end_key)
    ev = (fact.join(milestones_in(t, groups), "milestone_sk")
          .join(current_loans(t), "loan_sk"))
    if owner == "banker":
        ev = ev.join(banker_owners(t), "banker_key")
    elif owner == "team_member":
        ev = ev.join(current_team_members(t).select("employee_id", "common_id"), "employee_id")
    else:
        raise ValueError(f"unknown owner kind {owner!r}")
    return ev.select(*COHORT_COLUMNS)


def allocation_cohort(spark: SparkSession, source, cfg: FunnelConfig | None = None) -> DataFrame:
    """First allocations in the reporting window, owned by a known banker."""
    cfg = resolve(cfg)
    t = Sources.resolve(spark, source)
    return milestone_cohort(t, cfg.allocation_groups, cfg.start_key, cfg.allocation_end_key,
                            "banker")


def folder_cohort(spark: SparkSession, source, cfg: FunnelConfig | None = None) -> DataFrame:
    """First folders in the folder window, owned by a current team member."""
    cfg = resolve(cfg)
    t = Sources.resolve(spark, source)
    return milestone_cohort(t, cfg.folder_groups, cfg.start_key, cfg.folder_end_key,
                            "team_member")


def stage_cohort_by_loan(spark: SparkSession, source,
                         cfg: FunnelConfig | None = None) -> DataFrame:
    """Write the allocation cohort as a staged table laid out by loan number and read it back.

    Each file covers one ordered range of loan numbers.  Every run stages into
    a new folder, so a stage holds exactly one copy of the cohort.
    """
    cfg = resolve(cfg)
    return stage_clustered(allocation_cohort(spark, source, cfg), "allocation_cohort",
                           "loan_number", cfg)


def first_occurrence_events(spark: SparkSession, source, cfg: FunnelConfig | None = None,
                            groups=(GROUP_ALLOCATION, GROUP_FOLDER, 112, 1)) -> DataFrame:
    """Stored first occurrences of the chosen milestone groups, over all history."""
    t = Sources.resolve(spark, source)
    return (first_occurrence(t.milestone_fact)
            .join(milestones_in(t, groups), "milestone_sk")
            .select("loan_sk", "milestone_sk", "group_id", "event_ts", "event_date_key"))


def current_loan_events(spark: SparkSession, source, cfg: FunnelConfig | None = None) -> DataFrame:
    """Milestone events resolved to loan numbers through current loan versions only.

    An event keyed to an expired version drops out; it is never re-pointed to
    the current version of the same loan.
    """
    t = Sources.resolve(spark, source)
    return (known_loans(t.milestone_fact).join(current_loans(t), "loan_sk")
            .select("loan_number", "loan_sk", "milestone_sk", "event_ts", "event_date_key"))


def events_with_banker(spark: SparkSession, source, cfg: FunnelConfig | None = None) -> DataFrame:
    """Allocation events with their owner resolved through the banker dimension."""
    cfg = resolve(cfg)
    t = Sources.resolve(spark, source)
    return (t.milestone_fact.join(milestones_in(t, cfg.allocation_groups), "milestone_sk")
            .join(banker_owners(t), "banker_key")
            .select("loan_sk", "event_ts", "banker_key", "common_id"))


def events_with_team_member(spark: SparkSession, source,
                            cfg: FunnelConfig | None = None) -> DataFrame:
    """Folder events with their owner resolved through current team-member versions."""
    cfg = resolve(cfg)
    t = Sources.resolve(spark, source)
    return (t.milestone_fact.join(milestones_in(t, cfg.folder_groups), "milestone_sk")
            .join(current_team_members(t), "employee_id")
            .select("loan_sk", "event_ts", "employee_id", "team_member_sk", "common_id"))


def report_cut_offs(spark: SparkSession, source, cfg: FunnelConfig | None = None) -> DataFrame:
    """The day keys bounding both reports, each checked against the calendar.

    A key missing from ``date_dim`` comes out null, so a calendar that does
    not cover the run date is visible in the result.
    """
    cfg = resolve(cfg)
    t = Sources.resolve(spark, source)
    keys = {"start_key": cfg.start_key, "allocation_end_key": cfg.allocation_end_key,
            "maturity_key": cfg.maturity_key, "folder_end_key": cfg.folder_end_key}
    wanted = list(keys.values())
    found = (t.date_dim.where(F.col("date_key").isin(wanted))
             .agg(*[F.max(F.when(F.col("date_key") == v, F.col("date_key"))).alias(k)
                    for k, v in keys.items()]))
    return found.select(*[F.col(k).cast("int").alias(k) for k in keys])
