"""Dimension and outcome joins of the funnels.

All are equi-joins.  Which side is broadcast is left to Spark's size check
(see ``loanfunnel.sources.tables``); the fixed dimensions are tiny, the
loan-sized ones are shuffled once they outgrow the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanfunnel.sources.tables import Sources


def current_loans(t: Sources, numbered: bool = True) -> DataFrame:
    """Current loan versions (``is_current = 1``), optionally only numbered ones."""
    cond = F.col("is_current") == 1
    if numbered:
        cond = cond & F.col("loan_number").isNotNull()
    return t.loan_dim.where(cond).select("loan_sk", "loan_number")


def milestones_in(t: Sources, groups) -> DataFrame:
    """Milestones of the chosen groups with their group id and name."""
    return (t.milestone_dim.where(F.col("group_id").isin(list(groups)))
            .select("milestone_sk", "group_id", "group_name"))


def events_in_groups(t: Sources, groups, fact: DataFrame | None = None) -> DataFrame:
    """Milestone events of the chosen groups (inner join to the milestone dimension)."""
    fact = t.milestone_fact if fact is None else fact
    return fact.join(milestones_in(t, groups), "milestone_sk")


def lead_type_codes(t: Sources) -> DataFrame:
    """Lead-type web codes; the left join condition of the enrichment."""
    return t.web_code_dim.where(F.col("is_lead_type") == 1).select("web_code_id", "web_code")


def leads_by_number(t: Sources) -> DataFrame:
    return t.leads.select(F.col("jacket_number").alias("loan_number"), "lead_id",
                          "web_code_id", "purpose_id")


def banker_owners(t: Sources) -> DataFrame:
    return t.banker_dim.select("banker_key", "common_id")


def current_team_members(t: Sources) -> DataFrame:
    return (t.team_member_dim.where(F.col("is_current") == 1)
            .select("employee_id", "team_member_sk", "common_id"))


def month_of_day(t: Sources) -> DataFrame:
    """Calendar lookup ``event_date_key -> month_key``."""
    return t.date_dim.select(F.col("date_key").alias("event_date_key"), "month_key")


def expand_reasons(t: Sources, groups, fact: DataFrame | None = None) -> DataFrame:
    """Reason events of the chosen groups, one row per (reason, sub-reason) pair of their bridge.

    Both joins are inner: an event whose bridge group has no rows disappears.
    """
    fact = t.reason_fact if fact is None else fact
    ms = (t.milestone_dim.where(F.col("group_id").isin(list(groups)))
          .select("milestone_sk", "event_name"))
    bridge = t.reason_bridge.select("bridge_sk", "reason_sk", "reason", "subreason_sk",
                                    "subreason")
    return fact.join(ms, "milestone_sk").join(bridge, "bridge_sk")
