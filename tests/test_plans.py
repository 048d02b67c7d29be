"""Physical plans: no Python evaluation, no Cartesian product or nested-loop join,
pushed filters on the fact scan, and a group limit below the top-n windows."""

from __future__ import annotations

import pytest

from loanfunnel import FunnelConfig
from loanfunnel.plans import allocation, audits, cohorts, enrichment, folder, journeys

NO_STAGE = FunnelConfig(stage=False)

PLANNED = [
    cohorts.allocation_cohort, cohorts.folder_cohort, enrichment.eligible_allocations,
    enrichment.eligibility_attrition, allocation.allocation_detail, allocation.allocation_report,
    allocation.allocation_report_totals, allocation.monthly_funnel_stages,
    allocation.credit_timing_split, allocation.close_maturity_curve,
    allocation.banker_top_closers, allocation.audit_sample, allocation.reallocation_rate,
    folder.folder_detail, folder.folder_report, folder.top_loss_reasons,
    folder.time_to_close_quantiles, folder.close_survival_curve, audits.orphan_fact_keys,
    audits.expired_version_events, audits.events_by_month, audits.group_rank_audit,
    journeys.loan_journey, journeys.milestone_transition_counts,
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", PLANNED, ids=lambda f: f.__name__)
def test_no_python_or_cartesian(spark, sf001, fn):
    plan = _plan(fn(spark, sf001, NO_STAGE))
    for word in FORBIDDEN:
        assert word not in plan, word


def test_cohort_window_reaches_the_scan(spark, sf001):
    key = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(key)
    spark.conf.set(key, "10000")
    try:
        plan = _plan(cohorts.allocation_cohort(spark, sf001))
    finally:
        spark.conf.set(key, before)
    assert "GreaterThanOrEqual(event_date_key,20230401)" in plan
    assert "LessThanOrEqual(event_date_key,20261227)" in plan
    assert "EqualTo(group_rank,1)" in plan


@pytest.mark.parametrize("fn", [allocation.banker_top_closers, allocation.audit_sample,
                                folder.top_loss_reasons], ids=lambda f: f.__name__)
def test_top_n_uses_group_limit(spark, sf001, fn):
    assert "WindowGroupLimit" in _plan(fn(spark, sf001, NO_STAGE))


def test_status_change_plan_reduces_before_the_loan_join(spark, sf001):
    plan = _plan(folder.latest_valid_status_change(spark, sf001, NO_STAGE))
    for word in FORBIDDEN:
        assert word not in plan, word
    join = plan.index("LeftOuter")
    below = plan[join:]
    assert "partial_max(" in below and "max(" in below, "changes are reduced per loan below the join"


def test_transition_counts_sort_each_loan_once(spark, sf001):
    plan = journeys.milestone_transition_counts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [loan_sk") == 1


def test_journeys_group_once_after_the_loan_join(spark, sf001):
    plan = _plan(journeys.loan_journey(spark, sf001, NO_STAGE))
    above = plan[:plan.index("Join")]
    # One grouping by loan, in its two halves.
    assert above.count("Aggregate") == 2
