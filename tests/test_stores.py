"""Stores that are merged into across runs: order independence and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from loanfunnel.config import FunnelConfig
from loanfunnel.plans import allocation, folder, refresh, status
from loanfunnel.sources.sinks import version_path
from loanfunnel.sources.tables import Sources
from tests.conftest import assert_same_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_status_merge_in_any_batches_and_order(spark, sf001):
    t = Sources.parquet(spark, sf001)
    whole = _rows(status.latest_status(t.loan_status))
    # Split by a hash of the row into three batches, merged newest-hash first.
    batches = [t.loan_status.where(F.abs(F.hash(*t.loan_status.columns)) % 3 == i)
               for i in (2, 0, 1)]
    root = tempfile.mkdtemp(prefix="status-store-")
    for b in batches:
        out = status.upsert_status(spark, b, root)
    # Merging a batch a second time changes nothing.
    out = status.upsert_status(spark, batches[0], root)
    assert_same_rows(_rows(out), whole)


def _stop_second_run(spark, root, fact):
    """What a run leaves that is stopped before its entry in the log."""
    part = spark.read.parquet(version_path(os.path.join(root, fact), 1))
    part.limit(3).write.parquet(version_path(os.path.join(root, fact), 2))


def test_allocation_store_after_a_stopped_run(spark, sf001):
    t = Sources.parquet(spark, sf001)
    root = tempfile.mkdtemp(prefix="alloc-store-")
    refresh.refresh_allocation_store(spark, t, root, refresh.INCREMENTAL_FIRST_MARK)
    _stop_second_run(spark, root, "milestone_fact")
    out = refresh.refresh_allocation_store(spark, t, root)
    again = refresh.refresh_allocation_store(spark, t, root)
    full = _rows(allocation.allocation_report(spark, t))
    assert_same_rows(_rows(out), full)
    assert_same_rows(_rows(again), full)


def test_folder_store_after_a_stopped_run(spark, sf001):
    t = Sources.parquet(spark, sf001)
    root = tempfile.mkdtemp(prefix="folder-store-")
    refresh.refresh_folder_store(spark, t, root, refresh.INCREMENTAL_FIRST_MARK)
    _stop_second_run(spark, root, "reason_fact")
    out = refresh.refresh_folder_store(spark, t, root)
    again = refresh.refresh_folder_store(spark, t, root)
    full = _rows(folder.folder_report(spark, t))
    assert_same_rows(_rows(out), full)
    assert_same_rows(_rows(again), full)


def test_stores_follow_dates_closings_and_rows_at_the_old_mark(spark, sf001):
    now = Sources.parquet(spark, sf001)
    # A quarter of the rows share the newest load time and some have none: half of both arrive a run later.
    fact = now.milestone_fact.withColumn("load_ts", F.expr(
        "CASE abs(hash(loan_sk, event_ts)) % 8 WHEN 0 THEN NULL WHEN 1 THEN timestamp_ntz'2027-02-01 00:00:00' "
        "WHEN 2 THEN timestamp_ntz'2027-02-01 00:00:00' ELSE load_ts END"))
    now = now.replace(milestone_fact=fact)
    earlier = now.replace(
        milestone_fact=fact.where("abs(hash(event_ts, loan_sk)) % 2 = 0 OR load_ts < timestamp_ntz'2027-02-01 00:00:00'"),
        loan_status=now.loan_status.withColumn("closing_ts", F.expr(
            "CASE WHEN closing_ts < timestamp_ntz'2026-10-01 00:00:00' THEN closing_ts END")))
    old, new = FunnelConfig(as_of=dt.datetime(2026, 10, 1, 8), stage=False), FunnelConfig(stage=False)
    for store, report in ((refresh.refresh_allocation_store, allocation.allocation_report),
                          (refresh.refresh_folder_store, folder.folder_report)):
        root = tempfile.mkdtemp(prefix="store-")
        first = store(spark, earlier, root, cfg=old)
        second = store(spark, now, root, cfg=new)
        assert_same_rows(_rows(second), _rows(report(spark, now, new)))
        assert_same_rows(_rows(first), _rows(report(spark, earlier, old)))
        assert _rows(first) != _rows(second)


def test_reports_stay_readable_after_later_runs(spark, sf001):
    old, new = FunnelConfig(as_of=dt.datetime(2026, 10, 1, 8)), FunnelConfig()
    for report in (allocation.allocation_report, folder.folder_report):
        first, second = report(spark, sf001, old), report(spark, sf001, new)
        assert_same_rows(_rows(first), _rows(report(spark, sf001, old.with_(stage=False))))
        assert_same_rows(_rows(second), _rows(report(spark, sf001, new.with_(stage=False))))


def test_kept_rows_stay_spread_over_tasks(spark, sf001):
    root = tempfile.mkdtemp(prefix="folder-store-")
    refresh.refresh_folder_store(spark, Sources.parquet(spark, sf001), root, refresh.INCREMENTAL_FIRST_MARK)
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")  # as for kept rows too many to broadcast
    try:
        plans = [refresh._kept_rows(spark, root, fact)._jdf.queryExecution().executedPlan().toString()
                 for fact in ("milestone_fact", "reason_fact")]
    finally:
        spark.conf.set(key, before)
    assert not any("hashpartitioning" in plan for plan in plans), "a run's rows would all meet in one task"
