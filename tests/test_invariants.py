"""Laws the reports obey on the sf0.01 tables, and independence from partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from loanfunnel import FunnelConfig
from loanfunnel.plans import allocation, folder
from loanfunnel.sources.tables import Sources
from tests.conftest import assert_same_rows

LAZY = FunnelConfig(stage=False)


def test_allocation_report_laws(spark, sf01):
    t = Sources.parquet(spark, sf01)
    rep = allocation.allocation_report(spark, t, LAZY).collect()
    detail_rows = allocation.allocation_detail(spark, t, LAZY).count()
    assert sum(r.allocations for r in rep) == detail_rows
    for r in rep:
        assert r.closed <= r.allocations and r.credited <= r.allocations
        assert r.is_subsegment == 0 or r.segment == "Referral"
        assert 0.0 <= r.close_rate <= 1.0


def test_folder_report_laws(spark, sf01):
    t = Sources.parquet(spark, sf01)
    rep = folder.folder_report(spark, t, LAZY).collect()
    assert sum(r.folders for r in rep) == folder.folder_detail(spark, t, LAZY).count()
    for r in rep:
        assert r.converted <= r.folders
        assert (r.avg_days_to_close is None) == (r.converted == 0)


def test_repartitioned_inputs_change_nothing(spark, sf01):
    t = Sources.parquet(spark, sf01)
    shuffled = t.replace(**{
        name: t.table(name).repartition(7, F.rand(seed=3))
        for name in ("milestone_fact", "reason_fact", "leads", "loan_status", "loan_channel")})
    for fn in (allocation.allocation_report, folder.folder_report):
        assert_same_rows([tuple(r) for r in fn(spark, shuffled, LAZY).collect()],
                         [tuple(r) for r in fn(spark, t, LAZY).collect()])


def test_other_session_zone_changes_nothing(spark, sf01):
    t = Sources.parquet(spark, sf01)
    before = [tuple(r) for r in folder.folder_report(spark, t, LAZY).collect()]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = [tuple(r) for r in folder.folder_report(spark, t, LAZY).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert_same_rows(after, before)
