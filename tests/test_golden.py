"""Both reports on the hand-built 29-loan warehouse equal their hand-derived rows."""

from __future__ import annotations

import datetime as dt

from loanfunnel.plans import allocation, folder
from tests import golden
from tests.conftest import assert_same_rows


def test_allocation_report(spark):
    got = allocation.allocation_report(spark, golden.sources(spark), golden.CONFIG)
    rows = [tuple(r) for r in got.collect()]
    assert {r[-1] for r in rows} == {golden.AS_OF}
    assert_same_rows([r[:-1] for r in rows], golden.EXPECTED_ALLOCATION)


def test_folder_report(spark):
    got = folder.folder_report(spark, golden.sources(spark), golden.CONFIG)
    assert_same_rows([tuple(r) for r in got.collect()], golden.EXPECTED_FOLDER)


def test_sub_second_boundaries_count(spark):
    detail = folder.folder_detail(spark, golden.sources(spark), golden.CONFIG)
    row = detail.where("loan_sk = 16").first()
    assert row.seconds_to_close == 54
    assert row.event_ts == dt.datetime(2023, 9, 1, 0, 0, 0, 900000)


def test_staged_reports_replace_earlier_runs(spark, tmp_path):
    cfg = golden.CONFIG.with_(stage=True, work_dir=str(tmp_path))
    t = golden.sources(spark)
    for _ in range(2):
        alloc = allocation.allocation_report(spark, t, cfg)
        fold = folder.folder_report(spark, t, cfg)
    assert_same_rows([tuple(r)[:-1] for r in alloc.collect()], golden.EXPECTED_ALLOCATION)
    assert_same_rows([tuple(r) for r in fold.collect()], golden.EXPECTED_FOLDER)
    stored = spark.read.parquet(str(tmp_path / "loanfunnel" / "allocation_report"))
    assert stored.count() == len(golden.EXPECTED_ALLOCATION)


def test_refresh_after_a_stopped_run_replaces_its_leftovers(spark, tmp_path):
    from loanfunnel.plans import refresh

    cfg = golden.CONFIG.with_(work_dir=str(tmp_path))
    out = tmp_path / "loanfunnel" / "allocation_report"
    # Leftovers of a made-up stopped run: a partial output folder with unrelated rows.
    spark.createDataFrame([(1, "partial")], "month_key int, segment string").write.parquet(str(out))
    manifest = {r.report_name: r for r in
                refresh.funnel_refresh(spark, golden.sources(spark), cfg).collect()}
    assert manifest["allocation_report"].row_count == len(golden.EXPECTED_ALLOCATION)
    assert manifest["folder_report"].row_count == len(golden.EXPECTED_FOLDER)
    stored = spark.read.parquet(str(out))
    assert_same_rows([tuple(r)[:-1] for r in stored.collect()], golden.EXPECTED_ALLOCATION)
