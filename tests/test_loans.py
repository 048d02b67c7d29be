"""Queries about whole loans on small hand-made rows, and against plain Python versions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanfunnel.config import FunnelConfig
from loanfunnel.plans import allocation, folder, projection, referrals, refresh, versions
from loanfunnel.sources.schemas import SCHEMAS
from loanfunnel.sources.tables import Sources
from tests.conftest import assert_same_rows


def day(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def tables(spark) -> Sources:
    """Three made-up loans: A has two versions, B is withdrawn within a month, C never gets a number."""
    load = day("2023-08-01")
    dim = [(7, 7, "a", "a"), (3, 3, "f", "f"), (1, 1, "c", "c"), (8, 8, "d", "d"), (50, None, None, "old")]
    versions_ = [(1, "A", 0), (2, "A", 1), (3, "B", 1), (4, None, 1), (-1, None, 1)]
    events = [(1, 7, "2023-04-02 10:00"), (2, 7, "2023-04-05 09:00"), (2, 3, "2023-04-10 00:00"), (2, 3, "2023-04-10 00:00"),
              (1, 1, "2023-04-02 10:00"), (3, 7, "2023-03-01 00:00"), (3, 50, "2023-04-01 00:00"), (3, 1, None),
              (4, 7, "2023-04-02 00:00"), (-1, 7, "2023-04-02 00:00"), (9, 7, "2023-04-02 00:00")]
    frames = {
        "milestone_dim": dim,
        "loan_dim": [(sk, number, current, day("2023-01-01"), None) for sk, number, current in versions_],
        "milestone_fact": [(sk, m, ts and day(ts), 20200101, 9, 5, None, load) for sk, m, ts in events],
        "loan_status": [("B", None, day("2023-04-20 12:00"), None, 0, load), ("A", day("2023-07-01"), None, None, 0, load)],
        "leads": [(12, "A", 1, 1, day("2023-02-02")), (11, "A", 2, None, day("2023-02-02")), (10, None, 3, 1, day("2023-01-02"))]}
    return Sources(spark, frames={name: spark.createDataFrame(frames.get(name, []), schema) for name, schema in SCHEMAS.items()})


def test_repaired_versions_stay_repaired(spark, sf001):
    t = Sources.parquet(spark, sf001)
    once = versions.repaired_versions(t.loan_dim, "loan_number", "loan_sk")
    assert once.where("changed = 1").count() and not versions.repaired_versions(
        once.drop("changed"), "loan_number", "loan_sk").where("changed = 1").count()
    assert once.where("loan_number IS NOT NULL AND is_current = 1").groupBy("loan_number").count().where("count > 1").isEmpty()


def test_projection_keeps_its_laws_and_ignores_the_future(spark, sf01):
    t = Sources.parquet(spark, sf01)
    found = projection.closings_projection(spark, t)
    assert found.where("closed_so_far > projected_closed OR projected_closed > allocations OR month_key > 202606").isEmpty()
    cut = F.lit("2026-07-01").cast("timestamp_ntz")
    # Outcomes from the cut on, replaced by made-up ones of the far future.
    later = t.loan_status.withColumns({c: F.when(F.col(c) >= cut, F.lit("2027-01-05").cast("timestamp_ntz")).otherwise(F.col(c))
                                       for c in ("closing_ts", "withdrawn_ts", "denied_ts")})
    assert_same_rows(rows_of(projection.closings_projection(spark, t.replace(loan_status=later))), rows_of(found))


def test_projection_is_near_the_real_closings(spark, sf01):
    t = Sources.parquet(spark, sf01)
    recent = "month_key BETWEEN 202507 AND 202606"
    expected = projection.closings_projection(spark, t).where(recent).agg(F.sum("projected_closed"), F.sum("closed_so_far")).first()
    closed = allocation.allocation_detail(spark, t).where(recent).agg(F.sum("closed")).first()[0]
    assert expected[1] < closed and abs(expected[0] - closed) < 0.1 * closed


def test_matching_balances_the_covariates(spark, sf01):
    rows = [(f"R{i}", 202401, i % 2, 600 + i, 30, 300_000 + 999 * i) for i in range(60)]
    others = [(f"O{i}", 202401 + i % 2, 0, 580 + i % 100, 25 + i % 9, 250_000 + 613 * i) for i in range(400)]
    schema = "loan_number string, month_key int, closed int, credit_score int, debt_ratio_pct int, loan_amount int"

    def apart(a: tuple, b: tuple) -> int:
        return 2500 * abs(a[3] - b[3]) + 10000 * abs(a[4] - b[4]) + abs(a[5] - b[5])

    expected = set()
    for a in rows:
        near = [(apart(a, b), b[0]) for b in others if a[1] == b[1] and apart(a, b) <= 100_000]
        expected |= {(a[0], name, 0, d) for d, name in near if d == min(near)[0]}
    found = set(rows_of(referrals.nearest_matches(spark.createDataFrame(rows, schema), spark.createDataFrame(others, schema))))
    assert found == expected and 30 < len({r[0] for r in found})


def test_daily_store_equals_fresh_reports_after_each_run(spark, sf001, tmp_path):
    t, root = Sources.parquet(spark, sf001), str(tmp_path)
    found = refresh.daily_report_store(spark, t, root=root)
    again = refresh.daily_report_store(spark, t, root=root)
    expected = []
    for as_of in refresh.DAILY_RUNS:
        at = F.lit(as_of.isoformat(" ")).cast("timestamp_ntz")
        seen = t.replace(milestone_fact=t.milestone_fact.where(F.col("load_ts") <= at), reason_fact=t.reason_fact.where(F.col("load_ts") <= at),
                         loan_status=t.loan_status.where(F.col("updated_ts") <= at))
        cfg = FunnelConfig(as_of=as_of, stage=False)
        for d in allocation.allocation_detail(spark, seen, cfg).groupBy("month_key", "segment").agg(
                F.count("*"), F.sum("closed"), F.sum("is_mature"), F.sum("credited")).collect():
            expected.append((as_of, "allocation", *d, None))
        for d in folder.folder_detail(spark, seen, cfg).groupBy("month_key", "segment").agg(
                F.count("*"), F.sum("closed"), F.lit(None), F.lit(None), F.count("kill_reason")).collect():
            expected.append((as_of, "folder", *d))
    assert_same_rows(rows_of(found), expected)
    assert_same_rows(rows_of(again), expected)
