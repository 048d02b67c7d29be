"""Source validation, and the stratified audit sample."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanfunnel.plans import allocation, audits
from loanfunnel.sources.schemas import SCHEMAS
from loanfunnel.sources.tables import SchemaMismatch, Sources, conform


def test_missing_declared_column_fails_before_running(spark, sf001):
    t = Sources.parquet(spark, sf001)
    broken = t.leads.drop("purpose_id")
    with pytest.raises(SchemaMismatch):
        conform(broken, SCHEMAS["leads"], "leads")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_value_that_cannot_be_cast_fails_the_job(spark, sf001, ansi):
    # A made-up status row whose exclusion flag is text that is no number.
    bad = spark.createDataFrame(
        [("L1", None, None, None, "yes", dt.datetime(2024, 1, 1))],
        "loan_number string, closing_ts timestamp_ntz, withdrawn_ts timestamp_ntz, "
        "denied_ts timestamp_ntz, is_excluded string, updated_ts timestamp_ntz")
    t = Sources.parquet(spark, sf001).replace(loan_status=bad)
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception, match="is_excluded"):
            audits.load_sources(spark, t).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_extra_columns_are_ignored(spark, sf001):
    t = Sources.parquet(spark, sf001)
    wider = t.loan_channel.withColumn("note", F.lit("x"))
    assert conform(wider, SCHEMAS["loan_channel"]).columns == ["loan_sk", "channel_name"]


def test_audit_sample_is_a_reproducible_stratified_sample(spark, sf01):
    detail = allocation.allocation_detail(spark, sf01)
    loans = detail.select("month_key", "segment", "loan_number").distinct()
    sizes = {(r.month_key, r.segment): r["count"]
             for r in loans.groupBy("month_key", "segment").count().collect()}
    first = allocation.audit_sample(spark, sf01).collect()
    again = allocation.audit_sample(spark, sf01).collect()
    other = allocation.audit_sample(spark, sf01, seed=99).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    assert sorted(map(tuple, first)) != sorted(map(tuple, other))
    picked: dict = {}
    for r in first:
        picked.setdefault((r.month_key, r.segment), set()).add(r.loan_number)
    assert set(picked) == set(sizes)
    for stratum, n in sizes.items():
        assert len(picked[stratum]) == min(20, n)
    members = {tuple(r) for r in loans.collect()}
    assert all(tuple(r) in members for r in first)
