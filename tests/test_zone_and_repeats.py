"""Time differences ignore the session zone; the event stream keeps each distinct row once."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from loanfunnel.operators.ranking import earliest_tagged, micros_since_epoch
from loanfunnel.sources.tables import Sources
from loanfunnel.streaming import jobs


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_clock_change_does_not_shift_times(spark, new_york):
    # 2:30 on 10 March 2024 doesn't exist in New York.
    rows = [(1, dt.datetime(2024, 3, 10, 2, 30), 112), (1, dt.datetime(2024, 3, 10, 3, 0), 1)]
    df = spark.createDataFrame(rows, "loan_sk long, ts timestamp_ntz, tag int")
    first = earliest_tagged(df, "loan_sk", "ts", "tag", [112, 1]).first()
    assert (first.ts, first.tag) == (rows[0][1], 112)
    week = df.limit(1).select(
        (micros_since_epoch(F.lit("2024-03-12 00:00:00.5").cast("timestamp_ntz"))
         - micros_since_epoch(F.lit("2024-03-05 00:00:00.5").cast("timestamp_ntz"))).alias("d")).first().d
    assert week == 7 * 86_400_000_000


def test_many_tags_beside_a_time(spark):
    rows = [(1, dt.datetime(2024, 1, 2), 20), (1, dt.datetime(2024, 1, 1), 19), (2, None, 3), (2, dt.datetime(2024, 1, 1), 1)]
    df = spark.createDataFrame(rows, "loan_sk long, ts timestamp_ntz, tag int")
    got = {r.loan_sk: (r.ts, r.tag) for r in earliest_tagged(df, "loan_sk", "ts", "tag", range(25)).collect()}
    assert got == {1: (dt.datetime(2024, 1, 1), 19), 2: (None, 3)}


def test_distinct_rows_in_reverse_load_order_with_restart(spark, sf001, tmp_path):
    fact = Sources.parquet(spark, sf001).milestone_fact
    landing, sink, mark = (str(tmp_path / n) for n in ("landing", "sink", "checkpoint"))
    years = sorted((r.y for r in fact.select(F.year("load_ts").alias("y")).distinct().collect()), reverse=True)
    for year in years:
        fact.where(F.year("load_ts") == year).write.parquet(os.path.join(landing, str(year)))
        if year in (years[0], years[-1]):
            jobs.start_dedup_events(jobs.read_fact_stream(spark, landing), sink, mark)
    got = jobs.read_distinct(spark, sink).select(*fact.columns)
    assert got.count() == fact.distinct().count()
    assert got.exceptAll(fact.distinct()).isEmpty()
