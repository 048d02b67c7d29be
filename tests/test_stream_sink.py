"""Keyed change sets written per micro-batch: newest row per key, re-runs replace."""

from __future__ import annotations

import datetime as dt

from loanfunnel.sources.schemas import SCHEMAS
from loanfunnel.streaming.jobs import keyed_changes, read_fact_stream, read_keyed, start_event_lateness


def test_newest_change_per_key_and_rerun_replaces(spark, tmp_path):
    root = str(tmp_path / "counts")
    write = keyed_changes(root)
    schema = "month_key int, allocations bigint"
    # Made-up running counts as three micro-batches would publish them.
    write(spark.createDataFrame([(202401, 5), (202402, 1)], schema), 0)
    write(spark.createDataFrame([(202402, 3)], schema), 1)
    write(spark.createDataFrame([(202402, 9), (202403, 2)], schema), 2)
    # Micro-batch 2 runs again after a failure and publishes its rows again.
    write(spark.createDataFrame([(202402, 4), (202403, 2)], schema), 2)
    got = sorted(tuple(r) for r in read_keyed(spark, root, ["month_key"]).collect())
    assert got == [(202401, 5), (202402, 4), (202403, 2)]


def test_missing_table_reads_as_none(spark, tmp_path):
    assert read_keyed(spark, str(tmp_path / "nothing"), ["k"]) is None


def test_many_small_files_are_one_micro_batch(spark, tmp_path):
    landing, sink, checkpoint = (str(tmp_path / name) for name in ("landing", "sink", "checkpoint"))
    day = dt.datetime(2026, 3, 1)
    rows = [(i, 1, day, 20260301, 1, None, None, day) for i in range(12)]
    spark.createDataFrame(rows, SCHEMAS["milestone_fact"]).repartition(12).write.parquet(landing)
    start_event_lateness(read_fact_stream(spark, landing), sink, checkpoint)
    assert [tuple(r) for r in read_keyed(spark, sink, ["event_day"]).collect()] == [(day.date(), 12, 0)]
    assert len(list((tmp_path / "sink").glob("_batch=*"))) == 1
