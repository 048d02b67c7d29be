"""Refreshing the reports: full runs, incremental runs and restatements.

``funnel_refresh`` is the production entry point: it validates the sources,
computes both reports and writes each to its output table, replacing the
previous run.

The incremental stores keep a report current without reading all history of
the facts again.  Of the facts a store keeps the few rows that can matter to
its report: first occurrences of its milestone groups, and loss reasons.  A run

1. reads the fact rows loaded since the recorded mark and keeps those that matter,
2. records the new mark in the store's commit log,
3. builds the report from the kept rows, with all other tables and the dates as
   they are now, and stores it.

So closings, changed leads or channels and a later ``as_of`` count at once, in old
months too.  Rows at the mark itself are read again by the next run and then
replace the ones kept before, since more rows may have arrived with that time.
A run stopped before step 2 leaves the log unchanged, and the next run starts
from the same mark and replaces what it wrote: nothing is counted twice.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanfunnel.config import FunnelConfig, resolve
from loanfunnel.functions.columns import ts_literal
from loanfunnel.operators.filters import first_occurrence, known_loans
from loanfunnel.operators.joins import milestones_in
from loanfunnel.plans import allocation, folder
from loanfunnel.sources.schemas import TABLES
from loanfunnel.sources.sinks import (
    commit_log,
    last_commit,
    log_version,
    replace_table,
    table_path,
    version_path,
)
from loanfunnel.sources.tables import Sources

# Load marks of the standard incremental and restatement runs.
INCREMENTAL_FIRST_MARK = dt.datetime(2026, 10, 1)
RESTATEMENT_MARK = dt.datetime(2026, 12, 1)

_TS_FORMAT = "%Y-%m-%d %H:%M:%S.%f"


_EMPTY_MARK = dt.datetime(1900, 1, 1)


def _loaded_by(df: DataFrame, mark: dt.datetime) -> DataFrame:
    return df.where(F.col("load_ts") <= ts_literal(mark))


# ---------------------------------------------------------------------------
# Incremental stores


def _kept_path(root: str, fact: str, version: int | None = None) -> str:
    base = os.path.join(root, fact)
    return base if version is None else version_path(base, version)


def _kept_rows(spark: SparkSession, root: str, fact: str) -> DataFrame:
    """The fact rows that a store keeps, from all its finished runs.

    Of each run but the last only rows loaded before its mark count: the run after it
    has read the others, and those without a load time, again.  The marks, one row per
    run, go to every task, so the kept rows stay spread as they were stored.
    """
    runs = [(r["version"], r[f"{fact}_mark"]) for r in commit_log(spark, root).collect()]
    last = max(v for v, _ in runs)
    marks = spark.createDataFrame(runs, "v int, _mark string").withColumn("_mark", F.to_timestamp_ntz("_mark"))
    rows = (spark.read.option("basePath", _kept_path(root, fact))
            .parquet(*[_kept_path(root, fact, v) for v, _ in runs]))
    return (rows.join(F.broadcast(marks), "v").where((F.col("v") == last) | (F.col("load_ts") < F.col("_mark")))
            .drop("v", "_mark"))


def _advance(t: Sources, root: str, upto: dt.datetime | None, kept: dict[str, DataFrame]) -> tuple[Sources, int]:
    """Take newly loaded fact rows into the store at ``root``.

    ``kept`` gives, for each fact, the rows that matter to the report.  Returns the
    tables with the facts replaced by the kept rows, and the version of this run.
    """
    state = last_commit(t.spark, root)
    version, marks = (state["version"] + 1 if state else 1), {}
    for fact, rows in kept.items():
        loaded = t.table(fact) if upto is None else _loaded_by(t.table(fact), upto)
        mark = loaded.agg(F.max("load_ts")).first()[0] or _EMPTY_MARK
        since = dt.datetime.strptime(state[f"{fact}_mark"], _TS_FORMAT) if state else _EMPTY_MARK
        marks[fact] = max(mark, since)
        new = F.col("load_ts").isNull() | F.col("load_ts").between(ts_literal(since), ts_literal(marks[fact]))
        replace_table(rows.where(new), _kept_path(root, fact, version))
    log_version(t.spark, root, version, **{f"{f}_mark": m.strftime(_TS_FORMAT) for f, m in marks.items()})
    # A run for an earlier time doesn't see what later runs took in.
    seen = F.lit(True) if upto is None else F.col("load_ts").isNull() | (F.col("load_ts") <= ts_literal(upto))
    return t.replace(**{f: _kept_rows(t.spark, root, f).where(seen) for f in kept}), version


def _first_occurrences(t: Sources, groups: tuple[int, ...]) -> DataFrame:
    return first_occurrence(known_loans(t.milestone_fact)).join(
        milestones_in(t, groups), "milestone_sk", "left_semi")


def refresh_allocation_store(spark: SparkSession, source, root: str,
                             upto: dt.datetime | None = None,
                             cfg: FunnelConfig | None = None) -> DataFrame:
    """Bring the incremental allocation store at ``root`` up to load mark ``upto``
    (default: everything loaded) and return the report it holds.

    A store serves one choice of milestone groups; start a new one to change them.
    """
    cfg = resolve(cfg)
    t = Sources.resolve(spark, source)
    rows = _first_occurrences(t, cfg.allocation_groups + cfg.credit_groups)
    kept, version = _advance(t, root, upto, {"milestone_fact": rows})
    report = allocation.report_from(allocation.allocation_detail(spark, kept, cfg), cfg)
    return replace_table(report, version_path(os.path.join(root, "report"), version))


def allocation_report_incremental(spark: SparkSession, source,
                                  cfg: FunnelConfig | None = None,
                                  root: str | None = None) -> DataFrame:
    """Two incremental runs: facts loaded up to the first mark, then everything.

    Without ``root`` a new store is started under the work folder; the
    stored report after the second run equals the full allocation report.
    """
    cfg = resolve(cfg)
    t = Sources.resolve(spark, source)
    root = root or table_path(spark, os.path.join("allocation_report_incremental",
                                                  uuid.uuid4().hex), cfg)
    refresh_allocation_store(spark, t, root, INCREMENTAL_FIRST_MARK, cfg)
    return refresh_allocation_store(spark, t, root, None, cfg)


def refresh_folder_store(spark: SparkSession, source, root: str,
                         upto: dt.datetime | None = None,
                         cfg: FunnelConfig | None = None) -> DataFrame:
    """Bring the incremental folder store at ``root`` up to load mark ``upto`` in
    both facts (default: everything loaded) and return the report it holds."""
    cfg = resolve(cfg)
    t = Sources.resolve(spark, source)
    reasons = known_loans(t.reason_fact).join(milestones_in(t, cfg.loss_groups), "milestone_sk", "left_semi")
    kept, version = _advance(t, root, upto, {
        "milestone_fact": _first_occurrences(t, cfg.folder_groups), "reason_fact": reasons})
    report = folder.report_from(folder.folder_detail(spark, kept, cfg))
    return replace_table(report, version_path(os.path.join(root, "report"), version))


def folder_report_incremental(spark: SparkSession, source, cfg: FunnelConfig | None = None,
                              root: str | None = None) -> DataFrame:
    """Two incremental runs of the folder store: up to the first mark, then everything."""
    cfg = resolve(cfg)
    t = Sources.resolve(spark, source)
    root = root or table_path(spark, os.path.join("folder_report_incremental",
                                                  uuid.uuid4().hex), cfg)
    refresh_folder_store(spark, t, root, INCREMENTAL_FIRST_MARK, cfg)
    return refresh_folder_store(spark, t, root, None, cfg)


# When the daily store runs, unless told otherwise.
DAILY_RUNS = (dt.datetime(2026, 10, 1, 8), dt.datetime(2026, 11, 15, 8), dt.datetime(2026, 12, 28, 8))


def daily_report_store(spark: SparkSession, source, cfg: FunnelConfig | None = None,
                       runs: tuple[dt.datetime, ...] = DAILY_RUNS, root: str | None = None) -> DataFrame:
    """Carry both stored reports through ``runs`` and return what the store held after each.

    A run sees what was loaded or updated by its time, and the dates of its reports move
    with it.  ``root`` is the long-lived store; without one, a new store is started under the
    work folder.  Running again with the same times changes nothing.  One row per run,
    report, month and segment; what only one report counts is null for the other.
    """
    cfg = resolve(cfg)
    t = Sources.resolve(spark, source)
    root = root or table_path(spark, os.path.join("daily_report_store", uuid.uuid4().hex), cfg)
    held = []
    for as_of in runs:
        run = cfg.with_(as_of=as_of)
        seen = t.replace(loan_status=t.loan_status.where(F.col("updated_ts") <= ts_literal(as_of)))
        allocations = refresh_allocation_store(spark, seen, os.path.join(root, "allocation"), as_of, run)
        folders = refresh_folder_store(spark, seen, os.path.join(root, "folder"), as_of, run)
        held += [
            allocations.groupBy(ts_literal(as_of).alias("as_of"), F.lit("allocation").alias("report"), "month_key", "segment").agg(
                F.sum("allocations").alias("entries"), F.sum("closed").alias("closed"),
                F.sum(F.when(F.col("is_mature") == 1, F.col("allocations")).otherwise(0)).alias("mature"),
                F.sum("credited").alias("credited"), F.lit(None).cast("long").alias("with_reason")),
            folders.groupBy(ts_literal(as_of).alias("as_of"), F.lit("folder").alias("report"), "month_key", "segment").agg(
                F.sum("folders").alias("entries"), F.sum("converted").alias("closed"),
                F.lit(None).cast("long").alias("mature"), F.lit(None).cast("long").alias("credited"),
                F.sum(F.when(F.col("kill_reason").isNotNull(), F.col("folders")).otherwise(0)).alias("with_reason"))]
    return reduce(DataFrame.unionByName, held)


# ---------------------------------------------------------------------------
# Restatement


def allocation_report_restatement(spark: SparkSession, source,
                                  cfg: FunnelConfig | None = None,
                                  mark: dt.datetime = RESTATEMENT_MARK) -> DataFrame:
    """How rows loaded after ``mark`` restated the allocation report, per report key.

    The report with the facts loaded by then is set beside the report of today.
    """
    cfg = resolve(cfg)
    t = Sources.resolve(spark, source)
    keys, sums = allocation.REPORT_KEYS, ["allocations", "closed", "credited"]
    sides = {"before": t.replace(milestone_fact=_loaded_by(t.milestone_fact, mark)), "after": t}
    both = reduce(DataFrame.unionByName, [
        allocation.report_from(allocation.allocation_detail(spark, tables, cfg), cfg)
        .select(*keys, *sums, F.lit(side).alias("_side")) for side, tables in sides.items()])
    changes = both.groupBy(*keys).agg(*[
        F.coalesce(F.sum(F.when(F.col("_side") == side, F.col(s))), F.lit(0)).alias(f"{s}_{side}")
        for s in sums for side in sides])
    changed = reduce(lambda a, b: a | b, [F.col(f"{s}_before") != F.col(f"{s}_after") for s in sums])
    return changes.withColumn("changed", F.when(changed, 1).otherwise(0))


# ---------------------------------------------------------------------------
# Full refresh


def validate_sources(t: Sources) -> None:
    """Resolve every source with its declared schema; a missing column raises here,
    before any report is computed."""
    for name in TABLES:
        t.table(name)


def funnel_refresh(spark: SparkSession, source, cfg: FunnelConfig | None = None) -> DataFrame:
    """Compute both reports for one as_of, replace their output tables, return a manifest.

    Each output table is written in overwrite mode through Spark's commit
    protocol, so a run stopped part-way and started again replaces whatever
    the stopped run left and never appends to it.
    """
    cfg = resolve(cfg).with_(stage=True)
    t = Sources.resolve(spark, source)
    validate_sources(t)
    written = {
        "allocation_report": allocation.allocation_report(spark, t, cfg),
        "folder_report": folder.folder_report(spark, t, cfg),
    }
    rows = [(name, df.count()) for name, df in written.items()]
    manifest = spark.createDataFrame(rows, "report_name string, row_count bigint")
    return manifest.select("report_name", "row_count", ts_literal(cfg.as_of).alias("refresh_ts"))

