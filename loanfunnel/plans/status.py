"""One current status row per loan number, kept by upserting status snapshots.

The warehouse delivers loan status snapshots that can repeat or disagree.
The current row of a loan is its snapshot with the latest ``updated_ts``;
remaining ties go to the greatest closing, withdrawal and denial times and
exclusion flag, a null losing each comparison, and fully equal rows are one
row.  That choice is a maximum over a total order, so merging the snapshots
in any batches and any order gives the same table, and merging a batch twice
changes nothing: a rerun after a stop is harmless.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanfunnel.config import FunnelConfig, resolve
from loanfunnel.sources.sinks import commit_version, last_commit, read_version, table_path
from loanfunnel.sources.tables import Sources

STATUS_COLUMNS = ["loan_number", "closing_ts", "withdrawn_ts", "denied_ts", "is_excluded",
                  "updated_ts"]
_ORDER = ["updated_ts", "closing_ts", "withdrawn_ts", "denied_ts", "is_excluded"]


def _rank() -> Column:
    fields = []
    for i, c in enumerate(_ORDER):
        fields += [F.col(c).isNotNull().alias(f"_p{i}"), F.col(c).alias(c)]
    return F.struct(*fields)


def latest_status(df: DataFrame) -> DataFrame:
    """One row per loan number: its greatest snapshot (partial aggregation per key)."""
    best = df.groupBy("loan_number").agg(F.max(_rank()).alias("_b"))
    return best.select("loan_number", *[F.col(f"_b.{c}").alias(c) for c in STATUS_COLUMNS[1:]])


def merge_status(store: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of snapshots into a keyed status table."""
    rows = batch.select(*STATUS_COLUMNS)
    if store is not None:
        rows = store.select(*STATUS_COLUMNS).unionByName(rows)
    return latest_status(rows)


def upsert_status(spark: SparkSession, batch: DataFrame, root: str) -> DataFrame:
    """Merge ``batch`` into the status table stored at ``root`` and commit a new version."""
    state = last_commit(spark, root)
    store = None if state is None else read_version(spark, root, state["version"])
    version = 1 if state is None else state["version"] + 1
    return commit_version(merge_status(store, batch), root, version)


def loan_status_latest(spark: SparkSession, source, cfg: FunnelConfig | None = None,
                       root: str | None = None) -> DataFrame:
    """Upsert the raw status snapshots into the current-status table and return it.

    ``root`` is the long-lived table to merge into; without one, a new table
    is started under the work folder.
    """
    cfg = resolve(cfg)
    t = Sources.resolve(spark, source)
    root = root or table_path(spark, os.path.join("loan_status_latest", uuid.uuid4().hex), cfg)
    return upsert_status(spark, t.loan_status, root)
