"""Staged intermediates and output tables.

Everything is written under one work folder: ``FunnelConfig.work_dir`` when
given, otherwise the session's ``spark.checkpoint.dir`` (a shared folder on a
cluster).  Only when neither is set does the library create a scratch folder
of its own and register it as the checkpoint folder, which is what local
runs and tests rely on.

Intermediates go to a new folder each time, so a later or parallel run never
touches what an earlier result still reads.  Published tables are written in
Spark's overwrite mode: a rerun after a stop replaces a partial folder
instead of appending to it.  Stores kept across runs use numbered versions
and a log of the finished ones.  Folders of past runs are left to the
storage's retention rules.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from loanfunnel.config import FunnelConfig

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession, cfg: FunnelConfig | None = None) -> str:
    """The folder staged and output tables go to.

    ``cfg.work_dir`` when given, else the session's ``spark.checkpoint.dir``.
    Only a local-mode session with neither gets a scratch folder of its own
    (registered as its checkpoint folder); on a cluster a shared folder must
    be named, since a machine-local one would not survive a lost executor.
    """
    if cfg is not None and cfg.work_dir:
        return cfg.work_dir
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir (or FunnelConfig.work_dir) to a shared folder")
    root = tempfile.mkdtemp(prefix="loanfunnel-")
    spark.conf.set(_CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def table_path(spark: SparkSession, name: str, cfg: FunnelConfig | None = None) -> str:
    return os.path.join(work_root(spark, cfg), "loanfunnel", name)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path``, replacing what was there, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def stage_result(df: DataFrame, name: str, cfg: FunnelConfig | None = None) -> DataFrame:
    """Stage an intermediate in a new folder under the work folder; cuts the lineage."""
    return replace_table(df, table_path(df.sparkSession, os.path.join("stages", f"{name}-{uuid.uuid4().hex}"), cfg))


def publish_table(df: DataFrame, name: str, cfg: FunnelConfig | None = None) -> DataFrame:
    """Replace the published table ``name``, and return this run's own copy of it.

    The copy stays readable after later runs have replaced the published table.
    """
    own = stage_result(df, name, cfg)
    replace_table(own, table_path(df.sparkSession, name, cfg))
    return own


def cluster_by(df: DataFrame, key: str) -> DataFrame:
    """Lay rows out by ``key``: each partition one ordered range of the key."""
    return df.repartitionByRange(key).sortWithinPartitions(key)


def stage_clustered(df: DataFrame, name: str, key: str,
                    cfg: FunnelConfig | None = None) -> DataFrame:
    """Stage an intermediate laid out by ``key`` so each file covers one key range.

    Range layout lets later reads skip files by min/max statistics on the key.
    """
    return stage_result(cluster_by(df, key), name, cfg)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def commit_log(spark: SparkSession, root: str) -> DataFrame | None:
    """Rows appended after each committed version of a store (see ``commit_version``)."""
    return read_if_exists(spark, os.path.join(root, "commit_log"))


def version_path(root: str, version: int) -> str:
    return os.path.join(root, f"v={version}")


def log_version(spark: SparkSession, root: str, version: int, **marks) -> None:
    """Record a version of a store as finished, with what it has processed."""
    row = {"version": version, **marks}
    spark.createDataFrame([row]).write.mode("append").parquet(os.path.join(root, "commit_log"))


def commit_version(df: DataFrame, root: str, version: int, **marks) -> DataFrame:
    """Write version ``version`` of a store, then record it in the commit log.

    A stop before the log row is written leaves the version uncommitted, and
    the rerun rewrites it in place; readers only follow the log.
    """
    out = replace_table(df, version_path(root, version))
    log_version(df.sparkSession, root, version, **marks)
    return out


def last_commit(spark: SparkSession, root: str) -> dict | None:
    """The newest committed version of a store and its marks, or None for a new store."""
    log = commit_log(spark, root)
    if log is None:
        return None
    row = log.orderBy(log["version"].desc()).limit(1).collect()
    return row[0].asDict() if row else None


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(version_path(root, version))
