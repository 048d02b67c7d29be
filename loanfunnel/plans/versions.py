"""Repair the version histories of loans and employees.

Both reports join the current version of each.  Where a history has two current versions
or none, they count rows twice or not at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanfunnel.config import FunnelConfig, resolve
from loanfunnel.sources.sinks import replace_table, stage_result, table_path
from loanfunnel.sources.tables import Sources


def repaired_versions(dimension: DataFrame, key: str, version: str) -> DataFrame:
    """The rows of a dimension, each ended by the next version of its key, and ``changed``.

    Versions follow each other by their start, then by ``version``.  One is current when
    it has no end.  Rows without a key belong to nothing and stay as they are.
    """
    later = Window.partitionBy(key).orderBy("effective_from_ts", version)
    ends = F.least("effective_to_ts", F.lead("effective_from_ts").over(later))
    current = F.when(F.col("_ends").isNull(), 1).otherwise(0)
    same = F.col("_ends").eqNullSafe(F.col("effective_to_ts")) & current.eqNullSafe(F.col("is_current"))
    keyed = dimension.where(F.col(key).isNotNull()).withColumn("_ends", ends).withColumns({
        "changed": F.when(same, 0).otherwise(1), "is_current": current, "effective_to_ts": F.col("_ends")}).drop("_ends")
    return keyed.unionByName(dimension.where(F.col(key).isNull()).withColumn("changed", F.lit(0)))


def version_history_repair(spark: SparkSession, source, cfg: FunnelConfig | None = None) -> DataFrame:
    """Replace the tables ``repaired_loan_dim`` and ``repaired_team_member_dim``, and return the versions of both."""
    cfg = resolve(cfg)
    t = Sources.resolve(spark, source)
    found = []
    for entity, name, key, version in (("loan", "loan_dim", "loan_number", "loan_sk"),
                                       ("employee", "team_member_dim", "employee_id", "team_member_sk")):
        rows = stage_result(repaired_versions(t.table(name), key, version), f"repaired_{name}", cfg)
        replace_table(rows.drop("changed"), table_path(spark, f"repaired_{name}", cfg))
        columns: list[Column] = [
            F.lit(entity).alias("entity"), F.col(key).cast("string").alias("entity_key"), F.col(version).alias("version_sk"),
            F.col("effective_from_ts").alias("valid_from"), F.col("effective_to_ts").alias("valid_to"), F.col("is_current"),
            F.col("changed")]
        found.append(rows.select(*columns))
    return found[0].unionByName(found[1])
