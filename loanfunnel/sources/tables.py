"""Reading the warehouse tables with their declared schemas.

``Sources`` is the input bundle every plan takes: one lazily read DataFrame
per table, each projected and cast to its declared schema.  Catalyst keeps
column pruning and predicate pushdown through the casts (a cast to the type
the file already has is removed), so the Parquet scans read only what a plan
uses.

Join sizes are left to Spark: the fixed dimensions are a few kilobytes, so
the planner's own size check (``spark.sql.autoBroadcastJoinThreshold``, and
AQE's runtime statistics) broadcasts them, while loan-sized tables such as
``loan_dim``, ``leads`` or ``loan_status`` fall back to shuffled joins once
they outgrow the threshold.  Nothing is force-broadcast.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanfunnel.sources.schemas import SCHEMAS, TABLES


class SchemaMismatch(ValueError):
    """A source lacks a declared column."""


def conform(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Select the declared columns of ``df`` and cast each to its declared type.

    Extra columns are ignored.  A missing column raises ``SchemaMismatch``;
    a value that cannot be cast fails the job when it runs, in ANSI mode or not.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaMismatch(f"{name}: missing declared column(s) {', '.join(missing)}")
    kinds = dict(df.dtypes)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if kinds[f.name] != f.dataType.simpleString():
            # Without ANSI mode a plain cast would turn a bad value into null.
            value = c.try_cast(f.dataType)
            c = F.when(c.isNotNull() & value.isNull(), F.raise_error(F.concat(
                F.lit(f"{name}.{f.name} can't be read as {f.dataType.simpleString()}: "), c.cast("string")))
            ).otherwise(value)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def scan_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table from Parquet and conform it to its declared schema."""
    return conform(spark.read.parquet(path), SCHEMAS[name], name)


class Sources:
    """The warehouse tables of one run, read lazily and cached per bundle."""

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def parquet(cls, spark: SparkSession, root: str) -> "Sources":
        """Tables stored as ``<root>/<name>.parquet``."""
        return cls(spark, root)

    @classmethod
    def resolve(cls, spark: SparkSession, source) -> "Sources":
        """Accept either a ``Sources`` bundle or the folder holding the tables."""
        if isinstance(source, Sources):
            return source
        return cls.parquet(spark, str(source))

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in SCHEMAS:
                raise KeyError(f"unknown table {name}")
            if self.root is None:
                raise KeyError(f"table {name} not supplied")
            self._frames[name] = scan_table(self.spark, self.path(name), name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def replace(self, **frames: DataFrame) -> "Sources":
        """A bundle with some tables swapped, e.g. a fact cut at a load mark."""
        out = Sources(self.spark, self.root, self._frames)
        for name, df in frames.items():
            out._frames[name] = conform(df, SCHEMAS[name], name)
        return out

    def names(self) -> tuple[str, ...]:
        return TABLES
