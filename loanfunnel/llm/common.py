"""What several corpus operators share: words, staged tables and running totals."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanfunnel.sources.sinks import work_root

# ASCII white space: what separates words everywhere in this package.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of this run's own, below the one that the whole cluster shares."""
    return os.path.join(work_root(spark), "corpus", f"{name}-{uuid.uuid4().hex}")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate to the shared folder and read it back.

    Cuts the lineage, survives lost executors, and tells Spark the true size of
    the table, so that it broadcasts it only when it is small.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_hash(text: Column) -> Column:
    """A hash of a text, the same for null and empty ones."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def same_text(docs: DataFrame, found: DataFrame) -> Column:
    """Join condition: ``found``, with _doc_id and _text_hash, is about this row of ``docs``.

    Unlike doc_id alone it also meets rows without an id, and tells texts apart that
    share one.
    """
    return docs["doc_id"].eqNullSafe(found["_doc_id"]) & (text_hash(docs["text"]) == found["_text_hash"])


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once.

    A lambda over an array would otherwise evaluate an outer expression again
    for each element.
    """
    return F.transform(F.array(value), body)[0]


def running_total(df: DataFrame, group: list[str], bucket: str, order: list[str],
                  value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` up to and including each row of its group.

    Rows follow each other by ``bucket``, then ``order``.  Each bucket is summed
    first and the buckets before it are added as one number, so a group of any
    size is spread over tasks.  ``group`` and ``bucket`` must not be null.
    """
    keys = [*group, bucket]
    before = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    sums = (df.groupBy(*keys).agg(F.sum(value).alias("_sum"))
            .select(*keys, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before")))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (df.join(sums, keys)
            .withColumn(name, F.col("_before") + F.sum(value).over(within)).drop("_before"))
