"""Top-one-per-key and top-n-per-group.

"Earliest" and "latest" per loan are aggregations instead of ranking
windows.  An aggregate runs partially on the map side, so a hot key (the
unknown-loan member can hold a large share of all events) is reduced inside
each task before the shuffle, while a window would pull every row of that key
into one task.  ``earliest_tagged`` packs its ordering into one long, which
Spark reduces with a hash aggregation; ``latest_per_key`` takes the maximum of
a struct whose leading fields encode the ordering (including where nulls
sort) and whose remaining fields carry the payload of the winning row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


_EPOCH = "1970-01-01"
# Order codes of null times lie below every timed code (times of year 1 and later).
_NULL_CODE = -(1 << 62)


def micros_since_epoch(col) -> Column:
    """Microseconds from 1970-01-01 to a zone-less timestamp.

    Built from the parts of the timestamp, since a timestamp difference would apply the
    session zone and its clock changes.
    """
    ts = _c(col)
    days = F.date_diff(F.to_date(ts), F.lit(_EPOCH).cast("date")).cast("long")
    seconds = F.extract(F.lit("SECOND"), ts) * 1_000_000
    return ((days * 24 + F.hour(ts)) * 60 + F.minute(ts)) * 60_000_000 + seconds.cast("long")


def earliest_tagged(df: DataFrame, key, ts: str, tag: str, tags, name: str = "_first"
                    ) -> DataFrame:
    """One row per key: the smallest ``ts`` (a null time counts as earliest) and the
    ``tag`` of that row, ties going to the tag listed first in ascending order.

    The ordering (null first, time, tag rank) is packed into one long per row,
    ``micros * 2^bits + rank``, so the reduction is a plain ``min`` that runs
    as a hash aggregation with map-side combine, the cheapest plan Spark has
    for a hot key.  ``tags`` is the fixed, short list of values ``tag`` takes.
    """
    keys = [key] if isinstance(key, str) else list(key)
    tags = sorted(tags)
    bits = max(1, (len(tags) - 1).bit_length())
    if bits > 4:  # too many to pack beside a time
        listed = df.where(F.col(tag).isin(tags))
        best = listed.groupBy(*keys).agg(F.min(F.struct(ts, tag)).alias("_best"))
        return best.select(*keys, F.col("_best")[ts].alias(ts), F.col("_best")[tag].alias(tag))
    scale = 1 << bits
    rank = (F.array_position(F.array(*[F.lit(x) for x in tags]), F.col(tag)) - 1)
    code = F.when(F.col(ts).isNull(), F.lit(_NULL_CODE) + rank).otherwise(
        micros_since_epoch(ts) * F.lit(scale) + rank)
    g = (df.where(rank >= 0).groupBy(*keys)
         .agg(F.min(code).alias("_code"), F.min(ts).alias("_ts")))
    first_ts = F.when(F.col("_code") >= F.lit(_NULL_CODE + scale), F.col("_ts"))
    first_tag = F.element_at(F.array(*[F.lit(x) for x in tags]),
                             (F.pmod(F.col("_code"), F.lit(scale)) + 1).cast("int"))
    return g.select(*keys, first_ts.alias(ts), first_tag.alias(tag))


def latest_per_key(df: DataFrame, key, order: list[Column], payload: list[str],
                   name: str = "last") -> DataFrame:
    """One row per key: the row with the greatest ``order`` struct, and its payload.

    ``order`` lists comparison fields, most significant first, already
    arranged so that larger wins (negate a field to make smaller win, and
    put ``col.isNotNull()`` before a field to rank its nulls lowest).
    """
    keys = [key] if isinstance(key, str) else list(key)
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    best = F.max(F.struct(*fields, *[F.col(p) for p in payload]))
    out = df.groupBy(*keys).agg(best.alias(name))
    return out.select(*keys, *[F.col(f"{name}.{c}").alias(c) for c in payload])


def top_n_per_group(df: DataFrame, group, order: list[Column], n: int,
                    rank_col: str = "rank_in_month") -> DataFrame:
    """Rows ranked 1..n within each group by ``order``; the filter sits directly
    above the window so Spark plans a ``WindowGroupLimit`` before the shuffle."""
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
