"""Pack documents into sequences of several permitted lengths by best fit.

A document goes into the open sequence that it leaves with the least room.  When none
fits, a new one is opened at the length that costs least for each token it will hold, which
the sizes still to be packed tell.  In the end each sequence shrinks to the smallest permitted
length that holds it.  Documents longer than the longest sequence are cut, and only their last
piece is packed with others.

A sequence costs its tokens, a fixed part, and a part that grows with the square of its
length, as attention does.  So short documents share middling sequences, and long ones are
opened where a document needs them.

Documents are dealt by hash into groups of bounded size, which are packed apart; every
token lands in exactly one sequence.  Null or empty texts consist of one end mark.  An
empty table gives an empty result.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanfunnel.llm.common import read_table, stage, word_count

LENGTHS = (512, 1024, 2048, 4096, 8192)
SEQUENCE_COST = 64  # what a sequence costs besides its tokens, in tokens
ATTENTION_LENGTH = 49_152  # at this length, attention costs as much as all else
DOCUMENTS_PER_GROUP = 10_000


def sequence_cost(length: int) -> float:
    return SEQUENCE_COST + length + length * length / ATTENTION_LENGTH


def filled(length: int, sizes: list[int], at: int) -> int:
    """How full a sequence gets that begins with ``sizes[at]`` and takes what fits of the smaller ones after it.

    ``sizes`` are negative, in ascending order.
    """
    room = length + sizes[at]
    while room and (at := bisect_left(sizes, -room, at + 1)) < len(sizes):
        room += sizes[at]
    return length - room


def pack(sizes: list[int], lengths: tuple[int, ...]) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield item, start in the item, tokens, sequence and start in the sequence for each piece."""
    longest, n_sequences, rest = max(lengths), 0, []
    for item, size in enumerate(sizes):
        whole = (size - 1) // longest
        for k in range(whole):
            yield item, k * longest, longest, n_sequences, 0
            n_sequences += 1
        rest.append((whole * longest - size, item, whole * longest))
    rest.sort()
    to_pack = [size for size, _, _ in rest]
    room: list[tuple[int, int, int]] = []  # open sequences: room left, sequence, tokens so far
    for k, (negative, item, start) in enumerate(rest):
        size = -negative
        at = bisect_left(room, (size, -1, -1))
        if at < len(room):
            free, sequence, used = room.pop(at)
        else:
            free = min((n for n in lengths if n >= size), key=lambda n: (sequence_cost(n) / filled(n, to_pack, k), n))
            sequence, used = n_sequences, 0
            n_sequences += 1
        yield item, start, size, sequence, used
        if free > size:
            insort(room, (free - size, sequence, used + size))


def pack_documents(docs: DataFrame, size: str = "size", lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Pack rows of doc_id and ``size``, at least 1.  One row per piece of a document.

    start and n_tokens tell the piece; sequence_id, position and sequence_length where it
    lies.  Repeated rows are packed as often as they occur.
    """
    sized = stage(docs.select(F.col("doc_id").cast("long"), F.col(size).cast("long").alias("size"),
                              F.monotonically_increasing_id().alias("row")), "sizes")
    n_groups = math.ceil(sized.count() / DOCUMENTS_PER_GROUP) or 1
    lengths_up = np.sort(lengths)

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("size", "ascending")])
        item, start, tokens, sequence, position = np.array(list(pack(group["size"].to_pylist(), lengths)), np.int64).T
        length = lengths_up[np.searchsorted(lengths_up, np.bincount(sequence, tokens))]
        name = group["group"][0].as_py()
        return pa.table({"doc_id": group["doc_id"].take(pa.array(item)), "start": start, "n_tokens": tokens,
                         "sequence_id": [f"{name}-{k}" for k in sequence.tolist()], "position": position,
                         "sequence_length": pa.array(length[sequence], pa.int32())})

    # Rows without an id are dealt by their own number, so they don't gather in one group.
    return (sized.withColumn("group", F.pmod(F.xxhash64(F.coalesce("doc_id", "row")), F.lit(n_groups)))
            .groupBy("group").applyInArrow(
                pack_group, "doc_id long, start long, n_tokens long, sequence_id string, position long, sequence_length int"))


def with_sizes(docs: DataFrame) -> DataFrame:
    """doc_id and size: the words of a text and one end mark."""
    return docs.select("doc_id", (word_count(F.col("text")) + 1).alias("size"))


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in the packed training sequences."""
    return pack_documents(with_sizes(read_table(spark, folder, "documents")))
