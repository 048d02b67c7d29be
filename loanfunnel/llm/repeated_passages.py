"""Remove passages that occur more than once in a corpus, to the word.

A window is a run of consecutive words of one document.  A suffix tree of all texts would
show each repeated window as a node that deep, with its places as leaves.  One tree is too
large, so it is built in parts:

1. Only suffixes that can repeat take part.  The smallest hash among the short word runs of
   a window marks it, and equal windows have equal marks.  A mark that occurs once rules
   its windows out, which leaves out most texts after counting one place in about fourteen.
2. Suffixes are dealt by their first words to groups that fit in memory.  Where a mark is
   common, the whole window is the prefix, so that a frequent phrase is spread over groups.
3. Each group sorts its suffixes, the leaves of its subtree.  Nodes as deep as a window give
   the repeats, and joined windows give the longest passages.

Repeats within a batch of documents are settled there, and only one of their suffixes goes on
to meet other batches; so a passage in most documents never gathers in one task.  Windows
are compared by hashes of 64 bits within groups that further hashes form.

Null texts have no words.  Repeated rows repeat each other's passages.  Rows that share an id or have
none are told apart by their texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanfunnel.llm.common import read_table, same_text, stage, text_hash
from loanfunnel.llm.shingles import in_parts, mix, run_hashes, word_hashes

WINDOW = 35
PREFIX = 8
COMMON = 10_000
GROUP = 1_000_000
BYTES_AT_ONCE = 8_000_000
LEAF = np.dtype([("window", "<u8"), ("node", "<i8"), ("at", "<i4")])
PLACE = np.dtype([("node", "<i8"), ("at", "<i4")])


def _slide(values: np.ndarray, width: int, best) -> np.ndarray:
    """``best`` (minimum or maximum) of each ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        values, reach = best(values[:-reach], values[reach:]), 2 * reach
    return best(values[:len(values) - (width - reach)], values[width - reach:]) if reach < width else values


class Windows:
    """All windows of some texts, by the position of their first word."""

    def __init__(self, texts: pa.Array, window: int):
        raw = [t.encode() for t in texts.fill_null("").to_pylist()]
        starts, words = word_hashes(np.frombuffer(b" ".join(raw), np.uint8), same_case=False)
        self.bounds = np.searchsorted(starts, np.cumsum([0, *(len(r) + 1 for r in raw)]))
        self.doc = np.repeat(np.arange(len(raw)), np.diff(self.bounds))
        self.words, self.window, self.prefix = words, window, min(PREFIX, window)
        n = max(0, len(words) - window + 1)
        self.whole = self.doc[:n] == self.doc[len(words) - n:]  # within one text
        self.runs = np.maximum(run_hashes(words, self.prefix), np.uint64(1))
        self.marks = _slide(self.runs, window - self.prefix + 1, np.minimum) if n else self.runs[:0]

    def marked_places(self) -> tuple[np.ndarray, np.ndarray]:
        """Text and hash of each place that marks a window."""
        width = self.window - self.prefix
        marks = np.pad(np.where(self.whole, self.marks, np.uint64(0)), (width, width))
        found = np.flatnonzero(_slide(marks, width + 1, np.maximum) == self.runs) if len(self.marks) else np.zeros(0, int)
        return self.doc[found], self.runs[found]


def _mark_counts(docs: DataFrame, window: int) -> DataFrame:
    """_doc_id, _text_hash and marks (hashes, repeated ones included) of each text."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in in_parts(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False), BYTES_AT_ONCE):
                part = batch.slice(begin, end - begin)
                doc, marks = Windows(part["text"], window).marked_places()
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(len(part) + 1)), pa.int32()),
                                                 pa.array(marks.view(np.int64)))
                yield pa.record_batch([part["_doc_id"], part["_text_hash"], lists], ["_doc_id", "_text_hash", "marks"])

    return docs.select(F.col("doc_id").alias("_doc_id"), text_hash(F.col("text")).alias("_text_hash"), "text").mapInArrow(
        scan, "_doc_id long, _text_hash long, marks array<long>")


def _suspects(docs: DataFrame, window: int) -> DataFrame:
    """Texts with marks that occur again: node (a number of their own), rare and common marks."""
    marked = stage(_mark_counts(docs, window).filter(F.size("marks") > 0).withColumn("node", F.monotonically_increasing_id()), "marks")
    places = marked.select("node", F.explode("marks").alias("mark"))
    # As a table of its own, so that Spark can split the join where a mark is very common.
    again = stage(places.groupBy("mark").agg(F.count("*").alias("n")).filter("n > 1"), "repeated-marks")
    shared = places.join(again, "mark").groupBy("node").agg(
        F.collect_set(F.when(F.col("n") <= COMMON, F.col("mark"))).alias("rare"),
        F.collect_set(F.when(F.col("n") > COMMON, F.col("mark"))).alias("common"))
    # Equal rows are one node; each of them meets it, so their windows repeat.
    return stage(marked.drop("marks").join(shared, "node").dropDuplicates(["_doc_id", "_text_hash"]), "suspects")


def _packed(rows: np.ndarray, group: np.ndarray) -> pa.Table:
    """A row for each group that occurs, with its rows as bytes."""
    order = np.argsort(group, kind="stable")
    groups, first = np.unique(group[order], return_index=True)
    parts = [x.tobytes() for x in np.split(rows[order], first[1:])] if len(groups) else []
    return pa.table({"group": pa.array(groups.astype(np.int64)), "rows": pa.array(parts, pa.binary())})


def _suffixes(docs: DataFrame, suspects: DataFrame, window: int, groups: int) -> DataFrame:
    """Suffixes that may repeat, and those that repeat within a batch, packed by group."""
    def labelled(packed: pa.Table, repeats: bool) -> list[pa.RecordBatch]:
        return packed.append_column("repeats", pa.array([repeats] * len(packed), pa.bool_())).to_batches()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in in_parts(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False), BYTES_AT_ONCE):
                part = batch.slice(begin, end - begin)
                found, node = Windows(part["text"], window), part["node"].to_numpy()
                rare, common = (np.unique(part[c].flatten().to_numpy()).view(np.uint64) for c in ("rare", "common"))
                is_common = np.isin(found.marks, common)
                at = np.flatnonzero(found.whole & (is_common | np.isin(found.marks, rare)))
                leaves = np.empty(len(at), LEAF)
                leaves["window"] = run_hashes(found.words, window)[at]
                leaves["node"], leaves["at"] = node[found.doc[at]], at - found.bounds[found.doc[at]]
                prefix = np.where(is_common[at], leaves["window"], found.runs[at])
                _, first, same, times = np.unique(leaves["window"], return_index=True, return_inverse=True, return_counts=True)
                yield from labelled(_packed(leaves[first], prefix[first] % np.uint64(groups)), False)
                known = np.unique(leaves[times[same] > 1])
                # Dealt by place, so that equal rows of other batches meet here and count once.
                place = mix(known["node"].astype(np.uint64) + known["at"].astype(np.uint64))
                yield from labelled(_packed(known, place % np.uint64(groups)), True)

    texts = docs.join(suspects, same_text(docs, suspects)).select("node", "text", "rare", "common")
    return texts.mapInArrow(cut, "group long, rows binary, repeats boolean")


def _places(leaves: np.ndarray) -> np.ndarray:
    """Text and position of each leaf, once and in order."""
    places = np.empty(len(leaves), PLACE)
    places["node"], places["at"] = leaves["node"], leaves["at"]
    places = places[np.lexsort((places["at"], places["node"]))]
    return places[np.append(True, places[1:] != places[:-1])] if len(places) else places


def _deep_nodes(groups: int) -> Callable[[pa.Table], pa.Table]:
    """Finds the leaves below nodes as deep as a window in one group's subtree, and deals them out by text."""
    def find(table: pa.Table) -> pa.Table:
        leaves, known = (np.frombuffer(b"".join(table.filter(pc.equal(table["repeats"], x))["rows"].to_pylist()), LEAF)
                         for x in (False, True))
        leaves = leaves[np.argsort(leaves["window"], kind="stable")]
        equal = np.pad(leaves["window"][1:] == leaves["window"][:-1], 1) if len(leaves) else np.zeros(1, bool)
        places = _places(np.concatenate([leaves[equal[1:] | equal[:-1]], known]))
        return _packed(places, mix(places["node"].astype(np.uint64)) % np.uint64(groups))

    return find


def _by_text(table: pa.Table) -> pa.Table:
    """One row for each text, from the places that all groups found in it."""
    places = _places(np.frombuffer(b"".join(table["rows"].to_pylist()), PLACE))
    nodes, first = np.unique(places["node"], return_index=True)
    return pa.table({"node": nodes, "places": pa.ListArray.from_arrays(
        pa.array(np.append(first, len(places)), pa.int32()), pa.array(places["at"]))})


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """_doc_id, _text_hash and places (where repeated windows start) of each text that has any."""
    docs = docs.select("doc_id", "text")
    suspects = _suspects(docs, window)
    marks = suspects.agg(F.sum(F.size("rare") + F.size("common"))).first()[0] or 0
    groups = 1 + marks * window // GROUP
    leaves = _suffixes(docs, suspects, window, groups)
    found = leaves.groupBy("group").applyInArrow(_deep_nodes(groups), "group long, rows binary")
    places = stage(found.groupBy("group").applyInArrow(_by_text, "node long, places array<int>"), "repeats")
    return suspects.select("node", "_doc_id", "_text_hash").join(places, "node").drop("node")


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, n_words, n_removed and text, the words that no repeated window covers, joined by spaces."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes, gone = [], [], []
            for text, places in zip(batch["text"], batch["places"]):
                words = (text.as_py() or "").encode().split()
                sizes.append(len(words))
                if places.is_valid:
                    steps = np.zeros(len(words) + 1, np.int64)
                    at = places.values.to_numpy()
                    steps[at] += 1
                    steps[at + window] -= 1
                    words = [w for w, covered in zip(words, np.cumsum(steps)[:-1].tolist()) if not covered]
                gone.append(sizes[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_words": pa.array(sizes, pa.int64()), "n_removed": pa.array(gone, pa.int64()),
                                   "text": pa.array(texts, pa.binary()).cast(pa.string())})

    docs = docs.select("doc_id", "text")
    found = repeated_windows(docs, window)
    return docs.join(found, same_text(docs, found), "left").select(F.col("doc_id").cast("long"), "text", "places").mapInArrow(
        keep, "doc_id long, n_words long, n_removed long, text string")


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of words, how many of them repeated passages hold, and a digest of the rest."""
    return without_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
