"""Link documents whose sets of word shingles overlap, by Jaccard similarity.

1. Documents with equal sets are one from here on.
2. Each set is cut into segments by the value of its hashes.  Two sets above the threshold
   differ in at most d shingles, so of d + 1 segments one is equal in both.  Documents
   that share a segment are candidates.  d depends on the sizes, so segments are cut for
   bands of sizes.
3. Many documents share a segment only because they hold a common line.  A sample of each
   set's shingles tells such candidates apart; the others, or those joined by others, form
   a family.
4. A family is sorted by set size and laid out in tiles with a bounded number of sets and
   of shingles; only tiles with sizes that can reach the threshold meet.  Hashed bitmaps bound the overlap of each pair
   from above, and every pair that can still pass is decided by intersecting the sets.

Of large sets only the first ``MOST_SEGMENTS`` segments are used.  A pair at the very
threshold is then missed with a chance of 1 in 10^8, a closer pair with less.  The samples
add a chance of less than 1 in 10^9.

Null texts and texts without words link with nothing.  Repeated rows are equal documents.
Rows that share an id or have none are compared by their own texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanfunnel.llm.common import read_table, running_total, stage, text_hash, unused
from loanfunnel.llm.components import connected_components
from loanfunnel.llm.shingles import in_parts, mix, shingle_sets

MOST_SEGMENTS = 40
FEW_SEGMENTS = 20
TILE = 1024
SHINGLES_PER_PLACE = 2000  # a larger set takes several of a tile's places
BITS = 1024
BYTES_AT_ONCE = 2_000_000
SAMPLE = 64  # shingles
SAMPLE_BITS = 512
PAIRS_AT_ONCE = 250_000
MOST_CANDIDATES = 20_000  # that share a segment and are told apart; more form one family


class SegmentKeys:
    """The keys by which similar sets meet, for a threshold of ``percent``."""

    def __init__(self, percent: int):
        self.percent = percent
        self.edges = [1]  # sizes at which bands begin; similar sets are at most one band apart
        while self.edges[-1] < 2**40:
            low = self.edges[-1]
            self.edges.append(max(low + 1, -(-low * 100 // percent)))

    def of(self, s: np.ndarray) -> np.ndarray:
        """Keys of a sorted set, for its own band and the next."""
        band = int(np.searchsorted(self.edges, len(s), "right"))
        return np.unique(np.concatenate([self._of_band(s, band), self._of_band(s, band + 1)]))

    def _of_band(self, s: np.ndarray, band: int) -> np.ndarray:
        largest = self.edges[band] - 1
        count = (100 - self.percent) * 2 * largest // (100 + self.percent) + 1
        used = min(count, MOST_SEGMENTS)
        edges = (np.arange(1, used + 1, dtype=np.float64) * (2.0**64 / count))
        ends = np.searchsorted(s, np.minimum(edges, 2.0**64 - 2048).astype(np.uint64)) if used < count else np.append(
            np.searchsorted(s, edges[:-1].astype(np.uint64)), len(s))
        ends = np.concatenate([[0], ends])
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(s))])
        filled = np.flatnonzero(np.diff(ends))
        place = np.uint64(band << 20) + filled.astype(np.uint64)
        keys = mix(sums[ends[filled + 1]] - sums[ends[filled]] + mix(place))
        if len(filled) < used and count <= FEW_SEGMENTS:
            # The equal segment may be an empty one.  Such sets also share one of their first shingles.
            first = len(s) - -(-len(s) * self.percent // 100) + 1
            keys = np.concatenate([keys, mix(s[:first] + np.uint64(band))])
        return keys


def sample_bits(s: np.ndarray) -> bytes:
    """The smallest shingles of a sorted set, hashed to a bitmap."""
    bits = np.zeros(SAMPLE_BITS, np.uint8)
    bits[(s[:SAMPLE] % np.uint64(SAMPLE_BITS)).astype(np.int64)] = 1
    return np.packbits(bits).tobytes()


def sketch_documents(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, text_hash, n_shingles, two hashes of the set, its sample, and its keys."""
    schema = pa.schema({"doc_id": pa.int64(), "text_hash": pa.int64(), "n_shingles": pa.int64(), "hash_a": pa.int64(), "hash_b": pa.int64(),
                        "sample": pa.binary(), "keys": pa.list_(pa.int64())})

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = SegmentKeys(percent)
        for batch in batches:
            sizes = pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False)
            for begin, end in in_parts(sizes, BYTES_AT_ONCE):
                part = batch.slice(begin, end - begin)
                sets = list(shingle_sets(part.column("text").to_pylist(), words))
                columns = [part.column("doc_id"), part.column("text_hash"), pa.array(map(len, sets), pa.int64())]
                for salt in (1, 2):
                    columns.append(pa.array(np.array([mix(s + np.uint64(salt)).sum() for s in sets], np.uint64).view(np.int64)))
                columns.append(pa.array([sample_bits(s) for s in sets], pa.binary()))
                found = [keys.of(s).view(np.int64) if len(s) else np.zeros(0, np.int64) for s in sets]
                offsets = np.cumsum([0, *map(len, found)])
                columns.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(found))))
                yield pa.record_batch(columns, schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text", text_hash(F.col("text")).alias("text_hash")).mapInArrow(
        sketch, "doc_id long, text_hash long, n_shingles long, hash_a long, hash_b long, sample binary, keys array<long>")


def whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Cut sorted rows anew, so that those with one value of ``column`` stay together."""
    held = []
    for batch in batches:
        values = batch.column(column).to_numpy()
        cut = int(np.searchsorted(values, values[-1])) if len(values) else 0
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def join_candidates(keys: np.ndarray, sizes: np.ndarray, samples: np.ndarray, percent: int) -> np.ndarray:
    """For each row the first one that it may be linked with, directly or by others with its key.

    ``keys`` is sorted.  Of the samples of linked sets, at least ``percent`` is expected in
    both; half of that is asked for, or all where a sample is the whole set.
    """
    ends = np.searchsorted(keys, keys, "right")
    starts = np.searchsorted(keys, keys)
    rows = np.arange(len(keys))
    many = ends - starts > MOST_CANDIDATES
    low = np.where(many, starts, rows)
    later = np.where(many, 0, ends - rows - 1)
    # Shingles of a sample that share a bit with another one.
    hidden = np.minimum(sizes, SAMPLE) - np.bitwise_count(samples).sum(1, dtype=np.int64)
    for begin, end in in_parts(later, PAIRS_AT_ONCE):
        n = later[begin:end]
        a = np.repeat(rows[begin:end], n)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n)
        small, large = np.minimum(sizes[a], sizes[b]), np.maximum(sizes[a], sizes[b])
        may = (low[a] != low[b]) & (small * 100 >= large * percent)
        a, b, large = a[may], b[may], large[may]
        common = np.bitwise_count(samples[a] & samples[b]).sum(1, dtype=np.int64) + np.minimum(hidden[a], hidden[b])
        alike = common * 100 >= np.where(large <= SAMPLE, large * percent, SAMPLE * percent // 2)
        a, b = low[a[alike]], low[b[alike]]
        if len(a):
            first = rows.copy()
            while (first[a] != first[b]).any():
                least = np.minimum(first[a], first[b])
                np.minimum.at(first, a, least)
                np.minimum.at(first, b, least)
            low = first[low]
    return low


def candidate_edges(sets: DataFrame, percent: int) -> DataFrame:
    """Edges ``a``, ``b`` that join all sets which may be linked; ``sets`` has id, n_shingles, sample and keys."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "key"):
            key, ids, sizes = (rows.column(c).to_numpy() for c in ("key", "id", "n_shingles"))
            samples = np.frombuffer(b"".join(rows.column("sample").to_pylist()), np.uint64).reshape(len(ids), -1)
            low = join_candidates(key, sizes, samples, percent)
            joined = low != np.arange(len(low))
            yield pa.record_batch({"a": ids[joined], "b": ids[low[joined]]})

    # With the filter that the join needs, both uses of the keys share one shuffle.
    meeting = sets.select("id", F.explode("keys").alias("key")).filter("key IS NOT NULL").repartition("key")
    shared = meeting.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most"), F.count("*").alias("n"),
                                        F.bit_xor(F.xxhash64("id")).alias("members")).filter("n > 1")
    # Near copies share many segments.  One is enough where the same sets share it.
    chosen = shared.groupBy("least", "most", "n", "members").agg(F.min("key").alias("key")).select("key")
    return (meeting.join(chosen, "key").join(sets.select("id", "n_shingles", "sample"), "id")
            .repartition("key").sortWithinPartitions("key").mapInArrow(join, "a long, b long"))


def lay_out_tiles(families: DataFrame, percent: int) -> DataFrame:
    """Place each set (id, component, n_shingles and more) in every pair of tiles where it is compared."""
    # Sets of one size are numbered in parts, as a family may have very many.
    sized = (families.withColumn("places", F.floor(F.col("n_shingles") / SHINGLES_PER_PLACE) + 1)
             .withColumn("order", F.col("n_shingles") * 64 + F.pmod(F.xxhash64("id"), F.lit(64))))
    placed = running_total(sized, ["component"], "order", ["id"], "places", "place")
    placed = placed.withColumn("own", F.floor((F.col("place") - 1) / TILE)).drop("places", "order", "place")
    tiles = placed.groupBy("component", F.col("own").alias("tile")).agg(
        F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"))
    other = tiles.select("component", F.col("tile").alias("other"), F.col("least").alias("other_least"))
    meet = stage(tiles.join(other, "component").filter(
        (F.col("other") >= F.col("tile")) & (F.col("other_least") * percent <= F.col("most") * 100)
    ).select("component", "tile", "other"), "tiles")
    sides = meet.withColumn("own", F.col("tile")).union(meet.filter("tile <> other").withColumn("own", F.col("other")))
    return placed.join(sides, ["component", "own"]).drop("n_shingles")


def link_tile(ids: np.ndarray, copies: np.ndarray, tiles: np.ndarray, sets: list[np.ndarray],
              percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For each set, the smallest id that links lead to, and the number of documents it links with.

    Where two tiles meet, only sets of different tiles are compared, so each pair is tested once.
    """
    sizes = np.array([len(s) for s in sets])
    bits = np.zeros((len(sets), BITS), np.float32)
    for row, s in zip(bits, sets):
        row[(s % np.uint64(BITS)).astype(np.int64)] = 1
    # A bit that only one of two sets has stands for at least one shingle the other lacks.
    own = sizes - bits.sum(1)
    distinct, numbered = np.unique(np.concatenate(sets), return_inverse=True)
    numbered = np.split(numbered, np.cumsum(sizes)[:-1])
    held = np.zeros(len(distinct), bool)
    two_tiles = tiles.min() < tiles.max()
    low, links = ids.copy(), np.zeros(len(sets), np.int64)
    for begin in range(0, len(sets), 256):
        rows = slice(begin, begin + 256)
        common = bits[rows] @ bits.T
        overlap = common + np.minimum(own[rows, None], own[None])
        may = np.triu(overlap * (100 + percent) >= percent * (sizes[rows, None] + sizes[None]), begin + 1)
        if two_tiles:
            may &= tiles[rows, None] != tiles[None]
        for i in np.flatnonzero(may.any(1)):
            others = np.flatnonzero(may[i])
            i += begin
            held[numbered[i]] = True
            starts = np.cumsum(sizes[others]) - sizes[others]
            both = np.add.reduceat(held[np.concatenate([numbered[j] for j in others])], starts, dtype=np.int64)
            held[numbered[i]] = False
            linked = others[100 * both >= percent * (sizes[i] + sizes[others] - both)]
            if len(linked):
                links[i] += copies[linked].sum()
                links[linked] += copies[i]
                joined = np.unique(low[np.append(linked, i)])
                if len(joined) > 1:
                    low[np.isin(low, joined)] = joined[0]
    return low, links


def link_families(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges ``a``, ``b`` between linked sets, and the links that each tile adds to ``a``.

    ``texts`` has id, copies, component, tile, other, own and text.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, members, sets = None, [], []

        def edges() -> pa.RecordBatch:
            ids, copies, tiles = np.array(members, np.int64).T
            low, links = link_tile(ids, copies, tiles, sets, percent)
            linked = links > 0
            return pa.record_batch({"a": ids[linked], "b": low[linked], "n_links": links[linked]})

        for batch in batches:
            sizes = pc.binary_length(batch.column("text")).to_numpy()
            for begin, end in in_parts(sizes, BYTES_AT_ONCE):
                part = batch.slice(begin, end - begin)
                keys = zip(*(part.column(c).to_pylist() for c in ("component", "tile", "other")))
                rows = zip(*(part.column(c).to_pylist() for c in ("id", "copies", "own")))
                for key, row, s in zip(keys, rows, shingle_sets(part.column("text").to_pylist(), words)):
                    if key != group:
                        if len(members) > 1:
                            yield edges()
                        group, members, sets = key, [], []
                    members.append(row)
                    sets.append(s)
        if len(members) > 1:
            yield edges()

    keys = ["component", "tile", "other"]
    return (texts.select("id", "copies", "own", *keys, "text")
            .repartition(*keys).sortWithinPartitions(*keys).mapInArrow(link, "a long, b long, n_links long"))


def link_rows(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, text_hash, n_shingles, n_links and ``first`` of each row.

    ``first`` has the doc_id and text_hash of the first document that links lead to: the one
    with the smallest doc_id, and rows without an id last.  It is null for texts without words.
    """
    sketches = stage(sketch_documents(docs, words, percent), "sketches")
    same = ["n_shingles", "hash_a", "hash_b"]
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    # Each distinct set has an id of its own, in the order of the first documents.
    sets = stage(sketches.filter("n_shingles > 0").groupBy(*same).agg(
        F.min(order).alias("first"), F.count("*").alias("copies"), F.first("sample").alias("sample"), F.first("keys").alias("keys"))
        .orderBy("first").withColumn("id", F.monotonically_increasing_id()), "distinct-sets")

    members = sets.select("id", "n_shingles", "copies", F.coalesce("first.doc_id", F.lit(0)).alias("_doc_id"),
                          F.col("first.text_hash").alias("_text_hash"))
    families = connected_components(candidate_edges(sets, percent)).join(members, "id")

    tiles = stage(lay_out_tiles(stage(families, "families"), percent), "tile-members")
    # Without nulls in its keys, the join takes the texts as dropDuplicates has dealt them.  That rows
    # without an id count as 0 is harmless, since the hash stands for the same text.
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("_doc_id"),
                        text_hash(F.col("text")).alias("_text_hash"), "text").dropDuplicates(["_doc_id", "_text_hash"])
    links = stage(link_families(tiles.join(texts, ["_doc_id", "_text_hash"]), words, percent), "links")
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("n_links").alias("n_links"))
    found = (sets.select(*same, "id", "copies").join(connected_components(links.select("a", "b")), "id", "left")
             .join(counts, "id", "left").withColumn("component", F.coalesce("component", "id"))
             .join(sets.select(F.col("id").alias("component"), "first"), "component")
             .select(*same, "first", (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links")))
    return (sketches.drop("sample", "keys").join(found, same, "left")
            .select("doc_id", "text_hash", "n_shingles", F.coalesce("n_links", F.lit(0)).alias("n_links"), "first"))


def link_documents(docs: DataFrame, **options) -> DataFrame:
    """doc_id, n_shingles, component_id, the smallest doc_id that links lead to, and n_links.

    Two documents link when ``percent`` of the shingles that either has are in both.
    ``n_links`` counts the other documents that a document links with, copies included.
    """
    return link_rows(docs, **options).select(
        "doc_id", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"), "n_links")


def one_of_each(docs: DataFrame, **options) -> DataFrame:
    """The first document of each group that links connect, and all texts without words.

    Of rows that repeat an id and its text one stays.
    """
    first = link_rows(docs, **options).filter(F.col("first").isNull() | (
        F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))))
    # Without nulls in its keys, the join deals the texts as dropDuplicates needs them.
    number, no_id, text = keys = [unused(docs, name) for name in ("_number", "_no_id", "_text_hash")]

    def keyed(rows: DataFrame, hashed: Column) -> DataFrame:
        return rows.withColumns({number: F.coalesce(F.col("doc_id").cast("long"), F.lit(0)), no_id: F.col("doc_id").isNull(), text: hashed})

    kept = keyed(first, F.col("text_hash")).select(*keys)
    return keyed(docs, text_hash(F.col("text"))).join(kept, keys, "left_semi").dropDuplicates(keys).drop(*keys)


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their 4-word shingles."""
    return link_documents(read_table(spark, folder, "documents"), words=4, percent=85)
