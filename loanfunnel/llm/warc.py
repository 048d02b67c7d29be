"""Write pages as WARC archives, and read archives back.

Each page is a record with a chunked HTTP response.  A response longer than a segment is
spread over a first record and continuation records.  Of pages with equal content, the one
with the largest id is stored and the others are revisit records that point to it.  Record
ids consist of the page's id and a number of its row, so repeated rows are records of their
own, and a null id stays null.

The reader joins segments by the identifier of their first record, in order of their
numbers, checks the total length that the last one states, and takes off the chunked
framing.  Segments may lie in different archives.  A missing segment or a wrong length
raises an error.  A null page is an empty one.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanfunnel.llm.common import new_folder, read_table, stage
from loanfunnel.llm.files import SharedFolder

SEGMENT_BYTES = 8 * 1024
CHUNK_BYTES = 16 * 1024
ARCHIVE_BYTES = 64 * 1024 * 1024
DATE = "2024-01-01T00:00:00Z"
HTTP_OK = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"


def record_id(page_id: int | None, row: int, segment: int = 1) -> str:
    page = "" if page_id is None else page_id
    return f"<urn:page:{page}:{row}>" if segment == 1 else f"<urn:page:{page}:{row}:{segment}>"


def page_of(record: str) -> int | None:
    page = record.split(":")[2]
    return int(page) if page else None


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def frame(payload: bytes) -> bytes:
    """Chunked transfer framing."""
    chunks = (payload[k:k + CHUNK_BYTES] for k in range(0, len(payload), CHUNK_BYTES))
    return b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks) + b"0\r\n\r\n"


def unframe(body: bytes) -> bytes:
    """The payload of a chunked body."""
    at, chunks = 0, []
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(chunks)
        chunks.append(body[line + 2:line + 2 + size])
        if len(chunks[-1]) != size or body[line + 2 + size:line + 4 + size] != b"\r\n":
            raise ValueError("a chunk is cut short")
        at = line + 4 + size


def record(fields: dict[str, object], block: bytes) -> bytes:
    """One record, compressed by itself as archives require."""
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return gzip.compress(f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n", 3)


def page_records(page_id: int | None, row: int, url: str | None, payload: bytes, stored: dict | None) -> Iterator[bytes]:
    """The records of a page: a response in one or more segments, or a revisit.

    ``stored`` has page_id and row of the page that holds the payload, if several do.
    """
    target = None if url is None else "".join(url.split())
    own_id = record_id(page_id, row)
    fields = {"WARC-Record-ID": own_id, "WARC-Date": DATE, "WARC-Target-URI": target,
              "Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": f"sha1:{digest(payload)}"}
    if stored is not None and stored["row"] != row:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield record({"WARC-Type": "revisit", **fields, "WARC-Refers-To": record_id(**stored), "WARC-Profile": profile},
                     HTTP_OK + b"Content-Length: %d\r\n\r\n" % len(payload))
        return
    block = HTTP_OK + b"Transfer-Encoding: chunked\r\n\r\n" + frame(payload)
    if len(block) <= SEGMENT_BYTES:
        yield record({"WARC-Type": "response", **fields}, block)
        return
    count = -(-len(block) // SEGMENT_BYTES)
    for k in range(1, count + 1):
        own = fields if k == 1 else {"WARC-Record-ID": record_id(page_id, row, k), "WARC-Date": DATE,
                                     "WARC-Segment-Origin-ID": own_id}
        yield record({"WARC-Type": "response" if k == 1 else "continuation", **own, "WARC-Segment-Number": k,
                      "WARC-Segment-Total-Length": len(block) if k == count else None},
                     block[(k - 1) * SEGMENT_BYTES:k * SEGMENT_BYTES])


def write_archives(pages: DataFrame, least_revisit_bytes: int = 0) -> tuple[SharedFolder, DataFrame]:
    """Write rows of page_id, url and html.  Returns the folder and a table of archive names.

    Pages shorter than ``least_revisit_bytes`` are all stored themselves.
    """
    folder = SharedFolder(new_folder(pages.sparkSession, "archives"))
    html = F.coalesce("html", F.lit(""))
    # Written out, so that each row keeps its number.
    hashed = stage(pages.select(F.monotonically_increasing_id().alias("row"), F.col("page_id").cast("long"), "url",
                                html.alias("html"), F.sha1(html).alias("content")), "pages")
    shared = (hashed.filter(F.octet_length("html") >= least_revisit_bytes).groupBy("content")
              .agg(F.max(F.struct("page_id", "row")).alias("stored"), F.count("*").alias("pages")).filter("pages > 1"))
    placed = hashed.join(stage(shared, "repeated-pages"), "content", "left").select(
        "page_id", "row", "url", "html", "stored")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sink, size, name = None, 0, ""
        for batch in batches:
            for page_id, row, url, html, stored in zip(*batch.columns):
                if sink is None:
                    (name, sink), size = folder.create(".warc.gz"), 0
                for data in page_records(page_id.as_py(), row.as_py(), url.as_py(), html.as_py().encode(), stored.as_py()):
                    size += sink.write(data)
                if size >= ARCHIVE_BYTES:
                    sink.close()
                    sink = None
                    yield pa.record_batch({"name": [name]})
        if sink is not None:
            sink.close()
            yield pa.record_batch({"name": [name]})

    return folder, stage(placed.mapInArrow(write, "name string"), "archive-names")


def parse_archive(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, in lower case, and block of each record."""
    with gzip.open(stream) as lines:
        while version := lines.readline():
            if not version.strip():
                continue
            fields = {}
            while (line := lines.readline().strip()):
                name, _, value = line.decode().partition(":")
                fields[name.lower()] = value.strip()
            yield fields, lines.read(int(fields["content-length"]))


RECORD = ("origin string, type string, refers_to string, payload_digest string, "
          "segment int, total_length long, block binary")


def read_records(folder: SharedFolder, archives: DataFrame) -> DataFrame:
    """All records of the archives.  ``origin`` names the record that a segment belongs to."""
    schema = pa.schema({"origin": pa.string(), "type": pa.string(), "refers_to": pa.string(), "payload_digest": pa.string(),
                        "segment": pa.int32(), "total_length": pa.int64(), "block": pa.binary()})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for name in batch.column("name").to_pylist():
                with folder.open(name) as stream:
                    for f, block in parse_archive(stream):
                        number, total = f.get("warc-segment-number"), f.get("warc-segment-total-length")
                        rows.append({
                            "origin": f.get("warc-segment-origin-id", f["warc-record-id"]), "type": f["warc-type"],
                            "refers_to": f.get("warc-refers-to"), "payload_digest": f.get("warc-payload-digest"),
                            "segment": number and int(number), "total_length": total and int(total), "block": block})
                        size += len(block)
                        if size > 4_000_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.repartition(max(1, archives.count()), "name").mapInArrow(read, RECORD)


def join_segments(records: DataFrame) -> DataFrame:
    """One row per page: the record's fields and its whole block, from all its segments."""
    parts = F.array_sort(F.collect_list(F.struct("segment", "block", "total_length")))
    joined = (records.filter("segment is not null").groupBy("origin")
              .agg(F.max(F.when(F.col("segment") == 1, F.col("type"))).alias("type"),
                   F.max("refers_to").alias("refers_to"), F.max("payload_digest").alias("payload_digest"),
                   parts.alias("parts")))
    block = F.aggregate("parts", F.lit(b""), lambda a, p: F.concat(a, p["block"]))
    whole = joined.withColumn("block", block)
    complete = (F.octet_length("block") == F.element_at("parts", -1)["total_length"]) & (
        F.element_at("parts", -1)["segment"] == F.size("parts"))
    checked = F.when(F.coalesce(complete, F.lit(False)), F.col("block")).otherwise(
        F.raise_error(F.concat(F.lit("segments are missing or cut short: "), "origin")).cast("binary"))
    columns = ["origin", "type", "refers_to", "payload_digest"]
    return (records.filter("segment is null").select(*columns, "block")
            .unionByName(whole.select(*columns, checked.alias("block"))))


def describe_pages(records: DataFrame) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type and refers_to of joined records.

    A response is measured by its decoded payload; a revisit by what its headers state.
    """
    schema = pa.schema({"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
                        "record_type": pa.string(), "refers_to": pa.int64()})

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for origin, kind, refers_to, stated, block in zip(*batch.columns):
                head, _, body = block.as_py().partition(b"\r\n\r\n")
                stated = stated.as_py().removeprefix("sha1:")
                if kind.as_py() == "revisit":
                    size, found = int(head.rpartition(b"Content-Length:")[2]), stated
                else:
                    payload = unframe(body)
                    size, found = len(payload), digest(payload)
                    if found != stated:
                        raise ValueError(f"the payload of {origin} doesn't match its digest")
                target = refers_to.as_py()
                rows.append({"page_id": page_of(origin.as_py()), "payload_bytes": size, "payload_digest": found,
                             "record_type": kind.as_py(), "refers_to": target and page_of(target)})
            yield pa.RecordBatch.from_pylist(rows, schema)

    return records.mapInArrow(
        describe, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and describe the pages as read from the archives."""
    return describe_pages(join_segments(read_records(*write_archives(read_table(spark, folder, "pages")))))
