"""Write token ids as Arrow files of equal-length sequences, and read them back.

The ids of all documents follow each other, each document ended by an end id, and are
cut into sequences of one length.  A file holds a row per sequence:

* ``tokens``: the ids, in the smallest unsigned type that fits the vocabulary;
* ``mask``: true for ids, false for the padding that ends a file;
* ``doc_ids`` and ``doc_starts``: the documents that begin in the sequence, and where.

Both lists of fixed size lie flat in the file, so a reader can map it to memory and take
any sequence without parsing or copying.  Null and empty texts consist of the end id.
Documents without an id come first, in any order, and are read back without one.  Repeated rows are
documents of their own.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanfunnel.llm.common import new_folder, read_table, stage
from loanfunnel.llm.files import SharedFolder
from loanfunnel.llm.shingles import word_hashes

END_ID = 1
SEQUENCE_LENGTH = 2048
TOKENS_PER_FILE = 16_000_000
BYTES_AT_ONCE = 2_000_000
WORDS_KEPT = 1_000_000
NO_ID = -2**63  # in place of a null, while documents are written
WORD_AT = re.compile(rb"[^\x20\x09-\x0D]+").match


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words, by their 64-bit hashes.

    Right for tokenizers that drop white space, as no token then spans two words.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 2**16 else np.uint32
        self.pieces = self._letter_pieces()
        self.letters_only = re.compile(f"[{''.join(self.pieces)}]+").fullmatch if self.pieces else lambda word: None
        self._forget()

    def _letter_pieces(self) -> dict[str, str]:
        """What the tokenizer's model gets for each Western letter.

        Empty if the tokenizer doesn't keep a run of letters together.
        """
        def prepare(text: str) -> list[str]:
            return [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(
                self.tokenizer.normalizer.normalize_str(text))]

        if not self.tokenizer.normalizer or not self.tokenizer.pre_tokenizer:
            return {}
        letters = [c for c in map(chr, range(256)) if c.isalpha()]
        pieces = {c: "".join(prepare(c)) for c in letters}
        return pieces if prepare("".join(letters)) == ["".join(pieces.values())] else {}

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each word.  Words of letters need no more than the model, which is faster."""
        table, tokenize = str.maketrans(self.pieces), self.tokenizer.model.tokenize
        found = [[t.id for t in tokenize(w.translate(table))] if self.letters_only(w) else None for w in words]
        others = iter(self.tokenizer.encode_batch_fast(
            [w for w, ids in zip(words, found) if ids is None], add_special_tokens=False))
        return [next(others).ids if ids is None else ids for ids in found]

    def _forget(self) -> None:
        # Where the ids of a word or part of one are: by the hash of the word, and by the part itself.
        self.words: dict[int, int] = {}
        self.parts: dict[bytes, int] = {}
        self.ids = np.zeros(0, self.dtype)
        self.ends = np.zeros(1, np.int64)

    def _add(self, found: list[list[int]]) -> range:
        """Keep lists of ids.  Returns their places."""
        first, lengths = len(self.ends) - 1, np.fromiter(map(len, found), np.int64, len(found))
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in found for i in x), self.dtype, int(lengths.sum()))])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
        return range(first, first + len(found))

    def _learn(self, hashes: list[int], words: list[bytes]) -> None:
        # "word." has the ids of "word" and of ".", and most words occur with either.  After other
        # characters than a plain letter or digit, normalizing can join the mark to the word.
        cores = [w[:-1] if w[-1:] in (b".", b",") and w[-2:-1].isalnum() else w for w in words]
        new = list({x for c, w in zip(cores, words) for x in (c, w[len(c):]) if x and x not in self.parts})
        self.parts.update(zip(new, self._add(self._encode_words([x.decode() for x in new]))))
        joined = [(h, c, w[len(c):]) for h, c, w in zip(hashes, cores, words) if len(c) < len(w)]
        self.words.update((h, self.parts[w]) for h, c, w in zip(hashes, cores, words) if len(c) == len(w))

        def ids(part: bytes) -> list[int]:
            at = self.parts[part]
            return self.ids[self.ends[at]:self.ends[at + 1]].tolist()

        self.words.update(zip([h for h, _, _ in joined], self._add([ids(core) + ids(mark) for _, core, mark in joined])))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each."""
        raw = [t.encode() for t in texts]
        data = b" ".join(raw)
        starts, hashes = word_hashes(np.frombuffer(data, np.uint8), same_case=False)
        codes, distinct = pd.factorize(hashes)
        if len(self.words) > WORDS_KEPT:
            self._forget()
        distinct = distinct.tolist()
        if new := [k for k, h in enumerate(distinct) if h not in self.words]:
            first = np.zeros(len(distinct), np.int64)
            first[codes[::-1]] = starts[::-1]
            self._learn([distinct[k] for k in new], [WORD_AT(data, at)[0] for at in first[new].tolist()])
        at = np.fromiter(map(self.words.__getitem__, distinct), np.int64, len(distinct))[codes]
        sizes = self.ends[at + 1] - self.ends[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.ends[at] - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, np.diff(ends[np.searchsorted(starts, np.cumsum([0, *(len(r) + 1 for r in raw)]))])


_encoders: dict[str, WordEncoder] = {}


def encoder(definition: str) -> WordEncoder:
    """The encoder of this worker, kept from task to task."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = WordEncoder(definition)
    return _encoders[definition]


def with_end(ids: np.ndarray, lengths: np.ndarray, end_id: int) -> np.ndarray:
    return np.insert(ids, np.cumsum(lengths), end_id)


class SequenceWriter:
    """One Arrow file of sequences."""

    def __init__(self, sink, length: int, dtype):
        self.length, self.dtype, self.sink = length, dtype, sink
        self.schema = pa.schema({
            "tokens": pa.list_(pa.from_numpy_dtype(dtype), length), "mask": pa.list_(pa.bool_(), length),
            "doc_ids": pa.list_(pa.int64()), "doc_starts": pa.list_(pa.int32())})
        self.file = pa.ipc.new_file(sink, self.schema)
        self.written = 0  # ids in whole sequences
        self.ids = np.zeros(0, dtype)
        self.docs, self.starts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def size(self) -> int:
        return self.written + len(self.ids)

    def add(self, docs: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        self.docs = np.concatenate([self.docs, docs])
        self.starts = np.concatenate([self.starts, self.size + np.cumsum(lengths) - lengths])
        self.ids = np.concatenate([self.ids, ids])
        self._write(len(self.ids) // self.length)

    def _write(self, rows: int) -> None:
        if not rows:
            return
        n = rows * self.length
        ids = np.zeros(n, self.dtype)
        ids[:len(self.ids)] = self.ids[:n]
        begun = int(np.searchsorted(self.starts, self.written + n))
        starts = self.starts[:begun] - self.written
        offsets = pa.array(np.searchsorted(starts, np.arange(rows + 1) * self.length), pa.int32())
        self.file.write_batch(pa.record_batch([
            pa.FixedSizeListArray.from_arrays(pa.array(ids), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(n) < len(self.ids)), self.length),
            pa.ListArray.from_arrays(offsets, pa.array(self.docs[:begun], mask=self.docs[:begun] == NO_ID)),
            pa.ListArray.from_arrays(offsets, pa.array(starts % self.length, pa.int32()))], schema=self.schema))
        self.written += n
        self.ids, self.docs, self.starts = self.ids[n:], self.docs[begun:], self.starts[begun:]

    def close(self) -> int:
        size = self.size
        self._write(-(-len(self.ids) // self.length))
        self.file.close()
        self.sink.close()
        return size


def read_documents(source) -> Iterator[tuple[int, int, np.ndarray]]:
    """Pieces of documents of a file, in order: doc_id, position in the file, ids.

    A document that spans record batches comes in several pieces with the same position.
    """
    file, at, doc = pa.ipc.open_file(source), 0, None
    for k in range(file.num_record_batches):
        batch = file.get_batch(k)
        ids = batch.column("tokens").flatten().to_numpy()
        length = batch.schema.field("tokens").type.list_size
        used = batch.column("mask").flatten().true_count
        row = np.repeat(np.arange(len(batch)), np.diff(batch.column("doc_ids").offsets.to_numpy()))
        starts = (row * length + batch.column("doc_starts").flatten().to_numpy()).tolist()
        docs = batch.column("doc_ids").flatten().to_pylist()
        if doc is not None and (first := starts[0] if starts else used):
            yield *doc, ids[:first]
        for d, start, end in zip(docs, starts, [*starts[1:], used]):
            doc = (d, at + start)
            yield *doc, ids[start:end]
        at += used


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int = END_ID,
                      length: int = SEQUENCE_LENGTH) -> tuple[SharedFolder, DataFrame]:
    """Encode all texts in order of doc_id.  ``tokenizer`` is the path of its definition.

    Returns the folder and a row for each file: name, tokens, and start, the number of
    tokens in the files before it.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()
    folder = SharedFolder(new_folder(docs.sparkSession, "tokens"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, file, name, first = encoder(definition), None, "", 0
        for batch in batches:
            begin = 0
            sizes = pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False)
            size = np.cumsum(sizes, dtype=np.int64)
            while begin < len(batch):
                end = max(begin + 1, int(np.searchsorted(
                    size, (size[begin - 1] if begin else 0) + BYTES_AT_ONCE, "right")))
                part = batch.slice(begin, end - begin)
                ids, sizes = code.encode([t or "" for t in part.column("text").to_pylist()])
                doc_ids = part.column("doc_id").fill_null(NO_ID).to_numpy()
                if file is None:
                    name, sink = folder.create(".arrow")
                    file, first = SequenceWriter(sink, length, code.dtype), int(doc_ids[0])
                file.add(doc_ids, sizes + 1, with_end(ids, sizes, end_id))
                if file.size >= TOKENS_PER_FILE:
                    yield pa.record_batch({"name": [name], "first_doc": [first], "tokens": [file.close()]})
                    file = None
                begin = end
        if file is not None:
            yield pa.record_batch({"name": [name], "first_doc": [first], "tokens": [file.close()]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = stage(ordered.mapInArrow(write, "name string, first_doc long, tokens long"), "token-files")
    # One row for each file of millions of tokens.
    earlier = Window.orderBy("first_doc", "name").rowsBetween(Window.unboundedPreceding, -1)
    return folder, files.select("name", "tokens", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("start"))


def document_checksums(folder: SharedFolder, files: DataFrame) -> DataFrame:
    """Read the files: doc_id, start, n_tokens and the CRC-32 of the ids as 32-bit numbers."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                found: dict[str, list[int]] = {"doc_id": [], "start": [], "n_tokens": [], "ids_crc32": []}
                with folder.open(file["name"]) as source:
                    for doc, at, ids in read_documents(source):
                        start, data = file["start"] + at, ids.astype("<u4").tobytes()
                        if found["start"] and found["start"][-1] == start:
                            found["n_tokens"][-1] += len(ids)
                            found["ids_crc32"][-1] = zlib.crc32(data, found["ids_crc32"][-1])
                        else:
                            for column, value in zip(found.values(), (doc, start, len(ids), zlib.crc32(data))):
                                column.append(value)
                yield pa.record_batch({k: pa.array(v, pa.int64()) for k, v in found.items()})

    spread = files.repartition(max(1, files.count()), "name")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def corpus_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Tokenize every document into files, and describe each document as read from them.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder of TOKENIZER_DIR.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return document_checksums(*write_token_files(read_table(spark, folder, "documents"), path))
