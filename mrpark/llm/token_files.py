"""Token ids of documents in seekable compressed files.

A file holds documents in ascending id order.  Their ids, as little-endian
unsigned 32-bit integers, fill independent zstandard frames; a document never
spans two frames.  Two skippable frames follow, which plain zstandard readers
pass over: an index of documents, and the seek table of the public seekable
format with sizes and a checksum for every frame.  A reader fetches the end of
the file, finds a document's frame there, and decompresses that frame only.
"""

from __future__ import annotations

import struct
import uuid
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mrpark.llm.common import read_table, written
from mrpark.llm.tokens import read_tokenizer, task_encoder
from mrpark.sources.workspace import run_dir

FRAME_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
# Magic numbers of the zstandard formats: a skippable frame (two of its 16
# values are used), and the end of a seek table.
SEEK_TABLE_FRAME = 0x184D2A5E
INDEX_FRAME = 0x184D2A5D
SEEKABLE_END = 0x8F92EAB1
HAS_CHECKSUMS = 0x80

FILE_COLUMNS = "path string, first_doc long, n_docs long, n_ids long, n_bytes long"
INDEX_ROW = np.dtype([("doc_id", "<i8"), ("known", "u1"), ("n_ids", "<u8")])


def open_folder(uri: str) -> tuple[FileSystem, str]:
    """File system and path of a folder named by a URI or a plain local path."""
    if uri.startswith("file:"):
        return LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return FileSystem.from_uri(uri)


class TokenFileWriter:
    """Writes one file; documents must come in ascending id order."""

    def __init__(self, out, level: int = 3):
        self.out = out
        self.codec = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self.pending: list[bytes] = []
        self.pending_bytes = 0
        self.frames: list[tuple[int, int, int]] = []
        self.index: list[tuple[int, int, int]] = []
        self.n_bytes = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.index.append((0 if doc_id is None else doc_id, doc_id is not None, len(ids) // 4))
        self.pending.append(ids)
        self.pending_bytes += len(ids)
        if self.pending_bytes >= FRAME_BYTES:
            self.flush()

    def write(self, data: bytes) -> int:
        self.out.write(data)
        self.n_bytes += len(data)
        return len(data)

    def flush(self) -> None:
        if self.pending:
            plain = b"".join(self.pending)
            size = self.write(self.codec.compress(plain))
            self.frames.append((size, len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
            self.pending, self.pending_bytes = [], 0

    def close(self) -> None:
        self.flush()
        index = self.codec.compress(np.array(self.index, INDEX_ROW).tobytes())
        self.write(struct.pack("<II", INDEX_FRAME, len(index) + 4) + index + struct.pack("<I", len(index)))
        table = b"".join(struct.pack("<III", *frame) for frame in self.frames)
        end = struct.pack("<IBI", len(self.frames), HAS_CHECKSUMS, SEEKABLE_END)
        self.write(struct.pack("<II", SEEK_TABLE_FRAME, len(table) + len(end)) + table + end)
        self.out.close()


class TokenFileReader:
    """Reads documents of one file by position or by id."""

    def __init__(self, uri: str):
        files, path = open_folder(uri)
        self.file = files.open_input_file(path)
        size = self.file.size()
        n_frames, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE_END:
            raise ValueError(f"{uri} has no seek table")
        table_at = size - 9 - 12 * n_frames
        rows = struct.iter_unpack("<III", self.file.read_at(12 * n_frames, table_at))
        self.frames, at, first_byte = [], 0, 0
        self.frame_starts: list[int] = []
        for packed, plain, checksum in rows:
            self.frames.append((at, packed, plain, checksum))
            self.frame_starts.append(first_byte)
            at, first_byte = at + packed, first_byte + plain
        (index_size,) = struct.unpack("<I", self.file.read_at(4, table_at - 12))
        index = zstandard.ZstdDecompressor().decompress(self.file.read_at(index_size, table_at - 12 - index_size))
        self.index = np.frombuffer(index, INDEX_ROW)
        self.starts = np.concatenate([[0], np.cumsum(self.index["n_ids"].astype(np.int64))])

    def frame(self, k: int) -> bytes:
        at, packed, size, checksum = self.frames[k]
        plain = zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=size)
        if len(plain) != size or xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {k} is damaged")
        return plain

    def position(self, doc_id: int) -> int:
        """Position of the first document with this id; KeyError if the file has none."""
        unknown = int(np.count_nonzero(self.index["known"] == 0))
        place = unknown + int(np.searchsorted(self.index["doc_id"][unknown:], doc_id))
        if place == len(self.index) or self.index["doc_id"][place] != doc_id:
            raise KeyError(doc_id)
        return place

    def document(self, place: int) -> np.ndarray:
        """Ids of the document at ``place``, from its own frame only."""
        start, end = 4 * int(self.starts[place]), 4 * int(self.starts[place + 1])
        if start == end:
            return np.zeros(0, "<u4")
        k = bisect_right(self.frame_starts, start) - 1
        offset = start - self.frame_starts[k]
        return np.frombuffer(self.frame(k)[offset : offset + end - start], "<u4")

    def documents(self) -> Iterator[tuple[int | None, int, bytes]]:
        """(doc_id, ids before it in the file, ids) of every document, one frame in memory at a time."""
        k, plain, base = -1, b"", 0
        for place, row in enumerate(self.index):
            start, end = 4 * int(self.starts[place]), 4 * int(self.starts[place + 1])
            while start < end and start >= base + len(plain):
                k += 1
                base, plain = self.frame_starts[k], self.frame(k)
            yield int(row["doc_id"]) if row["known"] else None, start // 4, plain[start - base : end - base]


def write_token_files(documents: DataFrame, tokenizer_json: str, end_id: int, folder: str) -> DataFrame:
    """Encode whole texts and write them to ``folder`` in ascending doc_id order.

    ``end_id`` is appended to every document; null texts count as empty, null
    ids come first, and documents with the same id follow each other in text
    order.  Returns the stored list of files (path, first_doc, n_docs, n_ids,
    n_bytes).  Only listed files count: a task that runs twice leaves a second
    file that no list names.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, writer = task_encoder(shared.value), None
        uri = f"{folder}/{uuid.uuid4().hex}.ids.zst"
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].array, batch["text"], strict=True):
                if writer is None:
                    files, path = open_folder(uri)
                    files.create_dir(path.rpartition("/")[0], recursive=True)
                    writer = TokenFileWriter(files.open_output_stream(path, compression=None))
                writer.add(None if pd.isna(doc_id) else int(doc_id), encoder.encode(text) + end)
        if writer is not None:
            writer.close()
            first = next((d for d, known, _ in writer.index if known), None)
            n_ids = sum(n for _, _, n in writer.index)
            yield pd.DataFrame(
                {"path": [uri], "first_doc": [first], "n_docs": [len(writer.index)], "n_ids": [n_ids],
                 "n_bytes": [writer.n_bytes]}
            ).astype({"first_doc": "Int64"})

    ordered = (
        documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    )
    return written(ordered.mapInPandas(write, FILE_COLUMNS), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """All documents of the listed files: doc_id, start (ids before it in all files), ids.

    ``start`` sums over the list of files, which has a row for each file and no more.
    """
    in_order = Window.orderBy(F.col("first_doc").asc_nulls_first(), "path")
    before = F.coalesce(F.sum("n_ids").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, offset in zip(batch["path"], batch["before"], strict=True):
                rows, size = [], 0
                for doc_id, start, ids in TokenFileReader(path).documents():
                    rows.append((doc_id, offset + start, ids))
                    size += len(ids) + 64
                    if size >= BATCH_BYTES:
                        yield _id_rows(rows)
                        rows, size = [], 0
                if rows:
                    yield _id_rows(rows)

    listed = files.select("path", before.alias("before"))
    return listed.repartition(max(1, files.count())).mapInPandas(read, "doc_id long, start long, ids binary")


def _id_rows(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["doc_id", "start", "ids"]).astype({"doc_id": "Int64"})


def document_token_ids(
    spark: SparkSession, base_dir: str, tokenizer: str = "byte_bpe_50k.json", end_id: int = 2
) -> DataFrame:
    """Write the ids of all documents to token files, read them back and give each document's place and checksum."""
    documents = read_table(spark, base_dir, "documents")
    files = write_token_files(documents, read_tokenizer(tokenizer), end_id, run_dir(spark, "token-ids"))
    return read_token_files(files).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
