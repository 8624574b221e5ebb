"""Write token ids as seekable Zstandard files and read single documents back.

A file holds one independent frame per document, then two skippable frames: the
document ids, and the seek table of the public Zstandard Seekable Format with
each frame's sizes and checksum.  Any zstd tool can decompress the file; a
reader that wants one document reads the table and that document's frame.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.frames import by_size, durable, keyed_texts, partitions
from lakeloom.llm.tokens import encoder, word_tokenizer
from lakeloom.session import scratch_dir

END_OF_TEXT = 1
LEVEL = 1
_SKIPPABLE = 0x184D2A5E
_IDS_FRAME = 0x184D2A5D
_SEEKABLE = 0x8F92EAB1
_FOOTER = struct.Struct("<IBI")
_ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_NO_ID = np.iinfo(np.int64).min


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def write_file(stream, documents: Iterable[tuple[int | None, bytes]]) -> tuple[int, int]:
    """Write (document id, ids as little-endian unsigned 32-bit) pairs; return documents and ids."""
    compress = zstandard.ZstdCompressor(level=LEVEL).compress
    names, table, total = [], [], 0
    for name, ids in documents:
        frame = compress(ids)
        stream.write(frame)
        names.append(_NO_ID if name is None else name)
        table.append((len(frame), len(ids), _checksum(ids)))
        total += len(ids) // 4
    listed = zlib.compress(np.array(names, "<i8").tobytes(), 1)
    stream.write(struct.pack("<III", _IDS_FRAME, len(listed) + 4, len(listed)) + listed)
    entries = np.array(table, _ENTRY).tobytes()
    stream.write(struct.pack("<II", _SKIPPABLE, len(entries) + _FOOTER.size) + entries
                 + _FOOTER.pack(len(table), 0x80, _SEEKABLE))
    return len(names), total


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, uri: str):
        system, path = fs.FileSystem.from_uri(uri)
        self.file = system.open_input_file(path)
        size = self.file.size()
        count, flags, magic = _FOOTER.unpack(self.file.read_at(_FOOTER.size, size - _FOOTER.size))
        if magic != _SEEKABLE or flags != 0x80:
            raise ValueError(f"{uri} does not end in a seek table with checksums")
        length = count * _ENTRY.itemsize
        at = size - _FOOTER.size - length
        self.table = np.frombuffer(self.file.read_at(length, at), _ENTRY)
        self.start = np.concatenate([[0], np.cumsum(self.table["packed"], dtype=np.int64)])
        head = int(self.start[-1])
        listed = struct.unpack("<III", self.file.read_at(12, head))[2]
        self.doc_ids = np.frombuffer(zlib.decompress(self.file.read_at(listed, head + 12)), "<i8")
        self.unzip = zstandard.ZstdDecompressor()

    def name(self, place: int) -> int | None:
        name = int(self.doc_ids[place])
        return None if name == _NO_ID else name

    def ids(self, place: int) -> bytes:
        """Ids of the document at ``place``; only its own frame is read."""
        packed, plain, checksum = self.table[place].tolist()
        data = self.unzip.decompress(self.file.read_at(packed, int(self.start[place])), max_output_size=max(plain, 1))
        if len(data) != plain or _checksum(data) != checksum:
            raise ValueError(f"frame {place} is damaged")
        return data


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end: int = END_OF_TEXT) -> DataFrame:
    """Write all documents in ascending ``doc_id`` order, one file per range of ids.

    Each document is its text's ids and ``end``; null texts are empty and null
    ids come first.  Returns ``path, first``: the files and how many ids stand
    before each.  A file gets its name once it is complete, so a lost or
    repeated task leaves no half-written one.
    """
    spark = docs.sparkSession
    close = np.array([end], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = fs.FileSystem.from_uri(folder)
        system.create_dir(base, recursive=True)
        part = TaskContext.get().partitionId()
        draft = f"{base}/.{part:06d}-{uuid.uuid4().hex}"
        encode = encoder(tokenizer).ids
        with system.open_output_stream(draft) as stream:
            count, total = write_file(stream, (
                (name, encode(text) + close) for batch in by_size(batches)
                for name, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())))
        system.move(draft, f"{base}/{part:06d}.zst")
        yield pa.RecordBatch.from_arrays(
            [pa.array([part]), pa.array([f"{folder}/{part:06d}.zst"]), pa.array([count]), pa.array([total])],
            names=["part", "path", "documents", "ids"])

    written = durable(keyed_texts(docs).repartitionByRange(partitions(spark), F.col("doc_id").asc_nulls_first())
                      .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "key").select("doc_id", "text")
                      .mapInArrow(write, "part long, path string, documents long, ids long"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return written.select("path", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("first"))


def read_token_files(files: DataFrame, value: Callable[[bytes], bytes | int] = bytes,
                     column: str = "ids binary") -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of all documents; ``ids`` are little-endian unsigned 32-bit.

    With ``value``, ``column`` holds its result for each document's ids instead,
    computed where they are read, so the ids themselves are not passed on.
    """
    name = column.split()[0]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, at in zip(batch.column("path").to_pylist(), batch.column("first").to_pylist()):
                file, rows, held = TokenFile(path), [], 0
                for place in range(len(file.table)):
                    ids = file.ids(place)
                    rows.append((file.name(place), at, len(ids) // 4, value(ids)))
                    at += len(ids) // 4
                    held += len(ids)
                    if held > 4 << 20 or place + 1 == len(file.table):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), None))],
                            names=["doc_id", "start", "n_tokens", name])
                        rows, held = [], 0

    return (files.repartition(partitions(files.sparkSession), "path")
            .mapInArrow(read, f"doc_id long, start long, n_tokens long, {column}"))


def token_files(spark, sf_dir: str) -> DataFrame:
    """Write the documents' token ids to files, read them back and describe each document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    files = write_token_files(docs, scratch_dir(spark, "tokens"), word_tokenizer())
    return read_token_files(files, zlib.crc32, "ids_crc32 long")
