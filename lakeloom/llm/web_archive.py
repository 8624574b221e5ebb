"""Write crawled pages as WARC files, read them back and keep an index of all captures.

Of pages with the same payload only one is stored; the others become revisit
records that name it.  Every record is a gzip member of its own, so a reader
can take one out by its offset.  Reading a file gives a run of its captures,
sorted by URL key and time.  The runs are merged into one index in global
order, in which all captures of an address stand together.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.frames import durable, partitions
from lakeloom.session import scratch_dir

LEVEL = 4
#: Captures that one task merges.
MERGE_ROWS = 500_000
_CHUNK = 1 << 16
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ADDRESS = re.compile(r"(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)(?::\d+)?/?([^#]*)", re.I | re.S)
_ID = "urn:page:"
CAPTURE = ("url_key string, captured string, page_id long, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, path string, offset long, length long")
_CAPTURE_TYPES = pa.schema([(name, pa.int64() if kind == "long" else pa.string())
                            for name, kind in (c.split() for c in CAPTURE.split(", "))])


def url_key(url: str) -> str:
    """The address with its host reversed, so that pages of a domain sort together.

    ``https://www.Example.com/a?b#c`` becomes ``com,example)/a?b``.
    """
    host, rest = _ADDRESS.match(url).groups()
    return f"{','.join(reversed(host.lower().split('.')))})/{rest}"


def _printable(url: str) -> str:
    """What a header line can't hold is percent-encoded."""
    return re.sub(r"[^!-~]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode("utf-8", "replace")), url)


def _record(headers: dict[str, str | None], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return gzip.compress(head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n", LEVEL, mtime=0)


def page_record(page_id: int | None, url: str | None, captured: int, payload: bytes, digest: str,
                refers_to: int | None) -> bytes:
    """One page as a response, or as a revisit of page ``refers_to``; ``captured`` in seconds since 1970."""
    name = f"{_ID}{uuid.uuid4() if page_id is None else page_id}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    again = refers_to is not None
    return _record({
        "WARC-Type": "revisit" if again else "response", "WARC-Record-ID": f"<{name}>",
        "WARC-Date": f"{datetime.fromtimestamp(captured, timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": _printable(url) if url else name, "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _SAME_PAYLOAD if again else None, "WARC-Refers-To": f"<{_ID}{refers_to}>" if again else None,
        "Content-Type": "application/http;msgtype=response"}, http.encode() + (b"" if again else payload))


def read_members(stream, start: int = 0) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """``offset, length, headers, block`` of each record of an open file, one in memory at a time."""
    rest = b""
    while True:
        unzip, parts, size = zlib.decompressobj(31), [], 0
        while not unzip.eof:
            data = rest or stream.read(_CHUNK)
            if not data:
                if size:
                    raise ValueError(f"record at {start} is cut off")
                return
            parts.append(unzip.decompress(data))
            rest = unzip.unused_data
            size += len(data) - len(rest)
        head, _, body = b"".join(parts).partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield start, size, headers, body[:int(headers["Content-Length"])]
        start += size


def read_payload(uri: str, offset: int) -> bytes:
    """The page of the response record at ``offset``; nothing before it is read."""
    system, path = fs.FileSystem.from_uri(uri)
    with system.open_input_file(path) as file:
        file.seek(offset)
        _, _, _, block = next(read_members(file, offset))
    return block.partition(b"\r\n\r\n")[2]


def _page_number(name: str) -> int | None:
    number = name.removeprefix(f"<{_ID}").removesuffix(">")
    return int(number) if re.fullmatch(r"-?\d+", number) else None


def _captures(uri: str) -> list[tuple]:
    """The index rows of one archive, sorted."""
    system, path = fs.FileSystem.from_uri(uri)
    rows = []
    with system.open_input_stream(path, compression=None) as stream:
        for offset, length, headers, block in read_members(stream):
            if headers["WARC-Type"] not in ("response", "revisit"):
                continue
            http, _, payload = block.partition(b"\r\n\r\n")
            digest, size = headers["WARC-Payload-Digest"].removeprefix("sha1:"), len(payload)
            if headers["WARC-Type"] == "revisit":
                size = int(http.rpartition(b"Content-Length: ")[2])
            elif _base32(hashlib.sha1(payload).digest()) != digest:
                raise ValueError(f"{uri}: the payload at {offset} is damaged")
            earlier = headers.get("WARC-Refers-To")
            rows.append((url_key(headers["WARC-Target-URI"]), headers["WARC-Date"], _page_number(headers["WARC-Record-ID"]),
                         headers["WARC-Type"], earlier and _page_number(earlier), size, digest, uri, offset, length))
    return sorted(rows, key=lambda row: (*row[:2], row[-2]))


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def with_first_copy(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the smallest ``page_id`` with the same payload, null on that page itself.

    Payloads below ``least_bytes`` refer to nothing.  A second hash tells apart
    payloads made to share their SHA-1.
    """
    same = ["digest", "check"]
    keyed = pages.withColumns({"digest": F.sha1("payload"), "check": F.xxhash64("payload")})
    copies = durable(keyed.where(F.length("payload") >= least_bytes).groupBy(*same)
                     .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
                     .where("copies > 1 and first is not null"))
    total = copies.agg(F.sum("copies")).first()[0] or 0
    # A payload with over a thousandth of all copies would fill one task of a join: there are under a thousand.
    common = F.col("copies") > total / 1000
    often = copies.where(common).select(*same, F.col("first").alias("often"))
    rare = copies.where(~common).select(*same, F.col("first").alias("rare"))
    found = keyed.join(F.broadcast(often), same, "left")
    # Pages settled already get keys that match nothing and differ, so they stay spread out.
    other = F.when(F.col("often").isNull(), F.col("check")).otherwise(F.xxhash64("check", "page_id"))
    found = found.withColumn("digest", F.when(F.col("often").isNull(), F.col("digest"))).withColumn("check", other)
    first = F.coalesce("often", "rare")
    return (found.join(rare, same, "left")
            .withColumn("refers_to", F.when(F.col("page_id").isNull() | (F.col("page_id") != first), first))
            .drop(*same, "often", "rare"))


def write_archives(pages: DataFrame, folder: str, captured: Column | None = None, least_bytes: int = 0) -> DataFrame:
    """Write ``page_id, url, html`` as WARC files; return ``path, records``, one row for each file.

    ``captured`` is the time of each capture; without it, that of this call.
    Null html is an empty page, a null url gives way to the record's own name,
    pages without an id are kept but never referred to, and other columns are
    left out.  A file gets its name once it is complete.
    """
    now = F.lit(int(datetime.now(timezone.utc).timestamp()))
    time = now if captured is None else F.coalesce(F.unix_seconds(captured), now)
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
                        time.alias("captured"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = fs.FileSystem.from_uri(folder)
        system.create_dir(base, recursive=True)
        part = TaskContext.get().partitionId()
        draft, count = f"{base}/.{part:06d}-{uuid.uuid4().hex}", 0
        with system.open_output_stream(draft, compression=None) as stream:
            stream.write(_record({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
                                  "WARC-Date": f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
                                  "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
            for batch in batches:
                columns = [batch.column(name) for name in ("page_id", "url", "captured", "payload", "refers_to")]
                for page_id, url, at, payload, refers_to in zip(*columns):
                    payload = payload.as_py()
                    stream.write(page_record(page_id.as_py(), url.as_py(), at.as_py(), payload,
                                             _base32(hashlib.sha1(payload).digest()), refers_to.as_py()))
                count += batch.num_rows
        system.move(draft, f"{base}/{part:06d}.warc.gz")
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{part:06d}.warc.gz"]), pa.array([count])],
                                         names=["path", "records"])

    return durable(with_first_copy(rows, least_bytes).mapInArrow(write, "path string, records long"))


def merge_runs(runs: Iterable[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a tree of losers: each next row costs one comparison for each level.

    An inner node keeps the run that lost there; the winner goes on upwards.
    """
    runs = [iter(run) for run in runs]
    heads = [next(run, None) for run in runs]
    lost: list[int | None] = [None] * max(1, len(runs))

    def climb(run: int) -> int | None:
        """Play from a leaf to the root; None when the way ends at a node whose other side has yet to come."""
        node = (run + len(runs)) // 2
        while node:
            other = lost[node]
            if other is None:
                lost[node] = run
                return None
            if heads[run] is None or (heads[other] is not None and heads[other] < heads[run]):
                lost[node], run = run, other
            node //= 2
        return run

    winner = None
    for run in range(len(runs)):
        first = climb(run)
        winner = winner if first is None else first
    while winner is not None and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        winner = climb(winner)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bring the part of all runs that falls into this task's range into one order."""
    table = pa.Table.from_batches(batches, _CAPTURE_TYPES).combine_chunks()
    runs: dict[str, list[tuple]] = {}
    columns = [table.column(name).to_pylist() for name in ("path", "url_key", "captured", "offset")]
    for place, (path, key, captured, offset) in enumerate(zip(*columns)):
        runs.setdefault(path, []).append((key, captured, path, offset, place))
    for run in runs.values():
        run.sort()  # one pass over a run that arrives in order
    order = [row[-1] for row in merge_runs(runs.values())]
    yield from table.take(pa.array(order, pa.int64())).to_batches(max_chunksize=10_000)


def capture_index(files: DataFrame) -> DataFrame:
    """All captures of the archives, ordered by URL key and time across the partitions of the result."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                columns = list(zip(*_captures(path))) or [()] * len(_CAPTURE_TYPES)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _CAPTURE_TYPES)],
                                                 schema=_CAPTURE_TYPES)

    # Kept, because finding the ranges takes a pass of its own.
    runs = durable(files.repartition(partitions(files.sparkSession), "path").mapInArrow(read, CAPTURE))
    tasks = max(partitions(files.sparkSession), (files.agg(F.sum("records")).first()[0] or 0) // MERGE_ROWS)
    # The offset parts an address that has most captures.
    return runs.repartitionByRange(tasks, "url_key", "captured", "path", "offset").mapInArrow(_merge, CAPTURE)


def archived_pages(spark, sf_dir: str) -> DataFrame:
    """Write all pages to WARC files and describe each page from the index of what was read back."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return capture_index(write_archives(pages, scratch_dir(spark, "warc"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
