"""Exchange tables with other systems as Avro container files.

Files are written and read by tasks, with their schema inside and compressed
blocks, so any Avro reader can use them.  Every field may be null.  Supported
are text, whole numbers, doubles, booleans, bytes, days, instants, arrays and
structs; what other systems write with maps, enums, fixed bytes or unions of
null and one type is read as well.
"""

from __future__ import annotations

import io
import json
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StructType

MAGIC = b"Obj\x01"
BLOCK_BYTES = 1 << 18
_PLAIN = {"string": "string", "bigint": "long", "int": "int", "double": "double", "boolean": "boolean", "binary": "bytes",
          "date": {"type": "int", "logicalType": "date"}, "timestamp": {"type": "long", "logicalType": "timestamp-micros"}}
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def avro_schema(kind: DataType, name: str = "row") -> dict | str | list:
    """The Avro schema of a Spark type; records are named after where they stand."""
    if isinstance(kind, StructType):
        return {"type": "record", "name": name, "fields": [
            {"name": f.name, "type": ["null", avro_schema(f.dataType, f"{name}_{f.name}")], "default": None} for f in kind.fields]}
    if isinstance(kind, ArrayType):
        return {"type": "array", "items": ["null", avro_schema(kind.elementType, f"{name}_item")]}
    if kind.simpleString() not in _PLAIN:
        raise TypeError(f"{name}: no Avro type for {kind.simpleString()}")
    return _PLAIN[kind.simpleString()]


def _number(value: int) -> bytes:
    """Small numbers of either sign take few bytes."""
    value, parts = (value << 1) ^ (value >> 63), bytearray()
    while value > 127:
        parts.append(value & 127 | 128)
        value >>= 7
    parts.append(value)
    return bytes(parts)


def _sized(data: bytes) -> bytes:
    return _number(len(data)) + data


_WRITE: dict[str, Callable] = {
    "string": lambda v: _sized(v.encode()), "bigint": _number, "int": _number, "double": struct.Struct("<d").pack,
    "boolean": lambda v: bytes([v]), "binary": _sized, "date": lambda v: _number((v - date(1970, 1, 1)).days),
    "timestamp": lambda v: _number((v - _EPOCH) // timedelta(microseconds=1))}


def _writer(kind: DataType) -> Callable[[object], bytes]:
    """Encodes a value that may be null: which branch of the union, then the value."""
    if isinstance(kind, StructType):
        record = _record_writer(kind)
        return lambda v: b"\0" if v is None else b"\2" + record(v)
    if isinstance(kind, ArrayType):
        item = _writer(kind.elementType)
        return lambda v: b"\0" if v is None else b"\2" + (_number(len(v)) + b"".join(map(item, v)) if v else b"") + b"\0"
    plain = _WRITE[kind.simpleString()]
    return lambda v: b"\0" if v is None else b"\2" + plain(v)


def _record_writer(kind: StructType) -> Callable[[dict], bytes]:
    fields = [(f.name, _writer(f.dataType)) for f in kind.fields]
    return lambda row: b"".join(write(row[name]) for name, write in fields)


def write_avro(df: DataFrame, folder: str) -> list[str]:
    """Write one file per partition into ``folder``, which should be new; returns their paths.

    A file gets its name once it is complete, and a repeated task replaces its own file.
    """
    schema = df.schema
    header = json.dumps(avro_schema(schema)).encode()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, mark = _record_writer(schema), uuid.uuid4()
        system, base = fs.FileSystem.from_uri(folder)
        system.create_dir(base, recursive=True)
        name, rows = f"part-{TaskContext.get().partitionId():06d}.avro", 0
        draft = f"{base}/.{mark.hex}"
        with system.open_output_stream(draft) as file:
            file.write(MAGIC + _number(2) + _sized(b"avro.schema") + _sized(header) + _sized(b"avro.codec")
                       + _sized(b"deflate") + b"\0" + mark.bytes)

            def block(records: list[bytes]) -> None:
                packer = zlib.compressobj(6, zlib.DEFLATED, -15)
                file.write(_number(len(records)) + _sized(packer.compress(b"".join(records)) + packer.flush()) + mark.bytes)

            held, size = [], 0
            for batch in batches:
                for row in batch.to_pylist():
                    held.append(encode(row))
                    size += len(held[-1])
                    rows += 1
                    if size > BLOCK_BYTES:
                        block(held)
                        held, size = [], 0
            if held:
                block(held)
        if rows:
            system.move(draft, f"{base}/{name}")
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], names=["path"])
        else:
            system.delete_file(draft)

    return [row.path for row in df.mapInArrow(write, "path string").collect()]


def _read_number(data: io.BytesIO) -> int:
    value = shift = 0
    while True:
        byte = data.read(1)[0]
        value |= (byte & 127) << shift
        if byte < 128:
            return (value >> 1) ^ -(value & 1)
        shift += 7


def _read_blocks(data: io.BytesIO, item: Callable) -> Iterator:
    while count := _read_number(data):
        if count < 0:  # followed by the block's size
            count = -count
            _read_number(data)
        for _ in range(count):
            yield item(data)


def _reader(kind: dict | str | list, named: dict[str, Callable]) -> Callable[[io.BytesIO], object]:
    """Decodes values of any Avro schema; days and instants stay numbers."""
    if isinstance(kind, list):
        branches = [_reader(k, named) for k in kind]
        return lambda data: branches[_read_number(data)](data)
    if isinstance(kind, str) and kind in named:
        return lambda data: named[kind](data)
    name = kind if isinstance(kind, str) else kind["type"]
    text = lambda data: data.read(_read_number(data)).decode()
    if name in ("record", "enum", "fixed"):
        if name == "record":
            named[kind["name"]] = lambda data: {field: read(data) for field, read in fields}
            fields = [(f["name"], _reader(f["type"], named)) for f in kind["fields"]]
        else:
            named[kind["name"]] = ((lambda data: kind["symbols"][_read_number(data)]) if name == "enum"
                                   else (lambda data: data.read(kind["size"])))
        return named[kind["name"]]
    if name == "array":
        item = _reader(kind["items"], named)
        return lambda data: list(_read_blocks(data, item))
    if name == "map":
        value = _reader(kind["values"], named)
        return lambda data: list(_read_blocks(data, lambda d: (text(d), value(d))))
    return {"null": lambda data: None, "boolean": lambda data: data.read(1) == b"\1", "int": _read_number, "long": _read_number,
            "float": lambda data: struct.unpack("<f", data.read(4))[0], "double": lambda data: struct.unpack("<d", data.read(8))[0],
            "bytes": lambda data: data.read(_read_number(data)), "string": text}[name]


def _blocks(content: bytes) -> Iterator[list[dict]]:
    """The records of a container file, one block at a time."""
    data = io.BytesIO(content)
    if data.read(4) != MAGIC:
        raise ValueError("not an Avro container file")
    about = dict(_read_blocks(data, lambda d: (d.read(_read_number(d)).decode(), d.read(_read_number(d)))))
    codec, mark = about.get("avro.codec", b"null"), data.read(16)
    if codec not in (b"null", b"deflate"):
        raise ValueError(f"compression {codec.decode()} is not supported")
    record = _reader(json.loads(about["avro.schema"]), {})
    while data.tell() < len(content):
        count, block = _read_number(data), data.read(_read_number(data))
        if data.read(16) != mark:
            raise ValueError("a block is damaged")
        rows = io.BytesIO(zlib.decompress(block, -15) if codec == b"deflate" else block)
        yield [record(rows) for _ in range(count)]


def read_avro(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read the ``.avro`` files of a folder, each by one task, in the columns of ``schema``.

    Fields are matched by name; those that a file doesn't have are null.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                for rows in _blocks(content.as_py()):
                    yield pa.RecordBatch.from_arrays([pa.array([r.get(f.name) for r in rows], f.type) for f in arrow], schema=arrow)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.avro").load(folder)
    return files.select(F.col("content")).mapInArrow(read, schema)
