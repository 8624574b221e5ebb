"""Avro files: exact round trips, files by other writers, and other readers. All rows are made up."""

from __future__ import annotations

from datetime import date, datetime

from helpers import rows_of, sql_rows
from pyspark.sql import functions as F

from lakeloom.plans.exports import receipts_avro_exchange
from lakeloom.sources.avro import read_avro, write_avro

SCHEMA = ("id bigint, name string, small int, share double, yes boolean, data binary, day date, at timestamp, "
          "parts array<struct<n:bigint,tags:array<string>>>")
ROWS = [(-2 ** 63, " é\n\0", -5, 0.1, True, b"\0\xff", date(1969, 12, 31), datetime(1960, 1, 1, 0, 0, 0, 1), [(1, ["a", None]), None]),
        (2 ** 63 - 1, "", 0, float("-inf"), False, b"", date(9999, 12, 31), datetime(2025, 1, 1), []), (None,) * 9]


def test_round_trip(spark, scratch):
    rows = spark.createDataFrame(ROWS * 40, SCHEMA).repartition(3)
    files = write_avro(rows, f"file://{scratch}/a")
    back = read_avro(spark, f"file://{scratch}/a", SCHEMA)
    assert len(files) == 3 and back.schema == rows.schema
    assert sorted(map(str, back.collect())) == sorted(map(str, rows.collect()))
    wider = read_avro(spark, f"file://{scratch}/a", "later string, id bigint")
    assert wider.where("later is null and id = -9223372036854775808").count() == 40
    assert write_avro(rows.limit(0), f"file://{scratch}/none") == []


def test_other_avro_library(spark, scratch):
    """The Java library that comes with Spark reads our files, and we read its own."""
    path = write_avro(spark.createDataFrame(ROWS[:1], SCHEMA).coalesce(1), f"file://{scratch}/a")[0].removeprefix("file://")
    java, avro = spark._jvm, spark._jvm.org.apache.avro
    reader = avro.file.DataFileReader(java.java.io.File(path), avro.generic.GenericDatumReader())
    record = reader.next()
    assert record.get("id") == -2 ** 63 and str(record.get("name")) == " é\n\0" and not reader.hasNext()
    assert record.get("day") == -1 and record.get("parts").get(0).get("tags").size() == 2

    schema = avro.Schema.Parser().parse(
        '{"type":"record","name":"r","fields":[{"name":"id","type":"long"},{"name":"kind","type":{"type":"enum","name":"e",'
        '"symbols":["A","B"]}},{"name":"name","type":["string","null"]},{"name":"again","type":["null","e"]}]}')
    kinds = schema.getField("kind").schema()
    writer = avro.file.DataFileWriter(avro.generic.GenericDatumWriter(schema))
    java.java.io.File(f"{scratch}/b").mkdir()
    writer.create(schema, java.java.io.File(f"{scratch}/b/x.avro"))
    for number in range(3):
        row = avro.generic.GenericData.Record(schema)
        row.put("id", java.java.lang.Long.valueOf(number))
        row.put("kind", avro.generic.GenericData.EnumSymbol(kinds, "B"))
        row.put("name", None if number else "x")
        writer.append(row)
    writer.close()
    found = read_avro(spark, f"{scratch}/b", "id bigint, kind string, name string, again string")
    assert sorted(map(tuple, found.collect())) == [(0, "B", "x", None), (1, "B", None, None), (2, "B", None, None)]


def test_receipts(spark, small, duck):
    from lakeloom.plans.retail_sql import SILVER_TRANSACTIONS_SQL

    receipts = receipts_avro_exchange(spark, small)
    lines = receipts.select("receipt_id", F.explode("transactions").alias("t")).select("receipt_id", "t.*")
    order = ", ".join(lines.columns)
    assert rows_of(lines) == sql_rows(duck, f"SELECT {order} FROM ({SILVER_TRANSACTIONS_SQL}) t")
    assert receipts.count() == receipts.select("receipt_id").distinct().count()
    assert receipts.where("transactions != array_sort(transactions)").isEmpty()
