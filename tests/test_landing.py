"""Landing lines: JSON parsing, quarantine, schema inference, CSV and file provenance."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from lakeloom.entities import LANDING_TRANSACTION
from lakeloom.sources import landing

from helpers import write_landing_file

# Made-up landing lines for the test, including deliberately broken ones.
LINES = [
    '{"id": "a", "product_id": 1, "customer_id": null, "store_id": 2, "receipt_id": 9, '
    '"transaction_date": " 2024-01-02 ", "transaction_amount": 5}',
    '{"id": "b", "product_id": 1.5, "transaction_amount": 2.5}',
    '{"id": "c", "transaction_amount": "371.59"}',
    '{"id": "d", "channel": "web"}',
    '{"id"',
    '',
    '[1, 2]',
    '{"id": "e", "product_id": 3} trailing',
]


def _lines(spark):
    return spark.createDataFrame([(f"f{i}.json", i + 1, line) for i, line in enumerate(LINES)],
                                 "source_file string, line_no bigint, line string")


def test_parse_flags_wrong_kinds_and_broken_lines(spark):
    got = {r.line_no: r for r in landing.parse_json_lines(_lines(spark)).collect()}
    assert got[1].malformed is False and got[1].transaction_amount == 5.0
    assert got[1].customer_id is None and got[1].transaction_date == " 2024-01-02 "
    assert got[2].malformed is True and got[2].product_id is None and got[2].transaction_amount == 2.5
    assert got[3].malformed is True and got[3].transaction_amount is None and got[3].id == "c"
    assert got[4].malformed is False and got[4].id == "d"
    for n in (5, 6, 7, 8):
        assert got[n].malformed is True and got[n].id is None


def test_quarantine_keeps_raw_text_of_malformed_lines(spark):
    bad = landing.quarantine(_lines(spark)).collect()
    assert sorted(r.line_no for r in bad) == [2, 3, 5, 6, 7, 8]
    assert all(r.line == LINES[r.line_no - 1] for r in bad)


def test_inferred_field_types(spark):
    got = dict(tuple(r) for r in landing.infer_field_types(_lines(spark)).collect())
    assert got == {"id": "string", "product_id": "double", "customer_id": "string",
                   "store_id": "bigint", "receipt_id": "bigint", "transaction_date": "string",
                   "transaction_amount": "string", "channel": "string"}


def test_schema_store_round_trip(spark, scratch):
    store = landing.SchemaStore(spark, f"{scratch}/schema")
    assert store.load() is None
    store.save(LANDING_TRANSACTION)
    assert store.load() == LANDING_TRANSACTION


def test_people_csv_rules(spark):
    # Made-up CSV lines with odd values.
    lines = ['Ann Lee,41', '"Lee, Ann",54', ',', 'Bo,', '"",5', 'Cy,+7', 'Di,-2147483649',
             'Ed,12.5', 'Fa,4O', 'Ünï,3', 'Gu,"7"', 'Hi,2147483647']
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_no int, line string")
    got = [(r.name, r.age) for r in landing.parse_csv_people(df).orderBy("line_no").collect()]
    assert got == [("Ann Lee", 41), ("Lee, Ann", 54), (None, None), ("Bo", None), (None, 5),
                   ("Cy", 7), ("Di", None), ("Ed", None), ("Fa", None), ("Ünï", 3), ("Gu", 7),
                   ("Hi", 2147483647)]


def test_landing_files_keep_name_line_and_landing_time(spark, scratch):
    t1 = datetime(2024, 5, 1, 12, tzinfo=timezone.utc).timestamp()
    write_landing_file(scratch, "d1", "landing/x/a.json", ['{"id": "1"}', '', '{"id": "3"}'], t1)
    write_landing_file(scratch, "d2", "landing/x/a.json", ['{"id": "1"}', '', '{"id": "3"}'], t1)
    rows = landing.read_landing(spark, scratch, "*.json").orderBy("line_no").collect()
    assert [(r.source_file, r.line_no, r.line) for r in rows] == [
        ("landing/x/a.json", 1, '{"id": "1"}'), ("landing/x/a.json", 1, '{"id": "1"}'),
        ("landing/x/a.json", 2, ''), ("landing/x/a.json", 2, ''),
        ("landing/x/a.json", 3, '{"id": "3"}'), ("landing/x/a.json", 3, '{"id": "3"}')]
    assert {r.landed_at.replace(tzinfo=timezone.utc).timestamp() for r in rows} == {t1}


def test_sql_scan_by_path_drops_broken_lines(spark, scratch):
    write_landing_file(scratch, "d1", "a.json", ['{"id": "1", "v": 45.3}', '{"id"',
                                                 '{"id": "2", "v": "x"}', '{"id": "3"} trailing',
                                                 '{"id": "4"}{"id": "5"}', '["id"]', ""], 1.7e9)
    df = landing.scan_json_sql(spark, f"{scratch}/*/*.json")
    assert sorted((r.id, r.v) for r in df.collect()) == [("1", "45.3"), ("2", "x")]


def test_stored_schema_is_reused_until_reinference(spark, scratch):
    store = landing.SchemaStore(spark, f"{scratch}/s")
    first = landing.stored_or_inferred(store, _lines(spark))
    wider = spark.createDataFrame([('{"extra": 1}',)], "line string")
    assert landing.stored_or_inferred(store, wider) == first
    assert "extra" in landing.stored_or_inferred(store, wider, reinfer=True).fieldNames()


def test_number_in_a_text_field_is_malformed(spark):
    df = spark.createDataFrame([(1, '{"id": 5, "product_id": 2}'),
                                (2, '{"id": "x", "transaction_date": 20240101}'),
                                (3, '{"id": "y", "transaction_date": null}')],
                               "line_no int, line string")
    got = {r.line_no: r for r in landing.parse_json_lines(df).collect()}
    assert got[1].malformed and got[1].id is None and got[1].product_id == 2
    assert got[2].malformed and got[2].transaction_date is None and got[2].id == "x"
    assert not got[3].malformed


def test_lines_are_parsed_once(spark):
    """A filter on the result must not repeat the parsing."""
    lines = spark.range(3).selectExpr("concat('{\"id\": \"', id, '\"}') line")
    good = landing.parse_json_lines(lines).where("not malformed").select("id", "product_id", "transaction_amount")
    assert sorted(r.id for r in good.collect()) == ["0", "1", "2"]
    plan = good._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1 and plan.count("parseJson") == 1, plan


def test_simple_lines_are_told_without_parsing(spark):
    """One pattern clears simple lines; whatever it clears must fit when parsed in full."""
    # Made-up lines for the test, many of them broken on purpose.
    simple = ['{"id":"a","product_id":1,"customer_id":-20,"store_id":0,"receipt_id":9,"transaction_date":"","transaction_amount":-0.5}',
              '{"id": "b", "transaction_amount": 12}', '{"product_id":null}', '{"transaction_date":"N/A","transaction_amount":-500.0}']
    others = [None, "", "{}", "null", '{"id":"a",}', '{"id":"a"', '{"id":"a"}}', '{"id":"a"} x', '{"id":"a"}\n', '{"id":"a" "store_id":1}',
              '{"id":"a","id":"b"}', '{"id":1}', '{"product_id":01}', '{"product_id":1.5}', '{"product_id":1e3}', '{"product_id":"1"}',
              '{"product_id":9223372036854775808}', '{"transaction_amount":"1"}', '{"transaction_amount":.5}', '{"transaction_amount":1.}',
              '{"transaction_amount":NaN}', '{"id":"a\tb"}', '{"id":"a\\"}', '{"id":"é"}', '{"store_id":1,"id":"a"}', '{"channel":"web"}']
    lines = spark.createDataFrame([(n, line) for n, line in enumerate(simple + others)], "n int, line string")
    cleared = lines.where(landing.plainly_fits(F.col("line"), LANDING_TRANSACTION))
    assert sorted(r.n for r in cleared.collect()) == list(range(len(simple)))
    # Leading white space keeps a line from being cleared and changes nothing else.
    parsed, in_full = (landing.parse_json_lines(df).drop("line").orderBy("n").collect()
                       for df in (lines, lines.withColumn("line", F.concat(F.lit(" "), "line"))))
    assert parsed == in_full and not any(r.malformed for r in parsed[:len(simple)])
    malformed = [r.n for r in parsed if r.malformed]
    assert sorted(r.n for r in landing.quarantine(lines).collect()) == malformed
