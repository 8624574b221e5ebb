"""Landing files that bring new fields: every value stays readable. All lines are made up."""

from __future__ import annotations

import json
import uuid

from helpers import write_landing_file

from lakeloom.sources.tables import Lakehouse
from lakeloom.streaming.evolution import (_versions, add_field, new_text_fields, read_evolving_landing,
                                          run_evolving_landing)
from lakeloom.entities import LANDING_TRANSACTION

FIRST = ['{"id":"a","product_id":1}', '{"id":"b","product_id":"1"}', '{"id":"c"} trailing', '{"id":"d","note":null}']
SECOND = ['{"id":"e","channel":"web"}', '{"id":"f","channel":5}', '{"id":"g","channel":" app\\n"}', '{"id":"h"}', "", "[1]"]
THIRD = ['{"id":"i","channel":"web","till":"7","ID":"x"}', '{"id":"j","till":"8"}', '{"id":"k","channel":null}']


def test_schema_grows(spark, scratch):
    house, root = Lakehouse(spark, f"{scratch}/lake", prefix=f"e_{uuid.uuid4().hex[:8]}"), f"{scratch}/landing"
    for number, lines in enumerate((FIRST, SECOND, THIRD)):
        write_landing_file(root, f"d{number}", f"{number}.json", lines, 1_750_000_000 + number)
        for _ in range(2):  # the second run has nothing new
            run_evolving_landing(house, root, accepted=["channel"])
    found = read_evolving_landing(house)
    assert found.columns == ["source_file", "line_no", *LANDING_TRANSACTION.names, "channel", "unread_line"]
    rows = {(r.source_file, r.line_no): r for r in found.collect()}
    assert len(rows) == found.count() == 13 and _versions(house, "evolving_transactions").latest()[0] == 2
    channels = {r.id: r.channel for r in rows.values() if r.channel is not None}
    assert channels == {"e": "web", "g": " app\n", "i": "web"}
    kept = {r.unread_line for r in rows.values()} - {None}
    assert kept == {*FIRST[1:], SECOND[1], *SECOND[4:], *THIRD[:2]}

    assert add_field(house, "till") == add_field(house, "till") == 3
    rows = {r.id: r for r in read_evolving_landing(house).collect() if r.id}
    assert {name: r.till for name, r in rows.items() if r.till} == {"i": "7", "j": "8"}
    assert rows["j"].unread_line is None and rows["i"].unread_line == THIRD[0]  # "ID" still has no column


def test_names_that_get_a_column(spark):
    lines = [{"a": "x", "A": "y", "b c": "z", "n": 1, "Id": "w"}, {"late": "v", "line_no": "u"}]
    rows = spark.createDataFrame([(json.dumps(line),) for line in lines] + [('{"cut": "o',), (None,)], "line string")
    assert new_text_fields(rows, LANDING_TRANSACTION) == ["A", "late"]
    assert new_text_fields(rows.limit(0), LANDING_TRANSACTION) == []
