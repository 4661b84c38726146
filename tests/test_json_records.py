"""Values of JSON records come back as they were written."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerscope.sources.uploads import json_record


def test_numbers_keep_their_written_form(spark):
    # Made-up records for the test.
    cases = {
        '{"a": 1.50, "b":1e2, "c": -0.0,"d":12345678901234567890.10, "e" : 7}':
            {"a": "1.50", "b": "1e2", "c": "-0.0", "d": "12345678901234567890.10", "e": "7"},
        r'{"k": ": 5, ", "q\"": 2.0, "s": "3.10", "t": true, "n": null}':
            {"k": ": 5, ", 'q"': "2.0", "s": "3.10", "t": "true", "n": None},
        '{"deep": {"x": 1}, "list": [1, 2], "z": 1.0}': {"deep": '{"x":1}', "list": "[1,2]", "z": "1.0"},
        "{}": {},
        '{"a": 1.0': None,
        '{"a": 1} {"b": 2}': None,
        '{"a": 01}': None,
        '["a", 1.0]': None,
        None: None,
        '{"long": "' + r"x\\" * 20_000 + '", "v": 2.50}': {"long": "x\\" * 20_000, "v": "2.50"},
    }
    rows = spark.createDataFrame([(line,) for line in cases], "line string")
    got = {r.line: r.record for r in rows.select("line", json_record(F.col("line")).alias("record")).collect()}
    assert got == cases
