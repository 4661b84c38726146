"""Reading upload files from storage: separator sniffing, malformed records, encodings, JSON lines and
the typing of text columns. The files are written by the tests; their contents are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerscope.operators.cleansing import clean, column_kinds
from ledgerscope.sources.files import read_delimited, read_json_records, read_upload, sniff_delimiter, write_parquet


def _write(path, text, encoding="utf-8"):
    with open(path, "w", encoding=encoding, newline="") as fh:
        fh.write(text)


def test_semicolon_file_with_formatted_numbers(spark, tmp_path):
    p = tmp_path / "sales.csv"
    _write(p, "date;revenue;growth;loss;category\n2024-01-05;\"$1,200.50\";15.5%;(500);A\n"
              "05 Feb 2024;$1,500.00;10.0%;(200);B\n")
    assert sniff_delimiter(spark, str(p)) == ";"
    good, bad = read_delimited(spark, str(p))
    assert good.count() == 2 and bad.count() == 0 and len(good.columns) == 5
    typed = clean(good).orderBy("category").collect()
    assert typed[0]["revenue"] == 1200.5 and abs(typed[0]["growth"] - 0.155) < 1e-12 and typed[0]["loss"] == -500.0
    assert typed[1]["date"] == dt.datetime(2024, 2, 5)


def test_malformed_rows_are_split_off(spark, tmp_path):
    p = tmp_path / "bad.csv"
    _write(p, "date,revenue,units\n2024-01-01,10,1\n2024-01-02,20,2,extra\n2024-01-03,N/A,3\n")
    good, bad = read_delimited(spark, str(p))
    assert good.count() == 2 and bad.count() == 1
    kinds = column_kinds(good)
    assert kinds == {"date": "datetime", "revenue": "numeric", "units": "numeric"}
    assert clean(good).where(F.col("revenue").isNull()).count() == 1


def test_cp1252_and_tab_files(spark, tmp_path):
    p = tmp_path / "notes.tsv"
    _write(p, "date\trevenue\tnotes\n2024-01-01\t5\tcosts 100€\n", encoding="cp1252")
    good, _ = read_upload(spark, str(p), "tsv", encoding="cp1252")
    assert good.collect()[0]["notes"] == "costs 100€"


def test_json_lines_and_parquet_round_trip(spark, tmp_path):
    p = tmp_path / "rows.json"
    _write(p, '{"a": "1", "b": "x"}\n{"a": "2", "b": null}\n{"a": "3", "b\n')
    good, bad = read_json_records(spark, str(p))
    assert good.count() == 2 and bad.count() == 1
    out = str(tmp_path / "typed")
    write_parquet(clean(good), out, ["b"])
    back = spark.read.parquet(out)
    assert sorted(r["a"] for r in back.collect()) == [1.0, 2.0]
