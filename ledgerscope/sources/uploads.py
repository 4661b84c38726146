"""Uploaded files as text lines → records → typed cells, with native Column expressions only.

Every line is handled where it lies: the separator of a delimited file comes from its first line (one
row per file, joined back; the planner broadcasts it while the file table is small), fields are split by a regular expression that honours ``"`` quoting,
JSON lines are parsed by ``from_json``. Files of very different lengths therefore spread over tasks by
line, not by file, so one huge upload does not become one huge task.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions.parsing import is_missing, parse_business_number, parse_datetime

# Candidate separators in tie-break order.
SEPARATORS = (",", ";", "\t", "|")
DELIMITED_FORMATS = ("csv", "tsv", "txt")
BOM = "﻿"


def _field_pattern(sep: str) -> str:
    s = re.escape(sep)
    # Possessive repeats: the matcher keeps no state for a long quoted field, so its stack doesn't grow.
    return f'{s}("[^"]*+(?:""[^"]*+)*+"|[^{s}]*+)'


def split_fields(line: F.Column, sep: F.Column) -> F.Column:
    """Fields of a delimited line (quoted separators do not split), quotes removed and doubled quotes
    undone. The line is prefixed with its separator so that every field match consumes a character."""
    raw = F.lit(None).cast("array<string>")
    for s in SEPARATORS:
        raw = F.when(sep == s, F.regexp_extract_all(F.concat(F.lit(s), line), F.lit(_field_pattern(s)), 1)).otherwise(raw)
    return F.transform(raw, lambda f: F.when(
        (F.length(f) >= 2) & f.startswith('"') & f.endswith('"'),
        F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')).otherwise(f))


def sniff_separators(files: DataFrame, lines: DataFrame) -> DataFrame:
    """(dataset_id, delimiter, header) for delimited files that have a line 1: the separator occurring
    most often in line 1 (ties in the order , ; tab |; none → ',') and the header fields."""
    delimited = files.where(F.col("file_format").isin(*DELIMITED_FORMATS)).select("dataset_id")
    first = (lines.where(F.col("line_no") == 1).join(delimited, "dataset_id")
             .select("dataset_id", F.regexp_replace("line", f"^{BOM}", "").alias("header_line")))
    counts = [F.length("header_line") - F.length(F.regexp_replace("header_line", re.escape(s), "")) for s in SEPARATORS]
    best = F.lit(",")
    best_n = F.lit(0)
    for s, c in zip(SEPARATORS, counts):
        best = F.when(c > best_n, F.lit(s)).otherwise(best)
        best_n = F.greatest(best_n, c)
    with_sep = first.withColumn("delimiter", best)
    return with_sep.withColumn("header", split_fields(F.col("header_line"), F.col("delimiter")))


#: A JSON string and, if it is a key with a number as its value, that number.
JSON_STRING_AND_NUMBER = r'("[^"\\]*+(?:\\.[^"\\]*+)*+"\s*+:?\s*+)(-?[0-9][0-9.eE+-]*+)?'


def json_record(line: F.Column) -> F.Column:
    """Map of a JSON-object line (values as text, null for JSON null), or null when it is not exactly one
    object (text after the closing brace, arrays, scalars and truncated records are rejected)."""
    t = F.trim(line)
    # Two objects on a line make no valid array, so only a line of one object gives one element.
    read = lambda text: F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>")
    records = read(line)
    one_object = t.startswith("{") & t.endswith("}") & F.json_object_keys(line).isNotNull() & (F.size(records) == 1)
    # The parser rewrites numbers (1.50 as 1.5), so those after a key are read a second time as strings. Every string
    # is matched, with or without a number, so that none of this happens inside one.
    marked = F.regexp_replace(line, JSON_STRING_AND_NUMBER, "$1\u0001$2\u0001")
    as_written = F.get(read(F.translate(F.replace(marked, F.lit("\u0001\u0001"), F.lit("")), "\u0001", '"')), F.lit(0))
    nested = lambda value: value.startswith("{") | value.startswith("[")
    return F.when(one_object, F.transform_values(
        F.get(records, F.lit(0)), lambda key, value: F.when(nested(value), value).otherwise(F.coalesce(as_written[key], value))))


def classify_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every line with its role: status 'header', 'blank', 'good' or 'malformed', plus for records the
    fields (delimited) or key/value map (JSON) and a reason for malformed lines."""
    seps = sniff_separators(files, lines).select("dataset_id", "delimiter", F.size("header").alias("width"))
    fmt = files.select("dataset_id", "file_format")
    j = lines.join(fmt, "dataset_id").join(seps, "dataset_id", "left")
    is_json = F.col("file_format") == "json"
    blank = F.trim(F.col("line")) == ""
    fields = F.when(~is_json, split_fields(F.col("line"), F.col("delimiter")))
    record = F.when(is_json, json_record(F.col("line")))
    status = (F.when(~is_json & (F.col("line_no") == 1), "header").when(blank, "blank")
              .when(is_json, F.when(F.col("_rec").isNotNull(), "good").otherwise("malformed"))
              .when(F.size("_fields") == F.col("width"), "good").otherwise("malformed"))
    reason = (F.when(is_json, F.lit("not a JSON object"))
              .otherwise(F.format_string("expected %d fields, found %d", F.col("width"), F.size("_fields"))))
    out = (j.withColumn("_fields", fields).withColumn("_rec", record).withColumn("status", status))
    return out.select("dataset_id", "file_format", "line_no", "line", "delimiter", "status",
                      F.col("_fields").alias("fields"), F.col("_rec").alias("record"),
                      F.when(F.col("status") == "malformed", reason).alias("reason"))


def json_key_positions(classified: DataFrame) -> DataFrame:
    """(dataset_id, column_name, position): JSON keys numbered in first-seen order over good records."""
    good = classified.where((F.col("file_format") == "json") & (F.col("status") == "good"))
    keys = good.select("dataset_id", "line_no", F.posexplode(F.map_keys("record")).alias("idx", "column_name"))
    first = keys.groupBy("dataset_id", "column_name").agg(F.min(F.struct("line_no", "idx")).alias("_first"))
    w = Window.partitionBy("dataset_id").orderBy("_first")
    return first.select("dataset_id", "column_name", F.row_number().over(w).cast("int").alias("position"))


def header_columns(files: DataFrame, lines: DataFrame, classified: DataFrame) -> DataFrame:
    """(dataset_id, position, column_name) of every upload: header fields (trimmed) or JSON keys."""
    seps = sniff_separators(files, lines)
    delimited = seps.select("dataset_id", F.posexplode("header").alias("p", "name")).select(
        "dataset_id", (F.col("p") + 1).cast("int").alias("position"), F.trim("name").alias("column_name"))
    js = json_key_positions(classified).select("dataset_id", "position", "column_name")
    return delimited.unionByName(js)


def cells(classified: DataFrame, columns: DataFrame) -> DataFrame:
    """One row per field of every good record: dataset_id, line_no, position, column_name, raw_value
    (null when missing) and the numeric and date-time parses of the text."""
    good = classified.where(F.col("status") == "good")
    delim = good.where(F.col("file_format") != "json").select(
        "dataset_id", "line_no", F.posexplode("fields").alias("p", "text")).select(
        "dataset_id", "line_no", (F.col("p") + 1).cast("int").alias("position"), "text")
    delim = delim.join(columns, ["dataset_id", "position"], "left")
    js = good.where(F.col("file_format") == "json").select(
        "dataset_id", "line_no", F.explode("record").alias("column_name", "text"))
    js = js.join(columns, ["dataset_id", "column_name"], "left")
    allc = delim.unionByName(js)
    raw = F.when(~is_missing(F.col("text")), F.col("text"))
    return allc.select("dataset_id", "line_no", "position", "column_name", raw.alias("raw_value"),
                       parse_business_number(raw).alias("_num"), parse_datetime(raw).alias("_ts"))


def column_kinds(cell_rows: DataFrame) -> DataFrame:
    """Per (dataset_id, position): non_null, numeric_share, date_share and the promoted kind."""
    g = cell_rows.groupBy("dataset_id", "position").agg(
        F.first("column_name", ignorenulls=True).alias("column_name"),
        F.count("raw_value").alias("non_null"), F.count("_num").alias("_n"), F.count("_ts").alias("_d"))
    num = F.when(F.col("non_null") > 0, F.col("_n") / F.col("non_null"))
    dat = F.when(F.col("non_null") > 0, F.col("_d") / F.col("non_null"))
    kind = F.when(num >= 0.8, "numeric").when(dat >= 0.8, "datetime").otherwise("text")
    return g.select("dataset_id", "position", "column_name", "non_null", num.alias("numeric_share"),
                    dat.alias("date_share"), kind.alias("kind"))


def typed_cells(cell_rows: DataFrame, kinds: DataFrame) -> DataFrame:
    j = cell_rows.join(kinds.select("dataset_id", "position", "kind"), ["dataset_id", "position"], "left")
    return j.select("dataset_id", "line_no", "position", "column_name", "raw_value",
                    F.when(F.col("kind") == "numeric", F.col("_num")).alias("num_value"),
                    F.when(F.col("kind") == "datetime", F.col("_ts")).alias("ts_value"),
                    F.coalesce("kind", F.lit("text")).alias("kind"))


def name_tokens(name: F.Column) -> F.Column:
    """Lower-case tokens of a column name split at spaces, underscores, hyphens and camelCase."""
    spaced = F.regexp_replace(name, "([a-z])([A-Z])", "$1 $2")
    parts = F.split(F.lower(spaced), "[ _\\-]+")
    return F.filter(parts, lambda t: t != "")
