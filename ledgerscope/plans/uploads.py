"""Upload jobs: separator sniffing, malformed-line audit, JSON reading, number cleansing, column type
promotion, column catalogue, typed ingest, previews, quality summary, the dataset catalogue, domain
and currency tagging, business labels and the upload profile report."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.functions.labels import business_label
from ledgerscope.functions.parsing import parse_business_number
from ledgerscope.operators.grouping import top_k_per_group
from ledgerscope.operators.ranks import materialize
from ledgerscope.session import result_folder
from ledgerscope.sources import uploads as up
from ledgerscope.sources.tables import read_table
from ledgerscope.sources.upserts import upsert


def _inputs(spark: SparkSession, base_dir: str):
    files = read_table(spark, base_dir, "upload_files")
    lines = read_table(spark, base_dir, "upload_lines")
    return files, lines


def _upload_stages(spark: SparkSession, base_dir: str):
    files, lines = _inputs(spark, base_dir)
    classified = materialize(up.classify_lines(files, lines))
    columns = up.header_columns(files, lines, classified)
    return files, lines, classified, columns


def typed_upload_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed cells of every good record of every upload, parsed once and kept for the jobs that follow."""
    _, _, classified, columns = _upload_stages(spark, base_dir)
    parsed = materialize(up.cells(classified, columns))
    return up.typed_cells(parsed, up.column_kinds(parsed))


def sniff_upload_delimiter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Field separator and header width of every delimited upload."""
    files, lines = _inputs(spark, base_dir)
    s = up.sniff_separators(files, lines)
    return s.select("dataset_id", "delimiter", F.size("header").cast("int").alias("header_fields"))


def _audit(files: DataFrame, classified: DataFrame) -> DataFrame:
    g = classified.groupBy("dataset_id").agg(
        F.count_if(F.col("status") == "good").alias("good"), F.count_if(F.col("status") == "malformed").alias("malformed"),
        F.count_if(F.col("status") == "blank").alias("blank"),
        F.min(F.when(F.col("status") == "malformed", F.col("line_no"))).alias("first_malformed_line"))
    j = files.select("dataset_id", "file_format").join(g, "dataset_id", "left")
    good, bad = F.coalesce("good", F.lit(0)), F.coalesce("malformed", F.lit(0))
    return j.select("dataset_id", "file_format", (good + bad).cast("long").alias("records"), good.cast("long").alias("good"),
                    bad.cast("long").alias("malformed"), F.coalesce("blank", F.lit(0)).cast("long").alias("blank"),
                    F.col("first_malformed_line").cast("long").alias("first_malformed_line"))


def audit_malformed_lines(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Good, blank and malformed records per uploaded file and the first bad line; the malformed lines
    are written to ``quarantine_dir`` (dataset_id, line_no, reason, line), by default a new shared folder."""
    files, lines = _inputs(spark, base_dir)
    classified = up.classify_lines(files, lines)
    (classified.where(F.col("status") == "malformed").select("dataset_id", "line_no", "reason", "line")
     .write.mode("overwrite").parquet(quarantine_dir or result_folder(spark, "quarantine")))
    return _audit(files, classified)


def read_json_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """JSON-lines uploads as one row per (record, key) with the value as text."""
    files, lines = _inputs(spark, base_dir)
    js = files.where(F.col("file_format") == "json").select("dataset_id")
    rec = lines.join(js, "dataset_id").where(F.trim("line") != "").withColumn("record", up.json_record(F.col("line")))
    return rec.where(F.col("record").isNotNull()).select(
        "dataset_id", "line_no", F.explode("record").alias("json_key", "value"))


def cleanse_numeric_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct field text of the uploads parsed as a business number, with its occurrences."""
    files, lines, classified, columns = _upload_stages(spark, base_dir)
    c = up.cells(classified, columns).where(F.col("raw_value").isNotNull())
    g = c.groupBy(F.col("raw_value")).agg(F.count(F.lit(1)).alias("occurrences"))
    return g.select("raw_value", parse_business_number(F.col("raw_value")).alias("num_value"), "occurrences")


def promote_column_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric, date-time or text kind of every uploaded column, decided on all of its values."""
    files, lines, classified, columns = _upload_stages(spark, base_dir)
    return up.column_kinds(up.cells(classified, columns))


def upload_column_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns of every upload with their name tokens."""
    files, lines, classified, columns = _upload_stages(spark, base_dir)
    return columns.select("dataset_id", "position", "column_name", up.name_tokens(F.col("column_name")).alias("tokens"))


def ingest_uploaded_files(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed cells of every good record of every upload.

    The job writes to ``output_dir`` (by default a new shared folder) ``cells`` (partitioned by dataset_id, replaced per dataset
    so that a rerun after a stop never duplicates a dataset), ``quarantine`` (malformed lines with the
    reason) and ``counts`` (good and malformed lines per dataset), and returns the written cells.
    """
    files, lines, classified, columns = _upload_stages(spark, base_dir)
    output_dir = output_dir or result_folder(spark, "ingest")
    parsed = materialize(up.cells(classified, columns))
    _write_ingested(files, classified, up.typed_cells(parsed, up.column_kinds(parsed)), output_dir)
    back = spark.read.parquet(os.path.join(output_dir, "cells"))
    return back.select("dataset_id", "line_no", "position", "column_name", "raw_value", "num_value", "ts_value", "kind")


def _write_ingested(files: DataFrame, classified: DataFrame, typed: DataFrame, output_dir: str) -> None:
    """Write what ``ingest_uploaded_files`` leaves in its folder."""
    (typed.hint("rebalance", "dataset_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dataset_id")
     .parquet(os.path.join(output_dir, "cells")))
    (classified.where(F.col("status") == "malformed").select("dataset_id", "line_no", "reason", "line")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dataset_id")
     .parquet(os.path.join(output_dir, "quarantine")))
    _audit(files, classified).write.mode("overwrite").parquet(os.path.join(output_dir, "counts"))


def preview_rows(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` (at most 500) good records of every upload, fields trimmed, missing as ""."""
    n = max(0, min(int(n), 500))
    files, lines, classified, columns = _upload_stages(spark, base_dir)
    good = classified.where(F.col("status") == "good").select("dataset_id", "line_no")
    first = top_k_per_group(good, ["dataset_id"], ["line_no"], n).select("dataset_id", "line_no")
    c = up.cells(classified, columns).join(first, ["dataset_id", "line_no"])
    return c.select("dataset_id", "line_no", "position", F.coalesce(F.trim("raw_value"), F.lit("")).alias("value"))


def _record_widths(columns: DataFrame) -> DataFrame:
    """Header width per dataset (JSON: distinct keys over good records)."""
    return columns.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("columns"))


def upload_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completeness, duplicate records and malformed share of every upload in one pass over its lines."""
    files, lines, classified, columns = _upload_stages(spark, base_dir)
    return _quality_of(files, classified, columns, up.cells(classified, columns))


def _quality_of(files: DataFrame, classified: DataFrame, columns: DataFrame, cells: DataFrame) -> DataFrame:
    """``upload_quality_summary`` of lines, columns and cells that are at hand."""
    good = classified.where(F.col("status") == "good")
    width = _record_widths(columns)
    present = cells.where(F.col("raw_value").isNotNull()).groupBy("dataset_id").agg(F.count(F.lit(1)).alias("_present"))
    rec_text = F.when(F.col("file_format") == "json", F.to_json(F.array_sort(F.map_entries("record")))).otherwise(F.to_json(F.col("fields")))
    recs = good.select("dataset_id", rec_text.alias("_t")).groupBy("dataset_id", "_t").agg(F.count(F.lit(1)).alias("_c"))
    dups = recs.groupBy("dataset_id").agg(F.sum("_c").alias("records"), (F.sum("_c") - F.count(F.lit(1))).alias("duplicate_records"))
    audit = _audit(files, classified)
    j = (files.select("dataset_id").join(audit, "dataset_id", "left").join(dups.drop("records"), "dataset_id", "left")
         .join(width, "dataset_id", "left").join(present, "dataset_id", "left"))
    records = F.col("good")
    cols = F.coalesce("columns", F.lit(0))
    cells_total = records * cols
    completeness = F.when(cells_total > 0, 100.0 * F.coalesce("_present", F.lit(0)) / cells_total)
    dupn = F.coalesce("duplicate_records", F.lit(0))
    return j.select("dataset_id", records.alias("records"), cols.cast("int").alias("columns"), completeness.alias("completeness"),
                    dupn.cast("long").alias("duplicate_records"),
                    F.when(records > 0, 100.0 * (1 - dupn / records)).alias("uniqueness"),
                    F.when(F.col("good") + F.col("malformed") > 0,
                           100.0 * F.col("malformed") / (F.col("good") + F.col("malformed"))).alias("malformed_pct"))


def catalog_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    files, lines, classified, columns = _upload_stages(spark, base_dir)
    audit = _audit(files, classified).select("dataset_id", F.col("good").alias("row_count"))
    width = _record_widths(columns)
    return (files.join(audit, "dataset_id", "left").join(width, "dataset_id", "left")
            .select("dataset_id", "user_id", F.col("file_name").alias("name"),
                    F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
                    F.coalesce("columns", F.lit(0)).cast("int").alias("column_count"),
                    F.col("uploaded_at").alias("created_at")))


def dataset_catalog_upsert(spark: SparkSession, base_dir: str, catalog_dir: str | None = None) -> DataFrame:
    """One catalogue row per uploaded dataset, upserted by dataset_id into the table at ``catalog_dir`` (by
    default a new shared folder). A rerun leaves exactly one row per dataset."""
    rows = catalog_rows(spark, base_dir)
    return upsert(rows, catalog_dir or result_folder(spark, "catalogue"), "dataset_id").select(*rows.columns)


def normalize_business_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Business label of every uploaded column name."""
    files, lines, classified, columns = _upload_stages(spark, base_dir)
    return columns.select("dataset_id", "position", "column_name", business_label(F.col("column_name")).alias("label"))


#: Words of column names, and words among short text values, that speak for a business domain.
DOMAIN_WORDS = {
    "SaaS": (("subscription", "mrr", "arr", "churn", "cac", "plan", "seat"), ("trial", "starter", "enterprise")),
    "Retail": (("sku", "store", "basket", "units", "category", "discount"), ("apparel", "grocery", "electronics", "beauty")),
    "Marketing": (("campaign", "channel", "spend", "impressions", "clicks", "conversions"), ("email", "search", "affiliate", "display")),
    "Finance": (("account", "ledger", "expenses", "profit", "margin", "period"), ("debit", "credit", "accrual")),
    "HR": (("employee", "department", "salary", "hire", "attrition"), ("engineering", "recruiting", "hr", "ops")),
    "Logistics": (("shipment", "ship", "origin", "destination", "freight", "delivery"), ("pallet", "container", "truck")),
    "Healthcare": (("patient", "diagnosis", "admission", "ward", "dose"), ("inpatient", "outpatient", "cardiology")),
    "Education": (("student", "course", "grade", "enrolment", "semester"), ("undergraduate", "postgraduate")),
    "Manufacturing": (("machine", "batch", "defect", "downtime", "yield"), ("assembly", "scrap", "rework")),
    "Hospitality": (("guest", "room", "booking", "checkin", "occupancy"), ("suite", "breakfast")),
    "Energy": (("meter", "kwh", "tariff", "grid", "outage"), ("solar", "wind", "hydro")),
    "Insurance": (("policy", "premium", "claim", "insured", "deductible"), ("liability", "collision")),
    "Support": (("ticket", "agent", "resolution", "sla", "escalation"), ("resolved", "reopened")),
    "Sales": (("order", "customer", "invoice", "deal", "quantity", "salesperson"), ("prospect", "won", "quoted")),
    "Telecom": (("subscriber", "msisdn", "roaming", "handset", "sim"), ("prepaid", "postpaid")),
    "Real estate": (("property", "rent", "lease", "tenant", "sqft"), ("apartment", "duplex")),
}
#: A domain needs two column names, or as much evidence from values. A name counts as two values.
LEAST_EVIDENCE = 4


def _value_words(cells: DataFrame) -> DataFrame:
    """Distinct words of the short values without digits, per dataset."""
    short = cells.where((F.length("raw_value") <= 40) & ~F.col("raw_value").rlike("[0-9]"))
    words = F.filter(F.split(F.lower("raw_value"), r"[^\p{L}]+"), lambda w: w != "")
    return short.select("dataset_id", F.explode(words).alias("word")).distinct()


def tag_domains(datasets: DataFrame, columns: DataFrame, cells: DataFrame) -> DataFrame:
    """``dataset_id``, ``domain``, ``score`` and ``confidence`` of every dataset.

    The score adds up the distinct domain words among the column names and the values. The confidence is the
    lead of the best domain over the second best, as a share of the best score and one (so it grows with the evidence).
    """
    known = datasets.sparkSession.createDataFrame(
        [(d, w, n) for d, (names, values) in DOMAIN_WORDS.items() for words, n in ((names, 2), (values, 1)) for w in words],
        "domain string, word string, weight int")
    named = columns.select("dataset_id", F.explode(up.name_tokens(F.trim("column_name"))).alias("word")).distinct()
    said = named.withColumn("weight", F.lit(2)).unionByName(_value_words(cells).withColumn("weight", F.lit(1)))
    scores = said.join(F.broadcast(known), ["word", "weight"]).groupBy("dataset_id", "domain").agg(F.sum("weight").alias("score"))
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "domain")))
    best = scores.groupBy("dataset_id").agg(ranked.alias("ranked")).select(
        "dataset_id", F.get("ranked", F.lit(0))["domain"].alias("best"), (-F.get("ranked", F.lit(0))["minus"]).alias("score"),
        F.coalesce(-F.get("ranked", F.lit(1))["minus"], F.lit(0)).alias("second"))
    enough = F.col("score") >= LEAST_EVIDENCE
    return datasets.select("dataset_id").join(best, "dataset_id", "left").select(
        "dataset_id", F.when(enough, F.col("best")).otherwise("Generic").alias("domain"),
        F.coalesce("score", F.lit(0)).cast("double").alias("score"),
        F.when(enough, (F.col("score") - F.col("second")) / (F.col("score") + 1)).otherwise(0.0).alias("confidence"))


def classify_dataset_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Business domain of every upload from its column names and values, with the evidence's strength."""
    files, lines, classified, columns = _upload_stages(spark, base_dir)
    tags = tag_domains(files, columns, up.cells(classified, columns).where(F.col("raw_value").isNotNull()))
    return files.select("dataset_id", "file_name").join(tags, "dataset_id")


#: Currency that a word of a column name states.
CURRENCY_NAMES = {"inr": "INR", "rupee": "INR", "rupees": "INR", "usd": "USD", "dollar": "USD", "dollars": "USD"}
#: Currency of a country that a whole value names.
COUNTRY_CURRENCIES = {"in": "INR", "ind": "INR", "india": "INR", "us": "USD", "usa": "USD", "united states": "USD"}


def tag_currency(datasets: DataFrame, columns: DataFrame, cells: DataFrame) -> DataFrame:
    """``dataset_id``, ``currency`` (INR or USD) and ``evidence`` of every dataset.

    A column name that states a currency decides; else the country that most values name; else the more
    frequent of the signs in front of amounts; else it is USD. Equal counts decide nothing.
    """
    def looked_up(word: Column, table: dict[str, str]) -> Column:
        return F.create_map(*(F.lit(x) for pair in table.items() for x in pair))[word]

    signs = F.when(F.col("raw_value").contains("₹"), "INR").when(F.col("raw_value").contains("$"), "USD")
    stated = F.transform(up.name_tokens(F.trim("column_name")), lambda w: looked_up(w, CURRENCY_NAMES))
    votes = (columns.select("dataset_id", F.lit(0).alias("kind"), F.explode(stated).alias("currency"))
             .unionByName(cells.select("dataset_id", F.lit(1).alias("kind"), looked_up(
                 F.lower(F.trim("raw_value")), COUNTRY_CURRENCIES).alias("currency")))
             .unionByName(cells.select("dataset_id", F.lit(2).alias("kind"), signs.alias("currency"))))
    lead = F.count_if(F.col("currency") == "INR") - F.count_if(F.col("currency") == "USD")
    decided = (votes.where(F.col("currency").isNotNull()).groupBy("dataset_id", "kind").agg(lead.alias("lead")).where("lead <> 0")
               .groupBy("dataset_id").agg(F.min(F.struct("kind", "lead")).alias("first")))
    said = F.get(F.array(F.lit("column name"), F.lit("country values"), F.lit("amount signs")), F.col("first.kind"))
    return datasets.select("dataset_id").join(decided, "dataset_id", "left").select(
        "dataset_id", F.when(F.col("first.lead") > 0, "INR").otherwise("USD").alias("currency"),
        F.coalesce(said, F.lit("default")).alias("evidence"))


def detect_currency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the amounts of every upload are in rupees or dollars, and what says so."""
    files, lines, classified, columns = _upload_stages(spark, base_dir)
    return tag_currency(files, columns, up.cells(classified, columns).where(F.col("raw_value").isNotNull()))


def upload_profile_report(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """On upload: ingest, profile, classify, score quality and compute the KPIs of every dataset.

    Returns a row per dataset: format, quality figures, columns of each kind, domain, currency and ``kpis``, the
    count, total and mean of each numeric column by name. The typed cells (see ``ingest_uploaded_files``) and
    this report are written to ``output_dir``, by default a new shared folder.
    """
    output_dir = output_dir or result_folder(spark, "upload-profile")
    files, _, classified, columns = _upload_stages(spark, base_dir)
    columns = materialize(columns)
    parsed = materialize(up.cells(classified, columns))
    cells = up.typed_cells(parsed, materialize(up.column_kinds(parsed)))
    _write_ingested(files, classified, cells, output_dir)
    per_column = cells.groupBy("dataset_id", "position", "column_name", "kind").agg(
        F.count("num_value").alias("n"), F.sum("num_value").alias("total"), F.avg("num_value").alias("mean"))
    of_kind = lambda kind: F.count_if(F.col("kind") == kind)
    kpi = F.when(F.col("kind") == "numeric", F.struct(business_label(F.col("column_name")).alias("kpi"), "n", "total", "mean"))
    profile = per_column.groupBy("dataset_id").agg(
        of_kind("numeric").alias("numeric_columns"), of_kind("datetime").alias("datetime_columns"),
        of_kind("text").alias("text_columns"), F.array_sort(F.collect_list(kpi)).alias("kpis"))
    values = cells.where(F.col("raw_value").isNotNull())
    report = files.select("dataset_id", "file_format")
    for part in (_quality_of(files, classified, columns, parsed), profile,
                 tag_domains(files, columns, values).select("dataset_id", "domain", "confidence"),
                 tag_currency(files, columns, values).select("dataset_id", "currency")):
        report = report.join(part, "dataset_id", "left")
    report.write.mode("overwrite").parquet(os.path.join(output_dir, "report"))
    return spark.read.parquet(os.path.join(output_dir, "report"))


def _field_count_sql(line: str) -> str:
    """Number of fields of a delimited line (quoted separators do not split), DuckDB dialect."""
    pats = {",": '[,]("(?:[^"]|"")*"|[^,]*)', ";": '[;]("(?:[^"]|"")*"|[^;]*)',
            "\t": '[\\t]("(?:[^"]|"")*"|[^\\t]*)', "|": '[|]("(?:[^"]|"")*"|[^|]*)'}
    cases = " ".join(f"WHEN delimiter = {('chr(9)' if s == chr(9) else repr(s))} THEN "
                     f"len(regexp_extract_all(delimiter || {line}, '{p}', 1))" for s, p in pats.items())
    return f"CASE {cases} END"


_SNIFF_CTE = """
WITH h AS (SELECT l.dataset_id, ltrim(l.line, chr(65279)) AS hl FROM upload_lines l JOIN upload_files f USING (dataset_id)
           WHERE l.line_no = 1 AND f.file_format IN ('csv', 'tsv', 'txt')),
c AS (SELECT dataset_id, hl, length(hl) - length(replace(hl, ',', '')) AS c0, length(hl) - length(replace(hl, ';', '')) AS c1,
             length(hl) - length(replace(hl, chr(9), '')) AS c2, length(hl) - length(replace(hl, '|', '')) AS c3 FROM h),
s0 AS (SELECT dataset_id, hl, CASE WHEN greatest(c0, c1, c2, c3) = 0 THEN ',' WHEN c0 = greatest(c0, c1, c2, c3) THEN ','
                                   WHEN c1 = greatest(c0, c1, c2, c3) THEN ';' WHEN c2 = greatest(c0, c1, c2, c3) THEN chr(9)
                                   ELSE '|' END AS delimiter FROM c),
s AS (SELECT dataset_id, delimiter, CAST(""" + _field_count_sql("hl") + """ AS INTEGER) AS header_fields FROM s0)"""

SNIFF_UPLOAD_DELIMITER_SQL = _SNIFF_CTE + "\nSELECT dataset_id, delimiter, header_fields FROM s"

AUDIT_MALFORMED_LINES_SQL = _SNIFF_CTE + """
, l AS (SELECT l.dataset_id, l.line_no, l.line, f.file_format, s.delimiter, s.header_fields
        FROM upload_lines l JOIN upload_files f USING (dataset_id) LEFT JOIN s USING (dataset_id)),
st AS (SELECT dataset_id, line_no,
              CASE WHEN file_format <> 'json' AND line_no = 1 THEN 'header'
                   WHEN trim(line) = '' THEN 'blank'
                   WHEN file_format = 'json' THEN
                        CASE WHEN starts_with(trim(line), '{') AND ends_with(trim(line), '}') AND coalesce(json_valid(line), false)
                                  AND json_type(line) = 'OBJECT' THEN 'good' ELSE 'malformed' END
                   WHEN """ + _field_count_sql("line") + """ = header_fields THEN 'good' ELSE 'malformed' END AS status
       FROM l),
g AS (SELECT dataset_id, count(*) FILTER (WHERE status = 'good') AS good, count(*) FILTER (WHERE status = 'malformed') AS malformed,
             count(*) FILTER (WHERE status = 'blank') AS blank, min(line_no) FILTER (WHERE status = 'malformed') AS first_bad
      FROM st GROUP BY 1)
SELECT f.dataset_id, f.file_format, coalesce(good, 0) + coalesce(malformed, 0) AS records, coalesce(good, 0) AS good,
       coalesce(malformed, 0) AS malformed, coalesce(blank, 0) AS blank, first_bad AS first_malformed_line
FROM upload_files f LEFT JOIN g USING (dataset_id)"""

READ_JSON_UPLOADS_SQL = """
WITH r AS (SELECT l.dataset_id, l.line_no, l.line FROM upload_lines l JOIN upload_files f USING (dataset_id)
           WHERE f.file_format = 'json' AND trim(l.line) <> '' AND starts_with(trim(l.line), '{')
             AND ends_with(trim(l.line), '}') AND coalesce(json_valid(l.line), false) AND json_type(l.line) = 'OBJECT'),
k AS (SELECT dataset_id, line_no, line, unnest(json_keys(line)) AS json_key FROM r)
SELECT dataset_id, line_no, json_key, json_extract_string(line, '$."' || json_key || '"') AS value FROM k"""


def _fields_sql(line: str) -> str:
    """List of unquoted fields of a delimited line, DuckDB dialect."""
    pats = {",": '[,]("(?:[^"]|"")*"|[^,]*)', ";": '[;]("(?:[^"]|"")*"|[^;]*)',
            "\t": '[\\t]("(?:[^"]|"")*"|[^\\t]*)', "|": '[|]("(?:[^"]|"")*"|[^|]*)'}
    cases = " ".join(f"WHEN delimiter = {('chr(9)' if s == chr(9) else repr(s))} THEN "
                     f"regexp_extract_all(delimiter || {line}, '{p}', 1)" for s, p in pats.items())
    return (f"list_transform(CASE {cases} END, lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '\"') AND ends_with(x, '\"') "
            f"THEN replace(substring(x, 2, length(x) - 2), '\"\"', '\"') ELSE x END)")


_NUM_SQL = """CASE WHEN regexp_full_match(
    CASE WHEN ends_with(regexp_replace(CASE WHEN {t} LIKE '(%)' AND length({t}) >= 2 THEN substring({t}, 2, length({t}) - 2) ELSE {t} END, '[$€£¥, ]', '', 'g'), '%')
         THEN regexp_replace(regexp_replace(CASE WHEN {t} LIKE '(%)' AND length({t}) >= 2 THEN substring({t}, 2, length({t}) - 2) ELSE {t} END, '[$€£¥, ]', '', 'g'), '%$', '')
         ELSE regexp_replace(CASE WHEN {t} LIKE '(%)' AND length({t}) >= 2 THEN substring({t}, 2, length({t}) - 2) ELSE {t} END, '[$€£¥, ]', '', 'g') END,
    '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
  THEN CAST(CASE WHEN ends_with(regexp_replace(CASE WHEN {t} LIKE '(%)' AND length({t}) >= 2 THEN substring({t}, 2, length({t}) - 2) ELSE {t} END, '[$€£¥, ]', '', 'g'), '%')
         THEN regexp_replace(regexp_replace(CASE WHEN {t} LIKE '(%)' AND length({t}) >= 2 THEN substring({t}, 2, length({t}) - 2) ELSE {t} END, '[$€£¥, ]', '', 'g'), '%$', '')
         ELSE regexp_replace(CASE WHEN {t} LIKE '(%)' AND length({t}) >= 2 THEN substring({t}, 2, length({t}) - 2) ELSE {t} END, '[$€£¥, ]', '', 'g') END AS DOUBLE)
       / CASE WHEN ends_with(regexp_replace(CASE WHEN {t} LIKE '(%)' AND length({t}) >= 2 THEN substring({t}, 2, length({t}) - 2) ELSE {t} END, '[$€£¥, ]', '', 'g'), '%') THEN 100.0 ELSE 1.0 END
       * CASE WHEN {t} LIKE '(%)' AND length({t}) >= 2 THEN -1 ELSE 1 END END"""


def business_number_sql(text: str) -> str:
    return _NUM_SQL.replace("{t}", f"trim({text})")


def datetime_sql(text: str) -> str:
    return f"try_strptime(trim({text}), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y', '%d %b %Y'])"


_MISSING_SQL = "(trim({t}) IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'NaN', 'nan', 'None'))"

_CELLS_CTE = AUDIT_MALFORMED_LINES_SQL.split("\nSELECT f.dataset_id, f.file_format, coalesce(good, 0)")[0] + """
, hdr AS (SELECT s0.dataset_id, s0.delimiter, """ + _fields_sql("s0.hl") + """ AS fields FROM s0),
hcols AS (SELECT dataset_id, unnest(fields) AS name, generate_subscripts(fields, 1) AS position FROM hdr),
gl AS (SELECT l.dataset_id, l.line_no, l.line, l.file_format, l.delimiter FROM l JOIN st USING (dataset_id, line_no)
       WHERE st.status = 'good'),
dcells AS (SELECT dataset_id, line_no, unnest(flds) AS text, generate_subscripts(flds, 1) AS position
           FROM (SELECT dataset_id, line_no, """ + _fields_sql("line") + """ AS flds FROM gl WHERE file_format <> 'json')),
jk AS (SELECT dataset_id, line_no, line, unnest(json_keys(line)) AS k, generate_subscripts(json_keys(line), 1) AS idx
       FROM gl WHERE file_format = 'json'),
jpos AS (SELECT dataset_id, k, row_number() OVER (PARTITION BY dataset_id ORDER BY min(line_no * 1000000 + idx)) AS position
         FROM jk GROUP BY dataset_id, k),
cols AS (SELECT dataset_id, CAST(position AS INTEGER) AS position, trim(name) AS column_name FROM hcols
         UNION ALL SELECT dataset_id, CAST(position AS INTEGER), k FROM jpos),
cells0 AS (SELECT d.dataset_id, d.line_no, CAST(d.position AS INTEGER) AS position, c.column_name, d.text FROM dcells d
           LEFT JOIN cols c ON c.dataset_id = d.dataset_id AND c.position = d.position
           UNION ALL
           SELECT jk.dataset_id, jk.line_no, CAST(jpos.position AS INTEGER), jk.k, json_extract_string(jk.line, '$."' || jk.k || '"')
           FROM jk JOIN jpos USING (dataset_id, k)),
cells AS (SELECT dataset_id, line_no, position, column_name,
                 CASE WHEN text IS NULL OR """ + _MISSING_SQL.replace("{t}", "text") + """ THEN NULL ELSE text END AS raw_value
          FROM cells0),
parsed AS (SELECT *, """ + business_number_sql("raw_value") + """ AS num, """ + datetime_sql("raw_value") + """ AS ts FROM cells),
kinds AS (SELECT dataset_id, position, any_value(column_name) AS column_name, count(raw_value) AS non_null,
                 CASE WHEN count(raw_value) > 0 THEN count(num) / count(raw_value) END AS numeric_share,
                 CASE WHEN count(raw_value) > 0 THEN count(ts) / count(raw_value) END AS date_share
          FROM parsed GROUP BY 1, 2)"""

PROMOTE_COLUMN_TYPES_SQL = _CELLS_CTE + """
SELECT dataset_id, position, column_name, non_null, numeric_share, date_share,
       CASE WHEN numeric_share >= 0.8 THEN 'numeric' WHEN date_share >= 0.8 THEN 'datetime' ELSE 'text' END AS kind
FROM kinds"""

CLEANSE_NUMERIC_STRINGS_SQL = _CELLS_CTE + """
SELECT raw_value, """ + business_number_sql("raw_value") + """ AS num_value, count(*) AS occurrences
FROM cells WHERE raw_value IS NOT NULL GROUP BY raw_value"""

INGEST_UPLOADED_FILES_SQL = _CELLS_CTE + """
, k AS (SELECT dataset_id, position,
               CASE WHEN numeric_share >= 0.8 THEN 'numeric' WHEN date_share >= 0.8 THEN 'datetime' ELSE 'text' END AS kind
        FROM kinds)
SELECT p.dataset_id, p.line_no, p.position, p.column_name, p.raw_value,
       CASE WHEN k.kind = 'numeric' THEN p.num END AS num_value, CASE WHEN k.kind = 'datetime' THEN p.ts END AS ts_value,
       coalesce(k.kind, 'text') AS kind
FROM parsed p LEFT JOIN k USING (dataset_id, position)"""

UPLOAD_COLUMN_CATALOG_SQL = _CELLS_CTE + """
SELECT dataset_id, position, column_name,
       list_filter(string_split_regex(lower(regexp_replace(column_name, '([a-z])([A-Z])', '\\1 \\2', 'g')), '[ _\\-]+'),
                   lambda t: t <> '') AS tokens
FROM cols"""

PREVIEW_ROWS_SQL = _CELLS_CTE + """
, firstn AS (SELECT dataset_id, line_no FROM st WHERE status = 'good'
             QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY line_no) <= 20)
SELECT c.dataset_id, c.line_no, c.position, coalesce(trim(c.raw_value), '') AS value
FROM cells c JOIN firstn USING (dataset_id, line_no)"""

UPLOAD_QUALITY_SUMMARY_SQL = _CELLS_CTE + """
, w AS (SELECT dataset_id, count(*) AS ncols FROM cols GROUP BY 1),
pres AS (SELECT dataset_id, count(raw_value) AS present FROM cells GROUP BY 1),
recs AS (SELECT dataset_id, line_no, string_agg(coalesce(text, '<null>'), chr(31) ORDER BY position) AS t FROM cells0 GROUP BY 1, 2),
d AS (SELECT dataset_id, count(*) - count(DISTINCT t) AS dups FROM recs GROUP BY 1)
SELECT f.dataset_id, coalesce(g.good, 0) AS records, CAST(coalesce(w.ncols, 0) AS INTEGER) AS columns,
       CASE WHEN coalesce(g.good, 0) * coalesce(w.ncols, 0) > 0 THEN 100.0 * coalesce(present, 0) / (g.good * w.ncols) END AS completeness,
       coalesce(dups, 0) AS duplicate_records,
       CASE WHEN coalesce(g.good, 0) > 0 THEN 100.0 * (1 - coalesce(dups, 0) / g.good) END AS uniqueness,
       CASE WHEN coalesce(g.good, 0) + coalesce(g.malformed, 0) > 0
            THEN 100.0 * coalesce(g.malformed, 0) / (coalesce(g.good, 0) + coalesce(g.malformed, 0)) END AS malformed_pct
FROM upload_files f LEFT JOIN g USING (dataset_id) LEFT JOIN w USING (dataset_id) LEFT JOIN pres USING (dataset_id)
LEFT JOIN d USING (dataset_id)"""

DATASET_CATALOG_UPSERT_SQL = _CELLS_CTE + """
, w AS (SELECT dataset_id, count(*) AS ncols FROM cols GROUP BY 1)
SELECT f.dataset_id, f.user_id, f.file_name AS name, coalesce(g.good, 0) AS row_count,
       CAST(coalesce(w.ncols, 0) AS INTEGER) AS column_count, f.uploaded_at AS created_at
FROM upload_files f LEFT JOIN g USING (dataset_id) LEFT JOIN w USING (dataset_id)"""
