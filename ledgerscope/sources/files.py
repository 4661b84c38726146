"""Reading uploaded files from storage with Spark's own readers.

Delimited text is read by the CSV reader with every column as text, the separator sniffed from the
first line when not given, the caller's encoding, and malformed records (too many or too few fields)
split off through the corrupt-record column instead of failing the job (the parsed rows are
checkpointed once, since Spark re-parses the files for every query that touches that column). JSON-lines and parquet files go
through their readers. Typing and cleansing of the text columns is ``operators.cleansing``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerscope.operators.ranks import materialize

SEPARATORS = (",", ";", "\t", "|")
CORRUPT = "_corrupt_record"

# Windows-1252 characters of bytes 0x80–0x9F (the bytes where it differs from ISO-8859-1), in byte order;
# files declared cp1252 are decoded as ISO-8859-1 and these code points translated.
CP1252_BYTES = "\x80\x82\x83\x84\x85\x86\x87\x88\x89\x8a\x8b\x8c\x8e\x91\x92\x93\x94\x95\x96\x97\x98\x99\x9a\x9b\x9c\x9e\x9f"
CP1252_CHARS = "€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ"

# Declared encodings → the charset given to Spark's reader.
CHARSETS = {"utf-8": "utf-8", "utf8": "utf-8", "utf-8-sig": "utf-8", "latin1": "iso-8859-1", "latin-1": "iso-8859-1",
            "iso-8859-1": "iso-8859-1", "cp1252": "iso-8859-1", "windows-1252": "iso-8859-1", "utf-16": "utf-16"}


def _fix_cp1252(df: DataFrame, encoding: str) -> DataFrame:
    if encoding.lower() not in ("cp1252", "windows-1252"):
        return df
    return df.select(*[F.translate(F.col(f.name), CP1252_BYTES, CP1252_CHARS).alias(f.name)
                       if isinstance(f.dataType, StringType) else F.col(f.name) for f in df.schema.fields])


def sniff_delimiter(spark: SparkSession, path: str) -> str:
    """The separator occurring most often in the first line (ties in the order , ; tab |; none → ',')."""
    first = spark.read.text(path).limit(1)
    line = F.regexp_replace(F.col("value"), "^﻿", "")
    row = first.select(*[(F.length(line) - F.length(F.regexp_replace(line, "\\" + s if s in "|" else s, "")))
                         .alias(f"c{i}") for i, s in enumerate(SEPARATORS)]).collect()
    if not row:
        return ","
    counts = [row[0][f"c{i}"] for i in range(len(SEPARATORS))]
    best = max(range(len(SEPARATORS)), key=lambda i: (counts[i], -i))
    return SEPARATORS[best] if counts[best] > 0 else ","


def read_delimited(spark: SparkSession, path: str, sep: str | None = None, encoding: str = "utf-8",
                   header: bool = True, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """(records, malformed) of delimited files: all columns as text; ``malformed`` holds the raw text of
    records whose field count differs from the header's. ``strict`` fails on the first malformed record."""
    sep = sep or sniff_delimiter(spark, path)
    charset = CHARSETS.get(encoding.lower(), encoding)
    base = (spark.read.option("header", header).option("sep", sep).option("encoding", charset)
            .option("quote", '"').option("escape", '"'))
    names = base.csv(path).columns
    names = [n.lstrip("\ufeff") for n in names]
    schema = StructType([StructField(n, StringType()) for n in names] + [StructField(CORRUPT, StringType())])
    rows = materialize(base.option("mode", "FAILFAST" if strict else "PERMISSIVE")
                       .option("columnNameOfCorruptRecord", CORRUPT).schema(schema).csv(path))
    good = _fix_cp1252(rows.where(F.col(CORRUPT).isNull()).drop(CORRUPT), encoding)
    bad = _fix_cp1252(rows.where(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("record")), encoding)
    return good, bad


def read_json_records(spark: SparkSession, path: str, multiline: bool = False) -> tuple[DataFrame, DataFrame]:
    """(records, malformed) of JSON files: one object per line (or one array document with
    ``multiline``); values are kept as text so that the cleansing step decides their types."""
    raw = (spark.read.option("multiLine", multiline).option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", CORRUPT).option("primitivesAsString", True).json(path))
    if CORRUPT not in raw.columns:
        return raw, spark.createDataFrame([], "record string")
    raw = materialize(raw)
    good = raw.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    bad = raw.where(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("record"))
    return good, bad


def read_upload(spark: SparkSession, path: str, file_format: str, encoding: str = "utf-8") -> tuple[DataFrame, DataFrame]:
    """Dispatch on the declared format: csv / txt (sniffed separator), tsv, json, parquet."""
    fmt = file_format.lower()
    if fmt == "parquet":
        return spark.read.parquet(path), spark.createDataFrame([], "record string")
    if fmt == "json":
        return read_json_records(spark, path)
    if fmt == "tsv":
        return read_delimited(spark, path, sep="\t", encoding=encoding)
    return read_delimited(spark, path, encoding=encoding)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a typed table as parquet, partitioned by the given columns."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
