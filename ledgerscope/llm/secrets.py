"""Secret scan with corpus-wide ownership of every candidate value.

Patterns find candidate credentials. A pattern alone can't tell a live key from the sample key of a manual,
but the corpus can: a sample is copied into the texts of many owners, a live key stays with its owner. Every
candidate value is therefore counted over distinct owners and repositories. A value that only few owners
have is live-looking, and wherever such a value stands without its keyword, that place is reported too.

Everything runs in built-in functions: positions come from the lengths of the gaps and the matches.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.operators.ranks import materialize

#: Kind, pattern, group that holds the value, least characters of that group.
PATTERNS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
#: What may be a credential that stands without a keyword: whole runs, runs between equals signs (the value of a URL's
#: parameter), and runs between slashes or dots (a part of a path). Padding at the end belongs to a run.
#: Only runs with a digit are read on; looking for it from a run's start alone keeps long runs cheap.
BARE = (r"(?<![A-Za-z0-9+/_.=-])(?=[A-Za-z+/_.=-]*+[0-9])[A-Za-z0-9+/_=-]++(?:\.++[A-Za-z0-9+/_=-]++)*+",
        r"(?<![A-Za-z0-9+/_.-])(?=[A-Za-z+/_.-]*+[0-9])[A-Za-z0-9+/_-]++(?:\.++[A-Za-z0-9+/_-]++)*+=*",
        r"(?<![A-Za-z0-9+_-])(?=[A-Za-z+_-]*+[0-9])[A-Za-z0-9+_-]++=*")
LEAST_BARE = 12


def _matches(text: Column, kind_no: int, pattern: str, group: int, least: int) -> Column:
    """Array of (start, kind_no, end, value) of the matches of ``pattern`` whose value is long enough."""
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    found = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    span = "struct<start:int,kind_no:int,end:int,value:string>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        end = begin + F.coalesce(F.length(x["whole"]), F.lit(0))
        one = F.struct(begin.alias("start"), F.lit(kind_no).alias("kind_no"), end.alias("end"), x["value"].alias("value"))
        long_enough = F.coalesce(F.length(x["value"]) >= least, F.lit(False))
        return F.struct(end.alias("at"), F.when(long_enough, F.concat(state["spans"], F.array(one)))
                        .otherwise(state["spans"]).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(found, start, step, lambda s: s["spans"])).otherwise(
        F.array().cast(f"array<{span}>"))


def _value_hash(value: Column) -> Column:
    """Hash of a value without dots around it, such as the full stop of its sentence."""
    return F.xxhash64(F.btrim(value, F.lit(".")))


def _joined(spans: Column) -> Column:
    kinds = F.array(*(F.lit(p[0]) for p in (*PATTERNS, ("value",))))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", kinds[s["kind_no"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, doc_id: str, text: str, owner: Column, repository: Column,
                 max_owners: int = 1) -> DataFrame:
    """Spans of candidate credentials in every text, with how widely their values are spread.

    Returns for each row of ``docs``: ``doc_id``; ``n_assign``, ``n_access``, ``n_hex`` (pattern matches);
    ``base`` (their spans as kind:start:end, in code points, by start); ``spans`` (those, and the bare
    occurrences of live-looking values); ``n_live`` and ``n_copied`` (distinct values in the text that at most
    ``max_owners`` owners have, and the others); ``max_repositories`` (the widest spread of a value in the
    text). A bare value is found as a whole run of its characters, after or before an equals sign, and between
    slashes or dots; one without a digit can't be told from a word and is reported only with its keyword. Repeated
    rows are each reported, and count as one owner. A null text is empty. Null owners count together as one owner, and null repositories as one.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    scanned = docs.select(
        F.monotonically_increasing_id().alias("row_no"), F.col(doc_id).alias("doc"),
        F.coalesce(owner.cast("string"), F.lit("")).alias("owner"),
        F.coalesce(repository.cast("string"), F.lit("")).alias("repository"),
        F.array_sort(F.concat(*(_matches(body, i, *p[1:]) for i, p in enumerate(PATTERNS)))).alias("base"),
        F.array_distinct(F.filter(F.concat(*(_matches(body, len(PATTERNS), p, 0, LEAST_BARE) for p in BARE)),
                                  lambda s: s["value"].rlike("[0-9]"))).alias("bare"))
    scanned = materialize(scanned)

    values = (scanned.where(F.size("base") > 0)
              .select("row_no", "owner", "repository", F.explode(F.array_distinct(F.transform(
                  "base", lambda s: _value_hash(s["value"])))).alias("value_hash")))
    spread = (values.groupBy("value_hash", "owner", "repository").agg(F.lit(1).alias("one"))
              .groupBy("value_hash").agg(F.count_distinct("owner").alias("owners"),
                                         F.count_distinct("repository").alias("repositories")))
    # A key computed anew makes Spark shuffle the small side too, so that it can split a hot value's rows.
    spread = spread.select(F.col("value_hash").bitwiseXOR(F.lit(0)).alias("known"), "owners", "repositories")
    live = spread.where(F.col("owners") <= max_owners).select("known")

    by_row = (values.join(spread, F.col("value_hash") == F.col("known")).groupBy("row_no")
              .agg(F.count_if(F.col("owners") <= max_owners).alias("n_live"),
                   F.count_if(F.col("owners") > max_owners).alias("n_copied"),
                   F.max("repositories").alias("max_repositories")))
    apart = F.filter("bare", lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    bare = (scanned.select("row_no", F.explode(apart).alias("span"))
            .select("row_no", "span", _value_hash(F.col("span.value")).alias("value_hash"))
            .join(live, F.col("value_hash") == F.col("known"))
            .groupBy("row_no").agg(F.collect_list("span").alias("added")))

    none = F.array().cast(scanned.schema["base"].dataType)
    count = lambda kind_no: F.size(F.filter("base", lambda s: s["kind_no"] == kind_no)).cast("long")
    return (scanned.drop("bare").join(by_row, "row_no", "left").join(bare, "row_no", "left").select(
        F.col("doc").alias(doc_id), *(count(i).alias(f"n_{p[0]}") for i, p in enumerate(PATTERNS)),
        _joined(F.col("base")).alias("base"),
        _joined(F.array_sort(F.concat("base", F.coalesce("added", none)))).alias("spans"),
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_live", "n_copied", "max_repositories"))))


def scan_documents_for_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credential spans of every document; a source is the owner, its part in one language a repository."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    found = find_secrets(docs, "doc_id", "text", F.col("source"), F.concat_ws("/", "source", "lang"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"),
                        "spans", "n_live", "n_copied", "max_repositories")
