"""From raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes the documents that the step before left, as rows with the
columns of the ``documents`` table, and returns those it keeps; the last returns the packed sequences.
``run`` writes what each step returns as Parquet and reads it again for the next, so a lost machine costs
one step at most and no step plans the work of those before it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm.decontamination import find_benchmark_windows
from ledgerscope.llm.importance_sampling import resample_by_importance, wanted_labels
from ledgerscope.llm.jaccard_groups import jaccard_groups
from ledgerscope.llm.line_spread import remove_boilerplate
from ledgerscope.llm.packing import pack_documents
from ledgerscope.session import ensure_checkpoint_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that resampling towards the labelled good ones keeps; toxic and junk texts go."""
    return resample_by_importance(docs, wanted_labels(spark, folder)).select(docs.columns)


def remove_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that ten or more sources share; every document stays."""
    cleaned = remove_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group that shares 80 % of its five-word shingles."""
    groups = jaccard_groups(docs, n_words=5, percent=80)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept"]), "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no ten-word passage of a benchmark item."""
    items = spark.read.parquet(os.path.join(folder, "benchmark.parquet"))
    leaks = find_benchmark_windows(docs, items).where("n_hit > 0").select(F.col("doc_id").alias("leak")).distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["leak"]), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """What is left in sequences of 2048 tokens."""
    return pack_documents(docs, "doc_id", "text", os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_boilerplate_lines),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    written = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{written}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
