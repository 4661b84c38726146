"""Chat and upload engagement jobs: intent tags and counts, double submissions, user activity and
per-dataset engagement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerscope.functions.intents import DEFAULT_INTENT, GREETING_PREFIXES, INTENT_RULES, intent_of
from ledgerscope.sources.tables import read_table


def chat_intent_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Analytic intent of every chat question by ordered keyword rules."""
    chat = read_table(spark, base_dir, "chat_logs")
    return chat.select("log_id", intent_of(F.col("message")).alias("intent"))


def intent_counts(chat: DataFrame) -> DataFrame:
    tagged = chat.select(F.to_date("created_at").alias("day"), intent_of(F.col("message")).alias("intent"),
                         "user_id", "dataset_id")
    return tagged.groupBy("day", "intent").agg(F.count(F.lit(1)).alias("questions"),
                                               F.count_distinct("user_id").alias("users"),
                                               F.count_distinct("dataset_id").alias("datasets"))


def chat_intent_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily counts of chat questions per intent with distinct askers and datasets."""
    return intent_counts(read_table(spark, base_dir, "chat_logs"))


def dedupe_chat_submissions(spark: SparkSession, base_dir: str, seconds: int = 10) -> DataFrame:
    """Mark questions that repeat the same user's identical question about the same dataset sent at most
    ``seconds`` earlier; chains of repeats point to the first question of the chain."""
    chat = read_table(spark, base_dir, "chat_logs").select("log_id", "user_id", "dataset_id", "message", "created_at")
    w = Window.partitionBy("user_id", "dataset_id", "message").orderBy("created_at", "log_id")
    prev = F.lag("created_at").over(w)
    rep = F.coalesce(prev >= F.col("created_at") - F.expr(f"INTERVAL {int(seconds)} SECONDS"), F.lit(False))
    marked = chat.withColumn("is_repeat", rep)
    first = F.last(F.when(~F.col("is_repeat"), F.col("log_id")), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, 0))
    return marked.select("log_id", "is_repeat", first.alias("first_log_id"))


DEDUPE_CHAT_SUBMISSIONS_SQL = """
WITH t AS (SELECT log_id, user_id, dataset_id, message, created_at,
                  coalesce(lag(created_at) OVER w >= created_at - INTERVAL 10 SECOND, false) AS is_repeat
           FROM chat_logs WINDOW w AS (PARTITION BY user_id, dataset_id, message ORDER BY created_at, log_id))
SELECT log_id, is_repeat,
       last_value(CASE WHEN NOT is_repeat THEN log_id END IGNORE NULLS) OVER (
           PARTITION BY user_id, dataset_id, message ORDER BY created_at, log_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS first_log_id
FROM t"""


def user_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: uploads, upload volume, questions asked, datasets asked about and activity span."""
    up = read_table(spark, base_dir, "upload_files").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("uploads"), F.sum("size_bytes").alias("upload_bytes"),
        F.min("uploaded_at").alias("_uf"), F.max("uploaded_at").alias("_ul"))
    ch = read_table(spark, base_dir, "chat_logs").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("questions"), F.count_distinct("dataset_id").alias("datasets_asked"),
        F.min("created_at").alias("_cf"), F.max("created_at").alias("_cl"))
    j = up.join(ch, "user_id", "full")
    return j.select("user_id", F.coalesce("uploads", F.lit(0)).cast("long").alias("uploads"),
                    F.coalesce("upload_bytes", F.lit(0)).cast("long").alias("upload_bytes"),
                    F.coalesce("questions", F.lit(0)).cast("long").alias("questions"),
                    F.coalesce("datasets_asked", F.lit(0)).cast("long").alias("datasets_asked"),
                    F.least("_uf", "_cf").alias("first_seen"), F.greatest("_ul", "_cl").alias("last_seen"))


USER_ACTIVITY_SUMMARY_SQL = """
WITH u AS (SELECT user_id, count(*) AS uploads, sum(size_bytes) AS upload_bytes, min(uploaded_at) AS uf, max(uploaded_at) AS ul
           FROM upload_files GROUP BY 1),
c AS (SELECT user_id, count(*) AS questions, count(DISTINCT dataset_id) AS datasets_asked, min(created_at) AS cf,
             max(created_at) AS cl FROM chat_logs GROUP BY 1)
SELECT coalesce(u.user_id, c.user_id) AS user_id, coalesce(uploads, 0) AS uploads,
       CAST(coalesce(upload_bytes, 0) AS BIGINT) AS upload_bytes, coalesce(questions, 0) AS questions,
       coalesce(datasets_asked, 0) AS datasets_asked, least(uf, cf) AS first_seen, greatest(ul, cl) AS last_seen
FROM u FULL OUTER JOIN c ON u.user_id = c.user_id"""


def dataset_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per uploaded dataset: lines, questions, distinct askers, most common intent and last question."""
    files = read_table(spark, base_dir, "upload_files").select("dataset_id", "file_format")
    lines = read_table(spark, base_dir, "upload_lines").groupBy("dataset_id").agg(F.count(F.lit(1)).alias("lines"))
    chat = (read_table(spark, base_dir, "chat_logs").where(F.col("dataset_id").isNotNull())
            .select("dataset_id", "user_id", "created_at", intent_of(F.col("message")).alias("intent")))
    q = chat.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("questions"), F.count_distinct("user_id").alias("askers"),
                                       F.max("created_at").alias("last_question"))
    per_intent = chat.groupBy("dataset_id", "intent").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("dataset_id").orderBy(F.desc("_c"), "intent")
    top = per_intent.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(
        "dataset_id", F.col("intent").alias("top_intent"))
    j = files.join(lines, "dataset_id", "left").join(q, "dataset_id", "left").join(top, "dataset_id", "left")
    return j.select("dataset_id", "file_format", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
                    F.coalesce("questions", F.lit(0)).cast("long").alias("questions"),
                    F.coalesce("askers", F.lit(0)).cast("long").alias("askers"), "top_intent", "last_question")


def _intent_case_sql(col: str) -> str:
    q = f"lower(trim({col}))"
    parts = ["CASE WHEN " + " OR ".join(f"starts_with({q}, '{p}')" for p in GREETING_PREFIXES) + " THEN 'Greeting'"]
    for name, words in INTENT_RULES:
        parts.append(" WHEN " + " OR ".join(f"contains({q}, '{w}')" for w in words) + f" THEN '{name}'")
    return "".join(parts) + f" ELSE '{DEFAULT_INTENT}' END"


CHAT_INTENT_TAGS_SQL = f"SELECT log_id, {_intent_case_sql('message')} AS intent FROM chat_logs"

CHAT_INTENT_COUNTS_SQL = f"""
SELECT CAST(created_at AS DATE) AS day, {_intent_case_sql('message')} AS intent, count(*) AS questions,
       count(DISTINCT user_id) AS users, count(DISTINCT dataset_id) AS datasets
FROM chat_logs GROUP BY 1, 2"""

DATASET_ENGAGEMENT_SQL = f"""
WITH c AS (SELECT dataset_id, user_id, created_at, {_intent_case_sql('message')} AS intent FROM chat_logs WHERE dataset_id IS NOT NULL),
q AS (SELECT dataset_id, count(*) AS questions, count(DISTINCT user_id) AS askers, max(created_at) AS last_question FROM c GROUP BY 1),
ti AS (SELECT dataset_id, intent FROM (SELECT dataset_id, intent, count(*) AS n FROM c GROUP BY 1, 2)
       QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY n DESC, intent) = 1),
l AS (SELECT dataset_id, count(*) AS lines FROM upload_lines GROUP BY 1)
SELECT f.dataset_id, f.file_format, coalesce(lines, 0) AS lines, coalesce(questions, 0) AS questions,
       coalesce(askers, 0) AS askers, ti.intent AS top_intent, last_question
FROM upload_files f LEFT JOIN l USING (dataset_id) LEFT JOIN q USING (dataset_id) LEFT JOIN ti USING (dataset_id)"""
