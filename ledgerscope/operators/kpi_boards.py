"""KPI boards for any table: columns are assigned to indicators by how well their names fit.

A column fits an indicator if the words of one of the indicator's names are all in the column's name and the last word that
says what is measured is among them: "freight_cost_usd" fits "cost", "cost_centre" doesn't. The score is the share of the column's
words that are covered, less for names further down the indicator's list. Columns, indicators and scores are rows, so any
number of tables is assigned in one join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerscope.functions.kpi_catalogue import DOMAIN_KPIS, GOAL_KPIS, IDENTIFIERS, QUALIFIERS
from ledgerscope.functions.labels import business_label
from ledgerscope.sources.uploads import name_tokens

MAX_KPIS = 12
OVERVIEW = "Overview"
_KPI = ["priority", "kpi_name", "position", "column_name", "agg", "unit"]


def _words(name: Column) -> Column:
    """Lower-case words of a name, the plural's s cut off."""
    return F.transform(name_tokens(F.trim(name)), lambda w: F.regexp_replace(w, "(?<=..)s$", ""))


def _singular(words: tuple[str, ...]) -> Column:
    return F.transform(F.array(*map(F.lit, words)), lambda w: F.regexp_replace(w, "(?<=..)s$", ""))


def _catalogue(spark: SparkSession) -> DataFrame:
    """A row for each name of each indicator of each board."""
    boards = DOMAIN_KPIS | {f"goal: {goal}": kpis for goal, kpis in GOAL_KPIS.items()}
    rows = [(board, priority, name, agg, unit, rank, phrase) for board, kpis in boards.items()
            for priority, (name, agg, unit, phrases) in enumerate(kpis, 1) for rank, phrase in enumerate(phrases)]
    table = spark.createDataFrame(rows, "board string, priority int, kpi_name string, agg string, unit string, rank int, phrase string")
    return table.withColumn("phrase", _words(F.col("phrase")))


def assign_boards(columns: DataFrame, domains: DataFrame) -> DataFrame:
    """The indicators of every table's boards: one for its domain and one for each goal.

    ``columns`` has ``dataset_id``, ``position``, ``column_name`` and ``kind`` (numeric, datetime or text), ``domains`` has ``dataset_id`` and
    ``domain``. Returns ``dataset_id``, ``board``, ``priority``, ``kpi_name``, ``position``, ``column_name``, ``agg`` and ``unit``, at most
    ``MAX_KPIS`` to a board. A column is used once per board and aggregation, where it fits best. A goal for which no
    column fits gets the domain's indicators, and a domain without a catalogue or a fitting column an overview: the record
    count, and the total and mean of each measure.
    """
    named = columns.withColumn("words", _words(F.col("column_name")))
    named = named.withColumn("core", F.array_except("words", _singular(QUALIFIERS))).withColumn(
        "names_things", F.arrays_overlap("words", _singular(IDENTIFIERS)))
    measure = (F.col("kind") == "numeric") & ~F.col("names_things")
    by_head = named.withColumn("head", F.element_at(F.when(F.size("core") > 0, F.col("core")).otherwise(F.col("words")), -1))
    # The catalogue has a few hundred rows.
    phrases = F.broadcast(_catalogue(columns.sparkSession).withColumn("head", F.explode("phrase")))
    fits = (by_head.join(phrases, "head").where((F.size(F.array_except("phrase", "words")) == 0) & (measure | (F.col("agg") == "nunique")))
            .withColumn("score", F.size("phrase") / F.greatest(F.size("core"), F.size("phrase")) - 0.1 * F.col("rank")))
    goals = F.array(*(F.lit(f"goal: {goal}") for goal in GOAL_KPIS))
    wanted = domains.select("dataset_id", "domain", F.explode(F.concat(F.array("domain"), goals)).alias("board"))
    best = F.max_by(F.struct(*_KPI, "score"), F.struct("score", -F.col("position")))
    chosen = (fits.join(wanted, ["dataset_id", "board"]).groupBy("dataset_id", "board", "kpi_name").agg(best.alias("k"))
              .select("dataset_id", "board", "k.*"))
    once = (chosen.groupBy("dataset_id", "board", "position", "agg")
            .agg(F.max_by(F.struct("priority", "kpi_name", "column_name", "unit"), F.struct("score", -F.col("priority"))).alias("k"))
            .select("dataset_id", "board", "position", "agg", "k.*").select("dataset_id", "board", *_KPI))

    label = business_label(F.col("column_name"))
    entry = lambda kpi, agg: F.struct(kpi.alias("kpi_name"), F.lit(agg).alias("agg"))
    measures = named.where(measure).select("dataset_id", "position", "column_name", F.posexplode(F.array(
        entry(F.concat(F.lit("Total "), label), "sum"), entry(F.concat(F.lit("Average "), label), "mean"))).alias("i", "k"))
    overview = (domains.select("dataset_id", F.lit(0).alias("priority"), F.lit("Records").alias("kpi_name"), F.lit(None).cast("int").alias("position"),
                               F.lit(None).cast("string").alias("column_name"), F.lit("count").alias("agg"), F.lit("count").alias("unit"))
                .unionByName(measures.select("dataset_id", (2 * F.col("position") + F.col("i")).alias("priority"), "k.kpi_name", "position",
                                             "column_name", "k.agg", F.lit("number").alias("unit"))))
    filled = once.select("dataset_id", "board").distinct()
    of_domain = once.join(domains.select("dataset_id", F.col("domain").alias("board")), ["dataset_id", "board"])
    no_domain = domains.join(of_domain.select("dataset_id").distinct(), "dataset_id", "left_anti")
    standard = of_domain.drop("board").unionByName(overview.join(no_domain.select("dataset_id"), "dataset_id"))
    missing = wanted.join(filled, ["dataset_id", "board"], "left_anti").select(
        "dataset_id", F.when(F.col("board") == F.col("domain"), OVERVIEW).otherwise(F.col("board")).alias("board"))
    every = once.unionByName(missing.join(standard, "dataset_id").select(*once.columns))
    in_order = Window.partitionBy("dataset_id", "board").orderBy("priority", "kpi_name")
    return (every.withColumn("priority", F.row_number().over(in_order)).where(F.col("priority") <= MAX_KPIS)
            .withColumn("board", F.regexp_replace("board", "^goal: ", "")))
