"""Quality filter by a learned decision list over plain text statistics.

Rules such as "symbols per word above 0.1 and mean word length above 6" are learnt from labelled texts by
sequential covering: a rule grows condition by condition on one part of the labels, is pruned on the other, and
the unwanted texts it covers are set aside before the next rule is sought. What no statistic explains is searched for
words that only unwanted texts have; how often they stand in a text is then a statistic too. The result
is an ordered conditional expression that can be read, stored and applied like any other column.

Learning needs only counts by statistic and threshold, so every step is one aggregation, and texts are measured
with built-in functions.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.operators.ranks import materialize

SEPARATORS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Statistics that rules may use, as SQL over the columns of ``text_statistics``.
MEASURES = {
    "words": "double(n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_lines": "double(n_dup_lines)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
}
MARKED = {"marked_words": "double(n_marked)"}


class Condition(NamedTuple):
    """``measure`` at least (``above``) or less than ``threshold``."""

    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.measure)
        return value >= self.threshold if self.above else value < self.threshold


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _words_in_repeated_windows(words: Column) -> Column:
    """Words of ``words`` that lie in a window of three adjacent words found twice or more."""
    starts = F.when(F.size(words) >= 3, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(F.array().cast("array<int>"))
    windows = F.transform(starts, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def covered(hashes: Column) -> Column:
        in_order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(in_order, lambda s: F.size(F.array_distinct(F.flatten(F.transform(
            F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"])),
            lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))))))

    return _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))


def text_statistics(docs: DataFrame, text: str, marked: Sequence[str] = ()) -> DataFrame:
    """``docs`` with the statistics of every text, all long: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words`` and ``n_marked`` (runs of
    letters that are one of the lower-case words ``marked``). A null text has none of anything."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    plain = F.translate(body, " \t\n\x0b\f\r", "")
    letters = F.filter(F.split(F.lower(body), r"\P{L}+"), lambda w: w.isin(list(marked))) if marked else F.array()
    by_words = _let(F.array_remove(F.split(body, SEPARATORS), ""), lambda words: F.struct(
        F.size(words).alias("n"), _words_in_repeated_windows(words).alias("repeated")))
    split = docs.withColumn("_words", by_words)
    return split.withColumns({name: value.cast("long") for name, value in {
        "n_words": F.col("_words.n"), "word_chars": F.length(plain),
        "n_symbols": F.length(body) - F.length(F.translate(body, SYMBOLS, "")),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": F.col("_words.repeated"), "n_marked": F.size(letters)}.items()}).drop("_words")


def _covered(conditions: Sequence[Condition]) -> Column:
    return reduce(lambda a, b: a & b, (c.column() for c in conditions), F.lit(True))


def _gain(wanted: int, unwanted: int, all_wanted: int, all_unwanted: int) -> float:
    """Information won on the unwanted texts that stay covered when a condition is added."""
    if not unwanted:
        return 0.0
    return unwanted * (math.log2(unwanted / (unwanted + wanted)) - math.log2(all_unwanted / (all_unwanted + all_wanted)))


def _bin(value: Column, cuts: list[float]) -> Column:
    """How many of ``cuts`` are not above ``value``."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c <= value))


def _grow(examples: DataFrame, cuts: dict[str, list[float]], max_conditions: int,
          barred: set[tuple[str, bool]]) -> list[Condition]:
    """Add the condition of most gain until no wanted text is covered or nothing is gained. The first condition is none
    of the ``barred`` measures and directions."""
    rule: list[Condition] = []
    while len(rule) < max_conditions:
        bins = F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), _bin(F.col(m), at).alias("bin"))
                                   for m, at in cuts.items() if at)))
        counts = (examples.where(_covered(rule)).select("wanted", bins.alias("at")).groupBy("at.measure", "at.bin")
                  .agg(F.count_if(F.col("wanted") == 1).alias("good"), F.count_if(F.col("wanted") == 0).alias("bad")).collect())
        best, most, left = None, 0.0, 0
        for measure, at in cuts.items():
            rows = [c for c in counts if c.measure == measure]
            good, bad = sum(c.good for c in rows), sum(c.bad for c in rows)
            for i, threshold in enumerate(at, 1):
                high = [c for c in rows if c.bin >= i]
                g, b = sum(c.good for c in high), sum(c.bad for c in high)
                for above, kept_good, kept_bad in ((True, g, b), (False, good - g, bad - b)):
                    won = _gain(kept_good, kept_bad, good, bad)
                    if won > most + 1e-9 and (rule or (measure, above) not in barred):
                        best, most, left = Condition(measure, above, threshold), won, kept_good
        if best is None:
            break
        rule.append(best)
        if not left:
            break
    return rule


def _prune(examples: DataFrame, rule: list[Condition], min_precision: float) -> list[Condition]:
    """The first conditions of ``rule`` that do best on texts it wasn't grown on; none if too many of those are wanted."""
    counts = examples.agg(*(F.count_if(_covered(rule[:k]) & (F.col("wanted") == w)).alias(f"{k}_{w}")
                            for k in range(1, len(rule) + 1) for w in (0, 1))).first()
    worth = {k: (counts[f"{k}_0"], counts[f"{k}_1"]) for k in range(1, len(rule) + 1)}
    precise = {k: (bad - good) / (bad + good) for k, (bad, good) in worth.items() if bad and bad >= min_precision * (bad + good)}
    return rule[:max(precise, key=lambda k: (precise[k], worth[k][0], -k))] if precise else []


def learn_rules(examples: DataFrame, measures: Sequence[str], max_rules: int = 8, max_conditions: int = 4,
                min_precision: float = 0.9, n_cuts: int = 32, max_failures: int = 4) -> list[list[Condition]]:
    """Rules that cover unwanted texts, in the order in which they were found.

    ``examples`` has ``wanted`` (1 or 0), ``held`` (true for the third on which rules are pruned) and the double
    columns ``measures``. Thresholds are quantiles of the unwanted and of all texts. A rule counts only if at least
    ``min_precision`` of the held texts that it covers are unwanted; if not, the search goes on
    with another first condition, until ``max_failures`` rules in a row have failed. Examples of one kind only give no rules.
    """
    shares = [(i + 0.5) / n_cuts for i in range(n_cuts)]
    unwanted = F.col("wanted") == 0
    found = examples.agg(*(F.percentile(F.when(unwanted, F.col(m)) if some else F.col(m), F.array(*map(F.lit, shares)))
                           .alias(f"{m}_{some}") for m in measures for some in (0, 1))).first()
    cuts = {m: sorted({*(found[f"{m}_0"] or ()), *(found[f"{m}_1"] or ())}) for m in measures}
    cuts = {m: sorted({(a + b) / 2 for a, b in zip(at, at[1:], strict=False)}) for m, at in cuts.items()}
    rules: list[list[Condition]] = []
    barred: set[tuple[str, bool]] = set()
    failures = 0
    while len(rules) < max_rules and failures < max_failures and any(cuts.values()):
        grown = _grow(examples.where("NOT held"), cuts, max_conditions, barred)
        if not grown:
            break
        rule = _prune(examples.where("held"), grown, min_precision)
        if rule:
            rules.append(rule)
            examples = examples.where(~_covered(rule))
            failures = 0
        else:
            failures += 1
            barred.add((grown[0].measure, grown[0].above))
    return rules


def telling_words(texts: DataFrame, text: str, significance: float = 5.0, min_precision: float = 0.9,
                  max_words: int = 1000) -> list[str]:
    """Lower-case words that unwanted texts have significantly more often than wanted ones, most telling first.

    ``texts`` has ``wanted`` (1 or 0). A word must stand in 1 % of the unwanted texts, and ``min_precision`` of the texts
    with it must be unwanted. At most ``max_words`` words form the list."""
    size = texts.agg(F.count_if(F.col("wanted") == 1).alias("good"), F.count_if(F.col("wanted") == 0).alias("bad")).first()
    if not size.good or not size.bad:
        return []
    share = (F.col("good") + F.col("bad")) / (size.good + size.bad)
    z = (F.col("bad") / size.bad - F.col("good") / size.good) / F.sqrt(share * (1 - share) * (1 / size.good + 1 / size.bad))
    words = F.array_remove(F.array_distinct(F.split(F.lower(F.col(text)), r"\P{L}+")), "")
    counted = (texts.select("wanted", F.explode(words).alias("word")).groupBy("word")
               .agg(F.count_if(F.col("wanted") == 1).alias("good"), F.count_if(F.col("wanted") == 0).alias("bad")))
    telling = counted.where((F.col("bad") >= 0.01 * size.bad) & (F.col("bad") >= min_precision * (F.col("bad") + F.col("good")))
                            & (share < 1) & (z > significance))
    return [r.word for r in telling.orderBy(z.desc(), "word").limit(max_words).collect()]


class DecisionList(NamedTuple):
    """Learnt rules and the words that ``n_marked`` counts."""

    rules: list[list[Condition]]
    marked: list[str]

    def rule_number(self) -> Column:
        """Number of the first rule (from 1) that covers a row of ``text_statistics``; null if none does."""
        def holds(c: Condition) -> Column:
            value = F.expr((MEASURES | MARKED)[c.measure])
            return value >= c.threshold if c.above else value < c.threshold

        number = F.lit(None).cast("int")
        for i in range(len(self.rules), 0, -1):
            covered = reduce(lambda a, b: a & b, map(holds, self.rules[i - 1]))
            number = F.when(covered, F.lit(i)).otherwise(number)
        return number


def learn_decision_list(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        wanted: str = "wanted", max_labelled: int = 20_000, seed: int = 11) -> DecisionList:
    """Learn which texts of ``docs`` are unwanted from ``labels`` (``doc_id`` and ``wanted``: 1, 0, or null for no label).

    Of the labels, ``max_labelled`` rows chosen by a hash of the id are used. Several labels of one id count as
    unwanted if one of them is. Without labels of both kinds nothing is unwanted.
    """
    chosen = (labels.where(F.col(doc_id).isNotNull() & F.col(wanted).isNotNull())
              .groupBy(F.col(doc_id).alias("_id")).agg(F.min(F.col(wanted).cast("int")).alias("wanted"))
              .orderBy(F.xxhash64("_id", F.lit(seed)), "_id").limit(max_labelled))
    # At most max_labelled rows.
    labelled = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text")).join(F.broadcast(chosen), "_id")
    held = F.pmod(F.xxhash64("_id", F.lit(seed + 1)), F.lit(3)) == 0

    def measured(names: dict[str, str], marked: Sequence[str] = ()) -> DataFrame:
        return materialize(text_statistics(labelled, "text", marked).select("_id", "wanted", held.alias("held"), *(
            F.expr(value).alias(name) for name, value in names.items())).repartition(8))  # at most max_labelled short rows

    examples = measured(MEASURES)
    rules = learn_rules(examples, list(MEASURES))
    unexplained = ~reduce(lambda a, b: a | b, map(_covered, rules), F.lit(False))
    marked = telling_words(labelled.join(F.broadcast(examples.where(unexplained).select("_id").distinct()), "_id", "left_semi"), "text")
    if marked:
        rules += learn_rules(measured(MARKED | MEASURES, marked).where(unexplained), [*MARKED, *MEASURES])
    return DecisionList(rules, marked)


def judge_texts(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", wanted: str = "wanted",
                min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """The statistics of every row of ``docs`` and whether it is kept.

    Returns ``doc_id``, the columns of ``text_statistics``, ``base_failed`` (fewer than ``min_words`` words, or
    more than ``max_repeated`` of them in repeated windows), ``rule`` (number of the learnt rule that rejects the text,
    null if none does) and ``kept``. Rows with equal ids or texts are judged one by one; a null text has no words and so
    fails. Other columns of ``docs`` don't matter, whatever their names.
    """
    learnt = learn_decision_list(docs, labels, doc_id, text, wanted)
    measured = text_statistics(docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text")), "text", learnt.marked)
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return (measured.drop("text").withColumns({"base_failed": failed, "rule": learnt.rule_number()})
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()).withColumnRenamed("_id", doc_id))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict for every document; labelled good texts that aren't toxic are the wanted ones."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    good = labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int").alias("wanted"))
    return judge_texts(docs, good)
