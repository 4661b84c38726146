"""Intent of a chat question from ordered keyword rules (first match wins), as one native CASE."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Openings that mark a greeting (matched at the start of the trimmed, lower-cased question).
GREETING_PREFIXES = ("hi", "hello", "hey", "good morning", "good afternoon", "good evening", "greetings")

# Ordered intent rules: the first intent with a keyword contained in the question wins.
INTENT_RULES = (
    ("Thanks", ("thank you", "thanks", "thx", "appreciate it")),
    ("General Conversation", ("how are you", "what are you", "who are you", "help")),
    ("Forecast Analysis", ("forecast", "predict", "projection", "outlook", "horizon", "future", "smooth")),
    ("Anomaly Investigation", ("anomaly", "anomalies", "outlier", "deviation", "irregular", "zscore", "iqr")),
    ("Correlation Analysis", ("correlation", "correlate", "linked", "dependency", "heatmap", "relationship")),
    ("Revenue Drivers", ("drive", "factor", "cause", "why", "reason", "variance", "pop", "attribut", "waterfall")),
    ("Customer Insights", ("customer", "client", "buyer", "segment", "rfm", "clv", "loyalty")),
    ("Strategic Recommendations", ("recommend", "opportunities", "action", "plan", "opportunity")),
    ("Risk Assessment", ("risk", "mitigation", "threat", "exposure", "weakness")),
    ("Trend Analysis", ("trend", "historical", "history", "time series", "chronological", "over time")),
    ("Data Quality", ("quality", "missing", "null", "completeness", "uniqueness", "clean", "grade")),
    ("KPI Analysis", ("kpi", "metric", "value", "measure", "growth", "percentage", "amount")),
)
DEFAULT_INTENT = "Executive Summary"


def intent_of(message: Column) -> Column:
    q = F.lower(F.trim(message))
    greeting = F.lit(False)
    for p in GREETING_PREFIXES:
        greeting = greeting | q.startswith(p)
    expr = F.when(greeting, F.lit("Greeting"))
    for name, words in INTENT_RULES:
        cond = F.lit(False)
        for w in words:
            cond = cond | q.contains(w)
        expr = expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(DEFAULT_INTENT))
