"""Readable labels for technical column names.

A name is cut into words at separators and changes of case. Words that business tables abbreviate are
written out by a small dictionary; every other word is capitalised.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Abbreviations and how they read in a label.
WRITTEN_OUT = {
    "amt": "Amount", "avg": "Average", "cac": "CAC", "ctr": "CTR", "cust": "Customer", "dept": "Department",
    "desc": "Description", "dt": "Date", "id": "ID", "kg": "(kg)", "mrr": "MRR", "no": "Number", "num": "Number",
    "pct": "(%)", "qty": "Quantity", "sku": "SKU", "ts": "Time", "txn": "Transaction", "url": "URL",
}


def business_label(name: Column) -> Column:
    """Label of a column name, for example "Churn (%)" for churn_pct."""
    apart = F.regexp_replace(name, r"(\p{Ll}|\d)(\p{Lu})", "$1 $2")
    words = F.filter(F.split(apart, r"[\s_.-]+"), lambda w: w != "")
    known = F.create_map(*(F.lit(x) for pair in WRITTEN_OUT.items() for x in pair))
    return F.array_join(F.transform(words, lambda w: F.coalesce(known[F.lower(w)], F.initcap(w))), " ")
