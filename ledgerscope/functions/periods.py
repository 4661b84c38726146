"""Calendar periods as whole numbers, so that the period n steps after another is an addition.

Frequencies are D (day), W (Monday to Sunday), M (month), Q (quarter) and Y (year)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Days that a period stands for when a time span is turned into steps.
PERIOD_DAYS = {"D": 1, "W": 7, "M": 30, "Q": 90, "Y": 365}
#: Least average gap in days between dates, from the longest period to the shortest.
LEAST_GAPS = (("Y", 360), ("Q", 80), ("M", 28), ("W", 6))
_EPOCH = "DATE'1970-01-01'"


def frequency_of(first: Column, last: Column, n_times: Column) -> Column:
    """Frequency of a series with ``n_times`` distinct times between two; D if there are fewer than three."""
    whole_days = F.floor(F.timestamp_diff("MICROSECOND", first, last) / F.lit(86_400_000_000))
    found = F.lit("D")
    for name, least in reversed(LEAST_GAPS):
        found = F.when(whole_days >= least * (n_times - 1), name).otherwise(found)
    return F.when(n_times < 3, "D").otherwise(found)


def period_number(day: Column, frequency: Column) -> Column:
    """Number of the period of ``frequency`` that holds ``day``; consecutive periods have consecutive numbers."""
    days = F.datediff(day, F.expr(_EPOCH))
    return (F.when(frequency == "D", days).when(frequency == "W", F.floor((days + 3) / 7))
            .when(frequency == "M", F.year(day) * 12 + F.month(day) - 1)
            .when(frequency == "Q", F.year(day) * 4 + F.quarter(day) - 1).otherwise(F.year(day)).cast("int"))


def period_end(number: Column, frequency: Column) -> Column:
    """Last day of a period."""
    def month_end(months: Column) -> Column:
        return F.last_day(F.make_date(F.floor(months / 12).cast("int"), F.pmod(months, F.lit(12)) + 1, F.lit(1)))

    return (F.when(frequency == "D", F.date_add(F.expr(_EPOCH), number))
            .when(frequency == "W", F.date_add(F.expr(_EPOCH), number * 7 + 3))
            .when(frequency == "M", month_end(number)).when(frequency == "Q", month_end(number * 3 + 2))
            .otherwise(month_end(number * 12 + 11)))


def steps_in(days: int, frequency: Column) -> Column:
    """Periods in a span of ``days``, rounded down, at least one."""
    steps = F.lit(days)
    for name, length in PERIOD_DAYS.items():
        steps = F.when(frequency == name, max(1, days // length)).otherwise(steps)
    return steps.cast("int")
