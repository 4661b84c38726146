"""ledgerscope: business analytics over Spark DataFrames.

Profiling, data quality, KPIs, trends, correlations, anomaly detection, forecasting, customer value,
driver attribution, health scoring and chart data, each written as Spark DataFrame jobs that run over
whole tables on a cluster. Every operator takes explicit column names and returns a DataFrame.
"""

__version__ = "0.1.0"


def _ship_code_with_tasks() -> None:
    """Pickle the package's functions by value when they run inside Spark tasks (Pandas UDFs,
    ``mapInPandas``), so executors need only pyspark, pandas and numpy, not this package installed."""
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    import sys

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_tasks()
