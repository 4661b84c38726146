"""SQL fragments shared by the reference queries that test the jobs (DuckDB dialect).

``CURRENT_TRANSACTIONS`` is a common table expression ``cur``: per txn_id the row with the greatest
ingested_at, NaN as null. NaN is detected after a round trip through text, because DuckDB folds
``isnan`` to false from parquet column statistics that leave NaN out.
"""

CURRENT_TRANSACTIONS = """cur AS (
  SELECT txn_id, order_id, customer_id, trans_ts, ingested_at, region, country, category, product,
         channel, quantity,
         CASE WHEN isnan(CAST(CAST(unit_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE unit_price END AS unit_price,
         CASE WHEN isnan(CAST(CAST(discount AS VARCHAR) AS DOUBLE)) THEN NULL ELSE discount END AS discount,
         CASE WHEN isnan(CAST(CAST(revenue AS VARCHAR) AS DOUBLE)) THEN NULL ELSE revenue END AS revenue,
         CASE WHEN isnan(CAST(CAST(cost AS VARCHAR) AS DOUBLE)) THEN NULL ELSE cost END AS cost,
         CASE WHEN isnan(CAST(CAST(profit AS VARCHAR) AS DOUBLE)) THEN NULL ELSE profit END AS profit,
         payment_method, status, notes
  FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) AS _v
        FROM transactions) t
  WHERE _v = 1)"""


def with_current(body: str) -> str:
    """Prefix ``body`` (a query using ``cur``, optionally more CTEs after a comma) with the CTE."""
    return "WITH " + CURRENT_TRANSACTIONS + body
