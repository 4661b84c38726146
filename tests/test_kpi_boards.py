"""KPI boards of tables made up for the tests, and of the business tables."""

from __future__ import annotations

import math

import pytest

from conftest import data_dir
from ledgerscope.functions.kpi_catalogue import DOMAIN_KPIS, GOAL_KPIS
from ledgerscope.operators.kpi_boards import assign_boards
from ledgerscope.plans.kpis import kpi_catalogue_values, upload_kpi_boards
from ledgerscope.plans.uploads import typed_upload_cells
from ledgerscope.sources.transactions import current_transactions

TABLES = {
    "shop": ("Retail", [("orderId", "text"), ("REVENUE_USD", "numeric"), ("unit_price", "numeric"), ("cost_centre", "text"), ("Discount Pct", "numeric"),
                        ("customer_no", "numeric"), ("gross revenue", "numeric"), ("sold on", "datetime")]),
    "wide": ("Generic", [(f"m{i}", "numeric") for i in range(9)] + [("row_id", "numeric")]),
    "empty": ("HR", [("notes", "text")]),
}


@pytest.fixture(scope="module")
def boards(spark):
    columns = [(d, i, c, k) for d, (_, cs) in TABLES.items() for i, (c, k) in enumerate(cs, 1)]
    assigned = assign_boards(spark.createDataFrame(columns, "dataset_id string, position int, column_name string, kind string"),
                             spark.createDataFrame([(d, t[0]) for d, t in TABLES.items()], "dataset_id string, domain string"))
    found = {}
    for r in assigned.orderBy("priority").collect():
        found.setdefault((r.dataset_id, r.board), []).append((r.kpi_name, r.column_name))
    return found


def test_every_table_has_a_domain_board_and_one_for_each_goal(boards):
    assert len(DOMAIN_KPIS) == 11 and len(GOAL_KPIS) == 7
    assert {b for d, b in boards if d == "shop"} == {"Retail", *GOAL_KPIS}
    assert {b for d, b in boards if d == "wide"} == {"Overview", *GOAL_KPIS}
    assert all(1 <= len(kpis) <= 12 for kpis in boards.values())


def test_columns_go_to_the_kpis_they_fit_best(boards):
    retail = dict(boards["shop", "Retail"])
    assert retail == {"Total revenue": "REVENUE_USD", "Average order value": "REVENUE_USD", "Average unit price": "unit_price",
                      "Average discount": "Discount Pct", "Customers": "customer_no"}
    assert list(retail) == [k[0] for k in DOMAIN_KPIS["Retail"] if k[0] in retail]
    # Nothing in the shop's table is about shipping: the goal shows the domain's indicators.
    assert boards["shop", "Supply chain"] == boards["shop", "Retail"]


def test_tables_without_a_fitting_kpi_get_an_overview(boards):
    wide = boards["wide", "Overview"]
    assert wide[:3] == [("Records", None), ("Total M0", "m0"), ("Average M0", "m0")] and len(wide) == 12
    assert boards["empty", "Overview"] == [("Records", None)] == boards["empty", "Marketing performance"]


def test_business_tables_get_the_boards_of_their_domain(spark):
    found = kpi_catalogue_values(spark, data_dir("sf0.001")).toPandas()
    sales = found[found.table_name == "transactions"]
    assert "Ad spend" not in set(sales.kpi_name) and "Ad spend" in set(found[found.table_name == "campaign_daily"].kpi_name)
    total = current_transactions(spark, data_dir("sf0.001")).selectExpr("sum(revenue)").first()[0]
    assert math.isclose(sales[(sales.kpi_name == "Total revenue")].value.iloc[0], total)


def test_upload_boards_hold_the_values_of_their_columns(spark):
    folder = data_dir("sf0.001")
    found = upload_kpi_boards(spark, folder).toPandas()
    assert found.groupby(["dataset_id", "board"]).size().max() <= 12 and found["value"].notna().mean() > 0.9
    cells = typed_upload_cells(spark, folder).toPandas()
    for r in found[found.column_name.notna()].itertuples():
        own = cells[(cells.dataset_id == r.dataset_id) & (cells.column_name == r.column_name)]
        expected = {"sum": own.num_value.sum(min_count=1), "mean": own.num_value.mean(), "nunique": own.raw_value.nunique()}[r.agg]
        assert math.isclose(r.value, expected, rel_tol=1e-9) or (math.isnan(r.value) and math.isnan(expected))
