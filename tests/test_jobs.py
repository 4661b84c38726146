"""Jobs without a reference query, checked by their laws: brute-force recomputation in pandas on the
small tables, exact round trips, stream-equals-batch, idempotent reruns and stated error bounds."""

from __future__ import annotations

import math
import os
import shutil
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from ledgerscope.catalog import JOBS
from ledgerscope.plans import transactions as tx_jobs
from ledgerscope.sources.transactions import MEASURES
from ledgerscope.streaming.chat_counts import count_chat_intents_stream
from ledgerscope.streaming.transaction_upserts import upsert_transactions_stream


def _current_pdf(folder: str) -> pd.DataFrame:
    df = pd.read_parquet(os.path.join(data_dir(folder), "transactions.parquet"))
    df = df.sort_values(["txn_id", "ingested_at"]).groupby("txn_id", as_index=False).tail(1)
    return df


def test_feature_importance_laws(spark):
    out = JOBS["feature_importance"](spark, data_dir("sf0.01")).toPandas()
    assert math.isclose(out["importance"].sum(), 1.0, abs_tol=1e-6)
    rank = dict(zip(out["feature"], out["rank"]))
    assert min(rank["cost"], rank["quantity"]) < rank["payment_method"]
    assert sorted(out["rank"]) == list(range(1, len(out) + 1))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_profile_within_bounds(spark, folder):
    got = JOBS["approx_column_profile"](spark, data_dir(folder)).toPandas().set_index("column_name")
    exact = JOBS["column_profile"](spark, data_dir(folder)).toPandas().set_index("column_name")
    for c in exact.index:
        d = exact.loc[c, "distinct"]
        assert got.loc[c, "missing"] == exact.loc[c, "missing"]
        if d <= 1000:
            assert got.loc[c, "distinct_estimate"] == d
        else:
            assert abs(got.loc[c, "distinct_estimate"] - d) <= 0.05 * d


def test_approx_quantiles_rank_error(spark):
    got = JOBS["approx_revenue_quantiles"](spark, data_dir("sf0.01")).toPandas()
    cur = _current_pdf("sf0.01")
    cur = cur.assign(category=cur["category"].str.strip().str.lower())
    for row in got.itertuples():
        vals = cur.loc[(cur["category"] == row.category) if row.category is not None else cur["category"].isna(),
                       "revenue"].dropna().sort_values().to_numpy()
        n = len(vals)
        assert row.n == n
        for q, v in zip((0.05, 0.25, 0.5, 0.75, 0.95), (row.p05, row.p25, row.p50, row.p75, row.p95)):
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right")
            assert v in vals
            assert min(abs(lo - q * n), abs(hi - q * n), 0 if lo <= q * n <= hi else n) <= 0.01 * n + 1


def test_semantic_types_and_keys(spark):
    t = JOBS["semantic_column_types"](spark, data_dir("sf0.01")).toPandas().set_index("column_name")
    assert t.loc["trans_ts", "semantic_type"] == "datetime" and t.loc["revenue", "semantic_type"] == "numeric"
    assert t.loc["notes", "semantic_type"] == "text" and t.loc["region", "semantic_type"] == "categorical"
    k = JOBS["detect_primary_keys"](spark, data_dir("sf0.01")).toPandas()
    keys = set(map(tuple, k.loc[k["is_primary_key"], ["table_name", "column_name"]].to_numpy()))
    assert ("accounts", "customer_id") in keys and ("transactions", "txn_id") in keys
    assert ("transactions", "region") not in keys


def test_quality_scorecard_matches_pandas(spark):
    got = JOBS["quality_scorecard"](spark, data_dir("sf0.001")).toPandas().iloc[0]
    df = pd.read_parquet(os.path.join(data_dir("sf0.001"), "transactions.parquet"))
    completeness = 100 * (1 - df.isna().mean().mean())
    assert math.isclose(got["completeness"], completeness, rel_tol=1e-9)
    dups = len(df) - len(df.drop_duplicates())
    assert math.isclose(got["uniqueness"], 100 * (1 - dups / len(df)), rel_tol=1e-9)
    assert got["grade"] in "ABCDF"
    w = 0.3 * got["completeness"] + 0.2 * got["uniqueness"] + 0.2 * got["consistency"] + 0.2 * got["validity"] + 0.1 * got["timeliness"]
    assert math.isclose(got["overall"], w)


def test_health_score_weights_and_overall(spark):
    h = JOBS["health_score"](spark, data_dir("sf0.001")).toPandas().set_index("component")
    parts = h.drop("overall")
    assert math.isclose(parts["weight"].sum(), 1.0)
    assert math.isclose(h.loc["overall", "score"], (parts["score"] * parts["weight"]).sum())
    assert parts["score"].between(0, 100).all()
    tl = JOBS["health_timeline"](spark, data_dir("sf0.001")).toPandas()
    assert list(tl["slice"].sort_values()) == [1, 2, 3, 4, 5]


def test_driver_contributions_laws(spark):
    d = JOBS["driver_contributions"](spark, data_dir("sf0.01")).toPandas()
    p = JOBS["period_totals"](spark, data_dir("sf0.01")).toPandas().iloc[0]
    dims = d[d["dimension"].isin(["category", "region", "product", "segment"])]
    assert (dims["contribution_pct"] >= 0).all() and sorted(d["rank"]) == list(range(1, len(d) + 1))
    cat = dims[dims["dimension"] == "category"]
    assert cat["abs_change"].sum() >= abs(p["change"]) - 1e-6
    w = JOBS["change_waterfall"](spark, data_dir("sf0.01")).toPandas().sort_values("step")
    assert w.iloc[0]["value"] == p["prior_total"] and w.iloc[-1]["value"] == p["current_total"]


def test_forecast_candidates_and_selection(spark):
    sel = JOBS["forecast_model_selection"](spark, data_dir("sf0.001")).toPandas()
    assert set(sel["model"]) <= {"linear", "boosted", "forest", "holt"}
    assert sel["confidence"].between(50, 95).all()
    many = JOBS["many_series_forecast"](spark, data_dir("sf0.001")).toPandas()
    for (region, h), g in many.groupby(["region", "horizon"]):
        assert sorted(g["d"]) == list(range(1, h + 1)) and (g["lower"] <= g["upper"]).all()
    holt = JOBS["holt_forecast"](spark, data_dir("sf0.001")).toPandas()
    assert holt.groupby("region")["d"].max().eq(30).all()


def test_stream_chat_counts_equal_batch_after_restart(spark, tmp_path):
    src = tmp_path / "chat"
    src.mkdir()
    chat = pd.read_parquet(os.path.join(data_dir("sf0.01"), "chat_logs.parquet"))
    chat = chat.sample(frac=1.0, random_state=1)
    for i, part in enumerate(np.array_split(chat, 4)):
        part.to_parquet(src / f"part-{i}.parquet", index=False)
    state = str(tmp_path / "state")
    first = count_chat_intents_stream(spark, str(src), state, max_files=1).toPandas()
    again = count_chat_intents_stream(spark, str(src), state, max_files=1).toPandas()
    batch = JOBS["chat_intent_counts"](spark, data_dir("sf0.01")).toPandas()
    key = ["day", "intent"]
    for got in (first, again):
        m = got.merge(batch, on=key, suffixes=("", "_b"), how="outer", indicator=True)
        assert (m["_merge"] == "both").all()
        for c in ("questions", "users", "datasets"):
            assert (m[c] == m[f"{c}_b"]).all()


def test_stream_transaction_upserts_equal_batch(spark, tmp_path):
    src = tmp_path / "tx"
    src.mkdir()
    tx = pd.read_parquet(os.path.join(data_dir("odd"), "transactions.parquet")).sort_values("ingested_at")
    for i, part in enumerate(np.array_split(tx, 3)[::-1]):
        part.to_parquet(src / f"part-{i}.parquet", index=False)
    state = str(tmp_path / "state")
    got = upsert_transactions_stream(spark, str(src), state, max_files=1).toPandas()
    batch = JOBS["merge_transaction_versions"](spark, data_dir("odd")).toPandas()
    assert len(got) == len(batch) and got["txn_id"].is_unique
    m = got.merge(batch, on="txn_id", suffixes=("", "_b"))
    assert (m["ingested_at"] == m["ingested_at_b"]).all()
    assert ((m["revenue"] == m["revenue_b"]) | (m["revenue"].isna() & m["revenue_b"].isna())).all()


def test_merge_rerun_leaves_table_unchanged(spark, tmp_path):
    table = str(tmp_path / "current")
    a = tx_jobs.merge_transaction_versions(spark, data_dir("sf0.001"), table).toPandas()
    b = tx_jobs.merge_transaction_versions(spark, data_dir("sf0.001"), table).toPandas()
    key = lambda d: d.sort_values("txn_id").reset_index(drop=True)
    pd.testing.assert_frame_equal(key(a), key(b))
    assert a["txn_id"].is_unique


def test_export_csv_round_trip(spark, tmp_path):
    out = JOBS["export_dataset_csv"](spark, data_dir("odd")).toPandas()
    cur = _current_pdf("odd")
    assert len(out) == len(cur) and out["txn_id"].is_unique
    m = out.merge(cur.assign(txn_id=cur["txn_id"].astype(str)), on="txn_id", suffixes=("", "_c"))
    notes = m["notes_c"].fillna("")
    assert (m["notes"].fillna("") == notes).all()
    rev = m["revenue"].astype(float)
    assert np.allclose(rev.fillna(-1e300), m["revenue_c"].where(~m["revenue_c"].isna(), -1e300), equal_nan=True)


def test_upload_jobs_consistent(spark):
    audit = JOBS["audit_malformed_lines"](spark, data_dir("odd")).toPandas()
    assert (audit["records"] == audit["good"] + audit["malformed"]).all()
    cat = JOBS["dataset_catalog_upsert"](spark, data_dir("odd")).toPandas()
    assert cat["dataset_id"].is_unique
    m = cat.merge(audit, on="dataset_id")
    assert (m["row_count"] == m["good"]).all()
    cells = JOBS["ingest_uploaded_files"](spark, data_dir("odd")).toPandas()
    num = cells[cells["kind"] == "numeric"]
    assert num["ts_value"].isna().all()
    prev = JOBS["preview_rows"](spark, data_dir("odd")).toPandas()
    assert prev.groupby("dataset_id")["line_no"].nunique().max() <= 20


def test_catalog_upsert_keeps_one_row_per_dataset(spark, tmp_path):
    from ledgerscope.plans.uploads import dataset_catalog_upsert
    table = str(tmp_path / "catalog")
    dataset_catalog_upsert(spark, data_dir("sf0.001"), table)
    again = dataset_catalog_upsert(spark, data_dir("sf0.001"), table).toPandas()
    files = pd.read_parquet(os.path.join(data_dir("sf0.001"), "upload_files.parquet"))
    assert sorted(again["dataset_id"]) == sorted(files["dataset_id"])


def test_trend_regression_against_numpy(spark):
    got = JOBS["trend_regression"](spark, data_dir("sf0.01")).toPandas().set_index("measure")
    means = JOBS["resampled_metric_means"](spark, data_dir("sf0.01")).toPandas()
    for m, g in means.groupby("measure"):
        y = g.sort_values("bucket_end")["mean"].to_numpy()
        x = np.arange(len(y))
        slope, intercept = np.polyfit(x, y, 1)
        assert math.isclose(got.loc[m, "slope"], slope, rel_tol=1e-6, abs_tol=1e-9)
        r = np.corrcoef(x, y)[0, 1]
        assert math.isclose(got.loc[m, "r_squared"], r * r, rel_tol=1e-6, abs_tol=1e-12)


def test_labels_and_roles_run(spark):
    lab = JOBS["compact_amount_labels"](spark, data_dir("odd")).toPandas()
    cur = _current_pdf("odd")
    assert len(lab) == cur["revenue"].notna().sum() - (cur["revenue"].apply(lambda v: isinstance(v, float) and math.isnan(v)) & cur["revenue"].notna()).sum()
    roles = JOBS["column_roles"](spark, data_dir("odd")).toPandas().set_index("column_name")
    assert roles.loc["trans_ts", "role"] == "date" and roles.loc["txn_id", "role"] == "id"


def _tau_b_brute(x: np.ndarray, y: np.ndarray):
    dx = np.sign(x[:, None] - x[None, :])
    dy = np.sign(y[:, None] - y[None, :])
    iu = np.triu_indices(len(x), 1)
    s = (dx * dy)[iu].sum()
    tx = (dx[iu] == 0).sum()
    ty = (dy[iu] == 0).sum()
    n0 = len(iu[0])
    den = (n0 - tx) * (n0 - ty)
    return None if den == 0 else s / math.sqrt(den)


def test_kendall_tau_matches_brute_force(spark):
    out = JOBS["kendall_tau"](spark, data_dir("sf0.001")).toPandas()
    cur = _current_pdf("sf0.001")
    for r in out.itertuples():
        both = cur[[r.a, r.b]].dropna().astype(float).to_numpy()
        assert r.n == len(both)
        exp = _tau_b_brute(both[:, 0], both[:, 1])
        assert (exp is None and pd.isna(r.tau_b)) or math.isclose(r.tau_b, exp, rel_tol=1e-9, abs_tol=1e-12)


def test_kendall_blocks_agree_with_brute_force(spark):
    from ledgerscope.operators import kendall

    rnd = np.random.default_rng(5)
    # made-up values with heavy ties and a hot value, to exercise equal-size blocks
    x = np.concatenate([rnd.integers(0, 7, 600), np.full(300, 3)]).astype(float)
    y = np.concatenate([rnd.normal(size=600).round(1), np.full(300, 0.5)])
    df = spark.createDataFrame(pd.DataFrame({"x": x, "y": y}))
    old = kendall.MIN_BLOCK_ROWS
    try:
        kendall.MIN_BLOCK_ROWS = 97
        n, tau = kendall.kendall_tau_b(df, "x", "y")
    finally:
        kendall.MIN_BLOCK_ROWS = old
    assert n == 900 and math.isclose(tau, _tau_b_brute(x, y), rel_tol=1e-9)


def test_domain_tags_match_file_name_prefixes(spark):
    # The file names carry the business domain of each made-up upload; the tagger never sees them.
    expected = {"saas": "SaaS", "hr": "HR", "marketing": "Marketing", "logistics": "Logistics", "finance": "Finance",
                "retail": "Retail", "misc": "Generic"}
    out = JOBS["classify_dataset_domains"](spark, data_dir("sf0.01")).toPandas()
    hits = [expected.get(name.split("_")[0]) == dom for name, dom in zip(out["file_name"], out["domain"])]
    assert sum(hits) >= 0.8 * len(hits)
    assert out["confidence"].between(0, 0.99).all()


def test_business_labels(spark):
    from ledgerscope.functions.labels import business_label

    names = ["unit_price_sum", "revenue", "customer_id", "shipDate", "order_count", "margin_mean", "amount_inr"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(business_label(F.col("n"))).collect()]
    assert got == ["Unit Price Sum", "Revenue", "Customer ID", "Ship Date", "Order Count", "Margin Mean",
                   "Amount Inr"]


def _made_up_uploads(spark, uploads):
    """Column and cell rows of made-up uploads: {dataset: {column: [values]}}."""
    columns = [(d, i, c) for d, cols in uploads.items() for i, c in enumerate(cols, 1)]
    cells = [(d, v) for d, cols in uploads.items() for values in cols.values() for v in values]
    columns = spark.createDataFrame(columns, "dataset_id string, position int, column_name string")
    return columns.select("dataset_id").distinct(), columns, spark.createDataFrame(cells, "dataset_id string, raw_value string")


def test_currency_evidence(spark):
    from ledgerscope.plans.uploads import tag_currency

    uploads = {"named": {"price_inr": ["$5"]}, "country": {"place": ["India", "india ", "USA"], "fee": ["$1"]},
               "signs": {"fee": ["₹10", "₹12", "$3"]}, "nothing": {"fee": ["10"], "city": ["Indiana"]}, "dollars": {"USD total": ["₹1"]}}
    got = {r.dataset_id: (r.currency, r.evidence) for r in tag_currency(*_made_up_uploads(spark, uploads)).collect()}
    assert got == {"named": ("INR", "column name"), "country": ("INR", "country values"), "signs": ("INR", "amount signs"),
                   "nothing": ("USD", "default"), "dollars": ("USD", "column name")}


def test_domain_evidence(spark):
    from ledgerscope.plans.uploads import tag_domains

    uploads = {"by name": {"patientId": ["1"], "ward": ["A"]}, "by value": {"policy": ["x"], "kind": ["Liability", "collision cover"]},
               "weak": {"provider_id": ["1"], "room": ["2"]}}
    got = {r.dataset_id: (r.domain, r.score, r.confidence) for r in tag_domains(*_made_up_uploads(spark, uploads)).collect()}
    assert got == {"by name": ("Healthcare", 4.0, 0.8), "by value": ("Insurance", 4.0, 0.8), "weak": ("Generic", 2.0, 0.0)}


def test_long_quoted_fields_and_json_lines(spark):
    from ledgerscope.sources.uploads import json_record, split_fields

    field = 'say ""hi"", ' * 90_000
    line = spark.range(1).select(F.concat(F.lit('a,"'), F.repeat(F.lit('say ""hi"", '), F.lit(90_000)), F.lit('",b')).alias("line"))
    assert line.select(split_fields(F.col("line"), F.lit(","))).first()[0] == ["a", field.replace('""', '"'), "b"]
    lines = ['{"a":"1"}', '{"a":"1"}{"b":"2"}', '[{"a":"1"}]', '{"a":"1"', '{"a":null,"b":"x"}']
    got = [r[0] for r in spark.createDataFrame([(x,) for x in lines], "line string").select(json_record(F.col("line"))).collect()]
    assert got == [{"a": "1"}, None, None, None, {"a": None, "b": "x"}]


def test_merged_loads_only_add_newer_rows(spark, tmp_path):
    import os

    from ledgerscope.sources.upserts import upsert

    table, schema = str(tmp_path / "table"), "k long, version int, v string"
    files = lambda: {f for f in os.listdir(table) if f.endswith(".parquet")}
    upsert(spark.createDataFrame([(1, 1, "a"), (2, 5, "b")], schema), table, "k", "version")
    before = files()
    load = spark.createDataFrame([(1, 2, "c"), (2, 4, "old"), (3, 1, "d")], schema)
    for _ in range(2):
        got = {tuple(r) for r in upsert(load, table, "k", "version").collect()}
        assert got == {(1, 2, "c"), (2, 5, "b"), (3, 1, "d")}
    assert before <= files() and spark.read.parquet(table).count() == 4


def test_roles_exclude_identifiers(spark):
    from ledgerscope.operators.profile import column_roles

    df = spark.createDataFrame([(1, 1001, 15.5, "A"), (2, 1002, 12.0, "B"), (3, 1003, 18.0, "A")],
                               "RowID long, OrderID long, value double, category string")
    roles = column_roles(df).toPandas().set_index("column_name")
    assert list(roles.index[roles["analytic_measure"]]) == ["value"]
    assert roles.loc["RowID", "role"] == "id" and roles.loc["OrderID", "role"] == "id"
    assert roles.loc["category", "role"] == "dimension"


def test_pareto_facts_on_ten_customers(spark):
    from ledgerscope.operators.customers import pareto_facts, rfm_aggregates

    # made-up customers for the test: ten customers with two equal purchases each
    spend = [500, 400, 250, 150, 50, 50, 25, 25, 25, 25]
    rows = [(f"Cust_{i + 1}", s / 2.0, dt) for i, s in enumerate(spend) for dt in ("2024-01-01", "2024-02-01")]
    df = spark.createDataFrame(rows, "customer_id string, revenue_usd double, d string").withColumn("ts", F.to_timestamp("d"))
    facts = pareto_facts(rfm_aggregates(df, "customer_id", "revenue_usd", "ts")).collect()[0]
    assert facts["total_spend"] == 1500.0 and facts["customers"] == 10
    assert math.isclose(facts["top10_share_pct"], 100 * 500 / 1500)
    assert math.isclose(facts["top20_share_pct"], 100 * 900 / 1500)
    assert facts["repeat_rate_pct"] == 100.0


def test_planted_outlier_is_flagged(spark):
    from ledgerscope.operators.anomaly import iqr_votes, mad_votes, to_long, zscore_votes

    # made-up series for the test: 30 amounts around 50 with one planted 500 at row 10
    rows = [(i, 500.0 if i == 10 else 50.0 + i % 3) for i in range(30)]
    long = to_long(spark.createDataFrame(rows, "id int, amount double"), "id", ["amount"])
    for voter in (zscore_votes, iqr_votes, mad_votes):
        assert [r["id"] for r in voter(long).collect()] == [10]


def test_decline_is_attributed_to_the_falling_category(spark):
    from ledgerscope.plans.drivers import attribute_change

    # made-up sales for the test: A falls from 100 to 20 a day while B stays at 50
    rows = []
    for d in range(20):
        for j, cat in enumerate(("A", "B")):
            value = (100.0 if d < 10 else 20.0) if cat == "A" else 50.0
            rows.append((d * 2 + j, f"2026-01-{d + 1:02d} 0{j}:00:00", value, cat, "North", f"P{cat}", None, 0.0, 1))
    df = spark.createDataFrame(rows, "txn_id long, ts string, revenue double, category string, region string, "
                                     "product string, customer_id string, discount double, quantity long")
    df = df.withColumn("trans_ts", F.to_timestamp("ts")).drop("ts")
    accounts = spark.createDataFrame([], "customer_id string, segment string")
    drivers, totals = attribute_change(df, accounts)
    t = totals.collect()[0]
    assert (t["prior_total"], t["current_total"], t["direction"]) == (1500.0, 700.0, "decline")
    top = drivers.where("rank = 1").collect()[0]
    assert (top["dimension"], top["key"], top["abs_change"]) in {("category", "a", 800.0), ("product", "pa", 800.0)}
    assert top["contribution_pct"] == 100.0


def test_linear_forecast_on_a_trend(spark):
    from ledgerscope.plans.forecasting import linear_points_table

    # made-up daily series for the test: a straight trend with a small wave
    rows = [("s", i, 100 + 5 * i + math.sin(i)) for i in range(40)]
    series = spark.createDataFrame(rows, "series string, i long, y double").withColumn(
        "day", F.date_add(F.lit("2026-01-01").cast("date"), F.col("i").cast("int")))
    pts = linear_points_table(series, horizon=7).orderBy("d").toPandas()
    assert list(pts["d"]) == list(range(1, 8))
    assert np.allclose(pts["value"], 100 + 5 * (40 + pts["d"]), rtol=0.02)
    assert (pts["upper"] - pts["lower"]).is_monotonic_increasing


def test_upload_profile_reads_the_lines_once(spark, monkeypatch):
    from ledgerscope.sources import uploads

    calls, classify = [], uploads.classify_lines
    monkeypatch.setattr(uploads, "classify_lines", lambda *tables: calls.append(1) or classify(*tables))
    assert JOBS["upload_profile_report"](spark, data_dir("sf0.001")).count() > 0
    assert len(calls) == 1


def test_forest_rows_are_spread_over_tasks(spark, monkeypatch):
    from ledgerscope.plans import trends

    parts, keep = [], trends.materialize
    monkeypatch.setattr(trends, "FOREST_ROWS_PER_TASK", 50)
    monkeypatch.setattr(trends, "materialize", lambda rows: parts.append((kept := keep(rows)).rdd.glom().map(len).collect()) or kept)
    importance = JOBS["feature_importance"](spark, data_dir("sf0.001")).toPandas()
    assert abs(importance["importance"].sum() - 1) < 1e-6 and max(parts[0]) <= 60
