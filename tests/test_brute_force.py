"""Queries without a SQL statement of their result, checked against plain-Python versions at sf0.01."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from compare import data_dir
from tablestage.jobs import budgets, flowers, project_flow, receipts
from rawparse import cells

SF = "sf0.01"


def load(name):
    return pq.read_table(f"{data_dir(SF)}/{name}.parquet").to_pylist()


def test_sheet_schema_drift(spark):
    cols = defaultdict(set)
    sheets = set()
    for c in load("workbook_cells"):
        sheets.add((c["workbook_id"], c["sheet"]))
        if c["row_idx"] == 0:
            cols[(c["workbook_id"], c["sheet"])].add(c["value"].strip().lower())
    want = set()
    for wb, sh in sheets:
        others = set().union(*[v for (w, s), v in cols.items() if w == wb and s != sh])
        own = cols.get((wb, sh), set())
        want.add((wb, sh, tuple(sorted(own)), tuple(sorted(others - own))))
    got = {(r.workbook_id, r.sheet, tuple(r.columns), tuple(r.missing)) for r in budgets.workbook_schema_drift(spark, data_dir(SF)).collect()}
    assert got == want


def test_step_param_binding_and_zones(spark):
    flow = load("flow_nodes")
    params = {(p["project"], p["param_key"]): p["value_json"] for p in load("step_params")}
    entries = {(e["project"], e["entry_name"]) for e in load("catalog_entries")}
    writers = defaultdict(set)
    for f in flow:
        outs = f["outputs"] or [f["func_name"].strip() + "_dummy_output"]
        for o in outs:
            writers[(f["project"], o)].add(f["node_name"])
    want = set()
    for f in flow:
        for i in f["inputs"]:
            if i == "parameters":
                want.add((f["project"], f["node_name"], i, "all_params", None, True))
            elif "params:" in i:
                key = i[len("params:"):] if i.startswith("params:") else None
                ok = key is not None and (f["project"], key) in params
                want.add((f["project"], f["node_name"], i, "param", params.get((f["project"], key)) if ok else None, ok))
            else:
                ok = (f["project"], i) in entries or bool(writers[(f["project"], i)] - {f["node_name"]})
                want.add((f["project"], f["node_name"], i, "dataset", None, ok))
    got = {tuple(r) for r in project_flow.step_param_binding(spark, data_dir(SF)).collect()}
    assert got == want

    zones = ["de", "ds", "int", "primary", "master", "reporting"]
    cands = defaultdict(set)
    for f in flow:
        if f["pipeline"] in zones:
            for o in f["outputs"] or [f["func_name"].strip() + "_dummy_output"]:
                cands[(f["project"], o)].add(f["pipeline"])
    got = {(r.project, r.dataset): (tuple(r.candidates), r.zone) for r in project_flow.project_zones(spark, data_dir(SF)).collect()}
    assert {k: v[0] for k, v in got.items()} == {k: tuple(sorted(v)) for k, v in cands.items()}
    assert all(z in c for c, z in got.values())


def test_step_run_order_respects_dependencies(spark):
    rows = project_flow.step_run_order(spark, data_dir(SF)).collect()
    flow = [f for f in load("flow_nodes") if f["pipeline"] == "__default__"]
    level = {(r.project, r.node_name): r.level for r in rows}
    for f in flow:
        for g in flow:
            if f["project"] == g["project"] and f["node_name"] != g["node_name"]:
                outs = g["outputs"] or [g["func_name"].strip() + "_dummy_output"]
                if set(outs) & {i for i in f["inputs"] if i != "parameters" and "params:" not in i}:
                    assert level[(f["project"], f["node_name"])] > level[(g["project"], g["node_name"])]


def test_approx_distinct_within_tolerance(spark):
    import duckdb

    got = {r.column_name: r.n_distinct for r in receipts.distinct_profile(spark, data_dir(SF)).collect()}
    path = f"{data_dir(SF)}/shop_receipts.parquet"
    for col, est in got.items():
        exact = duckdb.sql(f"SELECT count(DISTINCT {col}) FROM read_parquet('{path}')").fetchall()[0][0]
        assert est == exact if exact <= 10 else abs(est - exact) <= 0.05 * exact


def test_amount_quantiles_rank_condition(spark):
    import duckdb

    primary = duckdb.sql(receipts.RECEIPTS_PRIMARY_SQL.replace("FROM shop_receipts", f"FROM read_parquet('{data_dir(SF)}/shop_receipts.parquet')"))
    amounts = defaultdict(list)
    for store, amount in primary.select("store, amount").fetchall():
        if amount is not None:
            amounts[store].append(amount)
    got = {r.store: r for r in receipts.amount_quantiles(spark, data_dir(SF)).collect()}
    assert set(got) == set(amounts)
    for store, vals in amounts.items():
        vals.sort()
        n = len(vals)
        g = got[store]
        assert g.n == n
        for q, v in ((0.5, g.p50), (0.95, g.p95)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_nested_round_trip_and_format(spark):
    enc = {(r.receipt_id, r.line_no): r for r in receipts.encode_receipt_nested(spark, data_dir(SF)).collect()}
    raw = load("shop_receipts")
    import json

    for row in raw:
        e = enc[(row["receipt_id"], row["line_no"])]
        if row["tags"] is None:
            assert e.tags_json is None
        else:
            assert json.loads(e.tags_json) == row["tags"] and " " not in e.tags_json.replace(" ", "", 0)[:1]
        if row["attrs"] is None:
            assert e.attrs_json is None
        else:
            assert list(json.loads(e.attrs_json).items()) == list(row["attrs"])
        if row["payment"] is None:
            assert e.payment_json is None
        else:
            assert list(json.loads(e.payment_json).keys()) == ["method", "card_last4", "approved"]
    dec = receipts.decode_receipt_nested(spark, data_dir(SF))
    orig = receipts.receipts(spark, data_dir(SF)).select("receipt_id", "line_no", "tags", "attrs", "payment")
    from pyspark.sql import functions as F

    def text(df):
        return df.select("receipt_id", "line_no", F.to_json("tags").alias("t"), F.to_json("attrs").alias("a"),
                         F.to_json("payment", {"ignoreNullFields": "false"}).alias("p"))

    assert text(dec).exceptAll(text(orig)).isEmpty() and text(orig).exceptAll(text(dec)).isEmpty()


def test_flower_weights_match_full_batch_descent(spark):
    data = [r for r in load("flower_samples")]
    lab = []
    for r in data:
        sp = (r["species"] or "").strip().lower()
        if sp and all(r[f] is not None for f in flowers.FEATURES):
            lab.append((r["sample_id"], sp, [r[f] for f in flowers.FEATURES]))
    lab.sort()
    train = [x for i, x in enumerate(lab) if (i + 1) % 5 != 0]
    x = np.column_stack([np.ones(len(train)), np.array([t[2] for t in train])])
    want = {}
    for c in ["alba", "rubra", "lutea"]:
        y = np.array([1.0 if t[1] == c else 0.0 for t in train])
        w = np.zeros(5)
        for _ in range(10000):
            w = w - 0.01 * x.T @ (1 / (1 + np.exp(-(x @ w))) - y) / len(train)
        want[c] = w
    names = ["bias"] + flowers.FEATURES
    got = {(r.species, r.feature): r.weight for r in flowers.flower_model_weights(spark, data_dir(SF)).collect()}
    for c, w in want.items():
        for i, f in enumerate(names):
            assert got[(c, f)] == pytest.approx(w[i], rel=1e-7, abs=1e-9)
    report = flowers.flower_accuracy_report(spark, data_dir(SF)).first()
    test = [x for i, x in enumerate(lab) if (i + 1) % 5 == 0]
    xt = np.column_stack([np.ones(len(test)), np.array([t[2] for t in test])])
    scores = np.column_stack([1 / (1 + np.exp(-(xt @ want[c]))) for c in ["alba", "rubra", "lutea"]])
    pred = [["alba", "rubra", "lutea"][i] for i in scores.argmax(axis=1)]
    acc = sum(p == t[1] for p, t in zip(pred, test)) / len(test)
    assert (report.n_train, report.n_test) == (len(train), len(test))
    assert report.accuracy == pytest.approx(acc)


def test_classifier_held_out_accuracy(spark):
    got = flowers.classifier_test_accuracy(spark, data_dir(SF)).first()
    assert got.accuracy >= 0.9
    preds = flowers.flower_classifier(spark, data_dir(SF)).collect()
    assert len(preds) == got.n_test and {p.predicted for p in preds} <= {"alba", "rubra", "lutea"}


def test_workbook_scan_row_counts(spark):
    rows = Counter()
    for c in load("workbook_cells"):
        if c["row_idx"] >= 1:
            rows[(c["file_path"], c["sheet"], c["row_idx"])] += 1
    got = budgets.read_budget_workbooks(spark, data_dir(SF)).select("file_path", "sheet_idx", "row_idx").collect()
    assert Counter(tuple(r) for r in got) == Counter({k: 1 for k in rows})
