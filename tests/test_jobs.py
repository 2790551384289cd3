"""Job building blocks checked against brute-force Python on small hand-made inputs."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablestage.jobs.flowers import FEATURES, _descend, global_rank
from tablestage.jobs.receipts import latest_per_key, prices_as_of, rolling_features
from tablestage.plans.project import step_run_order
from tablestage.sources.catalog import CatalogError
from tablestage.sources.ingest import IngestSources, ingest
from tablestage.sources.workbooks import scan_workbooks


def test_global_rank_matches_sorted_order(spark):
    ids = random.Random(1).sample(range(10**6), 500)
    df = spark.createDataFrame([(i,) for i in ids], "sample_id bigint").repartition(7)
    got = {r.sample_id: r.rank for r in global_rank(df, "sample_id").collect()}
    assert got == {v: k + 1 for k, v in enumerate(sorted(ids))}


def test_latest_per_key(spark):
    t = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    rows = [(1, 1, 10.0, t[0]), (1, 1, 11.0, t[2]), (1, 1, 11.0, t[2]), (1, 2, None, t[1]), (2, 1, 5.0, t[0])]
    df = spark.createDataFrame(rows, "receipt_id bigint, line_no int, amount double, arrived_at timestamp_ntz")
    got = sorted(latest_per_key(df, ["receipt_id", "line_no"]).collect())
    assert got == [(1, 1, 11.0, t[2]), (1, 2, None, t[1]), (2, 1, 5.0, t[0])]


def test_prices_as_of_matches_brute_force(spark):
    rnd = random.Random(7)
    base = dt.date(2024, 1, 1)
    prices = [(f"S{rnd.randrange(4)}", float(rnd.randrange(1, 9)), base + dt.timedelta(days=rnd.randrange(60)),
               dt.datetime(2024, 1, 1) + dt.timedelta(hours=rnd.randrange(5)), rnd.randrange(3)) for _ in range(40)]
    pairs = sorted({(f"S{rnd.randrange(5)}", base + dt.timedelta(days=rnd.randrange(70))) for _ in range(80)})
    pdf = spark.createDataFrame(prices, "sku string, price double, valid_from date, arrived_at timestamp_ntz, file_id bigint")
    sdf = spark.createDataFrame(pairs, "sku string, sold_date date")
    got = {(r.sku, r.sold_date): (r.list_price, r.price_from) for r in prices_as_of(sdf, pdf).collect()}
    for sku, day in pairs:
        cands = [p for p in prices if p[0] == sku and p[2] <= day]
        if not cands:
            assert got[(sku, day)] == (None, None)
            continue
        best_day = max(p[2] for p in cands)
        same = [p for p in cands if p[2] == best_day]
        best = max(same, key=lambda p: (p[3], p[4], -p[1]))
        assert got[(sku, day)] == (best[1], best_day)


def test_rolling_features_brute_force(spark):
    rows = [("A", dt.date(2024, 1, d), float(d), d) for d in (1, 2, 5, 28, 29, 30)] + [("B", dt.date(2024, 3, 1), 1.0, 1)]
    df = spark.createDataFrame(rows, "store string, sold_date date, gross double, n_lines long")
    got = {(r.store, r.sold_date): (r.gross_28d, r.days_28d, r.lines_28d) for r in rolling_features(df, 28).collect()}
    for s, d, _, _ in rows:
        win = [r for r in rows if r[0] == s and 0 <= (d - r[1]).days <= 27]
        assert got[(s, d)] == (sum(r[2] for r in win), len(win), sum(r[3] for r in win))


def test_step_order_levels_and_cycles(spark):
    flow = [
        ("p", "__default__", "a", "a", ["raw"], ["x"]),
        ("p", "__default__", "b", " b ", ["x", "params:k"], ["y"]),
        ("p", "__default__", "c", "c", ["x", "y"], []),
        ("p", "__default__", "d", "d", ["e_out"], ["d_out"]),
        ("p", "__default__", "e", "e", ["d_out"], ["e_out"]),
        ("p", "__default__", "f", "f", ["d_out"], ["f_out"]),
    ]
    df = spark.createDataFrame(flow, "project string, pipeline string, node_name string, func_name string, inputs array<string>, outputs array<string>")
    got = {r.node_name: (r.func, r.level, r.n_upstream) for r in step_run_order(df).collect()}
    assert got == {"a": ("a", 0, 0), "b": ("b", 1, 1), "c": ("c", 2, 2), "d": ("d", None, 1), "e": ("e", None, 1), "f": ("f", None, 1)}


def test_scan_workbooks_small(spark):
    cells = [
        (1, "f", "Jan", 0, 0, "s", " ID"), (1, "f", "Jan", 0, 1, "s", "Amount "), (1, "f", "Jan", 0, 2, "s", "booked_on"),
        (1, "f", "Jan", 0, 3, "s", "amount"),
        (1, "f", "Jan", 1, 0, "n", "7"), (1, "f", "Jan", 1, 1, "n", "1.5e1"), (1, "f", "Jan", 1, 2, "n", "45000"),
        (1, "f", "Jan", 2, 1, "e", "#DIV/0!"), (1, "f", "Jan", 3, 5, "s", "stray"),
        (1, "f", "Empty", 0, 0, "s", "id"),
    ]
    df = spark.createDataFrame(cells, "workbook_id bigint, file_path string, sheet string, row_idx int, col_idx int, cell_type string, value string")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("amount", T.DoubleType()), T.StructField("booked_on", T.DateType())])
    got = sorted(scan_workbooks(df, schema).collect(), key=lambda r: r.row_idx)
    assert [(r.sheet_idx, r.row_idx, r.id, r.amount, r.booked_on) for r in got] == [
        ("Jan", 1, 7, 15.0, dt.date(2023, 3, 15)), ("Jan", 2, None, None, None), ("Jan", 3, None, None, None)
    ]


def test_ingest_validates_before_writing(spark, tmp_path):
    catalog = {"ok": {"entry_name": "ok", "file_format": "parquet", "load_args": {}},
               "bad": {"entry_name": "bad", "file_format": "avro", "load_args": {}}}
    src = IngestSources(None, None, {"ok": spark.createDataFrame([(1,)], "x int")})
    root = str(tmp_path / "ingest")
    with pytest.raises(CatalogError):
        ingest(spark, catalog, ["ok", "bad"], src, root)
    assert not (tmp_path / "ingest").exists()


def test_descent_on_distinct_vectors_equals_full_batch():
    rng = np.random.default_rng(3)
    x = np.round(rng.uniform(0, 3, size=(200, 4)), 0)
    y = (x[:, 2] > 1).astype(float)
    w = np.zeros(5)
    xb = np.column_stack([np.ones(len(x)), x])
    for _ in range(300):
        w = w - 0.05 * xb.T @ (1 / (1 + np.exp(-(xb @ w))) - y) / len(x)
    frame = pd.DataFrame(x, columns=FEATURES).assign(y=y)
    grouped = frame.groupby(FEATURES).agg(n=("y", "size"), k=("y", "sum")).reset_index().assign(species="c")
    got = _descend(grouped, 300, 0.05)["weight"].to_numpy()
    assert np.allclose(got, w, rtol=1e-9, atol=1e-12)


def test_row_number_within_hot_key_matches_brute_force(spark):
    from tablestage.operators.ranking import row_number_within

    rnd = random.Random(5)
    # One key holds most rows; amounts repeat so ties are broken by id.
    rows = [("hot" if rnd.random() < 0.7 else f"k{rnd.randrange(5)}", rnd.randrange(20) * 1.0, i) for i in range(3000)]
    rows += [("hot", 3.0, 7)]
    df = spark.createDataFrame(rows, "k string, amount double, id long").repartition(6)
    got = sorted((r.k, r.amount, r.id, r.rn) for r in row_number_within(df, ["k"], [F.col("amount").desc(), F.col("id").asc()], "rn").collect())
    expect = []
    for key in {r[0] for r in rows}:
        part = sorted((r for r in rows if r[0] == key), key=lambda r: (-r[1], r[2]))
        expect += [(k, a, i, n + 1) for n, (k, a, i) in enumerate(part)]
    assert sorted((k, n, a, i) for k, a, i, n in got) == sorted((k, n, a, i) for k, a, i, n in expect)
