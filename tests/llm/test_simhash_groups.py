import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tablestage.llm import simhash_groups as sg
from tablestage.llm.components import connected_components


def brute_fingerprint(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [words[i : i + size] for i in range(len(words) - size + 1)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(marks, radius):
    names = dict.fromkeys(marks)
    for start in sorted(marks):
        queue = [start] if names[start] is None else []
        while queue:
            at = queue.pop()
            names[at] = start
            queue += [o for o in marks if names[o] is None and (marks[o] ^ marks[at]).bit_count() <= radius]
    return names


def test_groups_match_brute_force(spark, make_text):
    base = make_text(5, 300).split(" ")
    texts = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 290, 6)]
    texts += [make_text(100 + i, 60) for i in range(60)] + ["", None, "One two", "one TWO", "!", " \t", make_text(5, 300)]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    got = sg.near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")).collect()
    marks = {i: brute_fingerprint(t) for i, t, _ in rows}
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == marks
    assert {r.doc_id: r.component_id for r in got} == brute_groups(marks, 4)


def test_long_texts_are_counted_in_pieces():
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 1 << 64, 150_000, dtype=np.uint64) | np.uint64(5)
    cuts = np.array([0, 140_000, 140_000, 150_000])
    want = [sum(1 << b for b in range(64) if 2 * int((h >> np.uint64(b) & np.uint64(1)).sum()) > len(h)) for h in np.split(hashes, cuts[1:-1])]
    assert sg.majority_bits(hashes, cuts).tolist() == want


@pytest.mark.parametrize("block", [4, 2048])
def test_links_connect_dense_and_sparse_values(spark, monkeypatch, block):
    monkeypatch.setattr(sg, "BLOCK", block)
    rng = np.random.default_rng(1)
    centre = int(rng.integers(1 << 62))
    near = [centre ^ sum(1 << int(b) for b in rng.choice(64, 3, replace=False)) for _ in range(60)]
    values = {v - (1 << 64) if v >> 63 else v for v in [centre, *near, *rng.integers(1 << 62, size=40).tolist()]}
    links = sg.linked_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint bigint"), 4)
    groups = {r.node: r.component for r in connected_components(links).collect()}
    want = brute_groups({v: v % (1 << 64) for v in values}, 4)
    assert {v: groups.get(v, v) for v in values} == want


def test_entries_do_not_pass_through_the_driver(spark):
    links = sg.linked_fingerprints(spark.range(2000).select(F.xxhash64("id").alias("fingerprint")), 4)
    links.collect()
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_one_of_each_group_stays(spark, make_text):
    text = make_text(3, 200)
    rows = [(3, text, "a"), (1, text, "b"), (8, make_text(4, 50), None), (8, make_text(4, 50), None), (None, text, "c"), (9, None, "d")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, key string")
    kept = sg.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 8, 9]
    assert sg.without_near_duplicates(docs.where("false")).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(400).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    odd = spark.createDataFrame([(900, 900), (None, 5), (901, 902)], "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(chain.union(odd)).collect()}
    assert got == {**dict.fromkeys(range(401), 0), 901: 901, 902: 901}
