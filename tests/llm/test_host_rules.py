import random
import re
from collections import Counter

import pytest

from tablestage.llm.host_rules import judged, measured
from tablestage.llm.joins import join_by_weight

SCHEMA = "doc_id bigint, text string, source string"


def by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    covered = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 8)}
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_measures_match_a_plain_version(spark, make_text):
    rng = random.Random(4)
    texts = [None, "", " \t\n", "a", "a " * 40, "x\n\n x\nx\n", "é#ü * 漢字 $|<>\x0b&%", "one word still", make_text(3, 30000)]
    for seed in range(60):
        pool = [make_text(seed * 9 + i, rng.randint(1, 14)) for i in range(4)]
        texts.append(rng.choice([" ", "\n", " # "]).join(rng.choice(pool) for _ in range(rng.randint(1, 12))))
    rows = [(i, text, "host") for i, text in enumerate(texts)]
    got = measured(spark.createDataFrame(rows, SCHEMA)).collect()
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got}
    assert found == {i: by_hand(text) for i, text in enumerate(texts)}


def test_hosts_are_refused_by_many_failures_only(spark, make_text):
    good = lambda i: make_text(i, 120)
    marked = lambda i: make_text(i, 60).replace(" ", " | ")
    rows = [(i, good(i), f"clean-{i % 10}") for i in range(200)]
    rows += [(1000 + i, marked(i) if i < 36 else good(i), "marked") for i in range(40)]
    rows += [(2000, marked(99), "tiny"), (3000, good(7), None), (3001, "short", None)]
    got = {r.doc_id: r for r in judged(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    assert all(got[i].kept and got[i].failed == [] for i in range(200))
    assert all(got[1000 + i].host_refused and not got[1000 + i].kept and not got[1000 + i].own_failed for i in range(40))
    # The counts behind a host's rate: 36 of 40 stay near 0.9.
    assert got[1000].rates.symbols == pytest.approx(0.9, abs=0.05)
    assert got[2000].failed == ["symbols"]
    assert got[3000].kept and not got[3001].kept


def test_odd_tables(spark, make_text):
    rows = [(1, None, "a"), (1, None, "a"), (2, "", None), (None, make_text(5, 50), None)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as n_words", "'x' as host", "2 as kept", "3 as n")
    got = sorted(((r.doc_id, r.kept) for r in judged(docs).collect()), key=str)
    assert got == sorted([(1, False), (1, False), (2, False), (None, True)], key=str)
    assert judged(docs.where("false")).count() == 0


def test_heavy_and_light_keys_join_alike(spark):
    rows = spark.range(6000).selectExpr("id", "if(id % 3 = 0, 7, id) as key")
    keyed = rows.groupBy("key").count().selectExpr("key", "key * 2 as twice", "count as n").where("key <> 8")
    got = {r.id: r.twice for r in join_by_weight(rows, keyed, ["key"], "n").collect()}
    assert got == {i: 14 if i % 3 == 0 else None if i == 8 else 2 * i for i in range(6000)}
