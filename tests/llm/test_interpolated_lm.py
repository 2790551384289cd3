import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablestage.llm.interpolated_lm import score_texts


@pytest.mark.parametrize("order,pack_words", [(2, 300), (3, 100_000)])
def test_scores(spark, make_text, order, pack_words):
    texts = [make_text(i % 37, 80) + " " + make_text(i, 30) for i in range(80)] + ["", None, "Never seen!"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, fold string").repartition(3)
    got = {r.doc_id: r for r in score_texts(docs, F.when(F.col("doc_id") % 5 < 4, (F.col("doc_id") % 5 == 3).cast("int")), order, pack_words).collect()}
    words = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for t in texts]
    counts = Counter(w for i, own in enumerate(words) if i % 5 < 4 for w in own)
    total = sum(counts.values())
    assert len(got) == len(texts)
    for i, own in enumerate(words):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (got[i].train_tokens, got[i].n_tokens, got[i].n_known) == (total, len(own), sum(w in counts for w in own))
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0
    unseen = [i for i in range(80) if i % 5 == 4]
    assert sum(got[i].score for i in unseen) > sum(got[i].base_score for i in unseen)


def test_probabilities_of_all_continuations_add_up(spark):
    train = ["a b a b a", "b b a", "a a b", "b a b"]
    rows = [(i, t, i % 2) for i, t in enumerate(train)] + [(10 + i, t, None) for i, t in enumerate(["", "a", "b", "other"])]
    docs = spark.createDataFrame(rows, "doc_id int, text string, fold int")
    got = {r.doc_id: r.score for r in score_texts(docs, F.col("fold")).collect()}
    assert all(-20 < s < 0 for s in got.values()) and got[13] < min(got[11], got[12])


def test_without_documents_or_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id int, text string")
    assert score_texts(docs.where("false"), F.lit(0)).count() == 0
    assert [r.n_known for r in score_texts(docs, F.lit(None)).collect()] == [0, 0, 0]
