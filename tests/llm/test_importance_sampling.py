import random


from tablestage.llm.importance_sampling import gumbel_cut, resample

RUDE = ["blockhead", "nitwit", "fathead"]  # made up for the test: words that only bad texts use


def test_held_out_texts_are_sorted_well(spark, make_text):
    rng = random.Random(1)
    rows, labels, good = [], [], {}
    for i in range(1500):
        words = make_text(i, 120).split(" ")
        good[i] = i % 5 != 0
        if not good[i]:
            words = ["!!"] * 30 + words if i % 2 else [w if rng.random() > 0.1 else rng.choice(RUDE) for w in words]
        rows.append((i, " ".join(words), "kept"))
        if i % 2 == 0 or i % 5 == 0 and i % 3 == 0:
            labels.append((i, 1 if good[i] or i % 2 == 0 else 0, int(not good[i] and i % 2 == 0)))
    docs = spark.createDataFrame([*rows, (5000, None, "x"), (5001, "", "x")], "doc_id int, text string, draw string")
    marks = spark.createDataFrame(labels, "doc_id int, quality int, toxic int")
    kept = {r.doc_id for r in resample(docs, marks).collect()}
    unlabelled = set(good) - {row[0] for row in labels}
    right = sum((i in kept) == good[i] for i in unlabelled)
    assert right >= 0.97 * len(unlabelled) and {5000, 5001} <= kept
    assert resample(docs, marks, k=200).count() == 200


def test_odd_labels_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id int, text string")
    labels = spark.createDataFrame([(1, None, None), (None, 1, 0), (1, 1, 0)], "doc_id int, quality int, toxic int")
    assert resample(docs, labels.where("false")).count() == 3
    assert resample(docs.where("false"), labels).count() == 0
    assert resample(docs, labels).count() in (0, 1, 2, 3)


def test_cut_is_the_kth_largest(spark):
    values = [random.Random(i).expovariate(1) ** 9 for i in range(3000)] + [7.0] * 50
    df = spark.createDataFrame([(v,) for v in values], "draw double")
    for k in (1, 17, 1500, 3050):
        assert gumbel_cut(df, k) == sorted(values, reverse=True)[k - 1]
