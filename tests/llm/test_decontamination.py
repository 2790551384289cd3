from tablestage.llm.decontamination import PIECE_WORDS, with_passages, without_contaminated


def test_planted_items_are_found(spark, make_text):
    items = [(i, make_text(2000 + i, 16 + 3 * i)) for i in range(15)] + [(90, "two words"), (91, ""), (92, None)]
    rows, want = [], {}
    for i in range(45):
        words = make_text(i, 200).split(" ")
        if i % 3 == 0:
            item = items[i // 3 % 15]
            words[50 + i : 50 + i] = [item[1].upper().replace("\n", " \n")]
            want[i] = item[0]
        rows.append((i, " ".join(words), "kept"))
    edited = items[14][1].split(" ")
    edited[1] = "different"
    rows += [(50, make_text(77, 30) + " " + " ".join(edited), "x"), (51, None, "x"), (52, "", "x"), (53, "Two, words!", "x")]
    want |= {50: 14, 53: 90}
    docs = spark.createDataFrame(rows, "doc_id int, text string, passages string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for block_words in (5_000_000, 150):
        found = with_passages(docs, benchmark, block_words=block_words).where("size(passages) > 0").collect()
        assert {r.doc_id: r.passages[0].item_id for r in found} == want
    clean = without_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {r[0] for r in rows} - set(want)
    assert with_passages(docs, benchmark.where("false")).where("size(passages) > 0").count() == 0
    assert with_passages(docs.where("false"), benchmark).count() == 0


def test_documents_as_short_as_an_item(spark, make_text):
    items = [(n, make_text(3000 + n, n)) for n in range(12, 64)]
    rows = [(10 * n + more, text + " more" * more) for n, text in items for more in range(3)]
    rows += [(10 * n + 9, text.rsplit(" ", 1)[0]) for n, text in items]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = {r.doc_id: [p.item_id for p in r.passages] for r in with_passages(docs, benchmark).collect()}
    assert found == {i: [i // 10] for i, _ in rows}


def test_near_copies_of_items_with_the_same_text(spark, make_text):
    text = make_text(4000, 60)
    words = text.split(" ")
    words[30] = "different"
    docs = spark.createDataFrame([(1, f"{make_text(1, 50)} {' '.join(words)} {make_text(2, 50)}")], "doc_id int, text string")
    benchmark = spark.createDataFrame([(1, text), (2, text), (3, make_text(4001, 40))], "item_id int, text string")
    results = [with_passages(docs, benchmark, block_words=n).first().passages for n in (5_000_000, 50)]
    for found in results:
        assert sorted((p.item_id, round(p.similarity, 6)) for p in found) == [(i, round(51 / 61, 6)) for i in (1, 2)]


def test_long_items_are_judged_as_a_whole(spark, make_text):
    long = "".join(c if c.isalpha() else " " for c in make_text(5000, PIECE_WORDS)) + " ending"
    words = " ".join([long, *("".join(c if c.isalpha() else " " for c in make_text(5001 + i, PIECE_WORDS)) for i in range(2))]).split()
    edited = ["different" if i % 100 == 50 else w for i, w in enumerate(words)]
    texts = ["a happy ending", f"before {long} after", " ".join(words), "x " * 500 + " ".join(edited), " ".join(words[2000:]),
             " ".join(words[:-2000]), " ".join(words[: len(words) * 2 // 3])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    benchmark = spark.createDataFrame([(1, long), (2, " ".join(words))], "item_id int, text string")
    found = {r.doc_id: {p.item_id: (p.first_word, p.n_words) for p in r.passages} for r in with_passages(docs, benchmark).collect()}
    n, size = len(long.split()), len(words)
    assert found == {
        0: {}, 1: {1: (1, n)}, 2: {1: (0, n), 2: (0, size)}, 3: {1: (500, n), 2: (500, size)},
        4: {2: (0, size - 2000)}, 5: {1: (0, n), 2: (0, size - 2000)}, 6: {1: (0, n)},
    }
