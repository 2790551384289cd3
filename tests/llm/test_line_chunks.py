import random
import re

from pyspark.sql import functions as F

from tablestage.llm.line_chunks import chunks, remove_repeated_passages


def test_chunks_join_to_the_text(spark, make_text):
    texts = [make_text(1, 500), "", "no end", "a\n\nb\n", " . , ", None]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in df.select("text", F.array_join(F.transform(chunks(F.col("text")), lambda c: c["text"]), "").alias("again")).collect():
        assert row.again == (row.text or "")


def test_repeated_passages_stay_once(spark, make_text):
    passages = [make_text(1000 + p, 70) for p in range(6)]
    rows = []
    for i in range(60):
        before, after = make_text(i, 40), make_text(500 + i, 40)
        rows.append((i, f"{before}\n{passages[i % 6]}\n{after}", before, after))
    docs = spark.createDataFrame(rows, "doc_id int, text string, before string, key string")
    got = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert len(got) == 60
    assert all(got[i].text == rows[i][1] for i in range(6))
    left = 0
    for i in range(6, 60):
        assert got[i].text.startswith(got[i].before) and got[i].text.endswith(got[i].key)
        assert got[i].removed_chars == len(rows[i][1]) - len(got[i].text)
        left += passages[i % 6] in got[i].text
    assert left <= 5


def test_odd_rows(spark, make_text):
    text = make_text(9, 90)
    rows = [(1, text), (1, text), (2, text), (None, text), (3, None), (4, ""), (5, "short line.\nshort line."), (6, "short line.\nshort line.")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    got = sorted(((r.doc_id, r.text) for r in remove_repeated_passages(docs).collect()), key=str)
    assert got == sorted([(1, text), (1, text), (2, ""), (None, text), *rows[4:]], key=str)
    assert remove_repeated_passages(docs.where("false")).count() == 0


def test_passages_inside_lines_and_without_marks(spark, make_text):
    rows = []
    for p in range(40):
        passage = make_text(6000 + p, 56).replace("\n", " ")
        if p % 4 == 0:
            passage = "\n" + "".join(c for c in passage if c.isalpha() or c == " ") + "\n"
        for copy in range(2):
            before, after = (make_text(7000 + 4 * p + 2 * copy + side, 40).replace("\n", " ") for side in range(2))
            rows.append((100 * copy + p, f"{before} {passage} {after}", len(passage)))
    docs = spark.createDataFrame(rows, "doc_id int, text string, size int")
    got = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert all(got[p].removed_chars == 0 for p in range(40))
    # Only the wrapped lines that the passage shares with the text around it may stay.
    found = [got[100 + p].removed_chars / got[100 + p].size for p in range(40)]
    assert sum(share > 0.5 for share in found) >= 38, found


def wrapped(text):
    return re.split(r"(?<=\n)|(?<=[.!?,;:] )", text)


def test_only_what_one_earlier_place_has_is_removed(spark, make_text):
    rng = random.Random(8)
    phrase = lambda seed, words: make_text(seed, words).replace("\n", " ").rstrip(" .,") + ".\n"
    short, long = [phrase(100 + i, 22) for i in range(8)], [phrase(200 + i, 45) for i in range(8)]
    rows = [(i, phrase(300 + i, 30) + short[i] + phrase(400 + i, 30) + long[i]) for i in range(8)]
    # Phrases of several documents side by side, each too short to be a passage.
    rows.append((8, "".join(short[:4])))
    rows += [(9 + i, "".join(rng.choice([phrase(1000 + 9 * i + j, 12), rng.choice(short), rng.choice(long)]) for j in range(8))) for i in range(40)]
    got = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert all(got[i].removed_chars == 0 for i in range(9))
    gone = repeated = 0
    for doc_id, text in rows:
        lines, left = wrapped(text), wrapped(got[doc_id].text)
        earlier = [wrapped(t) for d, t in rows if d <= doc_id]
        may_go = set()
        for other in earlier:
            for shift in range(-len(lines), len(other)):
                run = []
                for i in range(len(lines) + 1):
                    same = i < len(lines) and 0 <= i + shift < len(other) and lines[i] == other[i + shift] and (other != lines or shift < 0)
                    if same:
                        run.append(i)
                        continue
                    if sum(len(lines[j].split()) for j in run) >= 30:
                        may_go.update(run)
                    run = []
        must_stay = [line for i, line in enumerate(lines) if i not in may_go]
        rest = iter(left)
        assert all(line in rest for line in must_stay), doc_id
        gone += len(text) - len(got[doc_id].text)
        repeated += sum(len(lines[i]) for i in may_go)
    # Two phrases that first stand side by side in one document but come from two others are found in part only.
    assert gone >= 0.9 * repeated


def test_a_very_common_passage_and_a_long_text(spark, make_text):
    passage = make_text(1, 80)
    rows = [(i, f"{make_text(50 + i, 30)}\n{passage}\n") for i in range(300)] + [(900, make_text(2, 40000)), (901, make_text(2, 40000))]
    got = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got[0].removed_chars == 0 and got[900].removed_chars == 0 and got[901].text == ""
    assert all(0 <= len(passage) + 1 - got[i].removed_chars <= 40 for i in range(1, 300))
