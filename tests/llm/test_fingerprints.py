import hashlib

from pyspark.sql import functions as F

from tablestage.llm import fingerprints as fp


def values(spark, texts, expression):
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    return [r[0] for r in df.select("i", expression(F.col("text")).alias("v")).orderBy("i").select("v").collect()]


def test_order_does_not_matter_but_repeats_do(spark):
    a, b, c, empty, null = values(spark, ["x\ny\nz", "z\nx\ny", "x\ny\nz\nz", "", None], fp.fingerprint)
    assert a == b != c
    assert empty == null and a != empty


def test_paragraphs_are_inserted_and_deleted(spark):
    df = spark.createDataFrame([("one\ntwo", "two\nthree\n" * 50, "one\ntwo\n" + "two\nthree\n" * 50)], "a string, b string, both string")
    a, b, both = (fp.fingerprint(F.col(c)) for c in ("a", "b", "both"))
    row = df.select((fp.insert(a, b) == both).alias("added"), (fp.delete(both, b) == a).alias("removed")).first()
    assert row.added and row.removed


def test_likeness_follows_common_paragraphs(spark, make_text):
    text = make_text(1, 900)
    df = spark.createDataFrame([(text, text[: len(text) * 3 // 4], make_text(2, 900))], "a string, part string, other string")
    a, part, other = (fp.fingerprint(F.col(c)) for c in ("a", "part", "other"))
    same, near, far = df.select(fp.likeness(a, a), fp.likeness(a, part), fp.likeness(a, other)).first()
    assert same == 1.0 and 0.6 < near < 1.0 and far < 0.4


def test_next_keys_form_a_ring(spark):
    keys = [5, 3, 3, None, 99, 41, 7, *range(1000, 1400)]
    got = {r.key: r.next_key for r in fp.next_keys(spark.createDataFrame([(k,) for k in keys], "id int"), "id").collect()}
    order = sorted({k for k in keys if k is not None})
    assert got == dict(zip(order, order[1:] + order[:1]))
    assert fp.next_keys(spark.createDataFrame([], "id int"), "id").count() == 0


def test_edited_documents(spark, tmp_path):
    rows = [(2, "abcdefgh"), (9, "äöü"), (4, None), (7, "0123456789abcdefXYZW"), (None, "stray text")]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in fp.edited_fingerprints(spark, str(tmp_path)).collect()}
    # 2 -> 4 (empty) -> 7 -> 9 -> 2; a quarter of each text gives way to the start of the next one.
    want = {2: "abcdef", 4: "", 7: "0123456789abcde" + "äöü", 9: "äöü", None: "stray te"}
    assert {i: r.edited_sha256 for i, r in got.items()} == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in want.items()}
    assert got[9].n_chars == 3 and got[9].near_edited == 1.0 and got[None].near_next is None
