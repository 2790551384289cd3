from pyspark.sql import functions as F

from tablestage.llm.membership import split_by_filter
from tablestage.llm.url_filter import Rule, canonical_url, url_verdicts

RULES = [Rule("org", "/", "allow"), Rule("bad.org", "/x/", "block"), Rule("com", "/fr/", "allow")]


def test_verdicts(spark):
    urls = ["HTTPS://www.Bad.org/x/1?q#f", "http://abad.org/x/1", "http://a.com/fr/", "http://b.com/p/?utm_source=n&id=3", "http://b.com/p", "no url", None]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id int, url string, host string")
    blocked = spark.createDataFrame([("b.com/p?id=3",), (None,), ("b.com/p?id=3",), ("a.com/fr",)], "url string")
    got = {r.page_id: tuple(r)[1:5] for r in url_verdicts(pages, blocked, RULES).collect()}
    assert got == {
        0: ("www.bad.org", "/x/1", "bad.org/x/", "block"),
        1: ("abad.org", "/x/1", "org/", "allow"),
        2: ("a.com", "/fr/", "com/fr/", "allow"),
        3: ("b.com", "/p/", None, "block"),
        4: ("b.com", "/p", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
    }
    assert url_verdicts(pages, blocked.where("false"), []).where("verdict = 'block'").count() == 0


def test_canonical_urls_agree(spark):
    same = ["http://www.a.com:80/p/?b=2&a=1#x", "https://A.com/p?a=1&ref=z&b=2"]
    df = spark.createDataFrame([(u,) for u in same], "url string").select(canonical_url(F.col("url")).alias("u"))
    assert {r.u for r in df.collect()} == {"a.com/p?a=1&b=2"}


def test_filter_never_clears_a_listed_key(spark):
    df = spark.range(20_000).select(F.col("id").cast("string").alias("key"))
    keys = df.where("key % 7 = 0")
    for most in (1, 1 << 18):
        clear, possible = split_by_filter(df, "key", keys, most)
        assert clear.where("key % 7 = 0").count() == 0 and clear.count() + possible.count() == 20_000
    assert possible.count() < 4_000
