from tablestage.llm.site_templates import PageParser, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script><style>p{{}}</style></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="notice cookie-box">We use cookies</div><div class=x9>Follow us   everywhere</div>{main}
<div id="comments"><p>First!</p></div><form><p>Search</p><input></form><footer>&copy; 2020</footer></body></html>"""


def text(html):
    return PageParser().finish(html).text(set())


def test_marked_article():
    main = "<article><header><h1>A &amp; B</h1></header><p>one <b>two</b>\n three<br>four<p>five&nbsp;six<aside>ad</aside><ul><li>x<li>y</ul></article>"
    assert text(PAGE.format(main=main)) == "A & B\none two three four\nfive six\nx\ny"


def test_broken_and_odd_markup():
    assert text("") == "" and text("plain  text") == "plain text"
    assert text("<p>a<p>b</div></p></span>c <i>d") == "a\nb\nc d"
    assert text("<div>" * 5000 + "deep") == "deep"
    assert text("<article><p>only <!-- note --> this</article><p>not this") == "only this"


def test_template_of_a_site_goes_without_marks(spark, make_text):
    rows = []
    for i in range(12):
        main = f"<div><p>{make_text(i, 60)}</p><p>{make_text(99, 80)}</p></div>"
        rows.append((i, f"http://a.com/{i}", PAGE.format(main=main)))
    rows += [(50, "http://b.com/", PAGE.format(main="<div><p>alone</p></div>")), (51, None, None), (51, None, None)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    got = {r.page_id: r.text for r in main_text(pages).collect()}
    squeeze = lambda t: " ".join(t.split())
    assert {i: got[i] for i in range(12)} == {i: f"{squeeze(make_text(i, 60))}\n{squeeze(make_text(99, 80))}" for i in range(12)}
    assert got[50] == "Follow us everywhere\nalone" and got[51] == ""
    assert main_text(pages).count() == 15 and main_text(pages.where("false")).count() == 0


def test_text_that_recurs_in_articles_stays(spark, make_text):
    rows, want = [], {}
    for i in range(12):
        inner = f"<h1>Weekly news</h1><p>{make_text(i, 60)}</p><p>See <b>the archive</b></p><div>Read on.</div><p>{make_text(50 + i, 60)}</p>"
        plain = [" ".join(t.split()) for t in (make_text(i, 60), make_text(50 + i, 60))]
        for key, tag in ((i, "article"), (20 + i, "div")):
            rows.append((key, f"http://{tag}.com/{i}", PAGE.format(main=f"<{tag}>{inner}</{tag}>")))
            want[key] = f"Weekly news\n{plain[0]}\nSee the archive\nRead on.\n{plain[1]}"
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    assert {r.page_id: r.text for r in main_text(pages).collect()} == want


def test_long_notices_go_and_copied_articles_stay(spark, make_text):
    squeeze = lambda t: " ".join(t.split())
    legal, copied = make_text(70, 90), make_text(71, 90)
    rows, want = [], {}
    for i in range(12):
        rows.append((i, f"http://a.com/{i}", f"<div>{legal}</div><div><p>{make_text(i, 60)}</p></div><div><p>{legal}</p><p>{copied}</p></div>"))
        want[i] = squeeze(make_text(i, 60))
        # One article under many addresses, with another date each time.
        rows.append((20 + i, f"http://b.com/{i}", f"<div><p>{copied}</p></div><div>Read on day {i}</div>"))
        want[20 + i] = f"{squeeze(copied)}\nRead on day {i}"
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    assert {r.page_id: r.text for r in main_text(pages).collect()} == want
