import itertools
import random

from sluice.llm import page_text as p


def test_common_lines_are_longest():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.choice("abcd") for _ in range(rng.randrange(8))] for _ in range(2))
        found = sorted(p.common_lines(a, b))
        rest = iter(b)
        assert all(a[i] in rest for i in found)
        longest = max(n for n in range(len(a) + 1) for c in itertools.combinations(a, n) if all(x in it for it in [iter(b)] for x in c))
        assert len(found) == longest


PAGE = """<html><head><title>t</title><script>var a="</p>";</script></head><body><header>Site &amp; co</header><nav>Menu</nav>
<div class="ad">Buy</div><article><h1>Head  &lt;1&gt;</h1><p><b>First\n line<br>goes on.<p>Same words</p><div class="comments"><p>I agree</p></div></article>
<aside>More</aside><form>Mail</form><footer>&copy; 1</footer></body></html>"""
BARE = "<body><div>Welcome to the site</div><div>{}</div><p>Common &eacute;nd</p><div>All rights</div></body>"


def test_pages_of_one_host(spark):
    rows = [(1, "https://a.example/x/1", PAGE), (2, "https://a.example/x/2", PAGE), (3, "https://b.example/n/1", BARE.format("News one")),
            (4, "https://b.example/n/2?x=1", BARE.format("News two")), (5, "https://c.example/", BARE.format("Alone")),
            (6, None, None), (7, "https://d.example/", ""), (8, "not a url", "<p>a<p> b &am"), (None, "https://e.example/", "text only")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS host", "'x' AS text").coalesce(1)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        got = {r.page_id: r.text for r in p.extract_text(pages).collect()}
        assert p.extract_text(pages.limit(0)).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    article = "Head <1>\n\nFirst line goes on.\n\nSame words"
    assert got == {1: article, 2: article, 3: "News one", 4: "News two", 5: "Welcome to the site\n\nAlone\n\nCommon énd\n\nAll rights",
                   6: "", 7: "", 8: "a\n\nb &am", None: "text only"}


def text_of(body):
    return p.main_text({"host": "h", "path": "", "lines": p.page_lines(body), "range": 0}, [])


def test_missing_end_tags_hide_only_their_own_element():
    assert text_of('<article><p class="notice">Gone<p>Stays<div>Too</div></article>') == "Stays\n\nToo"
    assert text_of('<ul><li class="ad">Gone<ul><li>Gone too</ul><li>Stays</ul>') == "Stays"
    assert text_of('<table><tr><td class="ad">Gone<td>Stays<tr class="promo"><td>Gone<td>Gone<tr><td>Too</table>') == "Stays\n\nToo"
    assert text_of('<dl><dt>A<dd class="social">Gone<dt>B</dl>') == "A\n\nB"


def test_only_whole_class_names_count_inside_an_article():
    assert text_of('<article><p class="related-work">A</p><p class="x share-price">B</p><div class="big related">Gone</div></article>') == "A\n\nB"
    assert text_of('<div class="related-links">Gone</div><p>A</p>') == "A"


def test_ranges_of_pages_change_nothing(spark):
    pages = spark.createDataFrame([(i, f"https://one.example/p/{i:03}", BARE.format(f"News {i}")) for i in range(40)], "page_id long, url string, html string")
    try:
        for partitions in ("1", "8", "40"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            assert {r.page_id: r.text for r in p.extract_text(pages).collect()} == {i: f"News {i}" for i in range(40)}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
