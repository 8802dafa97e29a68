import base64
import hashlib

from pyspark.sql import functions as F

from centsible.llm import extraction, warc

# Made-up pages for the tests.
PAGE = """<html><head><title>Title</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/">Home page</a></li></ul></nav><div class="ad">Buy this great thing now or never again</div>
<article><h1>Head&amp;line</h1><p>First   <b>bold</b>
text.<br>More<p>Second &lt;block&gt;</p><div class="comments"><p>I disagree</p></div></article>
<footer>&copy; somebody with a long list of names {}</footer></body></html>"""
TEXT = "Head&line\n\nFirst bold text. More\n\nSecond <block>"
PAGES = [(i, f"http://example.org/{i}", PAGE.format(i)) for i in range(30)] + [
    (30, None, None), (31, "u r\nl", ""), (32, "x", "no tags at all"), (33, "x", PAGE.format(1)), (34, "x", "<p>" + "long " * 50_000)]


def test_article_text(spark, corpus):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    for weights in (extraction.learn(pages), extraction.Weights()):
        got = {r.page_id: r.text for r in pages.select("page_id", extraction.main_text(F.col("html"), weights).alias("text")).collect()}
        assert [got[i] for i in range(30)] == [TEXT] * 30
        assert (got[30], got[31], got[32]) == ("", "", "no tags at all")
        assert got[34] == ("long " * 50_000).strip()
    assert extraction.learn(pages.limit(0)).share == {}


def test_articles_keep_links_and_lists(spark, corpus):
    """Though the labelled pages have links and lists only in unnamed menus and navigation."""
    menu = '<div class="x7"><ul><li><a href="/">One of many places to go to</a></li></ul></div>'
    pages = spark.createDataFrame([(i, PAGE.format(i).replace("<nav>", menu + "<nav>")) for i in range(300)], "page_id long, html string")
    weights = extraction.learn(pages)
    text = ('<p>Before the <a href="/x">linked words</a> and after.</p><ul><li>First <a href="/y">item</a></li><li>Second</li></ul>{}'
            "<p>Closing words of the text.</p>")
    expected = "Before the linked words and after.\n\nFirst item\n\nSecond\n\nClosing words of the text."
    around = "<body>" + menu + "<nav><ul><li><a>Home page</a></li></ul></nav>{}<footer>Somebody</footer></body>"
    advert = '<div class="ad">Buy <ul><li>this</li></ul></div>'
    for article in (f"<article>{text.format('')}</article>", f"<article>{text.format(advert)}</article>", f"<div>{text.format('')}</div>"):
        assert extraction.Page(around.format(article), weights).main_text() == expected


def test_names_do_not_outweigh_the_article(spark, corpus):
    """Class names of the kind that page templates use, none of them in the labelled pages."""
    pages = spark.createDataFrame([(i, PAGE.format(i)) for i in range(300)], "page_id long, html string")
    words = "<p>Some twenty words of text that nobody would want to lose, whatever the elements around it may be called here.</p>"
    text = "Some twenty words of text that nobody would want to lose, whatever the elements around it may be called here."
    menu = "<nav><ul><li><a>Home page</a></li></ul></nav>"
    page = '<html><body class="single right-sidebar">' + menu + "{}<footer>Somebody</footer></body></html>"
    with_headline = "Headline here\n\n" + text
    cases = [(f"<article>{words}</article>", text), (f"<div class='has-sidebar'>{words}</div>", text),
             (f"<div class='share-wrap'><article class='post-8812 header-image'>{words}</article></div>", text),
             (f"<article><h1 class='entry-title'>Headline here</h1>{words}</article>", with_headline),
             (f"<article><header class='entry-header'><h1>Headline here</h1></header>{words}</article>", with_headline),
             (f"<article>{words}<![foo]></article>", text), (f"<article>{words}</article><div class='comments'><article>{words}</article></div>", text)]
    for weights in (extraction.learn(pages), extraction.Weights()):
        for body, expected in cases:
            assert extraction.Page(page.format(body), weights).main_text() == expected, body
    for odd in ("<![", "<![foo", "<!", "<!-- open", "</", "<a href='"):
        assert isinstance(extraction.Page(odd, extraction.Weights()).main_text(), str)


def test_archives_return_every_page(spark, corpus, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    settings = dict(file_bytes=3000, rows_per_range=10, smallest_revisit=1)
    manifests = [warc.write_archives(pages.repartition(n), f"{tmp_path}/{n}", **settings).orderBy("file").collect() for n in (1, 5)]
    assert manifests[0] == manifests[1] and len(manifests[0]) > 3
    got = {r.page_id: r for r in warc.read_archives(spark, f"{tmp_path}/5").collect()}
    assert len(got) == len(PAGES)
    for page, url, html in PAGES:
        payload = (html or "").encode()
        same = [p for p, _, h in PAGES if (h or "").encode() == payload]
        row = got[page]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        first = page == same[0] or not payload
        assert (row.record_type, row.refers_to) == (("response", None) if first else ("revisit", same[0]))
        assert row.payload == (payload if first else None)
    assert warc.read_archives(spark, f"{tmp_path}/5").where("url = 'u%20r%0Al'").count() == 1
    warc.write_archives(pages.limit(0), f"{tmp_path}/none")
    assert warc.read_archives(spark, f"{tmp_path}/none").count() == 0
