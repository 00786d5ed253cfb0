"""Main text of made-up pages."""

import html
import os
import re

import pytest

from orgyard.llm.html_text import extract_main_text, html_text_job, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head>
<body><header><h1>Site</h1></header><nav><ul><li><a href=/a>Menu</a></li></ul></nav><!-- ad -->
<div class="ad">Buy</div><article><h1>A &amp; B</h1><p><b>One  <i>two</i>.<br><p>Three&nbsp;four</p>
<form>Mail me</form><ul><li>x<li>y</ul><pre>a
b</pre><aside>box</aside></article><section id="comments"><article>me too</article></section>
<footer>&copy; us</footer></body></html>"""


def test_article_only():
    assert main_text(PAGE) == "A & B\nOne two.\nThree four\nx\ny\na b"


def test_odd_pages():
    assert main_text(None) == main_text("") == main_text("<p></p>") == ""
    assert main_text("plain &lt;text&gt;") == "plain <text>"
    assert main_text("<div>a<div>b</div>c</p></div></div>d") == "a\nb\nc\nd"
    assert main_text("<p>" * 3000 + "deep" + "<div>" * 3000 + "er") == "deep\ner"


def test_frames_with_marks_keep_the_article():
    aside, comments = '<div class="sidebar">Menu</div>', "<section id=comments><article>me too</article></section>"
    article = "<article><p>The story</p><p class=ad>Buy</p></article>"
    for frame in ('<div class="layout has-sidebar">', "<div id=banner-page><div class=share>", "<form>", "<aside>"):
        assert main_text(f"<header>Site</header>{frame}{aside}{article}{comments}") == "The story"
        assert main_text(f"{frame}{aside}<main><p>The story</p>{comments}</main></div>") == "The story"
    assert main_text('<article class="post related">The story</article>') == "The story"
    assert main_text(f"<div>A whole story</div>{aside}{comments}") == "A whole story"
    assert main_text(f'<div class="has-sidebar"><p>The story</p>{aside}</div>') == "The story"


@pytest.mark.parametrize("inline", [
    "<script>x('</p>')</script>", "<style>p{}</style>", "<noscript><p>No</p> script</noscript>", "<iframe src=a>No</iframe>",
    "<svg><text>No</text></svg>", "<button>No</button>", "<select><option>No<option>No</select>"])
def test_text_around_dropped_elements_stays(inline):
    assert main_text(f"<p>Long sentence before {inline} and <b>after</b> it.</p>x") == "Long sentence before and after it.\nx"
    assert main_text(f"<article>One{inline}two<p>three {inline}</article>") == "Onetwo\nthree"


def test_prose_is_not_known_by_its_name():
    kept = ['<h2 id="related-work">', '<h2 id="social-impact">', '<p id="market-share">', '<p class="ad-hoc">', "<li id=comment>"]
    assert main_text("<article>" + "".join(f"{tag}{i}" for i, tag in enumerate(kept)) + "</article>") == "0\n1\n2\n3\n4"
    assert main_text('<article><p>Text<p class="small ad">Buy</p><div id="comments-list">me too</div></article>') == "Text"


def test_recurring_parts_of_a_host_go(spark):
    def page(i, host, body):
        return (i, f"https://{host}/p{i}", f"<body><div>Welcome to the site</div>{body}</body>", 1)
    rows = [page(i, "a.example", f"<p>own text {i}</p>") for i in range(8)]
    rows += [page(i, "b.example", f"<p>own text {i}</p>") for i in range(20, 22)]  # too few to tell
    rows += [page(i, "c.example", "<article><h1>Same</h1><p>story</p></article>") for i in range(30, 39)]
    rows += [(50, None, None, 1), (None, "x", "<p>no id", 1), rows[0]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host int")
    got = sorted(((r.page_id or 0, r.text) for r in extract_main_text(pages).collect()))
    want = [(i, f"own text {i}") for i in range(8)] + [(0, "own text 0"), (0, "no id"), (50, "")]
    want += [(i, f"Welcome to the site\nown text {i}") for i in range(20, 22)]
    want += [(i, "Same\nstory") for i in range(30, 39)]
    assert got == sorted(want)


def texts(spark, bodies):
    """The texts of one host's pages, in their order."""
    rows = [(i, f"https://a.example/{i}", f"<body>{b}</body>") for i, b in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return [r.text for r in extract_main_text(pages).orderBy("page_id").collect()]


def test_copies_of_an_article_count_once(spark):
    marked = "<div><article><div>Same <b>story</b></div><table><tr><td>1</table></article></div>"
    assert texts(spark, [f"<div>{i}</div>{marked}" for i in range(9)]) == ["Same story\n1"] * 9
    assert texts(spark, ["<div><p>Same</p><p>story</p></div>"] * 9) == ["Same\nstory"] * 9
    # Whole posts on list pages stay on their own pages, and boxes in and beside articles go.
    post = "<div><article><div>A long post</div></article></div>"
    box, card = "<div>Read more</div>", "<div><article><h3>Card</h3></article></div>"
    lists = [f"{post}<article><p>Another, longer post {i}</p>{box}</article>{card}" for i in range(6)]
    assert texts(spark, [post, *lists]) == ["A long post"] + [f"Another, longer post {i}" for i in range(6)]


def test_boxes_go_on_large_hosts_too(spark):
    box = "<div>Read our letter</div>"
    pages = [f"<article><p>Text {i}</p>{box * (i < 6)}</article>" for i in range(100)]
    pages += [f"{box * (i < 106)}<p>Text {i}</p>" for i in range(100, 200)]
    assert texts(spark, pages) == [f"Text {i}" for i in range(200)]


def test_no_rows(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_sample_pages_against_their_plain_articles(spark, sf01):
    """The articles of the sample pages hold nothing but headings and paragraphs."""
    def article(page):
        found = re.search("<article[^>]*>(.*?)</article>", page or "", re.S)
        blocks = re.split(r"</?(?:h\d|p|div|ul|li)\b[^>]*>", found[1]) if found else []
        plain = [" ".join(html.unescape(re.sub("<[^>]*>", "", re.sub("<br[^>]*>", " ", b))).split()) for b in blocks]
        return "\n".join(filter(None, plain))
    pages = spark.read.parquet(os.path.join(sf01, "pages.parquet")).collect()
    got = html_text_job(spark, sf01)
    assert got.dtypes == [("page_id", "bigint"), ("url", "string"), ("text", "string"), ("n_chars", "bigint")]
    rows = {r.page_id: r for r in got.collect()}
    marked = [p for p in pages if "<article" in (p.html or "")]
    assert len(rows) == len(pages) and len(marked) > 0.5 * len(pages)
    assert all(rows[p.page_id].text == article(p.html) for p in marked)
    assert all(r.n_chars == len(r.text) for r in rows.values())
