import time

import pytest

from seriesmatch.llm.main_text import extract_main_text, main_text
from seriesmatch.llm.url_rules import judge_urls, page_links

PAGE = """<!DOCTYPE html><html><head><title>Not this</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><p>Site name, with, many, commas, and more, text than the article itself has in total</p></header>
<nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="ad">Buy, buy, buy</div><div id="cookie-notice">We, use, cookies</div>
<div class="layout"><article><h1>Head&shy;line &amp; more</h1><p>One <b>bold</b>er word,<br>then
 more.<p title="a > b">Two &lt;tags&gt;.</p><aside>Sidebar</aside><form><p>Sign up</p></form>
<div class="comments"><p>Reader comment, rather long, much longer than all of the article put together</p></div><p>Three.</article></div>
<footer>&copy; Site</footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE) == "Head­line & more One bolder word, then more. Two <tags>. Three."


def test_best_container_and_its_siblings():
    story = "<p>A long paragraph, with commas, that tells a story of some length.</p>" * 3
    html = f"<body><div><div class='a'>{story}</div><div class='b'>{story}</div><div><a href='x'>many links, more links, yet more</a></div></div></body>"
    assert main_text(html).count("story") == 6 and "links" not in main_text(html)


def test_wrappers_with_names_of_boilerplate():
    story = "<p>A long paragraph, with commas, that tells a story of some length.</p>" * 3
    side = "<div class='sidebar'><p>Other things</p></div>"
    for page in (f"<div class='layout has-sidebar'><article>{story}</article>{side}</div>", f"<form><div class='text'>{story}</div>{side}</form>",
                 f"<article><div class='elementor-widget'>{story}</div>{side}</article>", f"<div class='layout has-sidebar'><div>{story}</div>{side}</div>"):
        assert main_text(f"<body>{page}</body>").count("story") == 3 and "Other" not in main_text(f"<body>{page}</body>")
    # Long comments stay out, in articles of their own or not.
    for comments in (f"<article>{story}</article>", story * 2):
        assert main_text(f"<body><article>{story}</article><div id='comments'>{comments}</div></body>").count("story") == 3


def test_headings_lists_and_quotes_beside_the_best_container():
    story = "<p>A long paragraph, with commas, that tells a story of some length.</p>" * 3
    html = f"<body><div><h1>Title</h1><ul><li>Point</li></ul><div>{story}</div><blockquote>Quote</blockquote><section>End</section><ul><li><a href='x'>Menu</a></li></ul></div></body>"
    text = main_text(html)
    assert text.startswith("Title Point A long") and text.endswith("length. Quote End")


def test_odd_pages(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "plain  text"), (4, "u", "<p>open <b>end"), (5, "u", "<a href=\"x>never closed"), (5, "u", "<p></p>"), (6, "u", "<p>x</p>" * 50_000)]
    found = {(row.page_id, row.text[:20], row.n_chars) for row in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {(1, "", 0), (2, "", 0), (3, "plain text", 10), (4, "open end", 8), (5, "", 0), (6, "x x x x x x x x x x ", 99_999)} <= found and len(found) == 7


def test_rules_aliases_and_precedence(spark):
    rules = spark.createDataFrame([("bad.org/", "block"), ("bad.org/good/", "allow"), ("ok.com/", "allow")], "rule string, verdict string")
    rows = [
        (1, "http://WWW.Bad.org/x?q#f", None), (2, "https://bad.org/good/1", ""), (3, "https://notbad.org/x", None), (4, None, None), (5, "no address", None),
        (6, "https://mirror.net/x", "<link href='https://bad.org/x' rel=canonical>"), (7, "https://old.net/y", '<meta http-equiv="refresh" content="0; url=https://mirror.net/x">'),
        (8, "https://twice.net/", '<link rel="canonical" href="https://bad.org/y">'), (9, "https://twice.net", '<link rel="canonical" href="https://ok.com/z">'),
        (10, "https://bad.org", None), (1, "http://WWW.Bad.org/x?q#f", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = sorted(tuple(row) for row in judge_urls(pages, rules, page_links(pages)).fillna("-").collect())
    assert found == [
        (1, "www.bad.org", "/x", "bad.org/", "block"), (1, "www.bad.org", "/x", "bad.org/", "block"), (2, "bad.org", "/good/1", "bad.org/good/", "allow"),
        (3, "notbad.org", "/x", "-", "allow"), (4, "", "", "-", "allow"), (5, "", "", "-", "allow"), (6, "mirror.net", "/x", "-", "block"),
        (7, "old.net", "/y", "-", "block"), (8, "twice.net", "/", "-", "allow"), (9, "twice.net", "", "-", "allow"), (10, "bad.org", "", "-", "allow")]


def test_targets_are_resolved_and_meet_other_forms_of_their_address(spark):
    rules = spark.createDataFrame([("bad.org/", "block")], "rule string, verdict string")
    link = "<link rel='canonical' href='{}'>".format
    rows = [
        (1, "https://a.com/x/old", link("page.html")), (2, "https://a.com/x/page.html", link("https://bad.org/1")),
        (3, "https://b.com/", link("http://m.c.com/x")), (4, "https://c.com/x", link("//bad.org/2")),
        (5, "https://d.com/", link("/y?a=1&amp;b=2")), (6, "https://d.com/y?a=1&b=2", link("https://bad.org/3")),
        (7, "https://e.com/a/b", link("../z")), (8, "https://e.com/z", link("https://bad.org/4")), (9, "https://f.com/", link("http://[no"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {row.page_id: row.verdict for row in judge_urls(pages, rules, page_links(pages)).collect()}
    assert found == {**dict.fromkeys(range(1, 9), "block"), 9: "allow"}


def test_short_hosts_are_not_taken_for_prefixes(spark):
    rules = spark.createDataFrame([("www.com/", "block")], "rule string, verdict string")
    pages = spark.createDataFrame([(1, "https://www.com/", ""), (2, "https://m.com/", ""), (3, "https://com/", "")], "page_id long, url string, html string")
    assert {row.page_id: row.verdict for row in judge_urls(pages, rules, page_links(pages)).collect()} == {1: "block", 2: "allow", 3: "allow"}


def test_formulas_and_references_beside_elements():
    assert main_text("<p>Let <math><mi>x</mi><annotation>\\TeX x</annotation></math>, then, be small.</p>") == "Let x, then, be small."
    assert main_text("<p>AT&<b>copy</b> &copy; &amp;lt; a&nbsp;b</p>") == "AT&copy © &lt; a b"
    assert main_text("<p>One</p> 1 <2 <!-- two") == "One 1 <2"


@pytest.mark.parametrize("piece", ["<b>word ", "<a word ", "<b>word</i> ", "<b><h1>word</h1>", "<div>word "])
def test_malformed_pages_take_time_in_proportion_to_their_length(piece):
    start = time.perf_counter()
    assert main_text(piece * (1_000_000 // len(piece))).count("word") == 1_000_000 // len(piece)
    assert time.perf_counter() - start < 30
