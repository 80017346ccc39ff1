"""Main text of pages invented for the test."""

import re
from collections import Counter, defaultdict

from fitloom.llm.main_text import Page, extract_main_text, main_text, site_templates, subtrees

PAGE = """<!DOCTYPE html><html><head><title>t</title><style>p{{}}</style></head><body><header><h1>Site</h1></header>
<nav><a href="/">Home</a></nav><div class="cookie-notice">We bake</div><div><p>Same on every page</p></div>
<main><h2>A &amp; {n}</h2><p>one <b>two</b>
 three<br>four<p>five<script>var a = "</p>";</script><ul><li>x<li>y</ul>
<section id="comments"><p>First!</p></section></main><aside>more</aside><form>Name</form><footer>&copy; me</footer></body></html>"""


def test_elements():
    assert main_text(PAGE.format(n=1), set()) == "A & 1\n\none two three four\n\nfive\n\nx\n\ny"
    assert main_text("", set()) == "" and main_text("just <i>text</i>", set()) == "just text"
    assert main_text("<p>a</b></div><p>b", set()) == "a\n\nb"


def test_tags_without_an_end_hide_nothing():
    assert main_text('<p>a<input class="search-field">b<img class="share">c</p><hr class="ad"><p>d', set()) == "abc\n\nd"
    assert main_text("<head><title>t</title><meta name=x><style>p{}</style><body><p>text", set()) == "text"


def test_wrappers_named_like_a_part_of_the_page_stay():
    article = "<article><p>A long article</p><div class='share'>Tell</div></article>"
    teaser = "<aside><article>Next</article></aside>"
    for name in ("site has-sidebar", "sidebar", "nav-menu page"):
        assert main_text(f"<div class='{name}'>{teaser}{article}</div>", set()) == "A long article"
    assert main_text("<form id='search'><p>All of the text</p></form><div class='cookie-notice'>We bake</div>", set()) == "All of the text"


def test_templates_are_found_per_host(spark):
    page = "<html><body><div><span>Best site</span></div><div>page {}</div></body></html>"
    rows = [(i, f"https://a.example/{i}", page.format(i)) for i in range(20)]
    rows += [(20, "https://b.example/1", page.format(20)), (21, None, page.format(21)), (22, "https://a.example/x", None)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"page {i}" for i in range(20)} | {20: "Best site\n\npage 20", 21: "Best site\n\npage 21", 22: ""}


def test_templates_inside_articles_and_text_beside_teasers(spark):
    page = "<main><p>Text number {0} of this site</p><div><p>Read our rules</p></div></main>"
    beside = "<article>Teaser {0}</article><div>The main text of page {0}</div>"
    rows = [(i, f"https://{h}.example/{i}", p.format(i)) for h, p in (("a", page), ("b", beside)) for i in range(20)]
    found = {r.url: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {found[f"https://a.example/{i}"] == f"Text number {i} of this site" for i in range(20)} == {True}
    assert {found[f"https://b.example/{i}"] == f"Teaser {i}\n\nThe main text of page {i}" for i in range(20)} == {True}


def test_copied_articles_stay(spark):
    page = "<body><nav>x</nav><article><p>The same article</p></article></body>"
    table = spark.createDataFrame([(i, "https://a.example/", page) for i in range(30)], "page_id long, url string, html string")
    assert {r.text for r in extract_main_text(table).collect()} == {"The same article"}
    assert extract_main_text(table.limit(0)).collect() == []
    changed = [(i, "https://a.example/", page.replace("</article>", f"<p>{i}</p></article>")) for i in range(30)]
    texts = {r.text for r in extract_main_text(spark.createDataFrame(changed, table.schema)).collect()}
    assert texts == {f"The same article\n\n{i}" for i in range(30)}


def test_pages_may_be_nested_and_long_without_limit():
    depth = 100_000
    assert main_text("<div>" * depth + "deep" + "</div>" * depth + "<p>end", set()) == "deep\n\nend"
    assert main_text("<div>a" * depth, set()) == "\n\n".join("a" * depth)
    assert main_text("<span class=ad>" * depth + "x" + "</span>" * depth + "text", set()) == "text"
    assert len(main_text("<article>" + "<p>word " * depth, set())) == 6 * depth - 2


def odd_pages(spark):
    """Made-up pages of three sites, with odd rows and columns named like the job's own."""
    page = "<body><div class=top><a href=/{0}>To {0}</a> <a href=/>Home</a></div><div class=post><p>{1}</p><p>Text {0} of the site</p></div></body>"
    rows = [(i, f"https://{'abc'[i % 3]}.example/{i}", page.format(i, "word " * (i % 7 + 9)), i) for i in range(90)]
    rows += rows[:3] + [(200, None, page.format(1, "x"), 0), (None, "https://a.example/", None, 0), (201, "no address", "", 0)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, host int").repartition(4)


def test_templates_equal_a_plain_count(spark):
    pages = odd_pages(spark).withColumnRenamed("host", "part").selectExpr("*", "regexp_extract(url, '//([^/]*)', 1) as host")
    seen, copies = defaultdict(Counter), set()
    for r in pages.collect():
        page = Page(r.html or "")
        if r.host is not None and (r.host, page.root.digest) not in copies:
            copies.add((r.host, page.root.digest))
            seen[r.host].update({0, *(h for _, h in subtrees(page))})
    want = {host: {h for h, n in own.items() if h and n >= 5 and n >= 0.3 * own[0]} for host, own in seen.items()}
    found = {r.host: set(r.templates) for r in site_templates(pages.na.fill({"html": ""}), 0.3, 5).collect()}
    assert found == {host: own for host, own in want.items() if own} and len(found) == 3


def test_menus_that_vary_in_wording_go_by_their_shape(spark):
    found = {r.page_id: r.text for r in extract_main_text(odd_pages(spark)).collect()}
    assert all(text.endswith(f"Text {i} of the site") and "Home" not in text for i, text in found.items() if i is not None and i < 200)
    assert found[None] == found[201] == "" and "Home" in found[200]


def test_counting_alone_finds_what_names_would(spark, tables_dir):
    """Without regard to names, menus and adverts of sites with enough pages go,
    and articles stay as they are."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    sites = Counter(re.sub("^[^/]*//([^/]*).*", r"\1", r.url) for r in pages.select("url").collect() if r.url)
    named = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    counted = [r for r in extract_main_text(pages, by_name=False).collect() if r.url and sites[re.sub("^[^/]*//([^/]*).*", r"\1", r.url)] >= 8]
    assert len(counted) > 50 and all(r.text == named[r.page_id] for r in counted)
