"""Main text of web pages, site templates removed.

What a site repeats on page after page is no article. Every element's subtree
is hashed, hashes are counted per host, and subtrees that recur on many of a
host's pages are deleted, along with elements that say themselves that they
are navigation, adverts and the like. That holds inside an <article> or <main>
as well, unless most of its text would go: such a page is a copy of others and
keeps its text.

Menus and adverts often have other words on every page. What lies beside the
element with most of a page's text is therefore hashed a second time, by its
shape: tags and class names without any text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm.tables import stored
from fitloom.llm.words import blocks
from fitloom.sources.tables import read_table

BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5"
    " h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose text isn't shown as such.
UNSHOWN = set("audio button canvas iframe noscript object script select style svg template textarea title video".split())
#: Elements without main text, whatever they hold.
SKIPPED = UNSHOWN | set("aside dialog footer form menu nav".split())
#: A class, id or role made of these words alone marks an element without main
#: text: "cookie-notice" does, "has-sidebar" doesn't.
MARKED = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices pagination popup"
    " promo promoted promotion related respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget"
    " widgets".split()
)
#: Elements that have no end tag, and so no text.
VOID = set("area base br col embed frame hr img input link meta param source track wbr".split())
#: Parts that every host's pages are dealt to, so that a large host is no task's own.
PARTS = 64
_SPACE = re.compile(r"\s+")
_NAME = re.compile(r"[^a-z\s]+")
_CLOSES_P = BLOCKS - {"body", "html"}


def marked(names: str) -> bool:
    """Whether one of the names, parted by white space, is of marked words alone."""
    return any(words and MARKED.issuperset(words) for words in (_NAME.sub(" ", name).split() for name in names.lower().split()))


class Element:
    """An element with text: blocks of text and elements, in page order. `inside`
    counts the characters of all its text, of that in links and of that in
    articles, skipped elements included; `chars` and `linked` leave those out."""

    __slots__ = ("tag", "names", "parts", "skipped", "article", "holds_article", "linked", "chars", "inside", "digest", "shape")

    def __init__(self, tag: str, names: str, skipped: bool, article: bool):
        self.tag, self.names, self.skipped, self.article = tag, names, skipped, article
        self.parts: list[str | Element] = []
        self.holds_article = False
        self.linked = self.chars = 0
        self.inside = [0, 0, 0]
        self.digest = self.shape = b""

    def children(self) -> list[Element]:
        return [part for part in self.parts if not isinstance(part, str)]

    def hash(self) -> None:
        """Sum up and hash the subtree, whose elements are hashed already."""
        state, shapes = blake2b(self.tag.encode(), digest_size=8), set()
        for part in self.parts:
            if isinstance(part, str):
                state.update(b"\0" + part.encode("utf-8", "replace"))
                shapes.add(b"text")
            elif not part.skipped:
                state.update(b"\1" + part.digest)
                shapes.add(part.shape)
                self.linked += part.linked
                self.chars += part.chars
                self.holds_article |= part.holds_article or part.tag in ("article", "main")
        self.digest = state.digest()
        shape = b"\2".join([f"{self.tag} {self.names}".encode("utf-8", "replace"), *sorted(shapes)])
        self.shape = blake2b(shape, digest_size=8, key=b"shape").digest()


class Page(HTMLParser):
    """Builds the tree of a page's block elements; inline ones are just text.
    Without `by_name`, elements aren't skipped for what they call themselves.
    Nothing here recurses, as pages may be nested without limit."""

    def __init__(self, html: str, by_name: bool = True):
        super().__init__(convert_charrefs=True)
        self.by_name = by_name
        self.root = Element("html", "", False, False)
        self.elements, self.open, self.opened = [self.root], [self.root], Counter()
        self.text, self.links, self.linked = [], 0, 0
        self.muted, self.muted_depth = "", 0
        self.doubtful: list[tuple[Element, bool]] = []
        self.feed(html)
        self.close()
        self._end_block()
        # Children come after their parents, so backwards they are done first.
        for element in reversed(self.elements):
            for child in element.children():
                element.inside = [a + b for a, b in zip(element.inside, child.inside)]
        self._show_wrappers()
        for element in self.elements:
            for child in element.children() if element.skipped else ():
                child.skipped = True
        for element in reversed(self.elements):
            element.hash()

    def _show_wrappers(self) -> None:
        """Don't skip what holds most of the page's articles or, on a page without
        any, most of its text: a layout's wrapper may be named like a part of it."""
        text, _, articles = self.root.inside
        for element, wraps_text in self.doubtful:
            own, linked, within = element.inside
            if 2 * within > articles or not articles and wraps_text and 2 * own > text and 2 * linked <= own:
                element.skipped = False

    def _end_block(self) -> None:
        text = _SPACE.sub(" ", "".join(self.text)).strip()
        if text:
            at = self.open[-1]
            at.parts.append(text)
            linked = min(self.linked, len(text))
            at.chars += len(text)
            at.linked += linked
            at.inside = [a + b for a, b in zip(at.inside, (len(text), linked, len(text) * at.article))]
        self.text, self.linked = [], 0

    def _leave(self) -> str:
        tag = self.open.pop().tag
        self.opened[tag] -= 1
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.muted and tag in ("article", "main") and self.muted not in SKIPPED:
            self.muted = ""
        if self.muted:
            self.muted_depth += tag == self.muted
            return
        if tag == "br":
            self.text.append(" ")
        self.links += tag == "a"
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        named = self.by_name and tag not in ("html", "body", "article", "main") and marked(names)
        above = self.open[-1]
        skipped = tag in (SKIPPED if self.by_name else UNSHOWN) or named or self.by_name and tag == "header" and not above.article
        if tag not in BLOCKS:
            if skipped and tag not in VOID:
                self.muted, self.muted_depth = tag, 1
            return
        self._end_block()
        if tag in _CLOSES_P and self.open[-1].tag == "p":
            self._leave()
        if tag in ("li", "tr", "td", "th", "dt", "dd") and self.open[-1].tag == tag:
            self._leave()
        if tag not in VOID:
            above = self.open[-1]
            names = " ".join(v or "" for k, v in attrs if k == "class")  # an id may be the page's own
            element = Element(tag, names, skipped, above.article or tag in ("article", "main"))
            if skipped and not above.article:
                self.doubtful.append((element, tag == "form" or tag not in SKIPPED and tag != "header"))
            above.parts.append(element)
            self.open.append(element)
            self.opened[tag] += 1
            self.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        if self.muted:
            self.muted_depth -= tag == self.muted
            if not self.muted_depth:
                self.muted = ""
            return
        self.links -= tag == "a" and self.links > 0
        if tag in BLOCKS and self.opened[tag]:
            self._end_block()
            while self._leave() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.muted:
            self.text.append(data)
            self.linked += len(data) if self.links else 0

    def beside(self) -> list[Element]:
        """What lies beside the element with most of the page's text and the
        elements around that, articles and its like excepted."""
        most, found = self.root, []
        plain = self.root.chars - self.root.linked
        while True:
            children = [e for e in most.children() if not e.skipped and e.chars]
            inner = next((e for e in children if 2 * (e.chars - e.linked) > plain), None)
            if inner is None:
                break
            found += [e for e in children if e is not inner]
            most = inner
        return [e for e in found if not (e.article or e.holds_article or (e.tag, e.names) == (most.tag, most.names))]


def number(digest: bytes) -> int:
    return int.from_bytes(digest, "little", signed=True)


def subtrees(page: Page) -> list[tuple[Element, int]]:
    """The hashes of every element that may be a template. One with an article
    inside is none."""
    found = [(e, number(e.digest)) for e in page.elements[1:] if e.chars and not e.skipped and not e.holds_article]
    return found + [(e, number(e.shape)) for e in page.beside()]


def main_text(html: str, templates: set[int], by_name: bool = True) -> str:
    """Text blocks of the page without skipped elements and templates, two line
    ends between blocks. Where articles have most of the text that is left,
    text outside of them is dropped."""
    page = Page(html, by_name)
    repeated = set()
    for element, digest in subtrees(page):
        if digest in templates:
            if element.article and 2 * element.linked <= element.chars:
                repeated.add(element)
            else:
                element.skipped = True
    texts: list[tuple[bool, bool, str]] = []
    rest = [(page.root, False, iter(page.root.parts))]
    while rest:
        element, again, parts = rest[-1]
        part = next(parts, None)
        if part is None:
            rest.pop()
        elif isinstance(part, str):
            texts.append((element.article, again, part))
        elif not part.skipped:
            rest.append((part, again or part in repeated, iter(part.parts)))

    within = sum(len(text) for article, _, text in texts if article)
    if 2 * sum(len(text) for _, again, text in texts if again) <= within:
        texts = [t for t in texts if not t[1]]
        within = sum(len(text) for article, _, text in texts if article)
    mostly = 2 * within > sum(len(text) for _, _, text in texts)
    return "\n\n".join(text for article, _, text in texts if article or not mostly)


def site_templates(pages: DataFrame, share: float, least: int, by_name: bool = True) -> DataFrame:
    """Per host: hashes of the subtrees that at least `share` of its pages
    have, and `least` pages; pages that are copies count once. A page has so
    many elements, so a host has that number divided by `share` at most."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "html"):
            rows = []
            for host, html in zip(block.column("host").to_pylist(), block.column("html").to_pylist()):
                page = Page(html, by_name)
                rows += [(host, number(page.root.digest), h) for h in {0, *(h for _, h in subtrees(page))}]
            columns = list(zip(*rows)) or [(), (), ()]
            kinds = (pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["host", "page", "subtree"])

    counts = pages.where("host is not null").select("host", "html").mapInArrow(hashes, "host string, page long, subtree long")
    counts = stored(counts.distinct().groupBy("host", "subtree").agg(F.count("*").alias("n")), "subtree-counts")
    all_pages = counts.where("subtree = 0").select("host", F.col("n").alias("pages"))  # every page has the hash 0
    often = (F.col("n") >= share * F.col("pages")) & (F.col("n") >= least) & (F.col("subtree") != 0)
    return counts.join(all_pages, "host").where(often).groupBy("host").agg(F.collect_list("subtree").alias("templates"))


def extract_main_text(pages: DataFrame, share: float = 0.3, least: int = 5, by_name: bool = True) -> DataFrame:
    """page_id, url and main text of every page; an empty text where there is
    none or html is null. Pages without a url have no site templates. Without
    `by_name`, only what a site repeats is removed, whatever it is called."""
    host = F.lower(F.regexp_extract("url", r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1))
    pages = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce("html", F.lit("")).alias("html"), host.alias("host")
    )
    templates = site_templates(pages, share, least, by_name).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    templated = pages.withColumn("part", F.pmod(F.hash("page_id", "url"), F.lit(PARTS))).join(templates, ["host", "part"], "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "html"):
            rows = zip(block.column("html").to_pylist(), block.column("templates").to_pylist())
            texts = [main_text(html, set(templates or ()), by_name) for html, templates in rows]
            yield pa.RecordBatch.from_arrays(
                [block.column("page_id"), block.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
            )

    columns = templated.select("page_id", "url", "html", "templates")
    return columns.mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page of the crawl, with its length."""
    texts = extract_main_text(read_table(spark, tables, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
