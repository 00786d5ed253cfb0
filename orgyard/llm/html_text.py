"""The main text of web pages, with each site's recurring parts removed.

Sites repeat their menus, boxes and notices from page to page.  Every element
that can hold such a part is hashed with all that is in it, Spark counts the
hashes per host, and a page loses the elements that recur with many articles of
its host.  Articles repeat too, when a site shows one text at several addresses;
so an element counts once for each distinct article that it is in or beside, and
no page loses an element that holds its article.  Paragraphs and headings of a
marked article are never counted: prose may be quoted.

What a page itself marks as a menu, header, footer, side bar, notice, advert,
form, script, style or reader comment goes in any case, also on hosts with few
pages, unless it is a frame around the page's article or main part.  If a page marks its article, the text is that of the article,
otherwise that of its main part or body.

Blocks (paragraphs, headings, list items, ...) are joined in page order by one
line feed; white space inside a block becomes one space; character references
are decoded.  A null page has an empty text; a page with a null or odd address
counts under the empty host; repeated rows are treated one by one.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orgyard.llm.common import checkpointed, join_same, read

#: A part is a template if it recurs with so many distinct articles of its host, however large that is.
MIN_ARTICLES = 5

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote li dt dd figcaption td th caption".split())
_PARTS = frozenset("div section nav aside header footer form ul ol dl table figure menu dialog".split())
_BLOCKS = _PROSE | _PARTS | frozenset("body article main tr hr fieldset address details summary".split())
_NEVER = frozenset("head script style noscript template button select textarea iframe object svg canvas".split())
#: These go too, but may be a frame around the article, as elements with marks may.
_ASIDE = frozenset("nav footer aside form menu dialog".split())
#: Words of a class or id that mark what is not the article.
_MARKS = frozenset("ad ads advert adverts advertisement banner sponsor sponsored promo sidebar menu nav navbar "
                   "navigation breadcrumb breadcrumbs header masthead footer comment comments cookie cookies "
                   "consent notice popup modal newsletter subscribe share social related".split())
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
         "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


_TOKEN = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(/?)([a-zA-Z][^\s/>]*)"""
                    r"""((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>)""", re.S)
#: Between the words of a name; "has-sidebar" and the like tell of a page's layout.
_WORDS = re.compile(r"\b(?:has|with|no)[-_][a-z_-]+|[^a-z]+")
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


def _marks(tag: str, attributes: str) -> set[str]:
    """The words of an element's names.  Those of prose are its whole class names
    only: headings are named after their subject, such as "related-work"."""
    names = _NAMES.findall(attributes)
    if tag in _PROSE:
        return {w for kind, value in names if kind.lower() != "id" for w in value.lower().strip("\"'").split()}
    return {w for _, value in names for w in _WORDS.split(value.lower())}


class _Element:
    __slots__ = ("tag", "kept", "place", "level", "first", "around", "content")

    def __init__(self, tag, kept, place, level, first, around=None):
        self.tag, self.kept, self.place, self.level, self.first = tag, kept, place, level, first
        self.around = around  # words of the block that it interrupts
        self.content = xxhash.xxh64(tag)


def _hash(texts) -> int:
    """The hash of some texts, signed as Spark has it."""
    return _signed(xxhash.xxh64_intdigest("\n".join(texts)))


def _signed(value: int) -> int:
    return value - ((value >> 63) << 64)


class _Page:
    """Collects ``blocks`` as (place, level, text).  place: 2 in an article, 1
    in the main part, 0 elsewhere; level: the number of marked elements around
    it, those inside an article left out.  Elements are noted with the range of
    their blocks: ``marked`` as (first, end); ``parts``, which may be a template,
    as (hash, first, end, whether in an article); and ``bodies``, the outermost
    articles and main parts, as (place, level, first, end)."""

    def __init__(self):
        self.marked, self.parts, self.bodies, self.blocks, self.words = [], [], [], [], []
        self.open = [_Element("", True, 0, 0, 0)]

    def flush(self):
        text = " ".join("".join(self.words).split())
        self.words = []
        if text:
            top = self.open[-1]
            top.content.update("\n" + text)
            if top.kept:
                self.blocks.append((top.place, top.level, text))

    def start(self, tag, attributes):
        if tag in _VOID:
            if tag in _BLOCKS:
                self.flush()
            elif tag == "br":
                self.words.append(" ")
            return
        if tag in _BLOCKS:
            self.flush()
            if any(x.tag == "p" for x in self.open[-8:]):
                self.close_to({"p"}, _PARTS | _NEVER | {"article", "main", "body"})
        if tag in _ENDS:
            self.close_to(_ENDS[tag], {"ul", "ol", "dl", "table", "select"})
        if tag not in _BLOCKS and tag not in _NEVER and tag not in _ASIDE:
            return  # inline: its text belongs to the block around it
        above = self.open[-1]
        place = 2 if tag == "article" else max(above.place, 1) if tag == "main" else above.place
        marks = _marks(tag, attributes) if attributes and tag not in ("body", "main") else set()
        if place == 2:
            marks.discard("header")
        aside = tag in _ASIDE or not marks.isdisjoint(_MARKS) or tag == "header" and place < 2
        gone = tag in _NEVER or aside and above.place == 2
        around = None
        if tag in _NEVER:  # the block goes on behind it
            around, self.words = self.words, []
        self.open.append(_Element(tag, above.kept and not gone, place, above.level + aside, len(self.blocks), around))

    def end(self, tag):
        if tag in _BLOCKS or tag in _ASIDE:
            self.flush()
        if tag in _BLOCKS or tag in _ASIDE or tag in _NEVER:
            self.close_to({tag}, set())

    def close_to(self, tags, walls):
        """Close the innermost open element of ``tags``, and what is in it."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                while len(self.open) > i:
                    self.close_one()
                return
            if self.open[i].tag in walls:
                return

    def close_one(self):
        self.flush()
        element = self.open.pop()
        self.words = element.around or []
        above, content = self.open[-1], element.content.intdigest()
        above.content.update(content.to_bytes(8, "little"))
        if len(self.blocks) == element.first:
            return
        if element.place > above.place:
            self.bodies.append((element.place, element.level, element.first, len(self.blocks)))
        if element.level > above.level:
            self.marked.append((element.first, len(self.blocks)))
        if element.tag in _PARTS or element.tag == "p" and element.place < 2:
            self.parts.append((_signed(content), element.first, len(self.blocks), element.place == 2))

    def read(self, html: str | None):
        html, at = html or "", 0
        while token := _TOKEN.search(html, at):
            if token.start() > at:
                self.words.append(unescape(html[at:token.start()]))
            at = token.end()
            closing, tag, attributes = token.groups()
            if not tag:
                continue
            tag = tag.lower()
            if closing:
                self.end(tag)
            elif tag in ("script", "style"):  # holds no markup up to its end tag
                end = re.compile(f"</{tag}", re.I).search(html, at)
                at = end.start() if end else len(html)
                self.start(tag, attributes)
            else:
                self.start(tag, attributes)
        self.words.append(unescape(html[at:]))
        self.flush()
        while len(self.open) > 1:
            self.close_one()
        return self


    def size(self, first: int, end: int) -> int:
        return sum(len(text) for _, _, text in self.blocks[first:end])

    def body(self) -> tuple[int, int] | None:
        """The range of the page's article, else of its main part, if it marks
        one: the longest of those with the fewest marked elements around them.
        Where these are all marked, they may be reader comments or adverts
        beside a text that is not marked as an article, if that is longer."""
        for place in (2, 1):
            found = [(level, -self.size(first, end), first, end) for p, level, first, end in self.bodies if p == place]
            if found:
                level, size, first, end = min(found)
                beside = sum(len(text) for p, n, text in self.blocks if p < place and n < level and (p or not n))
                if place == 1 or -size > beside:
                    return first, end
        return None

    def left(self, templates=frozenset()) -> tuple[tuple[int, int] | None, bytearray]:
        """The page's article or main part, and a 1 for each block that stays:
        no marked element or template does, unless it holds the article."""
        body, kept = self.body(), bytearray(b"\1" * len(self.blocks))
        for first, end in self.marked + [(f, e) for part, f, e, _ in self.parts if part in templates]:
            if not _holds(first, end, body):
                kept[first:end] = bytes(end - first)
        return body, kept

    def candidates(self) -> set[tuple[int, int]]:
        """Every part that may be a template, with the hash of the article that
        it is in, or else of the page's article."""
        body, kept = self.left()
        text = lambda first, end: _hash(self.blocks[i][2] for i in range(first, end) if kept[i])
        own = text(*body or (0, len(kept)))
        articles = [(end, text(first, end)) for place, _, first, end in self.bodies if place == 2]
        found, at = set(), 0
        for part, first, end, inside in self.parts:  # in the order of their ends, as the articles are
            if kept.find(1, first, end) < 0 or _holds(first, end, body) and not inside:
                continue
            while inside and articles[at][0] < end:
                at += 1
            found.add((part, articles[at][1] if inside else own))
        return found

    def text(self, templates=frozenset()) -> str:
        """The article without the given parts."""
        kept = self.left(templates)[1]
        blocks = [(place, text) for (place, _, text), stays in zip(self.blocks, kept) if stays]
        place = max((p for p, _ in blocks), default=0)
        return "\n".join(text for p, text in blocks if p == place)


def _holds(first: int, end: int, body: tuple[int, int] | None) -> bool:
    return body is not None and first <= body[0] and body[1] <= end


def main_text(html: str | None, templates=frozenset()) -> str:
    """The article of one page without the given parts."""
    return _Page().read(html).text(templates)


_FOUND = pa.list_(pa.struct([("part", pa.int64()), ("article", pa.int64())]))


@F.arrow_udf(T.ArrayType(T.StructType().add("part", "long").add("article", "long")))
def _parts(pages: pa.Array) -> pa.Array:
    return pa.array([sorted(_Page().read(x.as_py()).candidates()) for x in pages], _FOUND)


@F.arrow_udf(T.StringType())
def _main_text(pages: pa.Array, templates: pa.Array) -> pa.Array:
    return pa.array([main_text(x.as_py(), frozenset(t.as_py() or ())) for x, t in zip(pages, templates)],
                    pa.string())


def _host() -> Column:
    host = F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1)
    return F.xxhash64(F.coalesce(host, F.lit("")))


def recurring_parts(pages: DataFrame, min_articles: int = MIN_ARTICLES) -> DataFrame:
    """``page_id, page_key, templates``: the hashes that each page is to lose."""
    parts = checkpointed(pages.select(F.col("page_id").cast("long").alias("page_id"),
                                      F.xxhash64("html").alias("page_key"), _host().alias("host"),
                                      _parts("html").alias("parts")))
    each = parts.select("page_id", "page_key", "host", F.inline("parts"))
    often = (each.select("host", "part", "article").distinct()
             .groupBy("host", "part").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_articles)
             .select("host", "part"))
    return (each.join(often, ["host", "part"]).groupBy("page_id", "page_key")
            .agg(F.collect_set("part").alias("templates")))


def extract_main_text(pages: DataFrame, min_articles: int = MIN_ARTICLES) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id, url, html``)."""
    left = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html",
                        F.xxhash64("html").alias("page_key"))
    lost = recurring_parts(pages, min_articles)
    return (join_same(left, lost, ["page_id", "page_key"])
            .select("page_id", "url", _main_text("html", "templates").alias("text")))


def html_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with its main text and that text's length in code points."""
    return (extract_main_text(read(spark, folder, "pages"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
