"""Main text of web pages, without what a site repeats around it.

Sites build pages from templates, so menus, footers, notices and adverts
recur from page to page. Every element that could be such a part is hashed
with all it holds, Spark counts each hash per host, and elements that recur
on many pages with different articles are deleted; inside a marked article
only those that most articles of the host have, as a few may quote the same
table or list. Elements whose kind or
name says that they are no article text go as well, which also covers hosts
with few pages. An element around an article or around nearly all text is no
aside, whatever its name. If a page marks its article, only that is read.

Headings, paragraphs and sections often have ids made from their own words.
Inside an article a name therefore counts only if all its parts are layout
words ("related-posts", but not "related-work"), and text elements stay
whatever their names are; a paragraph or list item goes if most articles of
the host repeat it. Comments are dropped even if each is marked as an article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotmarket.llm.batches import column, flat, packed, texts, unpacked
from spotmarket.llm.components import saved

#: An element goes if it stands on this many pages of a host that differ in their articles.
FEWEST_PAGES = 5
#: Inside a marked article, it must also stand in this share of the host's different articles.
LEAST_SHARE = 0.5
#: An element named like an aside is a wrapper of the article if it holds this many times the text found without it.
WRAPPER_TIMES = 10

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|math|iframe|object|textarea|select|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_ASIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav|navbar|navigation|menu|breadcrumbs?|sidebar|complementary|footer|contentinfo"
    r"|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|share|sharing|social|related|comments?|replies|respond|disqus|search)(?:$|[\s_\d-])",
    re.IGNORECASE,
)
_LAYOUT_ONLY = re.compile(
    r"(?:(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav|navbar|navigation|menu|breadcrumbs?|sidebar|complementary|footer|contentinfo"
    r"|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|share|sharing|social|related|comments?|replies|respond|disqus|search"
    r"|box|list|links?|section|area|widget|bar|wrap|wrapper|container|posts|articles|buttons?|icons?|form|block|slot|unit|inner|signup|top|bottom|left|right|\d+)(?:[_-]+|$))+",
    re.IGNORECASE,
)
_COMMENTS = re.compile(r"(?:comments?|reply|replies|respond|responses?)(?:[_-]+(?:body|item|content|list|section|area|wrap|wrapper|container|thread|\d+))*", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr del".split())
NO_TEXT = frozenset("nav footer aside form button dialog menu head".split())
NEVER_WRAPS = NO_TEXT - {"form"} | {"header"}
IN_HEAD = frozenset("base link meta".split())
CLOSED_BY_NEXT = {"p": frozenset({"p"}), "li": frozenset({"li", "p"}), "dt": frozenset({"dt", "dd", "p"}), "dd": frozenset({"dt", "dd", "p"}), "tr": frozenset({"tr", "td", "th"}), "td": frozenset({"td", "th"}), "th": frozenset({"td", "th"})}
ARTICLE = frozenset({"article", "main"})
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre tr td th figcaption html body".split())
#: Text elements that a template may repeat as notices; headings that articles have in common are no notices.
NOTICES = frozenset({"p", "li"})


class Element(NamedTuple):
    """An open element: its tag, where it starts, whether its text is dropped, whether it is in the article.

    ``aside`` says whether it is dropped for its own tag or name, ``skipped``
    how much text had been dropped before it, ``n_blocks`` how many blocks
    had been read, ``in_comments`` whether it is named as reader comments or
    inside such an element. ``source`` hashes its markup and text, with the
    hash of each inner element in place of that.
    """

    tag: str
    start: int
    dropped: bool
    in_article: bool
    aside: bool
    skipped: int
    n_blocks: int
    in_comments: bool
    source: blake2b


class Page(NamedTuple):
    """Blocks of text with whether each is in the article, and the elements a template may have made.

    An element is a hash of its source; the lowest bit says whether it goes only if most
    articles of the host have it: inside a marked article, and for paragraphs and list items.
    """

    blocks: list[tuple[bool, str]]
    parts: list[int]


def _names(attributes: str) -> list[tuple[str, str]]:
    """Kind and value of the attributes that name an element."""
    return [(kind.lower(), a or b or c) for kind, a, b, c in _NAMES.findall(attributes)]


def _is_aside(tag: str, names: list[tuple[str, str]], in_article: bool) -> bool:
    if tag in ARTICLE:
        return False
    if tag in NO_TEXT or (tag == "header" and not in_article):
        return True
    if tag in ("html", "body") or (tag in PROSE and in_article):
        return False
    for kind, value in names:
        strict = in_article or tag in PROSE or (tag == "section" and kind == "id")
        if tag in PROSE and kind == "id":
            continue
        if _ASIDE.search(value) and (not strict or any(_ASIDE.search(name) and _LAYOUT_ONLY.fullmatch(name) for name in value.split())):
            return True
    return False


def _is_comment(names: list[tuple[str, str]]) -> bool:
    return any(_COMMENTS.fullmatch(name) for kind, value in names if kind != "role" for name in value.split())


def _bytes(html: str) -> bytes:
    return html.encode("utf-8", "surrogatepass")


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(_bytes(text), digest_size=8).digest(), "little", signed=True)


def _read(html: str, deleted: frozenset[int], wrappers: frozenset[int]) -> tuple[Page, set[int], dict[int, int]]:
    """Read a page, taking no element that starts at one of ``wrappers`` for an aside.

    Also gives where asides around articles start, and the length of text in
    those that could be wrappers of the article's text.
    """
    open_elements: list[Element] = []
    blocks: list[tuple[bool, str]] = []
    words: list[str] = []
    parts: list[int] = []
    around: set[int] = set()
    asides: dict[bool, dict[int, int]] = {False: {}, True: {}}
    open_tags: Counter[str] = Counter()
    last_article = -1
    skipped = 0
    at = 0

    def end_block() -> None:
        text = " ".join(unescape("".join(words)).split())
        words.clear()
        if text:
            blocks.append((bool(open_elements) and open_elements[-1].in_article, text))

    def close() -> None:
        element = open_elements[-1]
        source = element.source.digest()
        if element.aside and element.tag not in NEVER_WRAPS and not element.in_comments:
            asides[element.in_article][element.start] = skipped - element.skipped
        text_only = element.tag in INLINE or (element.tag in PROSE and element.tag not in NOTICES)
        if not text_only and element.tag not in ARTICLE and last_article <= element.start:
            part = int.from_bytes(source, "little", signed=True) & ~1 | (element.in_article or element.tag in NOTICES)
            parts.append(part)
            if part in deleted:
                end_block()
                del blocks[element.n_blocks :]
        open_elements.pop()
        open_tags[element.tag] -= 1
        note(source)

    def note(source: bytes) -> None:
        """Add to the hash of the innermost open element."""
        if open_elements:
            open_elements[-1].source.update(source)

    def close_head() -> None:
        """End the head if it is open; its end tag may be missing."""
        if open_elements and open_elements[-1].tag == "head":
            close()

    def read(text: str) -> None:
        nonlocal skipped
        if not text.isspace():
            close_head()
        note(_bytes(text))
        if open_elements and open_elements[-1].dropped:
            skipped += len(text.strip())
        else:
            words.append(text)

    for markup in _MARKUP.finditer(html):
        if markup.start() > at:
            read(html[at : markup.start()])
        at = markup.end()
        tag = (markup["tag"] or "").lower()
        if not tag:
            note(_bytes(markup[0]))
            continue
        if tag == "br":
            words.append(" ")
        if tag not in INLINE:
            end_block()
        if not markup["end"] and tag not in IN_HEAD:
            close_head()
        if markup["end"]:
            if open_tags[tag]:
                while open_elements[-1].tag != tag:
                    close()
                close()
        elif tag in VOID:
            note(_bytes(markup[0]))
        else:
            while open_elements and open_elements[-1].tag in CLOSED_BY_NEXT.get(tag, ()):
                close()
            above = open_elements[-1] if open_elements else Element("", 0, False, False, False, 0, 0, False, blake2b())
            names = _names(markup["attributes"])
            in_comments = above.in_comments or (tag not in INLINE and tag not in ("html", "body", "main") and _is_comment(names))
            # The first article of a page is no comment unless it says so itself.
            is_comment = tag == "article" and (_is_comment(names) or (in_comments and last_article >= 0))
            is_article = tag in ARTICLE and not is_comment
            aside = markup.start() not in wrappers and (is_comment or _is_aside(tag, names, above.in_article))
            if is_article:
                last_article = markup.start()
                in_comments = False
                if above.dropped:
                    around.update(element.start for element in open_elements if element.aside)
            source = blake2b(_bytes(markup[0]), digest_size=8)
            open_elements.append(Element(tag, markup.start(), above.dropped or aside, above.in_article or is_article, aside, skipped, len(blocks), in_comments, source))
            open_tags[tag] += 1
    if at < len(html):
        read(html[at:])
    end_block()
    while open_elements:
        close()
    return Page(blocks, parts), around, asides[last_article >= 0]


def read_page(html: str, deleted: frozenset[int] = frozenset()) -> Page:
    """Split a page into blocks, leaving out asides and elements with a deleted hash.

    Only the end of a page shows whether an aside holds an article, or nearly
    all text. Such a page is read again with these elements kept, from the
    outermost inwards.
    """
    page, around, asides = _read(html, deleted, frozenset())
    if around:
        page, _, asides = _read(html, deleted, frozenset(around))
    while (largest := max(asides.values(), default=0)) and largest > WRAPPER_TIMES * len(main_text(page)):
        around.update(start for start, size in asides.items() if size > 0.9 * largest)
        page, _, asides = _read(html, deleted, frozenset(around))
    return page


def main_text(page: Page) -> str:
    """The article's blocks, or all blocks of a page that marks none, a line each."""
    marked = any(in_article for in_article, _ in page.blocks)
    return "\n".join(text for in_article, text in page.blocks if in_article or not marked)


def site_parts(pages: DataFrame, fewest_pages: int = FEWEST_PAGES, least_share: float = LEAST_SHARE) -> DataFrame:
    """Hashes of elements to delete from each page: ``key``, ``deleted``.

    Pages that repeat an article count once, so an article that a site
    publishes again and again is no template.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat(batches):
            found = [read_page(html) for html in texts(batch, "html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([_hash(main_text(page)) for page in found]), pa.array([sorted(set(page.parts)) for page in found], pa.list_(pa.int64()))],
                names=["key", "host", "article", "parts"],
            )

    kind = pages.schema["key"].dataType.simpleString()
    sited = pages.select("key", "host", "html").filter("host IS NOT NULL AND key IS NOT NULL")
    found = saved(sited.mapInArrow(find, f"key {kind}, host string, article long, parts array<long>"), "site-parts")
    parts = found.select("key", "host", "article", F.explode("parts").alias("part")).select(
        "key", "host", "article", F.shiftright("part", 1).alias("element"), F.col("part").bitwiseAND(1).alias("if_in_most")
    )
    # Dealt out by element first, the articles of an element are told apart and counted without a second shuffle.
    recurring = parts.select("host", "element", "article").repartition("host", "element").distinct().groupBy("host", "element").count().filter(F.col("count") >= fewest_pages)
    articles = found.select("host", "article").distinct().groupBy("host").agg(F.count("*").alias("articles"))
    judged = recurring.join(articles, "host").select("host", "element", (F.col("count") >= least_share * F.col("articles")).alias("in_most"))
    gone = parts.join(judged, ["host", "element"]).filter(F.col("in_most") | (F.col("if_in_most") == 0))
    return gone.groupBy("key").agg(F.collect_set(F.shiftleft("element", 1).bitwiseOR(F.col("if_in_most"))).alias("deleted"))


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Main text of every page: key, url, ``text`` and ``n_chars``.

    A null page is empty and gives an empty text. Pages without a host or a
    key have no site to compare with and lose only elements that name
    themselves as asides.
    """
    host = F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    chosen = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.when(host != "", host).alias("host"), F.col(html).alias("html"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in unpacked(batches, "html"):
            found = [main_text(read_page(source, frozenset(gone or ()))) for source, gone in zip(texts(batch, "html"), column(batch, "deleted"), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.string()), pa.array([len(text) for text in found], pa.int64())], names=["key", "url", "text", "n_chars"])

    kind = pages.schema[key].dataType.simpleString()
    joined = packed(chosen.select("key", "url", "html"), "html").join(site_parts(chosen), "key", "left").select("key", "url", "html", "deleted")
    return joined.mapInArrow(read, f"key {kind}, url string, text string, n_chars long").withColumnsRenamed({"key": key, "url": url})
