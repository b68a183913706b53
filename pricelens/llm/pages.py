"""Main text of web pages: the article without what surrounds it.

Paragraphs score for their length and their commas and pass the points on to the blocks
around them, less with distance.  Points count less where much of a block's text is
links.  The block with the best score holds the article; blocks beside it that read like
it belong to it too.  Menus, forms, adverts, comments and the like are left out before.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*+)>|<[!?][^>]*>", re.DOTALL
)
#: Elements whose content is no markup; everything up to their end tag belongs to them.
RAW = frozenset("script style textarea title noscript template iframe xmp noembed noframes".split())
RAW_END = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.IGNORECASE) for name in RAW}
#: Tags that open no element here: those without content, and those around the whole page.
EMPTY = frozenset("html head body area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run within a line; all others begin a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
#: Elements that never belong to the article.
OUTSIDE = frozenset("nav footer aside form button select option dialog menu object svg canvas audio video".split()) | RAW
#: Words in the class, id or role of elements that don't either.
OUTSIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner cookie cookies "
    "consent gdpr notice notices notification alert popup modal overlay newsletter subscribe subscription signup login "
    "comment comments commentlist disqus respond reply replies discussion sidebar sidebars widget widgets rail footer "
    "foot colophon copyright masthead header topbar navbar nav navigation menu menus breadcrumb breadcrumbs pagination "
    "pager share sharing social related recommended recommendations teaser teasers toolbar search complementary "
    "contentinfo skip tags".split()
)
#: Those that tell remarks and teasers from the article where they are article elements, too.
REMARKS = frozenset("comment comments reply related teaser teasers recommended".split())
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|itemprop|hidden|aria-hidden|style)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.IGNORECASE)
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: An open element on the left ends where one on the right begins.
ENDED_BY = {
    "p": frozenset(
        "address article aside blockquote center details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
        "header hr main nav ol p pre section table ul".split()
    ),
    "li": frozenset(("li",)),
    "dt": frozenset(("dt", "dd")),
    "dd": frozenset(("dt", "dd")),
    "td": frozenset(("td", "th", "tr", "tbody", "tfoot")),
    "th": frozenset(("td", "th", "tr", "tbody", "tfoot")),
    "tr": frozenset(("tr", "tbody", "tfoot")),
}
#: Elements beyond which such an end isn't looked for.
BARRIERS = frozenset("table ul ol dl div section article main body blockquote aside nav header footer form".split())
#: Blocks that belong to the article where they stand beside it.
PARAGRAPHS = frozenset("p pre blockquote ul ol dl table figure".split())
COMMA = re.compile("[,،、，]")
#: What the holder of a paragraph gets of its points, and the elements around it.
SHARES = (1, 1 / 2, 1 / 6, 1 / 9)


class Node:
    """An element.  ``kind`` is ``main`` for article elements, ``plain``, ``outside`` of the article, ``named`` if only
    its class or id says so, or ``title`` for an article's header, of which only the headings count."""

    __slots__ = ("commas", "kind", "length", "linked", "look", "name", "parent", "parts", "score")

    def __init__(self, name: str, parent: Node | None, kind: str, attributes: str = "") -> None:
        self.name, self.parent, self.kind, self.look = name, parent, kind, name + attributes
        self.parts: list[str | Node] = []
        self.score = 0.0
        self.length = self.linked = self.commas = 0

    def inner(self) -> list[Node]:
        """The elements directly below that may belong to the article."""
        return [part for part in self.parts if isinstance(part, Node) and part.kind not in ("outside", "named")]

    def own(self) -> list[str]:
        return [] if self.kind == "title" else [part for part in self.parts if isinstance(part, str)]


def around(node: Node | None) -> Iterator[Node]:
    """The element and all that hold it, from the inside out."""
    while node is not None:
        yield node
        node = node.parent


def kind_of(name: str, attributes: str, parent: Node) -> str:
    if name in OUTSIDE:
        return "outside"
    if name == "header":
        return "title" if any(node.kind == "main" for node in around(parent)) else "named"
    if parent.kind == "title" and name not in HEADINGS:
        return "title" if name in ("div", "hgroup") else "outside"
    kind = "main" if name in ("article", "main") else "plain"
    words = set()
    for key, value in ATTRIBUTE.findall(attributes) if attributes else ():
        key, value = key.lower(), value.strip("\"'")
        if key == "hidden" or (key == "aria-hidden" and value == "true") or (key == "style" and HIDDEN.search(value)):
            return "outside"
        if (key, value) in (("itemprop", "articleBody"), ("role", "main")):
            kind = "main"
        elif key in ("class", "id", "role"):
            words.update(w.lower() for w in WORD.findall(value))
    if name not in HEADINGS and words & (REMARKS if kind == "main" else OUTSIDE_WORDS):
        return "named"
    return kind


def parsed(html: str) -> Node:
    """The page as a tree.  End tags that open nothing are skipped; open elements end with the page."""
    root = node = Node("html", None, "plain")
    at, end = 0, len(html)
    while at < end:
        tag = TOKEN.search(html, at)
        if tag is None:
            # A tag that the page's end cuts off is no text.
            cut = re.search(r"<[a-zA-Z/!?][^<]*\Z", html[at:])
            node.parts.append(html[at : at + cut.start()] if cut else html[at:])
            break
        if tag.start() > at:
            node.parts.append(html[at : tag.start()])
        at = tag.end()
        if tag[2] is None:
            continue
        name = tag[2].lower()
        if tag[1]:
            node = closed(node, name)
        elif name in RAW:
            stop = RAW_END[name].search(html, at)
            at = stop.end() if stop else end
        elif name in EMPTY:
            node.parts.append(" " if name in ("br", "hr") else "")
        else:
            parent = room_for(node, name)
            node = Node(name, parent, kind_of(name, tag[3], parent), tag[3])
            parent.parts.append(node)
            if name == "h1" or node.kind == "main":
                # What holds the title or the article isn't outside, whatever its class says.
                for block in around(parent):
                    block.kind = "plain" if block.kind == "named" else block.kind
    return root


def closed(node: Node, name: str) -> Node:
    """The element around the innermost open ``name``, or ``node`` if none is open."""
    at: Node | None = node
    while at is not None and at.name != name:
        if name in INLINE and at.name not in INLINE:
            return node
        at = at.parent
    return at.parent or at if at is not None else node


def room_for(node: Node, name: str) -> Node:
    """The element that takes a new ``name``: those that end where it begins are closed."""
    at: Node | None = node
    while at is not None and at.name not in BARRIERS:
        if name in ENDED_BY.get(at.name, ()):
            return room_for(at.parent, name) if at.parent else at
        at = at.parent
    return node


def in_order(root: Node) -> list[Node]:
    """All elements that may belong to the article, parents first."""
    found, left = [], [root]
    while left:
        found.append(left.pop())
        left.extend(reversed(found[-1].inner()))
    return found


def measure(nodes: list[Node]) -> None:
    """Length of text and of links below every element, and the points of its paragraphs."""
    for node in reversed(nodes):
        inner, own = node.inner(), "".join(node.own())
        lines = [n for n in inner if n.name in INLINE]
        length = len(own.strip()) + sum(n.length for n in lines)
        node.length = length + sum(n.length for n in inner if n.name not in INLINE)
        node.linked = node.length if node.name == "a" else sum(n.linked for n in inner)
        node.commas = len(COMMA.findall(own)) + sum(n.commas for n in lines)
        if node.name not in INLINE and node.name not in HEADINGS and length >= 25:
            points = 1 + node.commas + min(length / 100, 3)
            # A block that has text beside other blocks is a paragraph and holds it, too.
            holder = node if len(lines) < len(inner) else node.parent or node
            for block, share in zip(around(holder), SHARES):
                block.score += points * share


def link_share(node: Node) -> float:
    return node.linked / node.length if node.length else 0.0


def worth(node: Node) -> float:
    return node.score * (1 - link_share(node))


def article_of(root: Node) -> list[Node]:
    """The elements that hold the article, in page order."""
    nodes = in_order(root)
    measure(nodes)
    best = max(nodes, key=worth)
    marked = [node for node in around(best) if node.kind == "main"]
    marked = [node for node in marked if node.name != "main"] or marked
    if marked:
        best = marked[-1]
    if best.parent is None:
        return [best]
    titled = any(node.name == "h1" for node in in_order(best))
    least = max(10.0, 0.2 * worth(best))
    kept: list[Node] = []
    headings: list[Node] = []
    for node in best.parent.inner():
        readable = node.length >= 80 if node.name in PARAGRAPHS else node.look == best.look != "div"
        like_it = worth(node) >= least or (readable and link_share(node) < 0.25)
        if node is best or (like_it and not marked):
            # A heading belongs to what follows it.
            kept += [*headings, node]
            headings = []
        elif node.name in HEADINGS:
            headings += [] if titled and node.name == "h1" else [node]
        else:
            headings = []
    return kept


def text_of(node: Node) -> str:
    """All text of an element; blocks are parted by a space."""
    out: list[str] = []
    left: list[str | Node] = [node]
    while left:
        part = left.pop()
        if isinstance(part, str):
            out.append(part)
        else:
            inner = {id(n) for n in part.inner()}
            edge = [] if part.name in INLINE else [" "]
            text = part.kind != "title"
            left += [*edge, *(p for p in reversed(part.parts) if (text if isinstance(p, str) else id(p) in inner)), *edge]
    return "".join(out)


def main_text(html: str) -> str:
    """The article's text with single spaces, and character references decoded."""
    return " ".join(unescape(" ".join(map(text_of, article_of(parsed(html))))).split())


def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([main_text(html.as_py() or "") for html in batch["html"]], pa.string())
        yield pa.record_batch([*batch.columns[:-1], texts], names=[*batch.schema.names[:-1], "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``pages``.

    Missing and empty pages, and pages without an article, have an empty text.  Repeated
    rows stay, each with its text.  Markup that is never closed ends with the page.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    texts = rows.mapInArrow(extract_batches, "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))
