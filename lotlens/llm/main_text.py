"""Main text of web pages by composite text density.

The density of a node is its characters outside links per tag outside links. The article is in the
node whose children have the largest sum of densities, among nodes no thinner than the thinnest one
between the densest node and the body. If blocks beside it are as dense, the article goes on in them.
Elements that are never part of an article (menus, footers,
adverts, forms, reader comments, ...) are taken out first.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg)\b[^>]*(?:/>|>.*?(?:</\1\s*>|\Z))|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^<>])*+)>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are never part of an article.
_APART = frozenset("nav footer aside form button select option menu dialog iframe object head title canvas".split())
#: Words in class, id or role names that mark such elements.
_APART_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies discussion disqus footer menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted recommended related replies responses reviews share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Parts of names that only speak of such elements: has-sidebar, no-ads, post-with-comments.
_SPEAKS_OF = frozenset("has have no not non with without hide hidden show open is enable enabled disable disabled".split())
#: Elements that start a new block of text.
_BLOCKS = frozenset("address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split())
_INLINE_CLOSED_BY_BLOCK = frozenset("p h1 h2 h3 h4 h5 h6".split())
#: Elements that hold menus, adverts and the like within an article.
_CONTAINERS = frozenset("div section ul ol dl table figure details".split())
#: Share of a page's text above which an element is a wrapper.
WRAPS = 4 / 5
#: Share of the text around it below which a single article is a teaser.
TEASER = 1 / 3
_SPACE = re.compile(r"\s+")


class Node:
    """An element with its children, and texts between them."""

    __slots__ = ("name", "parent", "parts", "apart", "chars", "link_chars", "tags", "link_tags", "block", "in_article")

    def __init__(self, name: str, parent: Node | None, apart: bool = False) -> None:
        self.name, self.parent, self.apart = name, parent, apart
        self.parts: list[Node | str] = []
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        #: The nearest block, itself included, and whether an article or main element is around it.
        self.block: Node = self if parent is None or name in _BLOCKS else parent.block
        self.in_article: bool = parent is not None and (parent.in_article or parent.name in ("article", "main"))

    @property
    def density(self) -> float:
        return (self.chars - self.link_chars) / max(1, self.tags - self.link_tags)


def _is_mark(word: str, name: str, in_article: bool) -> bool:
    """Whether a class, id or role marks an element that is no part of an article. An article itself, and
    its headings and text, are marked only by a whole name: class="promo", but not class="promo-code-story"."""
    if name in ("article", "main") or (in_article and name not in _CONTAINERS):
        return word in _APART_NAMES
    parts = set(re.split(r"[^a-z]+", word))
    return not _APART_NAMES.isdisjoint(parts) and _SPEAKS_OF.isdisjoint(parts)


def _keep_wrappers(root: Node) -> None:
    """Keep forms and marked elements that hold most of the page's text outside links, unless an article
    lies beside them: they wrap the page instead of being a part of it."""
    nodes = [root]
    for node in nodes:
        nodes += [p for p in node.parts if isinstance(p, Node) and (not p.apart or p.name == "form" or p.name not in _APART)]
    if any(n.name in ("article", "main") and not any(p.apart for p in _path(n)) for n in nodes):
        return
    for node in reversed(nodes):
        node.chars += sum(len("".join(p.split())) for p in node.parts if isinstance(p, str))
        if node.parent and node.name != "a":
            node.parent.chars += node.chars
    for node in nodes:
        if node.apart and node.chars > WRAPS * root.chars:
            node.apart = False


def parse(html: str) -> Node:
    """A tree of the elements; missing and surplus end tags are tolerated."""
    root = here = Node("html", None)
    opened = Counter()  # open elements by name, so that a stray end tag costs nothing
    end = 0

    def close(last: Node) -> Node:
        node = here
        while node is not last.parent:
            opened[node.name] -= 1
            node = node.parent
        return node

    for m in _TOKEN.finditer(html):
        if m.start() > end:
            here.parts.append(html[end : m.start()])
        end = m.end()
        if not m[3]:
            continue
        name = m[3].lower()
        if m[2]:
            if opened[name]:
                node = here
                while node.name != name:
                    node = node.parent
                here = close(node)
            continue
        if name in _BLOCKS:
            node = here.block
            if node.parent and (node.name in _INLINE_CLOSED_BY_BLOCK or (node.name == name and name in ("li", "dd", "dt", "tr", "td", "th"))):
                here = close(node)
        if name == "html" or (name == "body" and opened[name]):
            continue
        in_article = here.in_article or here.name in ("article", "main")
        marked = bool(m[4]) and name != "body" and any(_is_mark(w, name, in_article) for names in _NAMES.findall(m[4]) for w in "".join(names).lower().split())
        node = Node(name, here, name in _APART or (name == "header" and not in_article) or marked)
        here.parts.append(node)
        if name not in _VOID and not m[4].endswith("/"):
            here = node
            opened[name] += 1
    here.parts.append(html[end:])
    return root


def _path(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent


def _in_order(root: Node) -> list[Node]:
    """All nodes that may belong to an article, parents first."""
    nodes = [root]
    for node in nodes:
        nodes += [p for p in node.parts if isinstance(p, Node) and not p.apart]
    return nodes


def densest(root: Node) -> Node:
    """The node that holds the main text."""
    _keep_wrappers(root)
    nodes = _in_order(root)
    best, most = root, -1.0
    for node in reversed(nodes):
        children = [p for p in node.parts if isinstance(p, Node) and not p.apart]
        node.chars = sum(len("".join(p.split())) for p in node.parts if isinstance(p, str)) + sum(c.chars for c in children)
        node.tags = len(children) + sum(c.tags for c in children)
        if node.name == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        else:
            node.link_chars, node.link_tags = sum(c.link_chars for c in children), sum(c.link_tags for c in children)
    body = next((n for n in nodes if n.name == "body"), root)
    peak = max(_in_order(body), key=lambda n: n.density)
    threshold = min(n.density for n in takewhile(lambda n: n is not body.parent, _path(peak)))
    for node in nodes:
        total = sum(p.density for p in node.parts if isinstance(p, Node) and not p.apart)
        if total > most and node.density >= threshold:
            best, most = node, total
    # a paragraph stands for the block that holds it, and a part of an article for the whole of it
    while best.parent and (best.name not in _BLOCKS or best.name in _INLINE_CLOSED_BY_BLOCK):
        best = best.parent
    around = next((n for n in _path(best) if n.name in ("article", "main")), None)
    return around or _only_article(best) or _with_dense_neighbours(best, body, threshold)


def _only_article(best: Node) -> Node | None:
    """The one article below the best node, if it is no mere teaser beside the main text."""
    found = [n for n in _in_order(best) if n.name in ("article", "main") and not n.in_article]
    return found[0] if len(found) == 1 and found[0].chars - found[0].link_chars >= TEASER * (best.chars - best.link_chars) else None


def _with_dense_neighbours(best: Node, body: Node, threshold: float) -> Node:
    """The highest node up to the body that has dense blocks beside the best one. Blocks of links and what
    is thin before the first or after the last dense one are taken out; headings and paragraphs stay."""
    top, levels, kept = best, [], 0
    inside = set(map(id, _path(best)))
    for node in takewhile(lambda n: n is not body.parent, _path(best.parent)):
        children = [p for p in node.parts if isinstance(p, Node) and not p.apart]
        dense = [k for k, c in enumerate(children) if id(c) in inside or (c.chars > c.link_chars and c.density >= threshold)]
        levels.append((children, dense))
        if len(dense) > 1:
            top, kept = node, len(levels)
    for children, dense in levels[:kept]:
        for k, child in enumerate(children):
            if k not in dense and child.name not in _INLINE_CLOSED_BY_BLOCK and not any(n.name == "h1" for n in _in_order(child)):
                child.apart = not dense[0] < k < dense[-1] or 2 * child.link_chars > child.chars > 0 and child.name in _BLOCKS
    return top


def blocks(node: Node) -> list[str]:
    """The blocks of text below a node, in page order, with white space reduced to single spaces."""
    found, run = [], []

    def close() -> None:
        if text := _SPACE.sub(" ", unescape("".join(run))).strip():
            found.append(text)
        run.clear()

    stack: list[Node | str | None] = [node]
    while stack:
        part = stack.pop()
        if part is None:
            close()
        elif isinstance(part, str):
            run.append(part)
        elif part.name == "br":
            run.append(" ")
        elif not part.apart:
            block = part.name in _BLOCKS
            if block:
                close()
                stack.append(None)
            stack += reversed(part.parts)
    close()
    return found


def main_text(html: str | None) -> str:
    """The article of a page, with an empty line between blocks; empty if the page has no text."""
    return "\n\n".join(blocks(densest(parse(html)))) if html else ""


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py()) for html in batch.column("html")]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url and text, with an empty line between blocks.

    A null or empty page, or one without an article, has an empty text. Every row gets a row, with
    null or repeated ids and urls too; other columns are ignored."""
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return pages.mapInArrow(_extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_main_text(spark.read.parquet(f"{tables}/pages.parquet")).withColumn("n_chars", F.char_length("text").cast("long"))
