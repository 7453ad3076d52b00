"""Main text of web pages, told from boilerplate by comparing pages of one host.

Pages of a host come from one template. Their DOM trees are aligned by simple
tree matching; a place that holds the same text on nearly all pages belongs to
the template, and places whose text varies hold content. Elements that name
themselves navigation, adverts, comments and the like are left out as well.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import Stored, read_corpus

BLOCK_PAGES = 400
TEMPLATE_PAGES = 5
TEMPLATE_SHARE = 0.8

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
DROPPED = frozenset(
    "head script style noscript template nav footer aside form button select textarea iframe object svg math canvas "
    "audio video dialog menu".split()
)
CLOSED_BY_BLOCK = frozenset("p h1 h2 h3 h4 h5 h6".split())
CLOSED_BY_SAME = frozenset("li dt dd tr td th option".split())
TEXT_BLOCKS = CLOSED_BY_BLOCK | CLOSED_BY_SAME | {"blockquote", "pre", "figcaption", "caption"}
_SIDE = (
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|sidebar|footer|comments?|disqus|replies|cookies?|"
    r"consent|notice|gdpr|popup|modal|newsletter|subscribe|share|sharing|social|related|recommend\w*|pagination|pager|toolbar|widget"
)
# A name speaks of what stands last in it: "cookie-notice", but not "notice-period" or "has-sidebar".
_NAME = r"(?!(?:has|no|with|without)[-_])(?:[\w-]*[-_])?(?:{})(?:[-_](?:area|bar|block|box|container|inner|list|section|wrapper|\d+))*"
SIDE_WORD = re.compile(_SIDE, re.IGNORECASE)
SIDE_NAME = re.compile(_NAME.format(_SIDE), re.IGNORECASE)
HEADER_NAME = re.compile(_NAME.format("header|masthead|topbar"), re.IGNORECASE)
PARTS = ("article", "main")
SIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar".split())


def is_side(tag: str, classes: list[str], name: str) -> bool:
    """Whether an element's names call it boilerplate. Blocks of text need a class that says just that."""
    if tag in TEXT_BLOCKS:
        return any(map(SIDE_WORD.fullmatch, classes))
    return tag not in ("html", "body", "main", "article") and any(map(SIDE_NAME.fullmatch, [*classes, name]))


class Node:
    """A block element, or a run of text with ``label`` ``#``; ``dropped`` if it is boilerplate with all that it holds."""

    __slots__ = ("label", "tag", "text", "children", "dropped", "slot")

    def __init__(self, label: str, tag: str = "", text: str = "", dropped: bool = False):
        self.label, self.tag, self.text, self.dropped = label, tag, text, dropped
        self.children: list[Node] = []
        self.slot: Slot | None = None


class _TreeBuilder(HTMLParser):
    """Block elements and text runs of a page; inline mark-up is dissolved into the runs."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("root")
        self.open = [self.root]
        self.run: list[str] = []
        self.parts = 0

    def end_run(self) -> None:
        if text := " ".join("".join(self.run).split()):
            self.open[-1].children.append(Node("#", text=text))
        self.run.clear()

    def close(self) -> None:
        super().close()
        self.end_run()

    def handle_data(self, data: str) -> None:
        self.run.append(data)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        names = dict(attrs)
        if tag == "br":
            self.run.append(" ")
        classes, name = (names.get("class") or "").split(), names.get("id") or ""
        side = is_side(tag, classes, name)
        hidden = "hidden" in names or "display:none" in (names.get("style") or "").replace(" ", "")
        if tag in VOID or (tag in INLINE and not hidden and not side):
            return
        self.end_run()
        if tag not in INLINE:
            while self.open[-1].tag in INLINE:
                self.open.pop()
            if self.open[-1].tag in CLOSED_BY_BLOCK or (tag in CLOSED_BY_SAME and self.open[-1].tag == tag):
                self.open.pop()
        header = tag == "header" or any(map(HEADER_NAME.fullmatch, [*classes, name]))
        dropped = tag in DROPPED or hidden or names.get("role") in SIDE_ROLES or side or (header and not self.parts)
        # Ids are often a page's own; they say nothing about the template.
        node = Node(" ".join([tag, *classes]), tag, dropped=dropped)
        self.parts += tag in PARTS
        self.open[-1].children.append(node)
        self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                self.end_run()
                self.parts -= sum(node.tag in PARTS for node in self.open[depth:])
                del self.open[depth:]
                return
            if tag in INLINE and self.open[depth].tag not in INLINE:
                return


def parse(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


class Slot:
    """A place in a host's template: what it is, and which texts pages have there."""

    __slots__ = ("label", "children", "texts")

    def __init__(self, label: str):
        self.label = label
        self.children: list[Slot] = []
        self.texts: Counter[str] = Counter()

    def is_template(self, pages: int) -> bool:
        """Whether nearly all of the host's ``pages`` have one text here, not just those long enough to have any."""
        return pages >= TEMPLATE_PAGES and max(self.texts.values(), default=0) >= TEMPLATE_SHARE * pages


def _matches(nodes: list[Node], slots: list[Slot]) -> list[tuple[int, int]]:
    """Longest alignment of two child lists by label. Equal ends are paired off first."""
    head = 0
    while head < min(len(nodes), len(slots)) and nodes[head].label == slots[head].label:
        head += 1
    tail = 0
    while tail < min(len(nodes), len(slots)) - head and nodes[-1 - tail].label == slots[-1 - tail].label:
        tail += 1
    pairs = [(i, i) for i in range(head)] + [(len(nodes) - i, len(slots) - i) for i in range(tail, 0, -1)]
    rows, columns = range(head, len(nodes) - tail), range(head, len(slots) - tail)
    if not rows or not columns:
        return pairs
    best = [[0] * (len(columns) + 1) for _ in range(len(rows) + 1)]
    for i, row in enumerate(rows):
        for j, column in enumerate(columns):
            same = nodes[row].label == slots[column].label
            best[i + 1][j + 1] = best[i][j] + 1 if same else max(best[i][j + 1], best[i + 1][j])
    i, j, middle = len(rows), len(columns), []
    while i and j:
        if nodes[rows[i - 1]].label == slots[columns[j - 1]].label:
            i, j = i - 1, j - 1
            middle.append((rows[i], columns[j]))
        elif best[i - 1][j] >= best[i][j - 1]:
            i -= 1
        else:
            j -= 1
    return pairs[:head] + middle[::-1] + pairs[head:]


def align(tree: Node, template: Slot, count: bool) -> None:
    """Give the page's nodes their places in the template, which grows by those it lacks."""
    waiting = [(tree, template)]
    while waiting:
        node, slot = waiting.pop()
        node.slot = slot
        if node.text and count:
            slot.texts[node.text] += 1
        found = dict(_matches(node.children, slot.children))
        grown, done = [], 0
        for i, child in enumerate(node.children):
            if i in found:
                grown += slot.children[done : found[i] + 1]
                done = found[i] + 1
            else:
                grown.append(Slot(child.label))
            waiting.append((child, grown[-1]))
        slot.children = grown + slot.children[done:]


def _walk(top: Node, enter: Callable[[Node], bool]) -> Iterator[Node]:
    """Nodes below and including ``top`` in page order; only where ``enter`` holds, also what they hold."""
    waiting = [top]
    while waiting:
        node = waiting.pop()
        yield node
        if enter(node):
            waiting += reversed(node.children)


def _main_parts(tree: Node) -> list[Node]:
    """The outermost articles, else the main element, else the whole page.

    Parts inside boilerplate count if there are no others: what holds the only
    article isn't boilerplate, whatever its name.
    """
    for hidden in (False, True):
        for tag in PARTS:
            found = _walk(tree, lambda node: node.tag != tag and (hidden or not node.dropped))
            if parts := [node for node in found if node.tag == tag and not node.dropped]:
                return parts
    return [tree]


def _main_text(tree: Node, pages: int = 0) -> str:
    """Texts of the main parts without boilerplate.

    Outside articles, texts of a template that was built from ``pages`` are left out.
    """
    texts = []
    for part in _main_parts(tree):
        for node in _walk(part, lambda node: not node.dropped):
            if node.text and not (pages and part.tag != "article" and node.slot.is_template(pages)):
                texts.append(node.text)
    return "\n".join(texts)


def extract(pages: pd.DataFrame) -> pd.DataFrame:
    """Main text of pages that share a host.

    Copies of an article count once for the template, whatever else differs
    between their pages; pages without text don't count.
    """
    template, trees, seen = Slot("root"), [], {""}
    for html in pages["html"]:
        tree = parse(html or "")
        text = _main_text(tree)
        align(tree, template, text not in seen)
        seen.add(text)
        trees.append(tree)
    texts = [_main_text(tree, len(seen) - 1) for tree in trees]
    return pages[["page_id", "url"]].assign(text=texts)


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id, url, html``).

    Hosts with many pages are cut into blocks of about ``BLOCK_PAGES`` pages,
    which are compared among themselves. Pages without a valid address are
    compared with each other. Null, empty or text-free pages give an empty text;
    repeated rows give a row each, and other columns don't matter.
    """
    host = F.coalesce(F.try_parse_url("url", F.lit("HOST")), F.lit(""))
    named = pages.select("page_id", "url", "html", host.alias("host"))
    large = named.groupBy("host").agg(F.ceil(F.count("*") / BLOCK_PAGES).alias("blocks")).where("blocks > 1")
    cut = named.join(Stored(pages.sparkSession, "pages").write(large), "host", "left")
    block = F.pmod(F.xxhash64("page_id"), F.coalesce("blocks", F.lit(1)))
    schema = f"page_id {dict(pages.dtypes)['page_id']}, url string, text string"
    return cut.groupBy(F.xxhash64("host", block)).applyInPandas(extract, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return main_texts(read_corpus(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
