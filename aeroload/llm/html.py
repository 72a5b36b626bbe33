"""Main text of web pages by two passes of rules over text blocks.

A page is cut into blocks at its block-level tags. The first pass labels a block
by what surrounds it (menus, footers, adverts and the like), its length, its
share of stop words and its share of link text. Blocks too short to tell stay
open, and the second pass gives them the label of the nearest decided neighbour.

Class names and ``article`` elements are hints, which the text inside them may overrule:
an element named like page furniture counts as main text if it holds most of the page's prose,
and an ``article`` that holds little of it does not shut out the rest.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroload.llm.quality import COMMON_WORDS
from aeroload.llm.staging import read_table

LONG_BLOCK = 70
LEAST_STOP_SHARE = 0.08
MOST_LINK_SHARE = 0.5

#: Elements whose content is not page text.
HIDDEN = frozenset("script style title textarea xmp iframe noembed noframes".split())
#: Elements that never hold the article.
ASIDE = frozenset("nav footer aside noscript template select button dialog menu svg math object".split())
#: Elements that usually do not, unless an article lies inside them.
OFTEN_ASIDE = frozenset("header form".split())
#: Elements that the start of one of their kind ends, where their own end tag was left out.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
            "th": ("td", "th"), "option": ("option",)}
#: Elements inside which text flows on without a break.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in the class, id or role of an element that mark page furniture, and those that mark reader comments.
FURNITURE = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs complementary "
                      "contentinfo consent cookie cookies copyright dialog disclaimer footer gdpr header login masthead "
                      "menu menubar modal nav navbar navigation newsletter notice notification pagination pager popup "
                      "promo promotion recommended related search share sharing sidebar signup social sponsor sponsored "
                      "subscribe subscription toolbar widget".split())
COMMENTS = frozenset("comment comments commentlist disqus replies respond".split())

#: A quote opens a value only after '=', and the value may hold any text.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)"""
                 r"""((?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)>""", re.S)
MARKUP_VALUE = re.compile(r"""=\s*(?:"[^"<>]*+[<>][^"]*"|'[^'<>]*+[<>][^']*')""")
NAMING = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
INVISIBLE = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none""", re.I)
WORD = re.compile(r"[^\W\d_]+")
STOP_WORDS = frozenset(word for listed in COMMON_WORDS.values() for word in listed.split())


@dataclass
class Block:
    """Text between two breaks, and what is known of its place."""

    aside: bool
    furniture: int
    region: str
    heading: bool
    item: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


@dataclass
class Element:
    """An open element; the rest holds for the text inside it. ``furniture`` is where the outermost element named so starts."""

    name: str
    aside: bool
    furniture: int
    region: str


def _opened(name: str, attributes: str, parent: Element, at: int) -> Element:
    named = {word.lower() for found in NAMING.findall(attributes) for word in NAME_WORD.findall("".join(found))}
    region = "article" if name == "article" or "articlebody" in attributes.lower() else \
        parent.region or ("main" if name == "main" or "main" in named and "role" in attributes else "")
    if parent.aside or name in ASIDE or named & COMMENTS or attributes and INVISIBLE.search(attributes):
        return Element(name, True, parent.furniture, region)
    if name in ("article", "main", "body", "html"):
        return Element(name, False, 0, region)
    return Element(name, False, parent.furniture or (at if name in OFTEN_ASIDE or named & FURNITURE else 0), region)


class Stack(list):
    """The open elements, outermost first, with the number of each name, so that a missing name costs no search."""

    def __init__(self):
        super().__init__([Element("", False, 0, "")])
        self.names = Counter()

    def push(self, element: Element) -> None:
        self.append(element)
        self.names[element.name] += 1

    def cut(self, depth: int) -> None:
        """Close the element at ``depth`` and all inside it."""
        self.names.subtract(element.name for element in self[depth:])
        del self[depth:]

    def close(self, name: str) -> None:
        """Close the innermost element of that name, if one is open."""
        if self.names[name]:
            self.cut(next(i for i in range(len(self) - 1, 0, -1) if self[i].name == name))

    def end_left_open(self, name: str) -> None:
        """Close the paragraph or item that the start of ``name`` ends although its end tag was left out."""
        ended = ENDED_BY.get(name, ()) + (() if name in INLINE or name in VOID and name != "hr" else ("p",))
        depth = len(self) - 1
        while depth > 0 and any(self.names[one] for one in ended):
            if self[depth].name in ended:
                self.cut(depth)
            elif self[depth].name not in INLINE and self[depth].name != "p":
                return
            depth -= 1


def blocks_of(html: str) -> list[Block]:
    """The page's non-empty text blocks in order, with white space made single and references decoded."""
    stack, found, at = Stack(), [], 0
    heading = item = False
    links = 0

    def start() -> None:
        top = stack[-1]
        # A headline in the header of an article belongs to the article.
        found.append(Block(top.aside, 0 if heading and top.region == "article" else top.furniture, top.region, heading, item))

    def add(text: str) -> None:
        if text:
            found[-1].parts.append(text)
            if links:
                found[-1].linked += len(text)

    start()
    while tag := TAG.search(html, at):
        add(html[at:tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        closing, attributes = bool(tag[1]), tag[3]
        if "<" in attributes or ">" in attributes:  # classes inside a value are not the element's own
            attributes = MARKUP_VALUE.sub("", attributes)
        if name in HIDDEN:
            if not closing and not attributes.endswith("/"):
                end = re.compile(rf"</{name}\b[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            continue
        if name == "a":
            links = 0 if closing else 1
        if name == "br":
            add(" ")
        if name in INLINE and not attributes or name in INLINE and closing and stack[-1].name != name:
            continue
        if name in INLINE and not closing and not NAMING.search(attributes) and not INVISIBLE.search(attributes):
            continue
        if not closing:
            stack.end_left_open(name)
        if closing:
            stack.close(name)
        elif name not in VOID and name not in ("p", "li", "tr", "td", "th", "dd", "dt", "option") or \
                name not in VOID and NAMING.search(attributes):
            stack.push(_opened(name, attributes, stack[-1], at))
        if re.fullmatch("h[1-6]", name):
            heading = not closing
        if name == "li":
            item = not closing
        if name not in INLINE and name != "br":
            links = 0
            start()
        elif (found[-1].aside, found[-1].furniture) != (stack[-1].aside, stack[-1].furniture):
            start()
    add(html[at:])
    for block in found:
        block.text = " ".join(unescape("".join(block.parts)).split())
    found = [block for block in found if block.text]
    prose = _prose_by(found, lambda block: block.furniture)
    most = max(prose, key=prose.get, default=0)
    trusted = any(block.region and not block.aside and not block.furniture for block in found)
    for block in found:
        overruled = block.furniture == most and 2 * prose.get(most, 0) > sum(prose.values()) and (block.region or not trusted)
        block.aside = block.aside or block.furniture != 0 and not overruled
    return found


def _prose_by(blocks: list[Block], key) -> dict:
    """Characters of running text per value of ``key``: blocks that are not aside, long and hardly linked."""
    total: dict = {}
    for block in blocks:
        if not block.aside and len(block.text) >= LONG_BLOCK and block.linked <= MOST_LINK_SHARE * len(block.text):
            total[key(block)] = total.get(key(block), 0) + len(block.text)
    return total


def _main_region(blocks: list[Block]) -> str:
    """The region whose text is the main text: ``article``, else ``main``, else the whole page, by the prose they hold."""
    prose = _prose_by(blocks, lambda block: block.region)
    everything = sum(prose.values())
    present = {block.region for block in blocks if not block.aside}
    if "article" in present and 2 * prose.get("article", 0) >= everything:
        return "article"
    inside = prose.get("article", 0) + prose.get("main", 0)
    return "main" if "main" in present and 2 * inside >= everything else ""


def _label(block: Block, region: str, least_stop_share: float) -> bool | None:
    """First pass: True for main text, False for the rest of the page, None where the block is too short to tell."""
    if block.aside or region == "article" != block.region or region == "main" and not block.region:
        return False
    if region != "article" and block.linked > MOST_LINK_SHARE * len(block.text) and (block.item or not region):
        return False
    if len(block.text) < LONG_BLOCK:
        return None
    if region:
        return True
    words = WORD.findall(block.text.lower())
    return sum(word in STOP_WORDS for word in words) >= least_stop_share * max(1, len(words))


def extract_main_text(html: str) -> str:
    """The main text of one page: its blocks in order, joined by single spaces; empty if there is none."""
    blocks = blocks_of(html)
    region = _main_region(blocks)
    labels = [_label(block, region, LEAST_STOP_SHARE) for block in blocks]
    if True not in labels:  # a language without a list of stop words: length and links decide
        labels = [_label(block, region, 0) for block in blocks]
    # Marked page furniture says nothing about the text beside it.
    decided = [i for i, label in enumerate(labels) if label is not None and not blocks[i].aside
               and (not region or bool(blocks[i].region))]
    kept, after = [], 0
    for i, (block, label) in enumerate(zip(blocks, labels)):
        while after < len(decided) and decided[after] < i:
            after += 1
        if label is None:
            # At equal distance a headline goes with the text below it, other text with that above it.
            nearest = min(decided[max(0, after - 1):after + 1],
                          key=lambda k: (abs(k - i), (k < i) == block.heading), default=None)
            label = nearest is None or labels[nearest]
        if label:
            kept.append(block.text)
    return " ".join(kept)


def main_text(html: Column | str) -> Column:
    """Main text of an HTML column; NULL and pages without main text give an empty text.

    Every row is judged by itself, so repeated rows get the same text.
    """

    @F.arrow_udf("string")
    def extract(pages):
        import pyarrow as pa

        return pa.array([extract_main_text(page.as_py()) for page in pages], pa.string())

    return extract(F.coalesce(html, F.lit("")))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every stored web page and its length in characters."""
    return read_table(spark, source_dir, "pages").select("page_id", "url", main_text("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
