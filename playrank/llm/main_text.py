"""The main text of web pages, by a tree-structured graphical model of the page.

Each block element of a page is main text or not. What an element looks like (its tag, the words
of its class and id, how much text and how many links it holds) speaks for one or the other, and
so does its parent: text within an article is mostly article. Messages passed up and down
the tree (sum-product) combine both into each element's exact probability under the model, whose
potentials are frequencies in labelled pages.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame

from playrank.llm.text import map_texts

LABELLED_PAGES = Path(__file__).parent / "labelled_pages.html"

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^<]*\Z", re.DOTALL)
ATTRIBUTE = re.compile(r"""\b(class|id|role|data-main|data-side)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)
NAME = re.compile(r"[a-z]+")

#: Elements whose content isn't shown as text; it ends at their end tag.
HIDDEN = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "select", "object"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements within a line of text; those with a class or id are judged on their own all the same.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
#: Elements that an element of the same kind, or one of the others named, ends.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
    "option": {"option"},
}
#: Elements that structure a page; all others, without a class or id, are text that mostly goes with its parent.
SECTIONS = {"body", "div", "section", "article", "main", "aside", "nav", "header", "footer", "form", "dialog", "center"}
MAIN = {"article", "main"}
#: Elements that may hold a page's surroundings or an article's title.
TITLED = {"header", "h1", "h2", "hgroup"}


@dataclass
class Element:
    tag: str
    parent: int
    names: tuple[str, ...] = ()
    within_main: bool = False
    label: int = 0
    characters: int = 0
    linked: int = 0

    @property
    def plain(self) -> bool:
        return self.tag not in SECTIONS and not self.names


@dataclass
class Page:
    """Elements in page order, and each block of text as pieces with their elements."""

    elements: list[Element] = field(default_factory=lambda: [Element("body", -1)])
    blocks: list[list[tuple[int, str]]] = field(default_factory=lambda: [[]])


def parse(source: str) -> Page:
    """Read a page's block elements, and its inline elements that have a class, id or role.

    Broken markup is read as browsers do in the common cases: end tags that don't fit are ignored,
    paragraphs and list items end where the next begins, and a page may stop anywhere.
    """
    page = Page()
    elements, blocks = page.elements, page.blocks
    stack = [("body", 0)]  # open tags, each with the element that its text belongs to
    at = links = 0

    def add(piece: str) -> None:
        if piece:
            piece = html.unescape(piece) if "&" in piece else piece
            owner = elements[stack[-1][1]]
            blocks[-1].append((stack[-1][1], piece))
            owner.characters += len(piece)
            owner.linked += len(piece) if links else 0

    def next_block() -> None:
        if blocks[-1]:
            blocks.append([])

    def close(depth: int) -> None:
        nonlocal links
        if any(tag not in INLINE for tag, _ in stack[depth:]):
            next_block()
        links -= sum(tag == "a" for tag, _ in stack[depth:])
        del stack[depth:]

    while found := MARKUP.search(source, at):
        add(source[at : found.start()])
        at = found.end()
        end, tag, attributes = found[1], (found[2] or "").lower(), found[3]
        if not tag:
            continue
        if end:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                close(depth)
            continue
        if tag == "svg" and attributes.endswith("/"):
            continue  # empty; HTML's own elements can't be closed this way
        if tag in HIDDEN:
            until = re.compile(f"</{tag}\\s*>", re.IGNORECASE).search(source, at)
            at = until.end() if until else len(source)
            continue
        if tag in ("html", "head", "body"):
            elements[0].label |= "data-main" in attributes
            continue
        if tag in VOID:
            if tag == "br":
                add(" ")
            elif tag == "hr":
                next_block()
            continue
        block = tag not in INLINE
        if block:
            for depth in range(len(stack) - 1, 0, -1):
                above = stack[depth][0]
                if above == "p" or tag in ENDED_BY.get(above, ()):
                    close(depth)
                    break
                if above not in INLINE:
                    break
            next_block()
        marks, names = set(), []
        for key, *values in ATTRIBUTE.findall(attributes) if attributes else ():
            if key.lower().startswith("data"):
                marks.add(key.lower())
            else:
                names += NAME.findall("".join(values).lower())
        owner = stack[-1][1]
        if block or names:
            above = elements[owner]
            label = 1 if "data-main" in marks else 0 if "data-side" in marks else above.label
            elements.append(Element(tag, owner, tuple(dict.fromkeys(names)), above.within_main or above.tag in MAIN, label))
            owner = len(elements) - 1
        stack.append((tag, owner))
        links += tag == "a"
    add(source[at:])
    return page


def looks(page: Page) -> list[list[str]]:
    """What is seen of each element, as feature names: its tag, class words, text and share of links.

    Text in plain elements counts for the parent, and these have no looks of their own: many short
    paragraphs would otherwise outvote the article that holds them.
    """
    characters = [e.characters for e in page.elements]
    linked = [e.linked for e in page.elements]
    for i in range(len(page.elements) - 1, 0, -1):
        if page.elements[i].plain:
            parent = page.elements[i].parent
            characters[parent] += characters[i]
            linked[parent] += linked[i]
    out = []
    for e, size, links in zip(page.elements, characters, linked):
        if e.plain:
            out.append([])
            continue
        size_class = 0 if not size else min(4, 1 + int(math.log(size, 8)))
        tag = f"{e.tag} within" if e.within_main and e.tag in TITLED else e.tag
        out.append([f"tag {tag}", f"links {size_class > 0 and round(3 * links / size)}", f"size {size_class}",
                    *(f"name {n}" for n in e.names)])
    return out


class TreeModel:
    """Potentials of elements' looks and of parent-child pairs, as log frequencies in labelled pages."""

    def __init__(self, pages: list[Page]):
        seen, totals, pairs = Counter(), Counter(), Counter()
        for page in pages:
            for e, found in zip(page.elements, looks(page)):
                if e.parent >= 0:
                    pairs[e.plain, page.elements[e.parent].label, e.label] += 1
                seen.update((name, e.label) for name in found)
                totals[e.label] += not e.plain
        self.odds = {name: math.log((seen[name, 1] + 0.05) / (totals[1] + 1) * (totals[0] + 1) / (seen[name, 0] + 0.05))
                     for name in {n for n, _ in seen}}
        self.follows = {plain: [[(pairs[plain, a, b] + 0.5) / (pairs[plain, a, 0] + pairs[plain, a, 1] + 1) for b in (0, 1)]
                                for a in (0, 1)] for plain in (False, True)}

    def marginals(self, page: Page) -> list[float]:
        """Each element's probability of being main text, by sum-product over the tree."""
        elements, follows = page.elements, [self.follows[e.plain] for e in page.elements]
        own = [math.exp(max(-30.0, min(30.0, sum(self.odds.get(name, 0.0) for name in found)))) for found in looks(page)]
        up = [1.0] * len(elements)  # child to parent: how much likelier its subtree is under a main than under a side parent
        below = own[:]  # own look and all children's messages, as odds
        for i in range(len(elements) - 1, 0, -1):
            side, main = follows[i]
            up[i] = (main[0] + main[1] * below[i]) / (side[0] + side[1] * below[i])
            parent = elements[i].parent
            below[parent] = min(1e200, max(1e-200, below[parent] * up[i]))
        odds = below[:]
        for i in range(1, len(elements)):
            side, main = follows[i]
            above = odds[elements[i].parent] / up[i]  # the parent's odds without what this child told it
            odds[i] = below[i] * (side[1] + main[1] * above) / (side[0] + main[0] * above)
        return [x / (1 + x) if x < 1e15 else 1.0 for x in odds]

    def extract(self, source: str) -> str:
        """Blocks of main text, one a line, with white space inside a block as one space."""
        page = parse(source)
        keep = [p > 0.5 for p in self.marginals(page)]
        lines = (" ".join("".join(piece for owner, piece in block if keep[owner]).split()) for block in page.blocks)
        return "\n".join(line for line in lines if line)


@lru_cache(1)
def trained(path: str = str(LABELLED_PAGES)) -> TreeModel:
    """The model of the labelled pages in a file, one a line after the first; trained once in each process."""
    with open(path, encoding="utf-8") as file:
        return TreeModel([parse(line) for line in file.readlines()[1:]])


def extract_main_text(pages: DataFrame, model: TreeModel | None = None, kept: tuple[str, ...] = ("page_id", "url"),
                      html_column: str = "html") -> DataFrame:
    """The ``kept`` columns and main ``text`` of every row of ``pages``.

    Kept is the article, without menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    readers' comments. A null or empty page, or one without such text, has an empty text. Repeated
    rows and null ids are kept.
    """
    known = pages.sparkSession.sparkContext.broadcast(model or trained())

    def results(sources: pa.Array) -> dict:
        return {"text": [known.value.extract(x or "") for x in sources.to_pylist()]}

    return map_texts(pages, list(kept), html_column, "text string", results)
