"""Main text of HTML pages by composite text density.

Every element gets its characters per tag, adjusted for links: text outside
links raises the density, link text and link tags lower it.  The element whose
children have the largest sum of densities holds the main text.  The lowest
density on the path from it up to the body is the page's threshold.  If the page
marks an article around it, the main text is every article that reaches the
threshold or isn't mostly links.  Otherwise the way goes down from the body: every
branch that reaches the threshold adds its own element with the largest sum, and
of what stands beside it everything that isn't mostly links.

Parts that the page itself names as something else (menus, headers, footers,
sidebars, notices, adverts, forms, comments, scripts) are taken out first.  A
form around most of the page's text loses only its controls, and headings and
headers inside an article belong to it.

White space inside a block becomes one space, and blocks are joined by one space in page
order.  Defined cases: a null, empty or textless page gives an empty text.
Unclosed and stray tags are mended as browsers do; nothing is cut short.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Elements without content, elements whose text is no prose, and named page furniture.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SILENT = frozenset("script style noscript template head title svg math iframe object canvas audio video "
                   "button select textarea option input dialog nav aside footer menu".split())
# Elements that stay in the run of text around them; all others are blocks.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt "
                   "ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Words in class, id or role that name page furniture.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|advertising|banner|sponsor(?:ed)?|promo(?:tion)?|menu|nav|navbar|"
    r"navigation|breadcrumbs?|sidebar|side-bar|footer|comments?|disqus|replies|respond|cookies?|"
    r"consent|notice|popup|modal|newsletter|subscribe|signup|login|search|share|sharing|social|related|"
    r"recommended|widget|toolbar|pagination|pager|contentinfo|complementary)(?:$|[\s_-])", re.I)
# Names of a page's own header; an article's header holds its heading.
_HEADER = re.compile(r"(?:^|[\s_-])(?:header|masthead)(?:$|[\s_-])", re.I)
# Names of articles that are reader comments.
_COMMENT = re.compile(r"(?:^|[\s_-])(?:comments?|replies|reply|respond|disqus)(?:$|[\s_-])", re.I)
# Names that only say what stands elsewhere on the page, such as "has-sidebar".
_ABOUT = re.compile(r"\b(?:has|no|with|without)-[\w-]+", re.I)
MAIN = frozenset(("article", "main"))
# Elements that may stand in a head; any other ends it.
_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Opening one of these ends an open element of the second set, up to the nearest of the third.
_BLOCKS = frozenset("address article aside blockquote center div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
                    "header hr main nav ol p pre section table ul".split())
_ENDS = {**{t: (frozenset(("p",)), frozenset(("button", "td", "th", "table"))) for t in _BLOCKS},
         "li": (frozenset(("li",)), frozenset(("ul", "ol", "menu"))),
         "dt": (frozenset(("dt", "dd")), frozenset(("dl",))), "dd": (frozenset(("dt", "dd")), frozenset(("dl",))),
         "tr": (frozenset(("tr", "td", "th")), frozenset(("table",))),
         "td": (frozenset(("td", "th")), frozenset(("tr", "table"))),
         "th": (frozenset(("td", "th")), frozenset(("tr", "table"))),
         "option": (frozenset(("option",)), frozenset(("select",)))}


class Element:
    """An element with its children and texts in order, and counts of all that it holds."""

    __slots__ = ("tag", "parent", "content", "silent", "chars", "link_chars", "tags", "link_tags", "density")

    def __init__(self, tag: str, parent: Element | None, silent: bool):
        self.tag, self.parent, self.silent, self.content = tag, parent, silent, []
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density = 0.0


class _Tree(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.open = Element("body", None, False)
        self.elements = [self.root]

    def handle_starttag(self, tag, attrs):
        if tag not in _HEAD and tag != "html":
            self._end_head()
        if tag in ("html", "body"):
            return
        ended, within = _ENDS.get(tag, ((), ()))
        at = self.open if ended else None
        while at is not None and at.tag not in within:
            if at.tag in ended:
                self.open = at.parent
                break
            at = at.parent
        named = _ABOUT.sub("", " ".join(v for k, v in attrs if v and k in ("class", "id", "role")))
        own = tag in _HEADINGS or self._in_main()
        silent = (self.open.silent or tag in SILENT or tag == "header" and not own
                  or bool((_COMMENT if tag in MAIN else FURNITURE).search(named))
                  or not own and tag not in MAIN and bool(_HEADER.search(named)))
        new = Element(tag, self.open, silent)
        self.open.content.append(new)
        self.elements.append(new)
        if tag not in VOID:
            self.open = new

    def _end_head(self) -> None:
        at = self.open
        while at is not None and at.tag != "head":
            # What stands in a noscript or template doesn't end the head around it.
            if at.tag in ("noscript", "template"):
                return
            at = at.parent
        if at is not None:
            self.open = at.parent

    def _in_main(self) -> bool:
        at = self.open
        while at is not None and at.tag not in MAIN:
            at = at.parent
        return at is not None

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        at = self.open
        while at is not None and at.tag != tag:
            at = at.parent
        if at is not None and at.parent is not None:
            self.open = at.parent

    def handle_data(self, data):
        if self.open.tag == "head" and data.strip():
            self._end_head()
        if not self.open.silent:
            self.open.content.append(data)


def _drop_forms(elements: list[Element]) -> None:
    """Silences forms, but not one that holds most of the page's text; children follow their parents."""
    size = {e: 0 if e.silent else sum(len(x.strip()) for x in e.content if isinstance(x, str)) for e in elements}
    for e in reversed(elements[1:]):
        size[e.parent] += size[e]
    for e in elements[1:]:
        e.silent = e.silent or e.parent.silent or e.tag == "form" and 2 * size[e] < size[elements[0]]


def _measure(elements: list[Element]) -> None:
    """Counts and composite densities; children follow their parents in the list."""
    for e in reversed(elements):
        if e.silent:
            continue
        e.chars += sum(len(x) - x.count(" ") for x in e.content if isinstance(x, str))
        if e.tag == "a":
            e.link_chars, e.link_tags = e.chars, e.tags + 1
        if e.parent is not None:
            up = e.parent
            up.chars, up.link_chars = up.chars + e.chars, up.link_chars + e.link_chars
            up.tags, up.link_tags = up.tags + e.tags + 1, up.link_tags + e.link_tags
    body = elements[0]
    share = body.link_chars / max(body.chars, 1)
    for e in elements:
        if e.chars and not e.silent:
            tags, links, link_tags = max(e.tags, 1), max(e.link_chars, 1), max(e.link_tags, 1)
            base = math.log(e.chars / max(e.chars - e.link_chars, 1) * e.link_chars + share * e.chars + math.e)
            e.density = e.chars / tags * math.log(max(e.chars / links * tags / link_tags, 1)) / math.log(base + 1)


def _is_prose(e: Element) -> bool:
    return 2 * e.link_chars <= e.chars


def _main_elements(elements: list[Element]) -> set[Element]:
    """The elements that hold the main text; some may lie in others."""
    sums = {e: sum(x.density for x in e.content if isinstance(x, Element)) for e in elements}
    # The element of the largest sum in each subtree; children follow their parents in the list.
    best = {e: e for e in elements}
    for e in reversed(elements[1:]):
        if sums[best[e]] >= sums[best[e.parent]] and sums[best[e]] > sums[e.parent]:
            best[e.parent] = best[e]
    path = [best[elements[0]]]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    threshold = min(e.density for e in path)
    if any(e.tag in MAIN for e in path):
        return {e for e in elements if e.tag in MAIN and e.chars and (e.density >= threshold or _is_prose(e))}
    found, todo = set(), [elements[0]]
    while todo:
        at = todo.pop()
        found.add(best[at])
        if any(isinstance(x, str) and x.strip() for x in at.content):
            found.add(at)
        for x in at.content:
            if isinstance(x, Element) and x.chars and not x.silent:
                if x.density >= threshold:
                    todo.append(x)
                elif _is_prose(x):
                    # Headings, leads and closing parts are too short to reach the threshold.
                    found.add(x)
    return found


def _collect(top: Element, wanted: set[Element]) -> str:
    """The text of the wanted elements, in page order."""
    parts, todo = [], [(top, False)]
    while todo:
        at, inside = todo.pop()
        if isinstance(at, str):
            if inside:
                parts.append(at)
        elif not at.silent:
            inside = inside or at in wanted
            gap = [] if at.tag in INLINE else [(" ", True)]
            todo += [*gap, *((x, inside) for x in reversed(at.content)), *gap]
    return " ".join("".join(parts).split())


def main_text(html: str | None) -> str:
    """The main text of one page."""
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    _drop_forms(tree.elements)
    _measure(tree.elements)
    return _collect(tree.root, _main_elements(tree.elements))


@F.arrow_udf(StringType())
def _main_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in batches:
        yield pa.array([main_text(page.as_py()) for page in column], pa.string())


def extract(html: Column | str) -> Column:
    """The main text of a column of HTML pages."""
    return _main_texts(html)
