"""Main text of web pages by a probabilistic model over the element tree.

Each element is content or boilerplate. What an element looks like (its name, its class and
id words, its own text) speaks for one or the other; its parent's and children's labels speak,
too. Messages passed from the leaves to the root and back give each element's exact marginal
probability. All tables are learned from labelled pages, starting from counts that say what
common names mean.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text_arrays import with_text_columns

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>|<[!?/][^>]*>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""", re.DOTALL)
ATTRIBUTE = re.compile(r"""\b(class|id|role|aria-label|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SPACE = re.compile(r"\s+")
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Their content is no text of the page; the text around them goes on.
HIDDEN = frozenset("script style noscript template iframe svg object audio video canvas select textarea button title head".split())
#: Their content holds no markup up to the end tag.
RAW = frozenset("script style textarea title iframe noscript".split())
MATH = frozenset("math maction maligngroup malignmark menclose merror mfenced mfrac mglyph mi mlabeledtr mmultiscripts mn mo mover mpadded "
                 "mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none "
                 "semantics annotation annotation-xml".split())
INLINE = MATH | frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                          "strong sub sup time tt u var wbr".split())
#: Inline elements that stand apart from the text before them.
APART = frozenset("br mtd annotation annotation-xml".split())
#: An element of the first kind ends where one of the second begins.
ENDS = {"p": frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
                       "hr main menu nav ol p pre section table ul".split()),
        "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "option": frozenset(["option"]),
        "tr": frozenset(["tr", "tbody", "tfoot"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"])}
#: What names of elements, classes and ids mean before any page is seen.
CONTENT_NAMES = "article main content post entry story body text prose h1 h2 h3 p blockquote pre figure figcaption table".split()
OTHER_NAMES = ("nav navbar navigation menu menubar footer foot sidebar aside complementary ad ads adv advert adverts advertisement advertising "
               "sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notification alert popup modal overlay newsletter "
               "subscribe subscription signup login form search comment comments commentlist disqus reply replies respond discussion "
               "feedback share sharing social related recommended recommendations breadcrumb breadcrumbs pagination pager widget copyright "
               "toolbar masthead topbar skip contentinfo").split()
#: Page headers are boilerplate, but a header inside an article may hold its heading.
PRIOR = {**{n: (20.0, 2.0) for n in CONTENT_NAMES}, **{n: (0.2, 40.0) for n in OTHER_NAMES}, "header": (2.0, 20.0)}


@dataclass
class Element:
    name: str
    parent: int
    hidden: bool
    features: list[str]
    own: int = 0
    linked: int = 0


@dataclass
class Page:
    """Elements in page order, parents first, and the text blocks as (element, text)."""

    elements: list[Element] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)


def parse(source: str) -> Page:
    """The element tree of a page; inline elements belong to the block around them."""
    page = Page([Element("html", -1, False, ["html"])])
    stack: list[tuple[str, int]] = [("", 0)]
    pending: list[str] = []
    opened: Counter[str] = Counter()
    at, links, raw = 0, 0, ""

    def add(text: str) -> None:
        if text and not page.elements[stack[-1][1]].hidden:
            pending.append(text)
            if links:
                page.elements[stack[-1][1]].linked += len(text)

    def close() -> None:
        if pending:
            text, owner = SPACE.sub(" ", html.unescape("".join(pending))).strip(), stack[-1][1]
            while page.elements[owner].hidden:
                owner = page.elements[owner].parent
            if text:
                page.blocks.append((owner, text))
                page.elements[owner].own += len(text)
            pending.clear()

    while at < len(source):
        if raw:
            end = re.compile(rf"</{re.escape(raw)}(?=[\s/>])", re.IGNORECASE).search(source, at)
            at, raw = (end.start() if end else len(source)), ""
            continue
        m = MARKUP.search(source, at)
        add(source[at:m.start() if m else len(source)])
        if not m:
            break
        at = m.end()
        ending, name, attributes = (m[1], m[2], m[3]) if m[2] else (m[4], m[5], m[6])
        if not name:
            continue
        name = name.lower()
        hidden = page.elements[stack[-1][1]].hidden
        if name in INLINE:
            if name in APART:
                add(" ")
            elif name == "a" and not hidden:
                links = 0 if ending else 1
            continue
        depth = next((d for d in range(len(stack) - 1, 0, -1) if stack[d][0] == name), 0) if ending and opened[name] else 0
        if not (page.elements[stack[depth][1]].hidden if depth else hidden or name in HIDDEN):
            close()
            links = 0
        if ending:
            if depth:
                opened.subtract(element for element, _ in stack[depth:])
                del stack[depth:]
            continue
        while name in ENDS.get(stack[-1][0], ()):
            opened[stack.pop()[0]] -= 1
        if name in ("html", "body") and len(stack) > 1 and stack[-1][0] != "html":
            continue
        parent = stack[-1][1]
        named = [p.lower() for a in ATTRIBUTE.finditer(attributes) for p in NAME_PART.findall(a[2] or a[3] or a[4] or "")]
        page.elements.append(Element(name, parent, page.elements[parent].hidden or name in HIDDEN, [name, *dict.fromkeys(named)]))
        closed = attributes.endswith("/")
        if name not in VOID and not (closed and name == "svg"):
            stack.append((name, len(page.elements) - 1))
            opened[name] += 1
            raw = name if name in RAW and not closed else ""
    close()
    return page


@dataclass
class TreeModel:
    """Log potentials: what features say for content, and parent-child labels."""

    features: dict[str, float]
    #: For elements with a telling name (0) and others (1), by the parent's label, then the child's:
    #: 0 boilerplate, 1 content.
    edges: tuple

    def evidence(self, e: Element) -> float:
        """Log odds for content from the element alone."""
        names = [self.features.get(f, 0.0) for f in e.features]
        return sum(names) + self.features.get(shape(e), 0.0)

    def marginals(self, page: Page) -> list[float]:
        """Each element's probability of being content, by messages up and down the tree."""
        n, edges = len(page.elements), [self.edges[plain(e)] for e in page.elements]
        own = [self.evidence(e) for e in page.elements]
        up = [(0.0, 0.0)] * n  # what an element and all below tell its parent, for either label
        below = [[0.0, o] for o in own]
        for i in range(n - 1, 0, -1):
            up[i] = tuple(log_sum(edges[i][label][0] + below[i][0], edges[i][label][1] + below[i][1]) for label in (0, 1))
            parent = below[page.elements[i].parent]
            parent[0] += up[i][0]
            parent[1] += up[i][1]
        belief = [tuple(b) for b in below]
        for i in range(1, n):
            p = page.elements[i].parent
            rest = belief[p][0] - up[i][0], belief[p][1] - up[i][1]
            belief[i] = tuple(below[i][label] + log_sum(rest[0] + edges[i][0][label], rest[1] + edges[i][1][label]) for label in (0, 1))
        return [1 / (1 + math.exp(min(700.0, max(-700.0, b[0] - b[1])))) for b in belief]


def log_sum(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def plain(e: Element) -> bool:
    """Whether neither the element's name nor its class and id say what it is for."""
    return PRIOR.keys().isdisjoint(e.features)


def shape(e: Element) -> str:
    """How much text of its own an element has, and whether it is mostly links."""
    if not e.own:
        return "#none"
    return ("#links" if 2 * e.linked > e.own else "#text") + str(min(4, len(str(e.own))))


def learn(pages: list[tuple[str, str]], weight: float = 1.0) -> TreeModel:
    """Learn from (html, main text) pairs; without any, the meaning of names alone decides.

    A block is content if it is a paragraph of the main text or its beginning; an element is
    content if a block of its own or below is.
    """
    names = defaultdict(lambda: [1.0, 1.0], {k: list(v) for k, v in PRIOR.items()})
    # A wrapper that says nothing of its own nearly always takes after its parent.
    pairs = [[[50.0, 0.05], [25.0, 50.0]], [[50.0, 0.05], [0.2, 50.0]]]
    totals = [1.0, 1.0]
    for source, text in pages:
        page, lines = parse(source), {SPACE.sub(" ", line).strip() for line in text.split("\n")}
        start, labels = SPACE.sub(" ", text).strip(), [0] * len(page.elements)
        for element, block in page.blocks:
            if block in lines or len(block) > 20 and start.startswith(block):
                while element >= 0 and not labels[element]:
                    labels[element] = 1
                    element = page.elements[element].parent
        for e, label in zip(page.elements, labels):
            if e.hidden:
                continue
            totals[1 - label] += weight
            for f in [*e.features, shape(e)]:
                names[f][1 - label] += weight
            if e.parent >= 0:
                pairs[plain(e)][labels[e.parent]][label] += weight
    share = math.log(totals[0] / totals[1])
    # Counts of one corpus shouldn't outvote what a name means: log odds are kept within bounds.
    odds = {k: max(-4.0, min(4.0, math.log(a / b) - share * (k not in PRIOR))) for k, (a, b) in names.items()}
    edges = [[[math.log(x / sum(row)) for x in row] for row in kind] for kind in pairs]
    return TreeModel(odds, edges)


def main_text(source: str, model: TreeModel) -> str:
    """The page's content blocks in order, joined by blank lines."""
    page = parse(source)
    if not page.blocks:
        return ""
    content = model.marginals(page)
    return "\n\n".join(text for element, text in page.blocks if content[element] > 0.5)


def train_extractor(labelled: DataFrame, most: int = 500) -> TreeModel:
    """Learn from at most ``most`` rows of (html, main_text), those with the smallest hashes."""
    rows = labelled.where("html is not null and main_text is not null").orderBy(F.xxhash64("html", "main_text")).limit(most)
    return learn([tuple(r) for r in rows.select("html", "main_text").collect()])


def extract_text(pages: DataFrame, model: TreeModel, source: str = "html", keep: list[str] | None = None) -> DataFrame:
    """``pages`` with ``text``, the main text of the whole page; '' for null, empty or text-free pages."""
    sent = pages.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(pages, "text string", lambda sources: [[main_text(s or "", sent.value) for s in sources.to_pylist()]], source, keep)
