"""Main text of web pages by minimum-cut labelling.

A page is cut into blocks of text. A block's tags, class names, links and length give it
a cost for being called boilerplate and one for being called content. These costs are
the capacities between the block and the two ends of a flow network. Blocks that follow each
other, and blocks close in the document tree, are tied by smoothness edges: parting them
costs their capacity. The minimum cut is then the cheapest labelling of the whole page, so a
short line inside an article stays with it and a wordy menu stays outside.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import keeps_columns, replacing

# Tags that don't end a block of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never text of the page.
SILENT = frozenset("script style noscript template head svg math iframe object canvas select textarea button audio video title".split())
# Elements whose content is no markup: only their own end tag ends them.
RAW = frozenset("script style noscript textarea title iframe".split())
# Elements that can stand in a head; any other one ends it.
IN_HEAD = frozenset("base basefont bgsound head link meta noscript script style template title".split())
# Elements and ARIA roles that hold boilerplate or the main text.
OUTER = frozenset("nav footer aside form menu dialog header".split())
OUTER_ROLES = frozenset("navigation banner contentinfo complementary search form menu menubar dialog alert alertdialog".split())
MAIN = frozenset("article main".split())
# Words in class and id names that mark boilerplate.
OUTER_NAMES = frozenset(
    "ad ads adv advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright "
    "disclaimer disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice pagination pager "
    "popup promo promoted promotion recommended related replies reply respond search share sharing sidebar signup skip social "
    "sponsor sponsored subscribe subscription tags toolbar topbar widget".split()
)
MAIN_NAMES = frozenset("article body content entry main post story text".split())
CLOSES_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
# Elements that end others whose end tag was left out.
CLOSES = {tag: frozenset({"p"}) for tag in CLOSES_P} | {
    "li": frozenset({"li"}),
    "dt": frozenset({"dt", "dd"}),
    "dd": frozenset({"dt", "dd"}),
    "td": frozenset({"td", "th"}),
    "th": frozenset({"td", "th"}),
    "tr": frozenset({"td", "th", "tr"}),
}

# Names that only say where an element stands or what it is built of.
LAYOUT_NAMES = frozenset(
    "area bar block bottom box button buttons column container content count desktop form group head heading icon inline inner item items js "
    "left link links list main mobile outer page panel placeholder primary reader region right row secondary section site slot title "
    "top unit user users wrap wrapper".split()
)

_TOKEN = r"<!--.*?(?:-->|\Z)|<![^>]*+>|<\?[^>]*+>|<(/?)([A-Za-z][^\s/>]*+)({})>|([^<]++|<)"
TOKEN = re.compile(_TOKEN.format(r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""), re.S)
# For pages with a quote that never closes: there a tag ends at the first ">".
QUOTES_IGNORED = re.compile(_TOKEN.format(r"[^>]*+"), re.S)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
MAYBE_HIDDEN = re.compile(r"hidden|display", re.I)
NO_DISPLAY = re.compile(r"(?:^|[;\s])display\s*:\s*none\b", re.I)
# "with-sidebar" and "has-no-ads" say what an element holds, not what it is.
HOLDS = re.compile(r"(?:^|[^a-z])(?:with|without|has|no)[^a-z].*")
RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in RAW}

DEEPEST = 512  # like browsers, elements nested deeper than this stand beside each other
SCALE = 4  # capacities are whole numbers of quarter points

# What an element says it is: boilerplate for sure, by its name only, or as a form; main text by its name, or as an element.
SURE, NAMED, FORM, TEXT, ARTICLE = -3, -2, -1, 1, 2
# An element with so many times the text outside it wraps the page; with a single article, more text is enough.
WRAPS = 10
# Characters that a paragraph of main text has, and those that a notice or footer seldom exceeds.
PARAGRAPH, NOTICE = 100, 500


class Block:
    """A run of text between block tags: its text, its container path and how much of it is links.

    ``within`` has the id and mark of the marked elements around it, ``marks`` what follows from them:
    -1 for boilerplate, 1 for main text, else 0.
    """

    __slots__ = ("linked", "marks", "path", "text", "within")

    def __init__(self, text: str, path: tuple[int, ...], within: tuple[tuple[int, int], ...], linked: int):
        self.text, self.path, self.within, self.linked = text, path, within, linked
        self.marks = 0


def _hidden(attributes: str) -> bool:
    """Whether an element's attributes keep it from being shown or read out."""
    if MAYBE_HIDDEN.search(attributes):
        for name, *values in ATTRIBUTE.findall(attributes):
            name, value = name.lower(), "".join(values)
            if name == "hidden" or (name == "aria-hidden" and value.strip().lower() == "true") or (name == "style" and NO_DISPLAY.search(value)):
                return True
    return False


def _mark(tag: str, attributes: str, in_article: bool = False) -> int:
    """What an element says it is (SURE to ARTICLE), 0 if nothing.

    In an article the header is that of the text, and an id such as ``comments-on-law`` is the anchor of
    a heading: it marks boilerplate only if all its words are names of page parts.
    """
    if tag in OUTER and tag != "form" and not (in_article and tag == "header"):
        return SURE
    main, outer = ARTICLE if tag in MAIN else 0, FORM if tag == "form" else 0
    if "=" in attributes:
        for kind, *values in NAMES.findall(attributes):
            for name in "".join(values).lower().split():
                if kind.lower() == "role":
                    if name in OUTER_ROLES:
                        outer = min(outer, FORM if name == "form" else SURE)
                    elif name in MAIN:
                        main = ARTICLE
                else:  # "article-comments" are comments, "content with-sidebar" is content
                    words = set(re.split(r"[^a-z]+", HOLDS.sub("", name)))
                    if tag == "form":
                        words.discard("form")
                    if in_article and kind.lower() == "id" and words - {""} - OUTER_NAMES - MAIN_NAMES - LAYOUT_NAMES:
                        continue
                    if not words.isdisjoint(OUTER_NAMES):
                        outer = min(outer, NAMED)
                    elif not words.isdisjoint(MAIN_NAMES):
                        main = max(main, TEXT)
    if main and tag != "form":
        return TEXT if outer else main
    return 0 if tag in ("html", "body") else outer


def _set_marks(blocks: list[Block]) -> None:
    """Mark blocks by the elements around them.

    What is boilerplate stays so inside; the main text may hold boilerplate. But a form or a
    ``sidebar-left`` around nearly all the text of a page only wraps it, and its mark doesn't count.
    """
    wrappers: set[int] = set()
    while True:
        outside, found = 0, False
        held: Counter[int] = Counter()
        marks: dict[int, int] = {}
        articles: dict[int, set[int]] = {}
        for block in blocks:
            outer = [e for e in block.within if e[1] < 0 and e[0] not in wrappers]
            block.marks = -1 if outer else int(any(mark > 0 for _, mark in block.within))
            plain = len(block.text) - block.linked
            if not outer:
                outside += plain
                found |= block.marks > 0 and plain >= PARAGRAPH
            elif all(mark != SURE for _, mark in outer):
                element, mark = outer[-1]
                held[element] += plain
                marks[element] = mark
                if block.within[-1][1] == ARTICLE:
                    articles.setdefault(element, set()).add(block.within[-1][0])
        wraps = [
            e
            for e, n in held.items()
            if n > outside * (1 if len(articles.get(e, ())) == 1 else WRAPS) and (marks[e] == FORM or e in articles or n > NOTICE)
        ]
        if found or not wraps:
            return
        wrappers.add(max(wraps, key=lambda e: held[e]))


def page_blocks(page: str) -> list[Block]:
    """The blocks of text of a page in order, with white space made even."""
    blocks: list[Block] = []
    # Open elements: tag, id, the marked elements up to it.
    stack: list[tuple[str, int, tuple[tuple[int, int], ...]]] = [("", 0, ())]
    text: list[str] = []
    serial = links = linked = 0
    silent = 0  # place of the outermost open element whose text doesn't count

    def close() -> None:
        nonlocal linked
        if text:
            joined = " ".join(html.unescape("".join(text)).split())
            if joined:
                path = tuple(e[1] for e in stack if e[0] not in INLINE)
                blocks.append(Block(joined, path, stack[-1][2], min(linked, len(joined))))
            text.clear()
        linked = 0

    def ended_by(tag: str) -> int:
        """Place of the outermost open element that a start tag ends, 0 for none."""
        if stack[-1][0] == "head":
            return 0 if tag in IN_HEAD else len(stack) - 1
        ended, at = CLOSES.get(tag), 0
        if ended:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] in ended:
                    at = k
                elif stack[k][0] not in INLINE and stack[k][0] != "p":
                    break
        return at

    place, last_end, token = 0, page.rfind(">"), TOKEN
    while place < len(page):
        if place > last_end:
            found, end, tag, attributes, words = None, None, None, None, page[place:]
            place = len(page)
        else:
            found = token.match(page, place)
            end, tag, attributes, words = found.groups()
            if words == "<" and token is TOKEN and page[place + 1 : place + 2].strip("/").isalpha():
                token = QUOTES_IGNORED
                continue
            place = found.end()
        if words is not None:
            if stack[-1][0] == "head" and not words.isspace():
                stack.pop()
                silent = silent if silent < len(stack) else 0
            if not silent:
                text.append(words)
                linked += len(words) if links else 0
            continue
        if tag is None:
            continue
        tag = tag.lower()
        empty = attributes.endswith("/")
        if tag in RAW and not end and not empty:
            close_tag = RAW_END[tag].search(page, place)
            place = close_tag.start() if close_tag else len(page)
        at = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0) if end else ended_by(tag)
        if 0 < at < silent:  # what ends around a silent element ends that too
            del stack[silent:]
            silent = 0
        if tag not in INLINE and not silent:
            close()
        if end and tag == "a" and not silent:
            links = max(0, links - 1)
        if at:
            del stack[at:]
            silent = silent if at > silent else 0
        if end or tag in VOID:
            continue
        quiet = tag in SILENT or _hidden(attributes)
        if quiet and empty:
            continue
        if quiet and not silent:
            silent = len(stack)
        links += tag == "a" and not silent
        serial += 1
        within = stack[-1][2]
        mark = _mark(tag, attributes, any(m == ARTICLE for _, m in within))
        if tag == "main":  # a page has one, so nothing around it is boilerplate
            within = ((serial, mark),)
        elif mark < 0 or mark > (within[-1][1] if within else 0):
            within = (*within, (serial, mark))
        if len(stack) > DEEPEST:
            stack.pop()
            silent = silent if silent < len(stack) else 0
        stack.append((tag, serial, within))
    close()
    _set_marks(blocks)
    return blocks


def capacities(block: Block, marked: bool) -> tuple[int, int]:
    """(cost of calling the block boilerplate, cost of calling it content).

    ``marked`` says that the page names its main text, so other blocks are less likely part of it.
    """
    length, links = len(block.text), block.linked / len(block.text)
    content = 1.0 + min(length, 400) / 100 * (1 - links)
    boilerplate = 0.75 + 4.0 * links + (6.0 if marked else 0.0)
    if block.marks > 0:
        content += 18
    elif block.marks < 0:
        boilerplate += 40
    return round(content * SCALE), round(boilerplate * SCALE)


def smoothness(left: Block, right: Block) -> int:
    """What parting two neighbours costs: the more of the document tree they share, the more."""
    shared = 0
    for a, b in zip(left.path, right.path, strict=False):
        if a != b:
            break
        shared += 1
    apart = len(left.path) + len(right.path) - 2 * shared
    return round(2.0 * SCALE / (1 + apart)) if left.marks == right.marks else round(0.5 * SCALE / (1 + apart))


def source_side(n: int, edges: dict[tuple[int, int], int], source: list[int], sink: list[int]) -> list[bool]:
    """Which of ``n`` nodes stay on the source's side of a minimum cut.

    ``edges`` are undirected capacities, ``source`` and ``sink`` those from and to the ends.
    """
    supply = [a - b for a, b in zip(source, sink, strict=True)]  # what can pass straight through has passed
    rest: list[dict[int, int]] = [{} for _ in range(n)]
    for (a, b), capacity in edges.items():
        if capacity:
            rest[a][b] = rest[a].get(b, 0) + capacity
            rest[b][a] = rest[b].get(a, 0) + capacity
    content = [False] * n
    for start in range(n):
        # Shortest ways from a node with supply left to one with demand left. A search that finds none has
        # seen a part that nothing can leave any more: it stays on the source's side, and no later search enters it.
        while supply[start] > 0 and not content[start]:
            before, queue, end = {start: start}, deque([start]), -1
            while queue and end < 0:
                node = queue.popleft()
                for other, capacity in rest[node].items():
                    if capacity and other not in before and not content[other]:
                        before[other] = node
                        if supply[other] < 0:
                            end = other
                            break
                        queue.append(other)
            if end < 0:
                for node in before:
                    content[node] = True
                break
            way = [end]
            while way[-1] != start:
                way.append(before[way[-1]])
            steps = list(zip(way[1:], way, strict=False))
            flow = min(supply[start], -supply[end], *(rest[a][b] for a, b in steps))
            supply[start] -= flow
            supply[end] += flow
            for a, b in steps:
                rest[a][b] -= flow
                rest[b][a] += flow
    return content


def main_text(page: str | None) -> str:
    """The blocks of ``page`` labelled content, in order, joined by one space."""
    blocks = page_blocks(page or "")
    marked = any(b.marks > 0 for b in blocks)
    costs = [capacities(b, marked) for b in blocks]
    edges = {(i, i + 1): smoothness(blocks[i], blocks[i + 1]) for i in range(len(blocks) - 1)}
    latest: dict[int, int] = {}  # blocks of the same container tie even with others in between
    for i, block in enumerate(blocks):
        container = block.path[-2] if len(block.path) > 1 else block.path[-1]
        if (last := latest.get(container, i)) < i - 1:
            edges[last, i] = smoothness(blocks[last], block)
        latest[container] = i
    content = source_side(len(blocks), edges, [c for c, _ in costs], [b for _, b in costs])
    return " ".join(b.text for b, keep in zip(blocks, content, strict=True) if keep)


@keeps_columns
def extract_main_text(pages: DataFrame, html_col: str = "html", to: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html_col`` in the column ``to`` (empty where there is none, and for NULL).

    Rows and other columns stay; a column that already has the name ``to`` is replaced.
    """

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([main_text(t) for t in texts], dtype=object)

    return pages.withColumn("_main", extracted(F.col(html_col))).transform(lambda d: replacing(d, to)).withColumnRenamed("_main", to)
