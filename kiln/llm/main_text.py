"""The main text of web pages, separated from menus, adverts and other boilerplate by a minimum cut.

A page is read into blocks of text (paragraphs, headings, list items, table rows).  A classifier
weighs each block: the elements around it and their class, id and role names, the share of link text, and whether
it reads like prose.  A block's weight becomes the capacity of its edge to one of two terminals, "article" and "boilerplate".
Blocks that follow each other are tied by an edge that is the stronger the closer they are in the document tree, and so are
blocks under one parent with others in between.  The maximum flow between the terminals finds the cheapest
separation: a doubtful block goes with its neighbours unless its own evidence outweighs them.

Every page is handled by itself, so the job needs no shuffle.  Reading a page takes time in proportion to its length, also where
quotes, comments or tags never end.  Null and empty pages give an empty text; repeated rows are extracted each by itself; other
columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from kiln.llm.batches import record_batch, slices, texts
from kiln.sources.tables import read_table

# Weights are in tenths of a natural log of the odds for "article".
IN_ARTICLE, OUTSIDE_ARTICLE, UNMARKED = 40, -40, 10
BOILERPLATE, FORM = -100, -90
LINKS, SMALL_PRINT, PROSE = -40, -40, 20
#: Strength of the tie between two blocks, divided by their distance in the document tree.
TIE = 12

_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody tfoot thead "
    "tr ul".split())
#: Elements whose content is never text of the article.
_SKIPPED = frozenset("script style title textarea iframe noscript noembed noframes template svg math canvas object audio video "
                     "select button datalist".split())
_SPACES = frozenset("br td th img input".split())
#: Open elements that end where another begins; any block also ends a paragraph.
_ENDED_BY = {"li": {"p", "li"}, "dt": {"p", "dt", "dd"}, "dd": {"p", "dt", "dd"}, "tr": {"p", "tr"}}

_BOILERPLATE_TAGS = frozenset("nav footer aside menu dialog search".split())
_ARTICLE_WORDS = frozenset("article main content story post entry".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog discussion disqus footer gdpr login masthead menu modal nav navbar navigation newsletter "
    "notice notification pager pagination popup promo recommended related replies reply respond search share sharing sidebar "
    "signup social sponsor sponsored subscribe subscription tags toolbar widget".split())
_NAMES_OF_WHOLE_PAGES = re.compile(r"(?:has|with|without|no)[-_]")

# Each part takes what it can and never gives back, so that unfinished tags cost no more than finished ones.
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<[!?][^>]*+>?+"
    r"""|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?+|'[^']*+'?+)?+)*+)>?+""", re.S)
_NAMING = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|display\s*:\s*none""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_RIGHTS = re.compile(r"©|\ball rights reserved\b", re.I)
_SKIP_ENDS = {name: re.compile(rf"</{name}(?=[\s/>]|\Z)", re.I) for name in _SKIPPED}


@dataclass(slots=True)
class _Element:
    """An open element with what is inherited from all elements around it."""
    name: str
    in_article: bool = False
    boilerplate: int = 0
    last_block: int = -1


@dataclass(slots=True)
class Block:
    """A block of text and what the classifier knows of it."""
    text: str
    in_article: bool
    boilerplate: int
    link_share: float


def _named(attributes: str) -> str | None:
    """What an element's names call it: 'article', 'boilerplate', 'header' or none of these.  The last telling word of a name
    decides, as in ``post-comments``; a header may be the article's own, as in ``post-header``."""
    found = None
    for value in _NAMING.findall(attributes):
        for name in value.strip("\"'").split():
            if _NAMES_OF_WHOLE_PAGES.match(name):
                continue
            for word in reversed(_WORDS.findall(name)):
                if word.lower() in _BOILERPLATE_WORDS:
                    return "boilerplate"
                if word.lower() in _ARTICLE_WORDS:
                    found = "article"
                    break
                if word.lower() == "header":
                    found = found or "header"
    return found


def _opened(name: str, attributes: str, parent: _Element) -> _Element:
    element = _Element(name, parent.in_article, parent.boilerplate)
    if name in ("html", "body"):
        return element
    called = _named(attributes) if attributes else None
    if name in ("article", "main") or called == "article":
        element.in_article = True
        if element.boilerplate == FORM:  # some sites put the whole page into a form
            element.boilerplate = 0
    if (name in _BOILERPLATE_TAGS or called == "boilerplate" or attributes and _HIDDEN.search(attributes)
            or "header" in (name, called) and not element.in_article):
        element.boilerplate = BOILERPLATE
    elif name == "form":
        element.boilerplate = min(element.boilerplate, FORM)
    return element


def read_blocks(html: str) -> tuple[list[Block], list[tuple[int, int, int]]]:
    """The page's blocks in order, and ties ``(block, later block, strength)`` between them."""
    blocks: list[Block] = []
    ties: list[tuple[int, int, int]] = []
    stack = [_Element("")]
    opened: Counter[str] = Counter()
    pieces: list[str] = []
    in_link, linked = False, 0  # linked: characters of link text since the latest block
    depth = common = 0  # elements around the latest block; how many of them have been open ever since

    def finish() -> None:
        nonlocal linked, depth, common
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text:
            here, parent = len(blocks), stack[max(len(stack) - 2, 0)]
            blocks.append(Block(text, stack[-1].in_article, stack[-1].boilerplate, min(linked / len(text), 1.0)))
            if here:
                ties.append((here - 1, here, TIE // (1 + depth + len(stack) - 2 * common) + 1))
            if 0 <= parent.last_block < here - 1:
                ties.append((parent.last_block, here, TIE // 3 + 1))
            parent.last_block = here
            depth = common = len(stack)
        linked = 0

    def close() -> None:
        nonlocal common
        opened[stack.pop().name] -= 1
        common = min(common, len(stack))

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            piece = unescape(raw) if "&" in raw else raw
            pieces.append(piece)
            if in_link:
                linked += len(piece)

    place = 0
    while found := _MARKUP.search(html, place):
        add(html[place:found.start()])
        place = found.end()
        name = (found["name"] or "").lower()
        if not name:
            continue
        if name in _SKIPPED:
            if not found["end"]:
                end = _SKIP_ENDS[name].search(html, place)
                place = end.start() if end else len(html)
            pieces.append(" ")
        elif name == "a":
            in_link = not found["end"] and "href" in found["attributes"].lower()
        elif name in _SPACES:
            pieces.append(" ")
        elif name in _BLOCKS:
            finish()
            if found["end"]:
                if opened[name]:
                    while stack[-1].name != name:
                        close()
                    close()
            else:
                ended = _ENDED_BY.get(name, ("p",))
                while stack[-1].name in ended:
                    close()
                if name != "hr":
                    stack.append(_opened(name, found["attributes"], stack[-1]))
                    opened[name] += 1
    add(html[place:])
    finish()
    return blocks, ties


def weigh(blocks: list[Block]) -> list[int]:
    """The classifier's evidence for each block: above 0 for the article, below for boilerplate."""
    marked = any(b.in_article and not b.boilerplate for b in blocks)
    found = []
    for b in blocks:
        words = b.text.count(" ") + 1
        weight = b.boilerplate + (IN_ARTICLE if b.in_article else OUTSIDE_ARTICLE if marked else UNMARKED)
        weight += min(words, PROSE) + round(LINKS * b.link_share)
        if words <= PROSE and _RIGHTS.search(b.text):
            weight += SMALL_PRINT
        found.append(weight)
    return found


def cheapest_cut(weights: list[int], ties: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes stay with the source in a minimum cut.

    A node of weight w > 0 costs w when it is cut from the source, one of w < 0 costs -w when it stays; a tie costs its
    strength when it is cut.  The flow is raised along all shortest paths at once until none is left.
    """
    source, sink = len(weights), len(weights) + 1
    arcs: list[list[int]] = [[] for _ in range(sink + 1)]
    target: list[int] = []
    room: list[int] = []

    def link(a: int, b: int, forth: int, back: int) -> None:
        arcs[a].append(len(target))
        arcs[b].append(len(target) + 1)
        target.extend((b, a))
        room.extend((forth, back))

    for node, weight in enumerate(weights):
        if weight > 0:
            link(source, node, weight, 0)
        elif weight < 0:
            link(node, sink, -weight, 0)
    for a, b, strength in ties:
        link(a, b, strength, strength)

    while True:
        steps = [-1] * (sink + 1)
        steps[source] = 0
        queue = deque([source])
        while queue:
            node = queue.popleft()
            for arc in arcs[node]:
                if room[arc] and steps[target[arc]] < 0:
                    steps[target[arc]] = steps[node] + 1
                    queue.append(target[arc])
        if steps[sink] < 0:
            return [s >= 0 for s in steps[:source]]
        untried = [len(a) for a in arcs]
        path: list[int] = []
        node = source
        while True:
            if node == sink:
                flow = min(room[arc] for arc in path)
                for arc in path:
                    room[arc] -= flow
                    room[arc ^ 1] += flow
                full = next(i for i, arc in enumerate(path) if not room[arc])
                node = target[path[full] ^ 1]
                del path[full:]
            elif untried[node]:
                arc = arcs[node][untried[node] - 1]
                if room[arc] and steps[target[arc]] == steps[node] + 1:
                    path.append(arc)
                    node = target[arc]
                else:
                    untried[node] -= 1
            elif path:
                node = target[path.pop() ^ 1]
                untried[node] -= 1
            else:
                break


def main_text(html: str) -> str:
    """The article's blocks, one a line."""
    blocks, ties = read_blocks(html)
    return "\n".join(b.text for b, kept in zip(blocks, cheapest_cut(weigh(blocks), ties)) if kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page with ``html``."""
    schema = StructType([pages.schema["page_id"], pages.schema["url"], StructField("text", StringType())])
    arrow = to_arrow_schema(schema)

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            yield record_batch(arrow, batch.column("page_id"), batch.column("url"),
                               [main_text(html) for html in texts(batch, "html")])

    return pages.select("page_id", "url", "html").mapInArrow(extract, schema)


def main_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored page and its length in characters."""
    found = extract_main_text(read_table(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
