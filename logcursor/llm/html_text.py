"""The main text of web pages, from the density of text among tags.

A page is read once as a stream of parser events and cut into lines at block
elements. The ratio of text to tags in each line is smoothed over neighbouring
lines with a Gaussian; lines above a threshold belong to content, and the
element that holds them all is taken whole, with its short lines and the
headline before it. Where articles hold most of the content, only what is in
them counts. Left out are parts that are never main text: navigation, adverts,
forms, comments and the like, known by their element, by a name that says
nothing else, or by being little but links, unless such an element holds most of
the content.

Defined results: a null or empty page, or one without such text, gives an empty
string. Broken markup is read as far as it goes, unknown declarations as
comments, and elements nested more deeply than ``DEEPEST`` as their parents'
siblings, as browsers do. White space within a block
becomes one space; blocks are joined by line breaks in page order.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from logcursor.llm.tables import text_udf

#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr html legend li main nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split()
)
#: Elements without an end.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Open elements that are told apart, at most.
DEEPEST = 512
#: Elements whose text is never main text.
LEFT_OUT = frozenset("aside button canvas dialog footer head iframe menu nav noscript object script select style svg template textarea title".split())
#: Words that mark such parts, and words for place and shape that may go with them.
MARK = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookie\w*|disqus|footer|gdpr|login|menu|modal|nav|navbar|navigation|newsletter"
    r"|notice|outbrain|popup|promo\w*|recommend\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|taboola|toolbar|trending|widget)"
)
BESIDE = (
    r"(?:area|articles?|bar|block|bottom|box|buttons?|container|form|global|icons?|inner|items?|left|links?|list|main|mobile|overlay"
    r"|page|posts?|primary|right|secondary|section|signup|site|slot|thread|top|unit|wrap|wrapper|\d+)"
)
#: A class, id or role that marks such a part: a whole name made of these words and no others.
MARKS = re.compile(rf"(?<!\S)(?:{BESIDE}[_-]+)*{MARK}(?:[_-]+(?:{MARK}|{BESIDE}))*(?!\S)", re.IGNORECASE)
#: Those of readers' comments, which may be longer than the article.
THREADS = re.compile(r"(?<![^\s_-])(?:comments?|disqus|replies|respond)(?![^\s_-])", re.IGNORECASE)
#: Elements that hold content as a whole.
HOLDERS = frozenset("article main section div td body".split())


@dataclass
class Line:
    """A block's text, the tags in it, and the elements around it that may hold content or are marked."""

    holders: tuple[int, ...]
    marked: tuple[int, ...]
    left_out: bool
    headline: bool = False
    text: list[str] = field(default_factory=list)
    tags: int = 0
    linked: int = 0  # characters in links


class Lines(HTMLParser):
    """Turns parser events into lines."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        # Each open element, whether it is left out, and the holders and marked elements so far.
        self.stack: list[tuple[str, bool, tuple[int, ...], tuple[int, ...]]] = []
        self.articles: dict[int, str] = {}
        self.deeper: Counter = Counter()  # open elements beyond the deepest that are told apart
        self.links = self.headlines = 0  # open ones
        self.besides: list[str] = []  # what each marked element stands beside: any content, an article, or nothing
        self.begin()

    def around(self) -> tuple[str, bool, tuple[int, ...], tuple[int, ...]]:
        return self.stack[-1] if self.stack else ("", False, (), ())

    def begin(self) -> None:
        _, left_out, holders, marked = self.around()
        self.lines.append(Line(holders, marked, left_out, self.headlines > 0))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "p" or tag == "li":
            self.end(tag)  # the one before ends here
        self.lines[-1].tags += 1
        if tag == "a":
            self.links = 1
        if tag == "br":
            self.lines[-1].text.append(" ")
        if tag in EMPTY:
            if tag in BLOCKS:
                self.begin()
            return
        _, left_out, holders, marked = self.around()
        if len(self.stack) >= DEEPEST:
            self.deeper[tag] += 1
            if tag in BLOCKS:
                self.begin()
            return
        if not left_out:
            marks = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
            inside = any(self.articles[h] in ("article", "main") for h in holders)
            left_out = tag in LEFT_OUT or (tag == "header" and not inside)
            thread = bool(THREADS.search(marks))
            if tag == "form" or (tag not in ("body", "html") and MARKS.search(marks)):
                marked = (*marked, len(self.besides))
                self.besides.append("content" if thread else "" if inside else "article")
            if tag in ("h1", "main") or (tag == "article" and not thread):
                for part in marked:  # what encloses the article is not beside it, whatever its name
                    self.besides[part] = ""
        if tag in HOLDERS:
            number = len(self.articles)
            self.articles[number] = tag
            holders = (*holders, number)
        self.stack.append((tag, left_out, holders, marked))
        self.headlines += tag == "h1"
        if tag in BLOCKS or (left_out, marked) != (self.lines[-1].left_out, self.lines[-1].marked):
            self.begin()

    def end(self, tag: str) -> None:
        """Ends the innermost open element of this name, unless a holder of content is in between."""
        for at in range(len(self.stack) - 1, -1, -1):
            name = self.stack[at][0]
            if name == tag:
                self.headlines -= sum(name == "h1" for name, *_ in self.stack[at:])
                del self.stack[at:]
                self.begin()
                return
            if name in HOLDERS and tag not in HOLDERS or name in ("ul", "ol") and tag == "li":
                return

    def handle_endtag(self, tag: str) -> None:
        self.lines[-1].tags += 1
        if tag == "a":
            self.links = 0
        if self.deeper[tag]:
            self.deeper[tag] -= 1
            if tag in BLOCKS:
                self.begin()
        elif tag in BLOCKS:
            self.end(tag)
        else:
            for at in range(len(self.stack) - 1, -1, -1):
                if self.stack[at][0] == tag:
                    del self.stack[at]
                    if self.around()[1::2] != (self.lines[-1].left_out, self.lines[-1].marked):
                        self.begin()
                    return
                if self.stack[at][0] in BLOCKS:
                    return

    def handle_data(self, data: str) -> None:
        self.lines[-1].text.append(data)
        self.lines[-1].linked += self.links * len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Where the section that begins at ``i`` ends; one of an unknown kind is a comment up to the next ``>``."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.rawdata.find(">", i) + 1 or len(self.rawdata)


def smoothed(ratio: np.ndarray, width: float = 1.0) -> np.ndarray:
    """The ratios, each averaged with its neighbours under a Gaussian."""
    reach = np.arange(-3, 4)
    weight = np.exp(-((reach / width) ** 2) / 2)
    return np.convolve(np.pad(ratio, 3, mode="edge"), weight / weight.sum(), "valid")


def leave_out_marked(lines: list[Line], sizes: list[int], parser: Lines) -> None:
    """Leaves out the lines in marked elements, given the size of each line's content.

    A marked element with most of the page's content is no such part, and stays.
    Threads of comments count only on pages without content besides them, and
    other marked elements outside of articles only on pages without an article.
    """
    counted = [(line, size) for line, size in zip(lines, sizes, strict=True) if size and not line.left_out]
    own = [(line, size) for line, size in counted if not any(parser.besides[m] for m in line.marked)]
    if not any(parser.articles[h] in ("article", "main") for line, _ in own for h in line.holders):
        own = [(line, size) for line, size in counted if not any(parser.besides[m] == "content" for m in line.marked)]
    held: Counter = Counter()
    for line, size in own or counted:
        held.update(dict.fromkeys(line.marked, size))
    total = sum(size for _, size in own or counted)
    for line in lines:
        line.left_out |= any(2 * held[m] <= total for m in line.marked)


def leave_out_links(lines: list[tuple[Line, str]]) -> None:
    """Leaves out elements with three lines or more that are little but links, and not most of the text."""
    held: dict[int, list[tuple[Line, str]]] = {}
    for line, text in lines:
        if not line.left_out and line.holders:
            held.setdefault(line.holders[-1], []).append((line, text))
    total = sum(len(text) for own in held.values() for _, text in own)
    for own in held.values():
        size = sum(len(text) for _, text in own)
        if sum(line.linked > 0 for line, _ in own) >= 3 and sum(line.linked for line, _ in own) > 0.8 * size and 2 * size < total:
            for line, _ in own:
                line.left_out = True


def content_holder(regions: list[tuple[int, ...]], sizes: list[int], articles: dict[int, str]) -> int | None:
    """The element that holds all regions of content, each given by the holders around it and its size.

    That is the outermost article or main element around them if there is one.
    Regions outside such elements do not count where most content is inside.
    """
    within = [any(articles[h] in ("article", "main") for h in holders) for holders in regions]
    if 2 * sum(size for size, inside in zip(sizes, within, strict=True) if inside) > sum(sizes):
        regions = [holders for holders, inside in zip(regions, within, strict=True) if inside]
    common = [level[0] for level in takewhile(lambda level: len(set(level)) == 1, zip(*regions, strict=False))]
    return next((h for h in common if articles[h] in ("article", "main")), common[-1] if common else None)


def main_text(html: str | None) -> str:
    parser = Lines()
    parser.feed(html or "")
    parser.close()
    lines = [(line, text) for line in parser.lines if (text := " ".join("".join(line.text).split()))]
    if not lines:
        return ""
    ratio = np.array([len(text) / (1 + line.tags) for line, text in lines])
    dense = smoothed(ratio)
    content = dense >= min(dense.std(), dense.max())
    leave_out_marked([line for line, _ in lines], [len(text) * chosen for (_, text), chosen in zip(lines, content, strict=True)], parser)
    leave_out_links(lines)
    open_lines = [(line, text) for line, text in lines if not line.left_out]
    regions = [(line.holders, len(text)) for (line, text), chosen in zip(lines, content, strict=True) if chosen and not line.left_out]
    article = content_holder([holders for holders, _ in regions], [size for _, size in regions], parser.articles)
    if article is None:
        return "\n".join(text for _, text in open_lines)
    inside = [article in line.holders for line, _ in open_lines]
    if not any(line.headline for (line, _), held in zip(open_lines, inside, strict=True) if held):
        before = [i for i, (line, _) in enumerate(open_lines[: inside.index(True)]) if line.headline]
        for i in before[-1:]:
            inside[i] = True
    return "\n".join(text for (_, text), held in zip(open_lines, inside, strict=True) if held)


def extract(html: Column) -> Column:
    """The main text of whole pages."""
    return text_udf(lambda: lambda pages: [main_text(p) for p in pages], "string", pa.string())(html)
