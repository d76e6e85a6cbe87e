"""Main text of web pages, from a stream of parser events.

The parser turns a page into lines, one for each block, and counts the tags in
each.  The ratio of text to tags, smoothed with a Gaussian over neighbouring
lines, is high in running text.  It only says where the article is: in the article
element around that text, or else in the smallest container of all of it.  Every
line there is kept, however short, unless it is marked as something else (adverts, forms,
comments and the like).  Names that an article's own sections can have, such as search or
menu, only count where most of the text is links.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Elements whose content is never main text.
SKIPPED = frozenset(
    "head title desc annotation annotation-xml script style noscript template canvas iframe object audio video map button select "
    "textarea nav aside footer menu dialog".split()
)
#: Elements that a head can hold; any other one ends it, as its end tag may be left out.
METADATA = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that begin and end a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: Elements that can hold a part of the page.
PARTS = frozenset("article aside body details div dl fieldset figure footer form header html main menu nav ol section table ul".split())
#: Those that can hold a whole article; the others are pieces of a text.
CONTAINERS = frozenset(["", "html", "body", "div", "form"])
#: Characters a tag that are running text on any page, also beside much longer paragraphs.
RUNNING = 100
#: Words in class, id or role that mark a part as something other than the article.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs byline comment comments consent cookie cookies "
    "disclaimer discussion disqus footer gdpr login masthead menu modal navbar navigation nav newsletter notice notification "
    "overlay pagination paywall popup promo promotion recommended related replies search share sharing sidebar signup social "
    "sponsor sponsored subscribe teaser toolbar widget".split()
)
#: Those that, inside an article, may as well name a section of it.
TOPICS = frozenset("breadcrumb breadcrumbs menu navbar navigation nav pagination search share sharing social toolbar widget".split())
#: Those that tell reader comments, also as the id of a section.
REPLIES = frozenset("comment comments discussion disqus replies".split())
WORDS = re.compile(r"[a-z]+")
#: Names like has-sidebar tell how a container is laid out, not what it is.
LAYOUT = re.compile(r"(?<![a-z])(?:has|with|without|no)[-_]\S+")
SPACE = re.compile(r"\s+")
#: A sentence, as opposed to a menu entry or a line about rights.
SENTENCE = re.compile(r"(?!.*(?:©|\(c\)|copyright)).*[.!?…][\"'”’»)]*", re.IGNORECASE)


class Line(NamedTuple):
    text: str
    tags: int
    part: int
    article: int
    marks: int
    form: int
    title: bool
    topic: int
    links: int


class Open(NamedTuple):
    """An open element: its part, article and form, how many marked ones it is in, and the part that a topic names.
    Forms around an article do not count."""

    tag: str = ""
    part: int = 0
    article: int = 0
    marks: int = 0
    form: int = 0
    skipped: bool = False
    topic: int = 0


class PageLines(HTMLParser):
    """Collects a page's lines; text in skipped elements is left out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open = [Open()]
        #: How many elements of each name are open.
        self.names = Counter()
        #: Name and parent of each part; parents come first.
        self.parts: list[tuple[str, int]] = [("", 0)]
        self.tags = 0
        self.title = False
        self.text: list[str] = []
        self.linked = False
        self.links = 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections of unknown kinds are comments, as they are for browsers."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i, 0)

    def end_line(self) -> None:
        text = SPACE.sub(" ", "".join(self.text)).strip()
        if text:
            at = self.open[-1]
            self.lines.append(Line(text, self.tags, at.part, at.article, at.marks, at.form, self.title, at.topic, self.links))
            self.tags = self.links = 0
        self.text.clear()

    def close_element(self, tag: str) -> None:
        while self.names[tag]:
            closed = self.open.pop().tag
            self.names[closed] -= 1
            if closed == tag:
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
            self.title = tag == "h1"
        elif tag == "br":
            self.text.append(" ")
        self.linked = tag == "a" or self.linked and tag not in BLOCKS
        self.tags += 1
        if tag == "body" or self.open[-1].tag == "head" and tag not in METADATA:
            self.close_element("head")
        _, part, article, marks, form, skipped, topic = self.open[-1]
        label = tag == "label" and form > 0
        if tag in EMPTY or tag not in PARTS and tag not in SKIPPED and not label:
            return
        if tag in PARTS:
            self.parts.append((tag, part))
            part = len(self.parts) - 1
        values = dict(attrs)
        found = lambda *keys: set(WORDS.findall(LAYOUT.sub("", " ".join(values.get(k) or "" for k in keys).lower()))) & MARKS
        names, own = found("class", "role"), found("id")
        hidden = "hidden" in values or values.get("aria-hidden") == "true"
        if article:
            # The id of a section is where links in the text lead to: it says what the section is about.
            topics = (names | own) & TOPICS | (own - REPLIES if tag in ("section", "table") else set())
            topic = topic or part * bool(topics)
            names = (names | own) - topics
        if tag in ("article", "main"):
            article, form, topic = part, 0, 0
            # A page has one main element: what is around it is layout.
            marks = 0 if tag == "main" else marks
        elif tag not in ("body", "html"):
            marks += hidden or bool(names if article else names | own)
        if tag == "form":
            form = part
        skipped |= tag in SKIPPED or label or tag == "header" and not article
        self.open.append(Open(tag, part, article, marks, form, skipped, topic))
        self.names[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
            self.title = False
        if tag == "a" or tag in BLOCKS:
            self.linked = False
        self.close_element(tag)

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self.close_element("head")
        if not self.open[-1].skipped:
            self.text.append(data)
            self.links += len(data) * self.linked


def region(parts: list[tuple[str, int]], inside: set[int]) -> int:
    """The article around all of ``inside``, or else the smallest container of them."""
    left = set(inside)
    for part in range(len(parts) - 1, 0, -1):
        if len(left) == 1:
            break
        if part in left:
            left.remove(part)
            left.add(parts[part][1])
    around = [left.pop()]
    while around[-1]:
        around.append(parts[around[-1]][1])
    for tag in ("article", "main"):
        if found := [part for part in around if parts[part][0] == tag]:
            return found[-1]
    return next(part for part in around if parts[part][0] in CONTAINERS)


def without_controls(lines: list[Line]) -> list[Line]:
    """The lines outside forms, and those of forms that hold running text or most of the page."""
    sizes, longest = Counter(), Counter()
    for x in lines:
        sizes[x.form] += len(x.text)
        longest[x.form] = max(longest[x.form], len(x.text))
    whole = {form for form in sizes if not form or longest[form] >= RUNNING or 2 * sizes[form] > sizes.total()}
    return [x for x in lines if x.form in whole]


def without_link_lists(lines: list[Line]) -> list[Line]:
    """The lines without the parts of articles that are named like menus and consist of links for the most part."""
    sizes, links = Counter(), Counter()
    for x in lines:
        sizes[x.topic] += len(x.text)
        links[x.topic] += x.links
    return [x for x in lines if not x.topic or 2 * links[x.topic] < sizes[x.topic]]


def unmarked(lines: list[Line]) -> list[Line]:
    """The lines of articles, or of the whole page if it has none, without those that are marked as something else."""
    rest = [x for x in lines if not x.marks]
    articles = [x for x in lines if x.article]
    # Marks around a whole article may name the layout; comments and adverts in it then have one more.
    least = min((x.marks for x in articles), default=0)
    articles = [x for x in articles if x.marks == least]
    if least:
        sizes = Counter()
        for x in articles:
            sizes[x.article] += len(x.text)
        # Comments and teasers can be articles too, but short ones beside the page's own text.
        if max(sizes.values()) <= sum(len(x.text) for x in rest):
            return rest
    return articles or rest or lines


def content(lines: list[Line], parts: list[tuple[str, int]], sigma: float = 1.0) -> list[Line]:
    """All lines of the region that the title and the running text are in."""
    lines = unmarked(without_link_lists(without_controls(lines)))
    if not lines:
        return lines
    ratio = np.array([len(x.text) / max(1, x.tags) for x in lines])
    reach = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    smooth = np.convolve(ratio, kernel, "full")[reach : reach + len(ratio)] / np.convolve(np.ones(len(ratio)), kernel, "full")[reach : reach + len(ratio)]
    # A short line beside running text does not say where the article is.
    high = np.flatnonzero(np.minimum(smooth, ratio) >= min(smooth.mean(), RUNNING) - 1e-9)
    title = [x.part for x in lines if x.title][:1]
    chosen = region(parts, {lines[i].part for i in (high if len(high) else [smooth.argmax()])}.union(title))
    within = [chosen == 0]
    for part, (_, parent) in enumerate(parts[1:], 1):
        within.append(part == chosen or within[parent])
    inside = [within[x.part] for x in lines]
    # An article without an element of its own can end with short sentences in elements beside it.
    if parts[chosen][0] not in ("article", "main"):
        for i in range(len(lines) - inside[::-1].index(True), len(lines)):
            if lines[i].links or not SENTENCE.fullmatch(lines[i].text):
                break
            inside[i] = True
    return [x for x, kept in zip(lines, inside, strict=True) if kept]


def main_text(html: str | None) -> str:
    """The page's article, one line for each of its blocks; empty if there is none."""
    page = PageLines()
    page.feed(html or "")
    page.close()
    page.end_line()
    return "\n".join(x.text for x in content(page.lines, page.parts))


@F.arrow_udf(StringType())
def extract(html: pa.Array) -> pa.Array:
    """Main text of whole pages; null pages have an empty one."""
    return pa.array([main_text(x.as_py()) for x in html], pa.string())
