"""Main text of web pages by two passes of block rules.

The first pass decides blocks that speak for themselves: prose has many stop
words, enough length and few links; menus are links; navigation, adverts and
the like lie in elements marked as such.  A name that marks them does not count
on an element that holds the article itself.  Blocks too short to tell take the
label of the nearest decided neighbours in the second pass.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from dataclasses import dataclass
from functools import cached_property
from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.columns import derive

WORD = re.compile(r"\w+")
# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be by for from he in is it its of on or that the this to was were which will with
auf aus das dem den der des die ein eine einer er es für im ist mit nicht sich sie sind und von war wie zu zum
au aux avec ce cette dans de des du elle en est et il la le les ne pas par plus pour que qui se sur un une
al como con de del el en es esta la las lo los más no para por que se su un una y
""".split())
BLOCKS = frozenset("""
address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 header hr li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul
""".split())
CONTAINERS = frozenset("article aside body details dialog div fieldset footer form header main menu nav section table ul ol dl".split())
UNSEEN = frozenset("button canvas iframe noscript object script select style svg template textarea title".split())
# Of these, the ones whose end tag authors forget; the others hold raw text, which only their end tag ends.
UNCLOSED = frozenset("button canvas noscript object select svg template".split())
NESTED = frozenset("object svg template".split())
FURNITURE = frozenset("aside dialog footer form menu nav".split())
# Parts of class names, ids and roles that mark what is not the article.
FURNITURE_NAMES = frozenset("""
ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies
dialog disclaimer disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice paywall popup promo
promotion related reply replies respond search share sharing sidebar signup social sponsor sponsored subscribe subscription
toolbar widget
""".split())
# Of these, the ones for parts that may hold articles or more prose than the article they belong to.
ATTACHED_NAMES = frozenset("comment comments disqus promo promotion related replies reply respond sponsored".split())
LINKED, STOPPED, LONG = 0.3, 0.12, 60  # share of linked characters, of stop words, and characters that decide a block
FOREIGN = 0.04  # a page with a smaller share of stop words is in another language


@dataclass
class Part:
    """An article, or a container whose name marks furniture."""

    parent: int  # number of the part it lies in; the first is the page
    tag: str
    names: frozenset[str]  # those that mark furniture
    article: bool  # an outermost article or main
    in_article: bool  # lies in an article, not only in a main

    @property
    def marked(self) -> bool:
        return bool(self.names) and self.tag not in ("article", "main")


@dataclass
class Block:
    text: str
    linked: float
    region: int  # the article or other container it lies in
    in_article: bool
    furniture: bool
    part: int  # number of the innermost part it lies in
    known_language: bool = True  # whether stop words can tell prose on this page

    @cached_property
    def prose(self) -> bool:
        if self.linked > LINKED or len(self.text) < LONG:
            return False
        if not self.known_language:
            return True
        words = WORD.findall(self.text.lower())
        return sum(w in STOP_WORDS for w in words) >= STOPPED * len(words)

    def label(self) -> bool | None:
        """Whether the block is text of the article; None if it doesn't show."""
        if self.furniture or self.linked > LINKED:
            return False
        return True if self.prose else None


class BlockParser(HTMLParser):
    """Cuts a page into blocks; survives unclosed and stray tags."""

    def __init__(self, page: str):
        super().__init__(convert_charrefs=True)
        self.page = page
        self.blocks: list[Block] = []
        self.open: list[tuple[str, int, bool, bool, int]] = [("", 0, False, False, 0)]  # tag, region, in article, furniture, part
        self.parts = [Part(0, "", frozenset(), False, False)]
        self.text, self.linked, self.in_link, self.unseen, self.regions = [], 0, False, "", 0
        self.caption = False  # in an unseen element without end tag, which reaches to the next tag
        self.inside: list[str] = []  # blocks opened within the unseen element
        self.lines: list[int] = []  # where the page's lines start
        self.tags: dict[str, tuple[list[int], list[bool]]] = {}  # where an element's tags are, and which are end tags

    def closes(self, tag: str) -> bool:
        """Whether the element that starts here has an end tag."""
        if tag not in UNCLOSED:
            return True
        if tag not in self.tags:
            self.lines = self.lines or [0, *(m.end() for m in re.finditer("\n", self.page))]
            found = [(m.start(), bool(m[1])) for m in re.finditer(rf"<(/?){tag}\b", self.page, re.I)]
            self.tags[tag] = [at for at, _ in found], [end for _, end in found]
        line, column = self.getpos()
        places, ends = self.tags[tag]
        after = bisect_right(places, self.lines[line - 1] + column)
        return after < len(ends) and (ends[after] or (tag in NESTED and ends[-1]))

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            _, region, article, furniture, part = self.open[-1]
            self.blocks.append(Block(text, self.linked / len(text), region, article, furniture, part))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        self.caption = False
        if self.unseen:
            if tag in BLOCKS:
                self.inside.append(tag)
            return
        if tag in UNSEEN:
            if self.closes(tag):
                self.unseen, self.inside = tag, []
            else:
                self.caption = True
        elif tag == "a":
            self.in_link = True
        elif tag == "br":
            self.text.append(" ")
        elif tag in BLOCKS:
            self.flush()
            self.in_link = False
        if tag in CONTAINERS:
            _, region, article, furniture, part = self.open[-1]
            named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
            furniture |= tag in FURNITURE or (tag == "header" and not article) or any(k == "hidden" for k, _ in attrs)
            names = FURNITURE_NAMES.intersection(re.split(r"[^a-z]+", named)) if tag != "body" else frozenset()
            if tag in ("article", "main") or names or furniture != self.open[-1][3]:
                self.regions += 1
                region = self.regions
            if tag in ("article", "main") or names:
                inner = self.parts[part].in_article or self.parts[part].tag == "article"
                outermost = tag == "main" or (tag == "article" and not inner)
                self.parts.append(Part(part, tag, names, outermost and not furniture, inner))
                part = len(self.parts) - 1
            self.open.append((tag, region, article or tag in ("article", "main"), furniture, part))

    def handle_endtag(self, tag):
        self.caption = False
        if self.unseen:
            if tag in self.inside:
                while self.inside.pop() != tag:
                    pass
                return
            if tag != self.unseen and (tag not in BLOCKS or self.unseen not in UNCLOSED):
                return
            self.unseen = ""  # by its own end tag, or that of a block around it
        if tag == "a":
            self.in_link = False
        elif tag in BLOCKS:
            self.flush()
            depth = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == tag), 0)
            if depth:
                del self.open[depth:]

    def handle_startendtag(self, tag, attrs):
        if tag in ("br", "hr"):
            self.handle_starttag(tag, attrs)
        elif tag not in UNSEEN:
            self.handle_starttag(tag, attrs)

    def handle_data(self, data):
        if not self.unseen and not self.caption:
            self.text.append(data)
            self.linked += len(data.strip()) if self.in_link else 0


def mark_furniture(blocks: list[Block], parts: list[Part]) -> None:
    """Make furniture of the blocks in parts named so, except where the part holds the article.

    It does if a main lies in it, or the only articles of the page, or most of the prose.  Comments, related articles
    and the like can hold both, so they stay furniture as long as there is prose outside.
    """
    if not any(p.marked for p in parts):
        return
    n = len(parts)
    prose, filled, mains, plain = [0] * n, [False] * n, [False] * n, [False] * n  # of all that lies in a part
    for block in blocks:
        filled[block.part] = True
        prose[block.part] += len(block.text) if block.prose and not block.furniture else 0
    open_prose, open_articles = prose.copy(), [0] * n  # of what lies in no marked part within the part
    for i in range(n - 1, 0, -1):
        part, parent = parts[i], parts[i].parent
        article = part.article and filled[i]
        filled[parent] |= filled[i]
        prose[parent] += prose[i]
        mains[parent] |= mains[i] or (article and part.tag == "main")
        plain[parent] |= plain[i] or (article and not part.names)
        open_articles[i] += article
        if not part.marked:
            open_prose[parent] += open_prose[i]
            open_articles[parent] += open_articles[i]
    outside, articles = open_prose[0], open_articles[0]  # in no part that is furniture or not yet judged
    hidden, above = [False] * n, [0] * n  # above: articles around a part
    for i in range(1, n):
        part, parent = parts[i], parts[i].parent
        hidden[i], above[i] = hidden[parent], above[parent] + (parts[parent].article and filled[parent])
        if not part.marked or hidden[i]:
            continue
        if not mains[i]:
            elsewhere = articles > above[i] or (outside and part.names & ATTACHED_NAMES)
            hidden[i] = bool(elsewhere or (prose[i] <= outside and (part.in_article or not plain[i])))
        if not hidden[i]:
            outside, articles = outside + open_prose[i], articles + open_articles[i]
    for block in blocks:
        block.furniture |= hidden[block.part]


def judge_language(blocks: list[Block]) -> None:
    """On a page that hardly uses the known stop words, length and links alone tell prose."""
    words = [word for block in blocks if block.linked <= LINKED and len(block.text) >= LONG for word in WORD.findall(block.text.lower())]
    if sum(word in STOP_WORDS for word in words) < FOREIGN * len(words):
        for block in blocks:
            block.known_language = False


def spread_links(blocks: list[Block]) -> None:
    """Links don't count against the blocks of an article unless most of it is links: its headings and sources may be some."""
    size: dict[int, float] = {}
    links: dict[int, float] = {}
    own = [block for block in blocks if block.in_article and not block.furniture]
    for block in own:
        size[block.region] = size.get(block.region, 0) + len(block.text)
        links[block.region] = links.get(block.region, 0) + block.linked * len(block.text)
    for block in own:
        if 2 * links[block.region] <= size[block.region]:
            block.linked = 0.0


def settle(blocks: list[Block]) -> list[bool]:
    """Labels of all blocks; undecided ones follow the nearest decided neighbours.

    Neighbours in the same part of the page count first.  An article without a decided block is text; elsewhere
    the rest of the page decides.  Where the two nearest disagree at equal distance, the block stays.
    """
    labels = [b.label() for b in blocks]

    def nearest(alike) -> list[bool | None]:
        out: list[list[tuple[int, bool]]] = [[] for _ in blocks]
        for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
            last: dict[int, tuple[int, bool]] = {}
            for i in order:
                key = alike(blocks[i])
                if labels[i] is not None:
                    last[key] = (i, labels[i])
                elif key in last:
                    out[i].append((abs(i - last[key][0]), last[key][1]))
        return [min(found, key=lambda x: (x[0], not x[1]))[1] if found else None for found in out]

    inside, around = nearest(lambda b: b.region), nearest(lambda b: 0)
    out = []
    for block, label, near, far in zip(blocks, labels, inside, around):
        label = near if label is None else label
        label = True if label is None and block.in_article else label
        out.append(bool(far if label is None else label))
    return out


def main_text(html: str | None) -> str:
    """The article of a page, a line for each block; white space within a block is one space."""
    parser = BlockParser(html or "")
    parser.feed(parser.page)
    parser.close()
    parser.flush()
    judge_language(parser.blocks)
    mark_furniture(parser.blocks, parser.parts)
    spread_links(parser.blocks)
    return "\n".join(b.text for b, kept in zip(parser.blocks, settle(parser.blocks)) if kept)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per input row: the id, ``url``, ``text`` and ``n_chars`` (code points).  Null and empty pages have an empty text."""

    def run(pages: list[str | None]) -> dict:
        texts = [main_text(html) for html in pages]
        return {"text": texts, "n_chars": [len(t) for t in texts]}

    slim = pages.select(F.col(id_col), F.col(url_col).alias("url"), F.col(html_col).alias("_html"))
    return derive(slim, "_html", run, "text string, n_chars long")
