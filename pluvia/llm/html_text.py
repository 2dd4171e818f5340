"""Main text of web pages, by two passes of rules over blocks.

A page is cut into blocks at block-level markup. The first pass decides what it can: blocks in
menus, footers, adverts, comments and the like are out; elsewhere, long blocks with the usual
share of stop words are text and blocks made of links are not. Stop words are known for four
languages; elsewhere a long block is text if it ends like a sentence. Short blocks say too little by
themselves, so the second pass gives them the label of the nearest decided block. Where the page
marks its article, only blocks inside count, and the mark speaks for them: lists of links and long
links are out, and an undecided block only where it stands alone between two such blocks. A
one-word paragraph, a heading or a single short link stays with its article.

Some pages are wrapped whole in a form, or in an element named after a menu or a banner. Such a
wrapper is told by what it encloses, and the page is then read again without its mark.

Null, empty and textless pages give an empty text. A page cut off in the middle of its markup is
read up to there. Repeated pages give equal texts.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvia.llm.columns import read_table

#: Frequent words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
the of and a in to is was it for with he be on i that by at you are his had not this have from but which she they or an were as
der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an er hat aus sie nach wird bei
de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont avec son
el los y del las por con una su para es al lo como más o pero sus le ha me si sin sobre este ya
""".split())
BLOCKS = frozenset("""
address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul
""".split())
#: Elements that the start of another one closes, where no element of the second kind lies between.
#: Any block closes an open paragraph.
CLOSED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
}
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that never hold article text.
ASIDES = frozenset("nav footer aside form menu dialog button select head".split())
#: Words in a class, id or role that mark such parts, and those that count only outside the article.
ASIDE_NAMES = frozenset("""
ad ads advert advertisement adverts sponsor sponsored promo cookie cookies consent gdpr notice popup modal newsletter subscribe
comment comments disqus respond nav navbar navigation menu breadcrumb breadcrumbs pagination footer share sharing social related
""".split())
COMMENT_NAMES = frozenset("comment comments disqus respond".split())
FRAME_NAMES = frozenset("header masthead banner sidebar widget topbar toolbar".split())
TAG = re.compile(r"""
    <!--.*?(?:-->|\Z)
  | <(?P<raw>script|style|title|textarea|noscript|iframe|template|svg|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
  | <(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
  | <[a-z/!?][^>]*+(?:>|\Z)
""", re.S | re.I | re.X)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

TEXT_WORDS, SHORT_WORDS, STOP_SHARE, LINK_SHARE = 20, 8, 0.2, 0.4
#: Text without spaces counts as one word for so many characters.
WORD_CHARS = 8
SENTENCE_END = re.compile(r"""[.!?…。！？।؟]["'”’»)\]]*$""")
#: So many blocks of links in a row are a list of links, also in an article.
LINK_LIST = 3
OUT, UNSURE, IN = -1, 0, 1


class _Element:
    """An open element: whether it, or one around it, is the article, an aside or a link."""

    def __init__(self, name: str, attributes: str, parent: _Element | None, wrapper: bool = False):
        names = set(re.split(r"[^a-z]+", " ".join("".join(m) for m in NAMES.findall(attributes)).lower())) if attributes else set()
        whole = name in ("html", "body", "article", "main")
        frame = bool(parent and parent.frame) or name == "header" or (not whole and bool(names & FRAME_NAMES))
        self.name = name
        #: The nearest block element, this one or one around it.
        self.block = self if name in BLOCKS or parent is None else parent.block
        self.parent = parent
        self.marked = not wrapper and (name in ASIDES or (name not in ("html", "body") and bool(names & ASIDE_NAMES)))
        self.comments = bool(names & COMMENT_NAMES)
        self.aside = bool(parent and parent.aside) or self.marked
        self.article = not self.aside and (bool(parent and parent.article) or name in ("article", "main") or "main" in names)
        self.frame = frame and not self.article
        # The title of an article often links to the article itself.
        title = bool(parent and parent.article and parent.name in ("h1", "h2"))
        self.link = (name == "a" and not title) or bool(parent and parent.link)


def _wrappers(asides: list[_Element], marks: dict[str, int], blocks: list[tuple[str, int, bool, bool]]) -> frozenset[int]:
    """The numbers of those asides that enclose the page's main part.

    That is its ``<main>``, or most of its text together with its title, its first article or, in a
    form, a block of running text. Articles in a comment section don't make that the main part.
    """
    sizes = [0]
    for text, linked, *_ in blocks:
        sizes.append(sizes[-1] + max(0, len(text) - linked))

    def encloses(e: _Element) -> bool:
        def holds(name: str) -> bool:
            return e.number <= marks.get(name, -1) <= e.last_number

        if holds("main"):
            return True
        if 2 * (sizes[e.last_block] - sizes[e.first_block]) <= sizes[-1]:
            return False
        return holds("h1") or (not e.comments and holds("article")) or (
            e.name == "form" and "article" not in marks and any(_first_label(t, n, False) == IN for t, n, *_ in blocks[e.first_block:e.last_block]))

    return frozenset(e.number for e in asides if encloses(e))


def _blocks(page: str, wrappers: frozenset[int] = frozenset()) -> list[tuple[str, int, bool, bool]]:
    """The blocks with text: the text, how many characters are links, whether in the article, whether aside."""
    blocks, text, linked = [], [], 0
    stack = [_Element("", "", None)]
    number, asides, marks = 0, [], {}

    def put(piece: str) -> None:
        nonlocal linked
        if piece:
            piece = unescape(piece)
            text.append(piece)
            linked += len(piece) if stack[-1].link else 0

    def end_block() -> None:
        nonlocal linked
        if text:
            if joined := " ".join("".join(text).split()):
                top = stack[-1]
                blocks.append((joined, linked, top.article, top.aside or top.frame))
            text.clear()
            linked = 0

    def close(last: _Element) -> None:
        """Take elements off the stack up to and with ``last``."""
        while True:
            e = stack.pop()
            still_open[e.name] -= 1
            e.last_number, e.last_block = number, len(blocks)
            if e is last:
                break

    def close_implied(name: str) -> None:
        """Close what HTML closes by itself when the block ``name`` starts."""
        if stack[-1].block.name == "p":
            close(stack[-1].block)
        closed, between = CLOSED_BY.get(name, ((), ()))
        if any(still_open[c] for c in closed):
            e = stack[-1].block
            while e.parent and e.name not in closed and e.name not in between:
                e = e.parent.block
            if e.name in closed:
                close(e)

    still_open = Counter()
    at = 0
    for tag in TAG.finditer(page):
        put(page[at:tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name in BLOCKS:
            end_block()
        elif name == "br":
            text.append(" ")
        if not name or name in VOID:
            continue
        if not tag["close"]:
            if name in BLOCKS:
                close_implied(name)
            number += 1
            still_open[name] += 1
            stack.append(e := _Element(name, tag["attributes"], stack[-1], number in wrappers))
            e.number, e.first_block = number, len(blocks)
            if name in ("main", "article", "h1"):
                marks.setdefault(name, number)
            if e.marked:
                asides.append(e)
        elif still_open[name]:
            close(next(e for e in reversed(stack) if e.name == name))
    put(page[at:])
    end_block()
    for e in stack:
        e.last_number, e.last_block = number, len(blocks)
    found = frozenset() if wrappers else _wrappers(asides, marks, blocks)
    return _blocks(page, found) if found else blocks


def _first_label(text: str, linked: int, article: bool) -> int:
    words = text.lower().split()
    if linked > LINK_SHARE * len(text):
        return UNSURE if article and len(words) < SHORT_WORDS else OUT
    size = max(len(words), len(text) // WORD_CHARS)
    if size < SHORT_WORDS:
        return UNSURE
    stops = sum(w in STOP_WORDS for w in words) / len(words)
    if stops >= STOP_SHARE and (article or size >= TEXT_WORDS):
        return IN
    if article or stops >= STOP_SHARE or size < TEXT_WORDS:
        return UNSURE
    return IN if SENTENCE_END.search(text) else OUT


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in order, one to a line."""
    blocks = _blocks(page or "")
    marked = any(article for _, _, article, _ in blocks)
    blocks = [b for b in blocks if b[2]] if marked else blocks
    labels = [OUT if aside and not article else _first_label(text, linked, article) for text, linked, article, aside in blocks]
    if marked:
        start = 0
        for links, run in groupby(linked > LINK_SHARE * len(text) for text, linked, *_ in blocks):
            end = start + len(list(run))
            if links and end - start >= LINK_LIST:
                labels[start:end] = [OUT] * (end - start)
            start = end
        between = [0 < i < len(labels) - 1 and labels[i - 1] == labels[i + 1] == OUT for i in range(len(labels))]
        labels = [label or (OUT if alone else IN) for label, alone in zip(labels, between)]
    # Nearest decided label on either side and its distance; a tie, or no decided block, counts as text.
    before, after = [(len(labels), IN)] * len(labels), [(len(labels), IN)] * len(labels)
    for near, order in ((before, range(len(labels))), (after, range(len(labels) - 1, -1, -1))):
        last = (len(labels), IN)
        for i in order:
            last = (0, labels[i]) if labels[i] else (last[0] + 1, last[1])
            near[i] = last
    kept = [label or min(a, b, key=lambda x: (x[0], -x[1]))[1] for label, a, b in zip(labels, before, after)]
    return "\n".join(text for (text, *_), label in zip(blocks, kept) if label == IN)


def main_text_column(page: Column) -> Column:
    @F.arrow_udf("string")
    def of(pages: pa.Array) -> pa.Array:
        return pa.array((main_text(p.as_py()) for p in pages), pa.string())

    return of(page)


def extract_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """Add the column ``into``, the main text of each page."""
    return pages.withColumn(into, main_text_column(F.col(html)))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    return extract_text(read_table(spark, tables_dir, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
