"""Main text of web pages, by two passes over their blocks.

The first pass decides what is clear: long blocks with many stop words and few links are main
text, and blocks that are mostly links are not. Others, most of them short, are left open, and
the second pass gives each the label of the nearest decided neighbour. Markup gives hints that
the text has to bear out: names such as ``sidebar`` count unless nothing would be left, and an
``article`` counts if it holds most of the main text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

#: Frequent short words of English, German, French, Spanish and Portuguese.
STOP_WORDS = frozenset("""
the of and to in is that it for was on are with as be this have from or by not but at
der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch es an
le la les et des en un une du dans que qui est pour pas sur plus au par il ce
el los las y que por con para una su del se lo como más pero sus
o os um uma da do não com mais dos das ao na no
""".split())

#: Elements whose text is never part of an article.
ASIDE = frozenset("nav footer aside form script style noscript template svg iframe button select textarea dialog menu head title object canvas".split())

#: Words in class, id and role that name such parts.
ASIDE_NAMES = frozenset("""
ad ads advert adverts advertisement banner promo promotion sponsor sponsored cookie cookies consent gdpr notice alert
menu nav navbar navigation breadcrumb breadcrumbs sidebar complementary contentinfo footer comment comments disqus respond
replies share sharing social related recommended newsletter subscribe subscription popup modal overlay widget login signup
search pagination pager toolbar tags
""".split())

#: Words in front of such a name that say the element only has or lacks such a part.
ABOUT_PARTS = frozenset("has with without no show hide is".split())

#: Elements that begin and end a block of text.
BLOCKS = frozenset("""
address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1
h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody tfoot thead tr ul
""".split())

#: Elements that hold blocks and whose end tags are trusted.
HOLDERS = ASIDE | frozenset("article main header div section ul ol dl table figure details span".split())

#: Elements without content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: Words of a block whose stop words can be judged, and their least share in main text.
LONG_WORDS, DENSE = 12, 0.15

#: Least share of stop words on a page in one of the languages that the list covers.
LISTED = 0.08


@dataclass
class Block:
    text: str
    link_share: float
    named: bool
    in_article: bool
    heading: bool

    def __post_init__(self):
        words = self.text.split()
        self.words = len(words)
        self.stops = sum(w.strip(".,;:!?\"'()").lower() in STOP_WORDS for w in words)


def named_aside(value: str) -> bool:
    """Whether a class, id or role names a part that isn't the article."""
    names = ([w for w in re.split(r"[^a-z]+", name) if w] for name in value.lower().split())
    return any(words and words[0] not in ABOUT_PARTS and not ASIDE_NAMES.isdisjoint(words) for words in names)


class PageReader(HTMLParser):
    """Collects the blocks of a page, but for elements that never hold an article."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # element, whether it is left out, whether a name sets it aside, whether it is in an article
        self.open: list[tuple[str, bool, bool, bool]] = []
        self.pieces: list[str] = []
        self.linked = 0
        self.links = 0
        self.heading = False
        self.blocks: list[Block] = []

    def _state(self) -> tuple[bool, bool, bool]:
        return self.open[-1][1:] if self.open else (False, False, False)

    def end_block(self) -> None:
        """Keep the text since the last block as one block."""
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append(Block(text, self.linked / len(text), *self._state()[1:], self.heading))
        self.pieces, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
            self.links, self.heading = 0, tag in HEADINGS
        elif tag in {"br", "td", "th"}:
            self.pieces.append(" ")
        elif tag == "a":
            self.links += 1
        if tag not in HOLDERS or tag in EMPTY:
            return
        left_out, named, article = self._state()
        hidden = any(key == "hidden" or (key == "aria-hidden" and value == "true") or (key == "style" and "display:none" in (value or "").replace(" ", ""))
                     for key, value in attrs)
        left_out = left_out or tag in ASIDE or hidden or (tag == "header" and not article)
        if tag in {"article", "main"}:
            article = not named
        else:
            named = named or any(key in {"class", "id", "role"} and named_aside(value or "") for key, value in attrs)
        self.open.append((tag, left_out, named, article))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
            self.links, self.heading = 0, False
        elif tag == "a":
            self.links = max(0, self.links - 1)
        for k in range(len(self.open) - 1, -1, -1) if tag in HOLDERS else ():
            if self.open[k][0] == tag:
                del self.open[k:]
                break
            if self.open[k][0] in {"article", "main"} and tag in {"div", "span", "section"}:
                break  # a stray end tag doesn't close the article

    def handle_data(self, data: str) -> None:
        if not self._state()[0]:
            self.pieces.append(data)
            if self.links:
                self.linked += len(" ".join(data.split()))


def first_pass(blocks: list[Block]) -> list[bool | None]:
    """Whether each block is main text; None where that isn't clear."""
    # a page in a language without listed stop words is judged by length and links alone
    listed = sum(b.stops for b in blocks) >= LISTED * sum(b.words for b in blocks)
    labels: list[bool | None] = []
    for b in blocks:
        clear = b.words >= LONG_WORDS and (b.stops >= DENSE * b.words or not listed)
        labels.append(None if b.heading else False if b.link_share > 0.5 else clear or None)
    return labels


def second_pass(blocks: list[Block], labels: list[bool | None], in_article: bool) -> list[bool]:
    """Labels for all blocks: open ones take that of the nearest decided neighbour.

    A heading belongs to what follows it. Within an article, lists of links say nothing about
    text without links. Of two neighbours equally near, main text wins, and a page on which
    nothing is clear is all text.
    """
    def nearest(order: range, links: bool) -> list[tuple[int, bool] | None]:
        found, last = [None] * len(blocks), None
        for i in order:
            found[i] = last and (abs(i - last[0]), last[1])
            if labels[i] or (links and labels[i] is False):
                last = (i, labels[i])
        return found

    ahead, behind = range(len(blocks) - 1, -1, -1), range(len(blocks))
    near = {links: (nearest(behind, links), nearest(ahead, links)) for links in (False, True)}
    out = []
    for i, (block, label) in enumerate(zip(blocks, labels, strict=True)):
        before, after = (side[i] for side in near[block.heading or block.link_share > 0 or not in_article])
        if label is None and block.heading and after:
            label = after[1]
        elif label is None:
            sides = [x for x in (before, after) if x]
            least = min((d for d, _ in sides), default=0)
            label = any(x for d, x in sides if d == least) or not sides
        out.append(label)
    return out


def main_text(html: str | None) -> str:
    """The article of a page, one line for each block."""
    html = html or ""
    # behind the last ">" no tag can end; what begins there like one is no text
    end = html.rfind(">") + 1
    reader = PageReader()
    reader.feed(html[:end] + html[end:].partition("<")[0])
    reader.close()
    reader.end_block()
    blocks = [b for b in reader.blocks if not b.named]
    labels = first_pass(blocks)
    if not any(labels) and sum(b.words for b in reader.blocks) > 4 * sum(b.words for b in blocks) and any(every := first_pass(reader.blocks)):
        blocks, labels = reader.blocks, every  # the text lies where a name sets it aside
    clear = sum(b.words for b, x in zip(blocks, labels, strict=True) if x)
    inside = sum(b.words for b, x in zip(blocks, labels, strict=True) if x and b.in_article)
    in_article = any(b.in_article for b in blocks) and 2 * inside >= clear
    if in_article:
        labels = [x for b, x in zip(blocks, labels, strict=True) if b.in_article]
        blocks = [b for b in blocks if b.in_article]
    return "\n".join(b.text for b, x in zip(blocks, second_pass(blocks, labels, in_article), strict=True) if x)


def page_texts(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. Returns
    ``page_id``, ``url``, ``text`` and ``n_chars``. White space within a block becomes one
    space. Null and empty pages, and those without an article, have an empty text. A tag that
    the page breaks off is no text. Nulls in the other columns stay, and repeated rows each
    give a row.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                rows = batch.slice(low, 500)
                texts = [main_text(h.as_py()) for h in rows.column("html")]
                yield pa.RecordBatch.from_pydict({"page_id": rows.column("page_id"), "url": rows.column("url"),
                                                  "text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())})

    return pages.selectExpr("cast(page_id as long) page_id", "url", "html").mapInArrow(
        work, "page_id long, url string, text string, n_chars long")
