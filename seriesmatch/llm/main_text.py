"""The article of a web page, found by scoring the page's element tree.

Every paragraph gives points for its length and commas to the elements around
it, fewer the more of its text is links. The element with most points is the
article; what stands beside it belongs to it unless it is mostly links. Menus, notices, comments and
the like are known by their tag, role or class and never count; a wrapper around
the article may have such a class too and is no part of that kind.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

# A comment, an element whose content is no markup, or one tag (quoted attribute values may hold ">").
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|iframe|svg|annotation-xml|annotation|object)\b(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>"
    r"|<[!?][^>]*>", re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

# Elements without an end tag, and elements inside a line of text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr "
                   "math mfrac mi mn mo mover mrow ms msqrt mstyle msub msubsup msup mtext munder semantics".split())
# Elements that are never part of an article, and words of classes, ids and roles that mark such parts.
BOILERPLATE = frozenset("head nav header footer aside form button select dialog menu".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disqus footer header masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# A start tag ends open elements of these kinds, up to the nearest of the containers.
_ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
         "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "body": ({"head"}, {"html"})}
_PARAGRAPH = ({"p"}, {"article", "section", "div", "li", "td", "th", "blockquote", "main", "body"})

# Stands for "<" where no tag can follow.
_LESS = "\ufdd0"


def _is_boilerplate(tag: str, attributes: str) -> bool:
    if tag in BOILERPLATE:
        return True
    if tag in ("html", "body", "main", "article") or not attributes:
        return False
    names = " ".join("".join(found) for found in _NAMES.findall(attributes)).lower()
    return not BOILERPLATE_NAMES.isdisjoint(re.split(r"[^a-z0-9]+", names))


class _Page:
    """Elements in page order: tag, parent, block around, whether in a link, whether left out; and pieces of text with their element."""

    def __init__(self, html: str):
        self.tags, self.parents, self.marked, self.blocks, self.links = ["#page"], [-1], [False], [0], [False]
        # No tag ends after the last ">", so nothing there is searched for one.
        last = html.rfind(">") + 1
        html = html[:last] + html[last:].partition("<!--")[0].replace("<", _LESS)
        named: Counter[str] = Counter()

        def close(depth: int) -> None:
            named.subtract(self.tags[element] for element in open_[depth:])
            del open_[depth:]

        self.pieces: list[tuple[int, str]] = []
        open_, at = [0], 0
        for found in _MARKUP.finditer(html):
            if found.start() > at:
                self.pieces.append((open_[-1], html[at:found.start()]))
            at = found.end()
            tag = (found["tag"] or "").lower()
            if not tag:
                continue
            if found["end"]:
                for depth in range(len(open_) - 1, 0, -1) if named[tag] else ():
                    if self.tags[open_[depth]] == tag:
                        close(depth)
                        break
                    if tag in INLINE and self.tags[open_[depth]] not in INLINE:
                        break
            elif tag in VOID:
                if tag not in INLINE:
                    self.pieces.append((open_[-1], " "))
            else:
                if tag not in INLINE:
                    ended, within = _ENDS.get(tag, _PARAGRAPH)
                    for depth in range(len(open_) - 1, 0, -1) if any(named[one] for one in ended) else ():
                        if self.tags[open_[depth]] in ended:
                            close(depth)
                            break
                        if self.tags[open_[depth]] in within:
                            break
                self.parents.append(open_[-1])
                self.blocks.append(self.blocks[open_[-1]] if tag in INLINE else len(self.tags))
                self.links.append(tag == "a" or tag in INLINE and self.links[open_[-1]])
                named[tag] += 1
                self.marked.append(_is_boilerplate(tag, found["attributes"]))
                open_.append(len(self.tags))
                self.tags.append(tag)
        if at < len(html):
            self.pieces.append((open_[-1], html[at:]))
        self._unmark_wrappers()
        self.out = self.below(self.marked)

    def below(self, chosen: list[bool]) -> list[bool]:
        """Whether each element is chosen or inside a chosen one."""
        found: list[bool] = []
        for one, parent in zip(chosen, self.parents):
            found.append(one or parent >= 0 and found[parent])
        return found

    def _unmark_wrappers(self) -> None:
        """Take the mark off elements around the article."""
        if not any(self.marked):
            return
        own = [0] * len(self.tags)
        for element, piece in self.pieces:
            if not self.links[element]:
                own[element] += len(piece.strip())
        held = own[:]
        for element in range(len(held) - 1, 0, -1):
            held[self.parents[element]] += held[element]
        out, root = self.below(self.marked), 0
        for tag in ("main", "article"):
            # Comments and teasers may be articles too: one in a marked part must be twice as long as the others.
            if found := [element for element, name in enumerate(self.tags) if name == tag]:
                root = around = max(found, key=lambda element: (held[element] * (1 if out[element] else 2), -element))
                while around >= 0:
                    self.marked[around], around = False, self.parents[around]
        # Text by the innermost marked element around it; 0 stands for none.
        inside = self.below([element == root for element in range(len(self.tags))])
        mark, shown = [0] * len(self.tags), [0] * len(self.tags)
        for element in range(len(self.tags)):
            mark[element] = element if self.marked[element] else mark[max(self.parents[element], 0)]
            shown[mark[element]] += own[element] if inside[element] else 0
        # With next to no text outside marked parts, the one with most of the text is a wrapper, not such a part.
        for element in range(root + 1, len(self.tags)):
            if 10 * shown[0] >= held[root]:
                break
            if self.marked[element] and inside[element] and 2 * held[element] > held[root]:
                if self.tags[element] in BOILERPLATE - {"form"}:
                    break
                self.marked[element] = False
                shown[0] += shown[element]


def _article(page: _Page) -> tuple[int, set[int]]:
    """The element that holds the article, and elements in it that do not belong to the article."""
    text: dict[int, list[int]] = {}
    for element, piece in page.pieces:
        if not page.out[element] and (length := len(piece.strip())):
            counts = text.setdefault(page.blocks[element], [0, 0, 0])
            counts[0] += length
            counts[1] += piece.count(",") + piece.count("،") + piece.count("、") + piece.count(",")
            counts[2] += length if page.links[element] else 0
    points = [0.0] * len(page.tags)
    for block, (length, commas, links) in text.items():
        given = (1 + commas + min(length / 100, 3)) * (1 - links / length)
        # Text that stands in a container itself counts for the container.
        around = page.parents[block] if page.tags[block] in ("p", "pre", "blockquote", "li", "td", "h1", "h2", "h3", "h4", "h5", "h6") else block
        share = 1.0
        while around >= 0 and share > 0.1:
            points[around] += given * share
            around, share = page.parents[around], share / 2
    best = max(range(len(points)), key=lambda element: (points[element], -element))
    # A container inside the page's own article or main element stands for all of it.
    around = best
    while around >= 0:
        if page.tags[around] in ("article", "main"):
            return around, set()
        around = page.parents[around]
    if best == 0:
        return best, set()
    # Headings, lists and short sections may stand beside the container; parts that are mostly links are menus.
    total = [text.get(element, [0, 0, 0])[::2] for element in range(len(points))]
    for element in range(len(points) - 1, 0, -1):
        above = total[page.parents[element]]
        total[page.parents[element]] = [above[0] + total[element][0], above[1] + total[element][1]]
    around = page.parents[best]
    return around, {element for element in range(1, len(points)) if page.parents[element] == around and element != best and 2 * total[element][1] > total[element][0]}


def main_text(html: str | None) -> str:
    """The article's text: references decoded, white space as single spaces, blocks joined by a space.

    A page without markup is all article; null, empty and textless pages give an empty string.
    """
    if not html:
        return ""
    page = _Page(html)
    article, others = _article(page)
    inside = [False] * len(page.tags)
    for element, parent in enumerate(page.parents):
        inside[element] = not page.out[element] and element not in others and (element == article or parent >= 0 and inside[parent])
    parts, last = [], -1
    for element, piece in page.pieces:
        if inside[element]:
            block = page.blocks[element]
            # Decoded one by one: a reference never runs on into the next element.
            parts += ("" if block == last else " ", unescape(piece.replace(_LESS, "<")))
            last = block
    return " ".join("".join(parts).split())


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            texts = [main_text(html.as_py()) for html in part.column(2)]
            yield pa.record_batch([part.column(0).cast(pa.int64()), part.column(1).cast(pa.string()), pa.array(texts, pa.string()),
                                   pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages``, from its whole ``html``."""
    return pages.select("page_id", "url", "html").mapInArrow(_extracted, "page_id long, url string, text string, n_chars long")
