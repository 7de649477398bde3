"""Main text of web pages: paragraphs vote for the container that holds the article.

Every paragraph passes points for its length and commas to the elements around
it.  An element's points count less the more of its text is links.  The best
container is kept with those neighbours that also read like text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_TEXT = frozenset(
    "head title script style noscript template svg math iframe object embed canvas audio video map "
    "nav header footer aside form button select textarea input label dialog menu".split()
)
"""Elements that never belong to an article."""
NO_TEXT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice "
    "popup modal overlay newsletter subscribe subscription signup login share sharing social related recommended sidebar menu nav "
    "navbar navigation breadcrumb breadcrumbs pagination pager toolbar header masthead footer comment comments disqus replies widget "
    "complementary contentinfo search alert alertdialog".split()
)
"""Words in an element's class, id or role that tell the same."""
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"}, "body": {"head"},
}
"""Open elements without an end tag that a start tag ends."""
SCOPES = frozenset("ul ol dl table html body".split())
"""Such elements stay open if one of these was opened since."""
DEEPEST = 512
"""Elements nested deeper stand side by side, as in browsers."""
RAW = {tag: re.compile(f"</{tag}[\\s/>]", re.IGNORECASE) for tag in ("script", "style", "title", "textarea", "noscript", "iframe")}
"""Elements whose content is no markup, with their ends."""
NAME = re.compile("[A-Za-z][^\\s/>]*")
ATTRIBUTE = re.compile(r"""[\s/]*(?:(>)|([^\s/>][^\s/>=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?)""")
LEVELS = 5
TEXT = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure".split())
"""Elements next to the best container that are kept if they are little linked, however short."""
COMMAS = re.compile("[,،、，]")
MENU_LINKS = 0.75
"""Share of links from which a list is a menu."""


class _Tree:
    """Elements in page order as parallel lists; element 0 is the page.

    ``blocks`` has the owner of each run of text, its parts, and which of them are links.
    """

    def __init__(self, page: str) -> None:
        self.tags, self.parents, self.owners, self.barred = ["html"], [0], [0], [False]
        self.blocks: list[tuple[int, list[str], list[bool]]] = []
        self.open, self.count, self.links, self.fresh = [0], Counter(), 0, True
        self.read(page)

    def read(self, page: str) -> None:
        """Split the page into tags and text; what is left open at the end ends there."""
        at = 0
        while at < len(page):
            sign = page.find("<", at)
            if sign != at:
                self.add_text(unescape(page[at:] if sign < 0 else page[at:sign]))
                if sign < 0:
                    return
            name = NAME.match(page, sign + 1 + page.startswith("/", sign + 1))
            if page.startswith("<!--", sign):
                at = _after(page, "-->", sign + 2)
            elif name and page[sign + 1] == "/":
                at = _after(page, ">", name.end())
                self.end_tag(name[0].lower())
            elif name:
                tag, attrs, at = name[0].lower(), {}, name.end()
                while (part := ATTRIBUTE.match(page, at)) and not part[1]:
                    attrs.setdefault(part[2].lower(), part[3] or part[4] or part[5] or "")
                    at = part.end()
                if not part:
                    return
                at = part.end()
                self.start_tag(tag, attrs)
                if tag in RAW:
                    close = RAW[tag].search(page, at)
                    at = close.start() if close else len(page)
            elif page.startswith(("<!", "<?", "</"), sign):
                at = _after(page, ">", sign + 2)
            else:
                self.add_text("<")
                at = sign + 1

    def start_tag(self, tag: str, attrs: dict[str, str]) -> None:
        if tag == "br":
            self.add_text(" ")
        if tag in VOID:
            self.fresh |= tag == "hr"
            return
        if tag not in INLINE:
            self.fresh = True
            if self.count["p"]:
                self.end("p", SCOPES | {"td", "th", "li"})
            for other in CLOSED_BY.get(tag, ()):
                if self.count[other]:
                    self.end(other, SCOPES)
        if len(self.open) == DEEPEST:
            self.end(self.tags[self.open[-1]], frozenset())
        self.parents.append(self.open[-1])
        self.owners.append(self.owners[self.open[-1]] if tag in INLINE else len(self.tags))
        self.open.append(len(self.tags))
        self.tags.append(tag)
        self.barred.append(tag in NO_TEXT or _is_barred(attrs))
        self.count[tag] += 1
        self.links += tag == "a"

    def end_tag(self, tag: str) -> None:
        if tag not in INLINE:
            self.fresh = True
        if self.count[tag]:
            self.end(tag, frozenset() if tag not in INLINE else None)

    def end(self, tag: str, scopes: frozenset | None) -> None:
        """Close the innermost ``tag`` and all within, unless one of ``scopes`` (None: any block) was opened since."""
        at = len(self.open) - 1
        while self.tags[self.open[at]] != tag:
            if (self.tags[self.open[at]] not in INLINE) if scopes is None else (self.tags[self.open[at]] in scopes):
                return
            at -= 1
        for element in self.open[at:]:
            self.count[self.tags[element]] -= 1
            self.links -= self.tags[element] == "a"
        del self.open[at:]

    def add_text(self, data: str) -> None:
        if self.fresh:
            self.blocks.append((self.owners[self.open[-1]], [], []))
            self.fresh = False
        _, texts, linked = self.blocks[-1]
        texts.append(data)
        linked.append(bool(self.links))


def _after(page: str, sign: str, start: int) -> int:
    """Position behind the next ``sign``, or the end of the page."""
    found = page.find(sign, start)
    return len(page) if found < 0 else found + len(sign)


def _is_barred(attrs: dict[str, str]) -> bool:
    if "hidden" in attrs or attrs.get("aria-hidden") == "true" or "display:none" in attrs.get("style", "").replace(" ", ""):
        return True
    for name in " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split():
        words = re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", name).lower())
        if words and words[0] not in ("has", "with", "without", "no") and not NO_TEXT_NAMES.isdisjoint(words):
            return True
    return False


def main_text(html: str) -> str:
    """Text of the page's article: a line per block, white space as one space; empty if the page has none."""
    tree = _Tree(html)
    tags, parents = tree.tags, tree.parents
    size = len(tags)

    # A container named like a side element that holds the article is none.
    holds = [tag in ("article", "main") for tag in tags]
    for i in range(size - 1, 0, -1):
        holds[parents[i]] |= holds[i] and not (tree.barred[i] and tags[i] in ("article", "main"))
    barred = tree.barred
    for i in range(1, size):
        own = barred[i] and (tags[i] in NO_TEXT or not holds[i] or tags[i] in ("article", "main"))
        barred[i] = own or barred[parents[i]]

    blocks, length, linked, split = [], [0] * size, [0] * size, [False] * size
    for i in range(1, size):
        split[parents[i]] |= tags[i] not in INLINE
    for owner, texts, links in tree.blocks:
        text = " ".join("".join(texts).split())
        if text and not barred[owner]:
            blocks.append((owner, text))
            length[owner] += len(text)
            linked[owner] += sum(len(part.strip()) for part, link in zip(texts, links, strict=True) if link)
    for i in range(size - 1, 0, -1):
        length[parents[i]] += length[i]
        linked[parents[i]] += linked[i]
    plain = [1 - min(links / chars, 1) if chars else 0 for links, chars in zip(linked, length, strict=True)]
    menus = [tag in ("ul", "ol", "dl") and share < 1 - MENU_LINKS for tag, share in zip(tags, plain, strict=True)]

    points = [0.0] * size
    for owner, text in blocks:
        worth = min(len(text) / 100, 3) + len(COMMAS.findall(text))
        element = owner if split[owner] else parents[owner]
        for level in range(LEVELS):
            points[element] += worth / (1, 2, 6, 9, 12)[level]
            if not element:
                break
            element = parents[element]
    points = [worth * share for worth, share in zip(points, plain, strict=True)]
    best = max(range(size), key=points.__getitem__)
    if not points[best]:
        return ""
    inner = best
    while inner and tags[inner] not in ("article", "main"):
        inner = parents[inner]
    best = inner or best

    kept = [False] * size
    kept[best] = True
    around = parents[best] if best and not inner else None
    for i in range(1, size):
        if parents[i] == around and i != around:
            kept[i] |= points[i] >= points[best] / 5 or (tags[i] in TEXT and plain[i] > 0.75)
        kept[i] = (kept[i] or kept[parents[i]]) and not menus[i]
    return "\n".join(text for owner, text in blocks if kept[owner] or owner == around)


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of each page's ``html``, in place of any column of that name.

    A null or empty page, or one without text, gives an empty text.  All other
    columns and every row stay, repeated ones too.
    """
    names = [name for name in pages.columns if name != "text"]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array((main_text(page.as_py() or "") for page in batch.column(names.index("html"))), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*names, "text"])

    kept = pages.select(*names)
    return kept.mapInArrow(extract, kept.withColumn("text", F.lit("")).schema)
