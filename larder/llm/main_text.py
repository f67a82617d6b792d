"""The main text of web pages, found with wrappers inferred for each host.

Pages of one host come from a few templates, told apart by how their divisions
lie in each other. The element trees of all different pages of a template are
aligned into a wrapper, a regular expression over elements without alternatives: neighbours of one kind become a repeated
group, elements that some pages lack become optional, and text that differs
between pages becomes a slot. What fills the slots is a page's own; what stays
constant belongs to the template. The region of the wrapper that holds most of
the slots' text outside links is where pages of the template keep their article.
Text in it that all pages share is left away too, unless the page marks its article:
then only blocks go that are named as notices, adverts or menus.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.llm.batches import runs
from larder.llm.url_filter import host

# Templates, of some hundred bytes each, that are sent to all tasks.
BROADCAST_TEMPLATES = 50_000
# Wrappers that a task holds at once while it aligns pages.
OPEN_WRAPPERS = 2_000
# Elements nested deeper stand beside each other below the last one, in page order,
# so that walks over the tree end. What they leave out stays left out.
DEEPEST = 150

INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub"
    " sup time tt u var img br wbr".split()
)
EMPTY = frozenset("area base col embed hr input link meta param source track".split())
# An open element of these kinds ends where the next of its kind starts.
CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())
CONTAINERS = frozenset("page html body div section article main ul ol dl table select td".split())
# What templates differ in. Names on a page's frame often tell the single page.
DIVISIONS = frozenset("html body div section article main".split())
FRAME = frozenset("html body article main".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Never part of an article.
LEFT_OUT = frozenset(
    "head nav footer aside form script style noscript template svg iframe button select textarea dialog".split()
)
# What readers write below an article, however long.
COMMENTS = r"comments?|respond|replies"
NAMES = (
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|nav\w*|menu|breadcrumbs?|sidebar"
    rf"|widget|footer|masthead|share|sharing|social|related|newsletter|subscribe|{COMMENTS}"
)
# A whole class or role says what a block is for. A part of one, or an id, may
# as well tell how the page is laid out ("has-sidebar") or repeat a title.
LEFT_OUT_NAMES = re.compile(rf"(?:^|\s)(?:{NAMES})(?:$|\s)", re.IGNORECASE)
COMMENTS_NAMES = re.compile(rf"(?:^|\s)(?:{COMMENTS})(?:$|\s)", re.IGNORECASE)
HINTS = re.compile(rf"(?:^|[\s_-])(?:{NAMES})(?:$|[\s_-])", re.IGNORECASE)


@dataclass
class Element:
    """An element above the level of phrases, on a page or in a wrapper.

    ``constant`` stands for the text that all aligned pages share, None for a
    slot; ``own`` is the length of text outside links on all of them.
    """

    key: str
    left_out: bool = False
    constant: int | None = 0
    own: int = 0
    children: list[Element] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    pages: int = 1

    @property
    def tag(self) -> str:
        return self.key.partition(" ")[0]

    def weight(self) -> int:
        """Length of the text that pages put into the slots in and below this element."""
        if self.left_out:
            return 0
        own = self.own if self.constant is None or self.pages == 1 else 0
        return own + sum(child.weight() for child in self.children)

    def pack(self) -> list:
        children = [child.pack() for child in self.children]
        return [self.key, self.left_out, self.constant, self.own, children, self.optional, self.repeated, self.pages]

    @classmethod
    def unpack(cls, packed: list) -> Element:
        return cls(*packed[:4], [cls.unpack(child) for child in packed[4]], *packed[5:])

    def template(self) -> int:
        """A checksum of how divisions lie in each other, down to an article."""
        found: set[str] = set()

        def visit(element: Element, above: str) -> None:
            place = f"{above}\n{element.key}"
            found.add(place)
            if element.tag not in ("article", "main"):
                for child in element.children:
                    if child.tag in DIVISIONS and not LEFT_OUT_NAMES.search(child.key):
                        visit(child, place)

        visit(self, "")
        return int.from_bytes(hashlib.md5("\n\n".join(sorted(found)).encode("utf-8", "replace")).digest()[:8], "big", signed=True)


class _Page(HTMLParser):
    """A forgiving parser: end tags may be missing or too many. ``parts`` keeps
    each element's text and elements in page order."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("page")
        self.parts: dict[int, list[str | Element]] = {id(self.root): []}
        self.open = [self.root]
        # How many elements of a kind are open, and which lie in an article.
        self.kinds: Counter[str] = Counter()
        self.told: set[int] = set()
        self.in_link = False
        self.link_text: Counter[int] = Counter()
        self.named: dict[int, str] = {}
        self.fixed: set[int] = set()
        self.feed(html)
        self.close()
        if self.named:
            self._judge_names()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.in_link |= tag == "a"
            if tag == "br":
                self.handle_data(" ")
            return
        self._end("p", CONTAINERS)
        if tag in CLOSED_BY_NEXT:
            self._end(tag, CONTAINERS - {tag})
        names = " ".join(" ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).split())
        inside = id(self.open[-1]) in self.told
        # Ids within an article are often made from its titles, and as many as these.
        shown = ("class", "id", "role") if tag in DIVISIONS and not inside else ("class", "role")
        kind = " ".join(" ".join(value or "" for name, value in attrs if name in shown).split())
        kind_names = " ".join(value or "" for name, value in attrs if name in ("class", "role"))
        left_out = tag in LEFT_OUT or (tag == "header" and not inside)
        # Numbers tell pages apart, not templates.
        key = tag if tag in FRAME else f"{tag} {re.sub('[0-9]+', '0', kind)}".strip()
        element = Element(key, left_out and tag not in FRAME)
        # The page's frame and headings are no notices, whatever their names say.
        if not left_out and tag not in FRAME | HEADINGS and HINTS.search(names):
            self.named[id(element)] = names if COMMENTS_NAMES.search(names) else kind_names
        self._place(element, self.open[-1])
        if inside or tag in ("article", "main"):
            self.told.add(id(element))
        if tag not in EMPTY:
            self.open.append(element)
            self.kinds[tag] += 1

    def _place(self, element: Element, around: Element) -> None:
        """Put a new element into the tree; below the deepest level it takes over what
        would leave out the one around it."""
        if len(self.open) > DEEPEST:
            element.left_out |= around.left_out
            if id(around) in self.named:
                self.named.setdefault(id(element), self.named[id(around)])
            around = self.open[DEEPEST - 1]
        self.parts[id(element)] = []
        self.parts[id(around)].append(element)
        around.children.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif tag not in INLINE:
            self._end(tag, frozenset())

    def _end(self, tag: str, within: frozenset[str]) -> None:
        """Close the innermost open element of a kind, but none around ``within``."""
        for k in range(len(self.open) - 1, 0, -1) if self.kinds[tag] else ():
            if self.open[k].tag == tag:
                self.kinds.subtract(element.tag for element in self.open[k:])
                del self.open[k:]
                return
            if self.open[k].tag in within:
                return

    def handle_data(self, data: str) -> None:
        if len(self.open) > DEEPEST and self.parts[id(self.open[DEEPEST - 1])][-1] is not self.open[-1]:
            # Text after an element that now stands beside its own goes on behind it.
            last = self.open[-1]
            more = Element(last.key, last.left_out)
            self._place(more, last)
            if id(last) in self.told:
                self.told.add(id(more))
            self.open[-1] = more
        self.parts[id(self.open[-1])].append(data)
        if self.in_link:
            self.link_text[id(self.open[-1])] += len(data)

    def _judge_names(self) -> None:
        """Leave out blocks that their names tell apart from an article, unless
        they hold the page's article or most of its text; where names only hint
        at it, those whose text is mostly links."""
        sizes: dict[int, tuple[int, int, int]] = {}

        def measure(element: Element) -> tuple[int, int, int]:
            """Length of the text outside and inside links, and that within the page's articles."""
            linked = self.link_text[id(element)]
            own = max(0, sum(len(" ".join(p.split())) for p in self.parts[id(element)] if isinstance(p, str)) - linked)
            told = 0
            for child in element.children:
                if not child.left_out:
                    more = measure(child)
                    own, linked, told = own + more[0], linked + more[1], told + more[2]
            sizes[id(element)] = own, linked, own if element.tag in ("article", "main") else told
            return sizes[id(element)]

        def judge(element: Element, inside: bool) -> None:
            inside = inside or element.tag in ("article", "main")
            for child in element.children:
                if (names := self.named.get(id(child))) is not None and not child.left_out:
                    own, linked, told = sizes[id(child)]
                    # Beside an article, a long notice is still none.
                    held, of = (told, articles) if articles and not inside else (own, total)
                    if not LEFT_OUT_NAMES.search(names):
                        child.left_out = linked > own and 2 * held <= of
                    elif COMMENTS_NAMES.search(names):
                        child.left_out = held < of or not of
                    else:
                        child.left_out = 2 * held <= of
                if not child.left_out:
                    judge(child, inside)

        total, _, articles = measure(self.root)
        judge(self.root, False)

    def blocks(self, element: Element) -> Iterator[str]:
        """The text between the starts and ends of elements, white space evened out."""
        text: list[str] = []
        for part in [*self.parts[id(element)], None]:
            if isinstance(part, str):
                if id(element) not in self.fixed:
                    text.append(part)
                continue
            if block := " ".join("".join(text).split()):
                yield block
            text = []
            if part is not None and not part.left_out:
                yield from self.blocks(part)

    def tree(self) -> Element:
        """The page's elements with the size and a checksum of their text."""
        for element in [self.root, *(p for parts in self.parts.values() for p in parts if isinstance(p, Element))]:
            text = " ".join("".join(p for p in self.parts[id(element)] if isinstance(p, str)).split())
            element.constant = zlib.crc32(text.encode("utf-8", "replace"))
            element.own = max(0, len(text) - self.link_text[id(element)])
        return self.root


def align(one: Element, other: Element, one_page: bool = False) -> Element:
    """A wrapper that fits whatever one of the two fits. Equal text on two pages
    is the template's; within one page it says nothing."""
    same = one.constant is not None and one.constant == other.constant
    left, right = fold(one.children), fold(other.children)
    children: list[Element] = []
    done = 0
    for element in left:
        at = next((k for k in range(done, len(right)) if right[k].key == element.key), None)
        if at is None:
            element.optional = True
            children.append(element)
            continue
        for skipped in right[done:at]:
            skipped.optional = True
        children += [*right[done:at], align(element, right[at], one_page)]
        done = at + 1
    for skipped in right[done:]:
        skipped.optional = True
    return Element(
        one.key,
        one.left_out and other.left_out,
        one.constant if same else None,
        one.own + other.own,
        children + right[done:],
        one.optional or other.optional,
        one.repeated or other.repeated,
        max(one.pages, other.pages) if one_page else one.pages + other.pages,
    )


def fold(elements: list[Element]) -> list[Element]:
    """Neighbours of one kind as one repeated element."""
    folded: list[Element] = []
    for element in elements:
        if folded and folded[-1].key == element.key:
            folded[-1] = align(folded[-1], element, one_page=True)
            folded[-1].repeated = True
        else:
            folded.append(element)
    return folded


def folded(element: Element) -> Element:
    """The element as short as a wrapper: neighbours of one kind are one repeated
    element at every level, and nothing is kept below what is left out."""
    element.children = [] if element.left_out else fold([folded(child) for child in element.children])
    return element


def region(wrapper: Element) -> list[str]:
    """Keys of the elements that lead to the one around the main text."""
    path, at = [], wrapper
    while at.tag not in ("article", "main"):
        inner = [child for child in fold(at.children) if not child.left_out]
        best = max(inner, key=Element.weight, default=None)
        if best is None or best.tag not in CONTAINERS - {"ul", "ol", "dl"} or not best.weight():
            break
        others = [child for child in inner if child is not best]
        if 5 * best.weight() < 4 * at.weight() or any(child.tag in HEADINGS for child in others):
            break
        path.append(best.key)
        at = best
    return path


def places(element: Element, above: int = 0) -> Iterator[tuple[int, Element]]:
    """All elements, each with a checksum of the keys that lead to it."""
    place = zlib.crc32(f"{element.key}\n".encode("utf-8", "replace"), above)
    yield place, element
    for child in element.children:
        yield from places(child, place)


def fixed_texts(wrapper: Element) -> list[tuple[int, int]]:
    """Place and checksum of texts that most pages of a template share. Headings
    such as "Sources" belong to an article all the same, and two pages alone may
    well quote the same text. Within an element that is marked as the article, shared
    text is the template's only if its own element is named as a notice or the like."""
    marked = {id(inner) for _, e in places(wrapper) if e.tag in ("article", "main") for _, inner in places(e)}
    return [
        (place, element.constant)
        for place, element in places(wrapper)
        if element.constant
        and element.pages > 2
        and 2 * element.pages > wrapper.pages
        and element.tag not in HEADINGS
        and (id(element) not in marked or HINTS.search(element.key))
    ]


def main_text(html: str | None, path: list[str]) -> str:
    """The text of a page below the elements that ``path`` names, one line for
    each block; a page without them is a template of its own."""
    return _text(_Page(html or ""), path)


def _text(page: _Page, path: list[str] | None) -> str:
    found = [page.root] if path is not None else []
    for key in path or ():
        found = [child for element in found for child in element.children if child.key == key]
    if not found:
        return _text(page, region(page.tree()))
    return "\n".join(block for element in found for block in page.blocks(element))


def _slots(page: _Page, path: list[str], fixed: list[list[int]]) -> str:
    """What the page puts into its wrapper's slots below ``path``; all that is
    there if it fills none."""
    if fixed:
        known = {(place, text) for place, text in fixed}
        page.fixed = {id(element) for place, element in places(page.tree()) if (place, element.constant) in known}
        if text := _text(page, path):
            return text
        page.fixed = set()
    return _text(page, path)


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Template, digest of the text and tree of every page."""
    for batch in batches:
        for run in runs(batch, 1) if batch.num_rows else ():
            rows = []
            for name, html in zip(*(column.to_pylist() for column in run.columns), strict=True):
                if html:
                    page = _Page(html)
                    text = hashlib.md5("\n".join(page.blocks(page.root)).encode("utf-8", "replace")).digest()
                    tree = page.tree()
                    rows.append((name, tree.template(), text, json.dumps(folded(tree).pack())))
            if rows:
                types = (pa.string(), pa.int64(), pa.binary(), pa.string())
                arrays = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, ["host", "template", "text", "tree"])


def _align_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for all trees of a template that a task reads, or a few if it
    reads very many templates."""
    wrappers: dict[tuple[str, int], Element] = {}

    def packed() -> pa.RecordBatch:
        rows = [(name, template, json.dumps(wrapper.pack())) for (name, template), wrapper in wrappers.items()]
        wrappers.clear()
        arrays = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), (pa.string(), pa.int64(), pa.string()), strict=True)]
        return pa.RecordBatch.from_arrays(arrays, ["host", "template", "tree"])

    for batch in batches:
        for name, template, tree in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            page, known = Element.unpack(json.loads(tree)), wrappers.get((name, template))
            wrappers[name, template] = align(known, page) if known else page
            if len(wrappers) >= OPEN_WRAPPERS:
                yield packed()
    if wrappers:
        yield packed()


def _wrap(parts: pd.DataFrame) -> pd.DataFrame:
    wrapper = functools.reduce(align, (Element.unpack(json.loads(tree)) for tree in sorted(parts["tree"])))
    place = json.dumps([region(wrapper), fixed_texts(wrapper)])
    return pd.DataFrame({"host": parts["host"][:1], "template": parts["template"][:1], "pages": wrapper.pages, "region": place})


def regions(pages: DataFrame, html_col: str = "html", url_col: str = "url") -> DataFrame:
    """``host, template, pages, region``: where the pages of each template of a host
    keep their main text, and the template's own texts (see :func:`fixed_texts`), in
    JSON, from a wrapper over all its ``pages`` of different text."""
    trees = pages.select(host(F.col(url_col)).alias("host"), F.col(html_col)).mapInArrow(
        _trees, "host string, template long, text binary, tree string"
    )
    # Copies of a page would make its article look like text of the template.
    different = trees.groupBy("host", "template", "text").agg(F.min("tree").alias("tree"))
    parts = different.select("host", "template", "tree").mapInArrow(_align_all, "host string, template long, tree string")
    return parts.groupBy("host", "template").applyInPandas(_wrap, "host string, template long, pages long, region string")


def _templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows with their page's template."""
    for batch in batches:
        for run in runs(batch, 3) if batch.num_rows else ():
            found = [_Page(html or "").root.template() for html in run.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([*run.columns, pa.array(found, pa.int64())], [*run.schema.names, "template"])


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``<id_col>, url, text`` for every row of ``pages``.

    ``text`` is the page's article: character references decoded, white space
    within a block made one space, and blocks joined by a line break in page
    order. It is empty for null or empty pages. Text that most pages of a template share is
    no article, except within an element marked as one (see :func:`fixed_texts`). Pages
    without a host count as those of one host. Repeated rows stay.
    """
    # A page that is alone in its template is a wrapper of its own.
    shared = regions(pages, html_col, url_col).filter("pages > 1").select("host", "template", "region").checkpoint()
    chosen = pages.select(
        F.col(id_col), F.col(url_col).alias("url"), host(F.col(url_col)).alias("host"), F.col(html_col).alias("html")
    )
    schema = StructType([chosen.schema[0], *StructType.fromDDL("url string, text string").fields])
    known: dict[tuple[str, int], str] = {}
    if shared.count() <= BROADCAST_TEMPLATES:
        known = {(row.host, row.template): row.region for row in shared.collect()}
        placed = chosen.withColumn("region", F.lit(None).cast("string"))
    else:  # pages are shuffled to meet their wrappers
        marked = StructType([*chosen.schema.fields, *StructType.fromDDL("template long").fields])
        placed = chosen.mapInArrow(_templates, marked).join(shared, ["host", "template"], "left")
        placed = placed.select(*chosen.columns, "region")

    def text(name: str, html: str | None, place: str | None) -> str:
        page = _Page(html or "")
        place = place or (known.get((name, page.root.template())) if known else None)
        return _slots(page, *json.loads(place)) if place else _text(page, None)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch, 3) if batch.num_rows else ():
                found = [text(*row) for row in zip(*(run.column(i).to_pylist() for i in (2, 3, 4)), strict=True)]
                yield pa.RecordBatch.from_arrays([run.column(0), run.column(1), pa.array(found, pa.string())], schema.names)

    return placed.mapInArrow(texts, schema)
