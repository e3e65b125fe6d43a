"""Extracts the main text of web pages by tag-path ratios.

Every block of text hangs at the end of a path of block tags that starts at the
root of the page.  Paragraphs of an article share a path, and together they hold
much running text and punctuation a block; menus and notices do not.  Text
length and punctuation are summed per path, smoothed over neighbouring paths so
that headings and short paragraphs gain from the text around them, and compared
with the page's best path.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Share of the page's best path that a path must reach.
THRESHOLD = 0.2
#: What is left of a path's ratio one step along the path tree, and across the page's outermost level.
NEAR, FAR = 0.7, 0.1

# Tags that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search
    section summary table tbody td tfoot th thead tr ul""".split())
# Tags whose text is never part of an article.
FURNITURE = frozenset("""aside button datalist dialog footer head iframe menu nav noscript object script search
    select style svg template textarea title""".split())
# Words in class names and ids that mark such parts.
MARKS = frozenset("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo promoted promotion recommended related replies respond share sharing sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget widgets""".split())
# A block that one of these begins ends the open ones it cannot stand in.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
            "tr": {"td", "th", "tr"}, "tbody": {"td", "th", "tr", "thead", "tbody"}, "tfoot": {"td", "th", "tr", "tbody"}}
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STOPS = re.compile(r"[.,;:!?…、。，！？]")


@dataclass
class Path:
    """What the blocks at the end of one tag path hold together; ``depth`` counts the tags inside the body."""

    parent: int
    article: bool
    depth: int
    blocks: int = 0
    chars: int = 0
    linked: int = 0
    stops: int = 0

    @property
    def link_list(self) -> bool:
        """Mostly links without punctuation; in an article, one or two such blocks are no list."""
        return self.linked > 0.8 * self.chars and self.stops < self.blocks and not (self.article and self.blocks < 3)

    @property
    def ratio(self) -> float:
        """Running text a block, fused with punctuation a block."""
        return (self.chars - self.linked) * (1 + self.stops / self.blocks) / self.blocks if self.blocks else 0.0


@dataclass
class _Open:
    """An open element: its path, and whether it lies in page furniture, in a form or in an article."""

    tag: str
    path: int
    dropped: bool = False
    form: bool = False
    article: bool = False


def is_furniture(attributes: dict[str, str | None]) -> bool:
    """Whether an element's role, visibility, class or id says that it is not part of an article."""
    role = (attributes.get("role") or "").lower()
    if role in ("navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu"):
        return True
    if "hidden" in attributes or "display:none" in (attributes.get("style") or "").replace(" ", "").lower():
        return True
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
        parts = [part.lower() for part in _PARTS.findall(name)]
        # "has-sidebar" tells of another element.
        if parts and parts[0] not in ("has", "no", "with", "without") and "with" not in parts and (
                parts[0] in MARKS or parts[-1] in MARKS):
            return True
    return False


@dataclass
class PageText(HTMLParser):
    """Collects the blocks of text of one page with their tag paths."""

    paths: list[Path] = field(default_factory=lambda: [Path(0, False, 0)])
    blocks: list[tuple[int, str]] = field(default_factory=list)

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._known: dict[tuple[int, str, bool], int] = {}
        self._stack = [_Open("", 0)]
        self._count: Counter[str] = Counter()
        self._text: list[str] = []
        self._linked = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            number = self._stack[-1].path
            path = self.paths[number]
            path.blocks += 1
            path.chars += len(text)
            path.linked += min(self._linked, len(text))
            path.stops += len(_STOPS.findall(text))
            self.blocks.append((number, text))
        self._text, self._linked = [], 0

    def _close(self) -> None:
        self._count[self._stack.pop().tag] -= 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        block = tag in BLOCKS
        if block:
            self._end_block()
            while self._stack[-1].tag not in BLOCKS and self._stack[-1].tag not in FURNITURE and len(self._stack) > 1:
                self._close()
            if self._stack[-1].tag == "p":
                self._close()
            while self._stack[-1].tag in ENDED_BY.get(tag, ()):
                self._close()
            if tag == "body" and self._count["head"]:
                self.handle_endtag("head")
        elif tag == "br":
            self._text.append(" ")
        if tag in VOID or not (block or tag in FURNITURE or tag in ("a", "span")):
            return
        above, attributes = self._stack[-1], dict(attrs)
        article = tag in ("article", "main") or attributes.get("itemprop") == "articleBody" or attributes.get("role") == "main"
        marked = tag not in ("html", "body") and is_furniture(attributes)
        dropped = above.dropped or marked or tag in FURNITURE or tag == "header" and not above.article
        path = above.path
        if block:
            key = (path, tag, article)
            if key not in self._known:
                self._known[key] = len(self.paths)
                depth = self.paths[path].depth + (tag not in ("html", "body"))
                self.paths.append(Path(path, above.article or article, depth))
            path = self._known[key]
        # A form around the whole page does not hide the article in it.
        form = (above.form or tag == "form") and not article
        self._stack.append(_Open(tag, path, dropped, form, above.article or article))
        self._count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._count[tag]:
            if tag in BLOCKS:
                self._end_block()
            while self._stack[-1].tag != tag:
                self._close()
            self._close()

    def handle_data(self, data: str) -> None:
        if not (self._stack[-1].dropped or self._stack[-1].form):
            self._text.append(data)
            if self._count["a"]:
                self._linked += len(data)

    def close(self) -> None:
        super().close()
        self._end_block()


def smooth_ratios(paths: list[Path]) -> list[float]:
    """Each path's ratio, or what is left of a better one by the way through the tree of paths.

    A parent stands before its children in ``paths``, so one pass up and one down reach all.
    """
    step = lambda at: NEAR if paths[at].depth > 1 else FAR
    best = [0.0 if path.link_list else path.ratio for path in paths]
    for at in range(len(paths) - 1, 0, -1):
        best[paths[at].parent] = max(best[paths[at].parent], best[at] * step(at))
    for at in range(1, len(paths)):
        best[at] = max(best[at], best[paths[at].parent] * step(at))
    return best


def main_text(html: str) -> str:
    """The text of a page's article: its blocks in page order, joined by spaces.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts and
    comments are left out.  White space inside a block counts as one space.
    An ``article`` or ``main`` element, where there is one, holds all of the text;
    nothing in it is too short to stay, only lists of links go.
    """
    page = PageText()
    page.feed(html)
    page.close()
    scores = smooth_ratios(page.paths)
    marked = any(page.paths[path].article for path, _ in page.blocks)
    least = THRESHOLD * max((scores[path] for path, _ in page.blocks), default=0.0)
    keeps = [not path.link_list and (path.article if marked else score >= least)
             for path, score in zip(page.paths, scores, strict=True)]
    return " ".join(text for path, text in page.blocks if keeps[path])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    A null or empty page has an empty text; so has one without an article.  Long
    pages are read whole.  Repeated rows give repeated results, null ids and urls
    stay null, and other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html or "") for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id").cast(pa.int64()), batch.column("url").cast(pa.string()), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
