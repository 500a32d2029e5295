"""Main text extraction from web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Events from the standard library's HTML parser are streamed into lines, one per text block. A line's
ratio is its number of prose characters per tag. The ratios are Gaussian-smoothed and split into a
low-density and a high-density cluster. The high-density lines determine the main content container,
and that region is kept whole so that its headings and short paragraphs are not lost.

Menus, forms, notices and other boilerplate do not count as prose. However, some sites wrap the whole
page in a form or an element with a boilerplate name; such pages are reparsed with those wrappers
exempted.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from seqloom.llm.tables import null_to_empty

SMOOTHING_LINES = 1.0

# Score multiplier for a container that starts with a headline, and for one inside an article.
_PREFERENCE = 10

# Minimum paragraph characters under a headline to count as a wrapped article rather than a tagline.
_MIN_ARTICLE_CHARS = 200

# HTML tags grouped by their role in a page.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary table tbody "
    "tfoot th thead tr ul".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header html main menu nav "
    "section td".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_LINE_BREAK_TAGS = _PARAGRAPH_TAGS | _CONTAINER_TAGS | {"br", "hr"}

# Keywords that mark boilerplate in the class, id and role attributes.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
# Skip names such as "has-sidebar" and "tag-ads", which describe a layout or topic, not the element.
_NAME_WORDS = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S+|([a-z]+)")
_MARKUP_START = re.compile(r"<[a-zA-Z/!?]")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False)
class _Container:
    """A container element with its tag, class and line range ``[first, end)``."""

    kind: tuple[str, str | None] = ("", None)
    parent: _Container | None = None
    article: _Container | None = None
    first: int = 0
    end: int = 0


class _BoilerplateCandidate(NamedTuple):
    """A possible boilerplate element: its source position and the parser's counts at that point."""

    place: tuple[int, int]
    headlines: int
    paragraph_chars: int


class _Element(NamedTuple):
    """An open element and the state it inherits from its ancestors."""

    box: _Container
    tag: str = ""
    block: str = ""
    furniture: bool = False
    link: bool = False
    suspect: _BoilerplateCandidate | None = None


class Line(NamedTuple):
    """A block of text. ``prose`` counts its characters outside links and boilerplate."""

    text: str
    prose: int
    tags: int
    block: str
    box: _Container


class _LineParser(HTMLParser):
    """Streaming parser that builds lines from a stack of open elements instead of a full DOM."""

    def __init__(self, exempt_positions: Collection[tuple[int, int]] = ()) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.wrappers: set[tuple[int, int]] = set()
        self._excused = exempt_positions
        self._open = [_Element(_Container())]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._prose = self._tags = self._headlines = self._paragraph_chars = 0

    def read(self, html: str) -> list[Line]:
        self.feed(_OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
        self.close()
        return self.lines

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _LINE_BREAK_TAGS:
            self._end_line()
            block = self._open[-1].block
            if (
                block == "p"
                and tag != "br"
                or block == tag
                and tag in ("li", "td", "th", "dd")
            ):
                self._close(block)
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._open.append(self._element(tag, dict(attrs)))
            self._open_tags[tag] += 1
            self._headlines += tag == "h1"

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in _LINE_BREAK_TAGS:
            self._end_line()
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if self._parts or not data.isspace():
            self._parts.append("" if element.furniture else data)
        if not (element.furniture or element.link):
            self._prose += len(data.strip())
        elif element.block == "p" and not element.link:
            self._paragraph_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, as browsers do; the standard parser would fail on most."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Finish parsing, dropping truncated trailing markup instead of treating it as text."""
        if _MARKUP_START.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_line()
        self._close("")

    def _element(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        container, _, block, is_boilerplate, in_link, _ = self._open[-1]
        if tag in _CONTAINER_TAGS:
            container = _Container(
                (tag, attributes.get("class")),
                container,
                container.article,
                len(self.lines),
            )
            container.article = container if tag == "article" else container.article
        check_attributes = bool(attributes) and tag not in ("html", "body")
        block = tag if tag in _LINE_BREAK_TAGS else block
        in_code = self._open_tags["pre"] or self._open_tags["code"]
        name_matches = (
            check_attributes
            and not in_code
            and _has_boilerplate_name(attributes, block)
        )
        candidate = None
        if (name_matches or tag == "form") and self.getpos() not in self._excused:
            candidate = _BoilerplateCandidate(
                self.getpos(), self._headlines, self._paragraph_chars
            )
        is_boilerplate = (
            is_boilerplate
            or candidate is not None
            or tag in _NON_TEXT_TAGS
            or tag in _BOILERPLATE_TAGS
            or (tag == "header" and not (container.article or self._open_tags["main"]))
            or (check_attributes and _is_hidden(attributes))
        )
        return _Element(
            container,
            tag,
            block,
            is_boilerplate,
            in_link or "href" in attributes,
            candidate,
        )

    def _close(self, tag: str) -> None:
        """Close the innermost element with this tag, along with any unclosed descendants."""
        closed_tag = None
        while closed_tag != tag:
            container, closed_tag, *_, candidate = self._open.pop()
            container.end = len(self.lines)
            self._open_tags[closed_tag] -= 1
            if candidate and self._held_a_story(candidate):
                self.wrappers.add(candidate.place)

    def _held_a_story(self, candidate: _BoilerplateCandidate) -> bool:
        paragraph_chars = self._paragraph_chars - candidate.paragraph_chars
        return (
            self._headlines > candidate.headlines
            and paragraph_chars >= _MIN_ARTICLE_CHARS
        )

    def _end_line(self) -> None:
        if self._parts:
            text = " ".join("".join(self._parts).split())
            element = self._open[-1]
            self.lines.append(
                Line(text, self._prose, self._tags, element.block, element.box)
            )
            self._parts, self._prose, self._tags = [], 0, 0


def _has_boilerplate_name(attributes: dict[str, str | None], block: str) -> bool:
    """Return whether the class, id or role contains a boilerplate keyword.

    An id in a heading is usually a slug of the heading text, so it must match a keyword exactly.
    """
    if block in _HEADING_TAGS and attributes.get("id") not in _BOILERPLATE_NAMES:
        attributes = attributes | {"id": None}
    names = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role")
    ).lower()
    return not _BOILERPLATE_NAMES.isdisjoint(_NAME_WORDS.findall(names))


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
    )


def parse_lines(html: str) -> list[Line]:
    """Parse a page into lines, exempting wrappers only if no headline or article is outside them."""
    parser = _LineParser()
    lines = parser.read(html)
    article_lines = (
        line
        for line in lines
        if line.prose and (line.block == "h1" or line.box.article)
    )
    return (
        _LineParser(parser.wrappers).read(html)
        if parser.wrappers and not any(article_lines)
        else lines
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Convolve with a Gaussian kernel, zero-padding both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the high cluster's minimum in the optimal 2-means split with one centroid fixed at 0.

    Fixing that centroid lets a page with no boilerplate fall entirely into the high cluster.
    """
    descending = np.sort(values)[::-1]
    return descending[
        np.argmax(np.cumsum(descending) ** 2 / np.arange(1, len(descending) + 1))
    ]


def main_text(html: str, sigma: float = SMOOTHING_LINES) -> str:
    """Return a page's main content in document order, one text block per line."""
    lines = parse_lines(html)
    ratios = np.array([line.prose / max(1, line.tags) for line in lines])
    prose_indices = np.flatnonzero(ratios)
    if not len(prose_indices):
        return ""
    # Use a log scale so that one huge paragraph does not make all the others look like boilerplate.
    density = gaussian_smooth(np.log1p(ratios), sigma)[prose_indices]
    dense_lines = [
        lines[i] for i in prose_indices[density >= cluster_threshold(density)]
    ]
    content_lines = _select_content_lines(
        lines, dense_lines, _select_main_container(lines, dense_lines)
    )
    return "\n".join(
        line.text for line in content_lines if line.text and not _is_menu(line)
    )


def _find_enclosing_container(container: _Container, n_lines: int) -> _Container:
    """Walk up until the container has more than ``n_lines`` lines, or is an article or the root."""
    while (
        container.parent
        and container.end - container.first <= n_lines
        and container.article is not container
    ):
        container = container.parent
    return container


def _select_main_container(lines: list[Line], dense_lines: list[Line]) -> _Container:
    """Return the container that scores highest on high-density prose.

    Each line also contributes half its weight to the next larger container.
    """
    headlines = {
        i: line for i, line in enumerate(lines) if line.block == "h1" and line.prose
    }
    weights = Counter()
    for line in (*dense_lines, *headlines.values()):
        container = _find_enclosing_container(line.box, 1)
        weights[container] += line.prose
        weights[
            _find_enclosing_container(container, container.end - container.first)
        ] += (line.prose / 2)

    def score_container(container: _Container) -> float:
        has_headline = any(
            container.first + offset in headlines for offset in range(-2, 2)
        )
        return weights[container] * _PREFERENCE ** (
            has_headline + bool(container.article)
        )

    return max(weights, key=score_container)


def _select_content_lines(
    lines: list[Line], dense_lines: list[Line], container: _Container
) -> list[Line]:
    """Return the lines of the container's article, excluding nested articles, which are comments.

    Without an article, use the container and its siblings with the same tag and class. Trim the
    range to the first and last line whose kind of container has high-density lines, and include a
    headline that comes just before it.
    """
    if container.article:
        return [line for line in lines if line.box.article is container.article]
    dense_containers = (_find_enclosing_container(line.box, 1) for line in dense_lines)
    siblings = [
        container,
        *(
            c
            for c in dense_containers
            if c.parent is container.parent and c.kind == container.kind
        ),
    ]
    span = range(
        min(sibling.first for sibling in siblings),
        max(sibling.end for sibling in siblings),
    )
    kinds = {
        container.kind,
        *(line.box.kind for line in dense_lines if line.box.first in span),
    }
    content_indices = [i for i in span if lines[i].box.kind in kinds] or span
    lookback = range(max(0, content_indices[0] - 2), content_indices[0])
    start = min(
        (i for i in lookback if lines[i].block == "h1"), default=content_indices[0]
    )
    return lines[start : content_indices[-1] + 1]


def _is_menu(line: Line) -> bool:
    return 2 * line.prose < len(line.text) and line.block not in ("p", "h1", "h2")


def extract_main_text(pages: DataFrame, sigma: float = SMOOTHING_LINES) -> DataFrame:
    """Extract the main ``text`` and ``n_chars`` from ``page_id, url, html`` rows, without a shuffle.

    Character references are decoded, and whitespace within a block is collapsed to one space. Null
    or empty HTML and pages without prose produce an empty string. Malformed markup is parsed on a
    best-effort basis, and long pages are not truncated. Null ids and URLs pass through, duplicate
    rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    pages = pages.select("page_id", "url", null_to_empty("html").alias("text"))

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (main_text(html.as_py(), sigma) for html in batch["text"])
            yield batch.set_column(2, "text", pa.array(texts, batch["text"].type))

    extracted = pages.mapInArrow(extract, pages.schema.toNullable())
    return extracted.withColumn("n_chars", length("text").cast("bigint"))
