"""Extract the main content of web pages using text-to-tag ratios (Weninger, Hsu and Han, "CETR", WWW 2010)."""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame

from tallyloom.llm.batches import add_text_columns

SMOOTHING_LINES = 1.0

# HTML tags grouped by their role in a page.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTROL_TAGS = {"button", "select", "textarea"}
_NON_TEXT_TAGS = _CONTROL_TAGS | set(
    "audio canvas iframe noscript object script style svg template title video".split()
)
_PARAGRAPH_TAGS = set(
    "address caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary".split()
)
_GROUPING_TAGS = set("blockquote details dl figure hgroup ol ul".split())
_BOILERPLATE_TAGS = set("aside dialog footer header menu nav".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | set(
    "article body center div fieldset form html main section table td th tr".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _GROUPING_TAGS | _CONTAINER_TAGS | {"br", "hr"}
# Start tags that implicitly close a sibling whose end tag was omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_PATTERN = re.compile(
    r"ads?|adsense|advert\w*|alert\w*|banner|breadcrumbs?|comments?|commentlist|complementary|consent|contentinfo"
    r"|cookies?|copyright|dialog|disclaimer|discussion|foot|footer|gdpr|masthead|menu|menubar|modal|nav|navbar"
    r"|navigation|newsletter|notices?|pager|pagination|popup|promo\w*|recommended|related|repl(y|ies)|share|sharing"
    r"|side|sidebar|signup|social|sponsor\w*|subscribe|toolbar|topbar|widgets?"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Line ratio multipliers by location. The title is down-weighted so that it cannot form a content region on its own.
_CONTENT_HINT_WEIGHT = 8.0
_NEAR_TITLE_WEIGHT = 3.0
_TITLE_WEIGHT = 0.01
# Minimum weighted share of high-ratio lines that the content region must contain, with and without the title.
_TITLED_REGION_SHARE = 0.35
_REGION_SHARE = 0.85
_NON_ARTICLE_TAGS = ("header", "section", "body", "html")


def extract_text(
    pages: DataFrame,
    html: str = "html",
    keep: Sequence[str] | None = None,
    smoothing: float = SMOOTHING_LINES,
) -> DataFrame:
    """Add each page's main content as `text`, one block per line, keeping the `keep` columns (all if None).

    Pages are split into lines at block elements, so minified HTML needs no special handling. Each line is scored by
    its ratio of non-link text to tags; lines marked up as menus, ads or comments score zero. The ratios are smoothed
    with a Gaussian kernel (sigma of `smoothing` lines) and split into two clusters. The element enclosing the upper
    cluster is the content region, and both its short and long lines are retained.

    Null, empty and boilerplate-only pages produce an empty string. Malformed HTML is parsed on a best-effort basis.
    Rows are parsed independently, including duplicates, without a shuffle; empty input gives empty output.
    """

    def extract_batch(raw_pages: list[bytes]) -> list[tuple]:
        return [
            (extract_main_text(raw_page.decode(errors="replace"), smoothing),)
            for raw_page in raw_pages
        ]

    return add_text_columns(pages, html, "text string", extract_batch, keep)


def extract_main_text(html: str, smoothing: float = SMOOTHING_LINES) -> str:
    """Extract the main content of a single HTML page."""
    page = _PageParser(html)
    ratios = page.tag_ratios()
    if not ratios.any():
        return ""
    smoothed = gaussian_smooth(ratios, smoothing) * (ratios > 0)
    region = page.region_around(ratios * (smoothed >= cluster_threshold(smoothed)))
    return "\n".join(line.text for line in page.lines if line.belongs_to(region))


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Replace each value with the Gaussian-weighted mean of its neighbourhood."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the threshold between two k-means clusters of non-negative values, with the lower centroid at zero."""
    descending = np.sort(values)[::-1]
    explained_sum_sq = np.cumsum(descending) ** 2 / np.arange(1, len(values) + 1)
    return descending[np.argmax(explained_sum_sq)]


@dataclass(slots=True, eq=False)
class _Element:
    """An HTML element, numbered in document order. Its subtree spans `number` through `last`."""

    tag: str
    parent: "_Element | None"
    number: int
    last: int
    unseen: bool = False
    furniture: bool = False
    container: "_Element | None" = None
    article: "_Element | None" = None
    n_chars: int = 0
    link_chars: int = 0
    has_main: bool = False
    has_title: bool = False

    def claim(self) -> int:
        """Return the content hint score: 0 for no hint, 1 in `main`, 2 in `article`, plus 2 if that has a title."""
        return (
            1 + (self.article.tag == "article") + 2 * self.article.has_title
            if self.article
            else 0
        )


@dataclass(slots=True)
class _Line:
    text: str
    element: _Element
    n_tags: int
    link_chars: int

    def belongs_to(self, region: _Element) -> bool:
        """Return whether the line is inside the region and is neither boilerplate nor in a link-heavy container."""
        container = self.element.container
        is_link_heavy = (
            container is not region
            and container.link_chars > 0.7 * container.n_chars
            and not container.has_title
        )
        return (
            region.number <= self.element.number <= region.last
            and not self.element.furniture
            and not is_link_heavy
        )


class _PageParser(HTMLParser):
    """A single-pass parser that collects a page's text lines and their enclosing elements."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [_Element("html", None, 0, 0)]
        self.lines: list[_Line] = []
        self._open = [self.elements[0]]
        self._open_tags = Counter()
        self._pieces = []
        self._n_tags = 0
        self._link_chars = 0
        # HTMLParser cannot convert numeric character references with thousands of digits.
        self.feed(
            re.sub(
                r"&#\d{100,};?",
                "\N{REPLACEMENT CHARACTER}",
                html.removeprefix("\N{BYTE ORDER MARK}"),
            )
        )
        self.close()
        self._end_line()
        while len(self._open) > 1:
            self._close_innermost()
        self._inherit()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self._end_line()
        if tag in _BLOCK_TAGS and tag != "br":
            self._close("p")
            while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_innermost()
        self._n_tags += 1
        if tag not in _VOID_TAGS:
            self._open_element(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append(data)
            self._link_chars += (
                len(" ".join(data.split())) if self._open_tags["a"] else 0
            )

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do, where the standard parser would raise an error."""
        return self.parse_bogus_comment(start, report)

    def tag_ratios(self) -> np.ndarray:
        """Return each line's non-link characters per tag, boosted inside `article` or `main` and near the title."""
        lines = self.lines
        ratios = np.array(
            [(len(line.text) - line.link_chars) / line.n_tags for line in lines]
        )
        ratios[[line.element.furniture for line in lines]] = 0
        ratios *= [_CONTENT_HINT_WEIGHT ** line.element.claim() for line in lines]
        ratios[
            [line.element.container.has_title for line in lines]
        ] *= _NEAR_TITLE_WEIGHT
        return ratios

    def region_around(self, weights: np.ndarray) -> _Element:
        """Find the innermost container with the title and enough line weight, or else with most of the weight."""
        totals = [0.0] * len(self.elements)
        for line, weight in zip(self.lines, weights.tolist()):
            totals[line.element.number] += weight * (
                _TITLE_WEIGHT if line.element.tag == "h1" else 1
            )
        for element in self.elements[:0:-1]:
            totals[element.parent.number] += totals[element.number]
        shares = {
            node: totals[node.number] / totals[0]
            for node in reversed(self.elements)
            if node.container is node
        }
        titled_containers = (
            node
            for node in shares
            if node.has_title and node.tag not in _NON_ARTICLE_TAGS
        )
        region = next(
            (
                node
                for node in titled_containers
                if shares[node] >= _TITLED_REGION_SHARE
            ),
            None,
        )
        region = region or next(
            node for node in shares if shares[node] >= _REGION_SHARE
        )
        return (
            region.article
            if region.article and region.article.tag == "article"
            else region
        )

    def _open_element(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent, index = self._open[-1], len(self.elements)
        attr_text = (
            " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
            if attributes
            else ""
        )
        words = [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", attr_text)]
        in_article = self._open_tags["article"] or self._open_tags["main"]
        if tag == "header" or "header" in words:
            is_boilerplate = not in_article and not {
                "article",
                "entry",
                "post",
            }.intersection(words)
        else:
            is_boilerplate = tag in _BOILERPLATE_TAGS or tag == "form"
        is_boilerplate = tag not in ("html", "body") and (
            is_boilerplate or any(map(_BOILERPLATE_PATTERN.fullmatch, words))
        )
        is_hidden = (
            "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "") is not None
        )
        skip_text = (
            parent.unseen
            or is_hidden
            or tag in _NON_TEXT_TAGS
            or (is_boilerplate and tag not in _BLOCK_TAGS)
        )
        element = _Element(
            tag, parent, index, index, skip_text, is_boilerplate, has_title=tag == "h1"
        )
        element.has_main = tag == "main" or attributes.get("role") == "main"
        element.article = element if tag == "article" or element.has_main else None
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close_innermost().tag != tag:
                continue

    def _close_innermost(self) -> _Element:
        if self._open[-1].tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self._end_line()
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        parent = element.parent
        parent.last = element.last = len(self.elements) - 1
        parent.n_chars += element.n_chars
        parent.link_chars += element.link_chars
        element.has_main |= element.tag == "article" and element.has_title
        parent.has_main |= element.has_main
        parent.has_title |= element.has_title and (
            element.has_main or not element.furniture
        )
        return element

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1]
            link_chars = min(self._link_chars, len(text))
            self.lines.append(_Line(text, element, max(self._n_tags, 1), link_chars))
            element.n_chars += len(text)
            element.link_chars += link_chars
            self._n_tags = 0
        self._pieces, self._link_chars = [], 0

    def _inherit(self) -> None:
        """Pass roles down. What is named like furniture but wraps the article, such as a page-wide form, is none."""
        root = self.elements[0]
        root.container = root
        for element in self.elements[1:]:
            parent = element.parent
            has_most_text = (
                element.n_chars
                > (0.5 if element.has_title else 0.95) * root.n_chars
                > 100
            )
            wraps_content = element.has_main or (
                has_most_text
                and element.tag not in _BOILERPLATE_TAGS
                and not root.has_title
            )
            element.furniture = parent.furniture or (
                element.furniture and not wraps_content
            )
            element.container = (
                element if element.tag in _CONTAINER_TAGS else parent.container
            )
            element.article = element.article or parent.article
