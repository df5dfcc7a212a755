"""Main content extraction from HTML using text-to-tag ratios, based on CETR (Weninger et al., 2010).

The standard library's streaming parser splits a page into *lines*, one per text block, without
building a DOM tree. Each line's character-to-tag ratio is smoothed with a Gaussian kernel, and
content lines are selected by a threshold that splits the smoothed ratios into two clusters.
Containers with content lines become content regions and are extracted in full, which preserves an
article's heading and one-word paragraphs.

Ratios alone cannot distinguish an article from a long comment or cookie notice. Text that the
markup identifies as boilerplate, or places outside the article, is therefore excluded from the
character count, as is link text.
"""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import cache, lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from eventferry.llm.arrays import python_values
from eventferry.llm.tasks import Columns, plain_text, with_computed_columns


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags, grouped by their role in text extraction.
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_IGNORED_TAGS = _name_set(
    "audio button canvas iframe label noscript object script select style svg template textarea title video"
)
_BOILERPLATE_TAGS = _name_set("aside dialog footer form header menu nav")
_CONTAINER_TAGS = _name_set("article body center div main section td")
_BLOCK_TAGS = (
    _BOILERPLATE_TAGS
    | _CONTAINER_TAGS
    | _name_set(
        "address blockquote br caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr html "
        "legend li ol p pre summary table tbody tfoot th thead tr ul"
    )
)
_HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
# The open elements that each start tag implicitly closes, and the tags that limit the scope of this rule.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "tr",
}
_SCOPE_TAGS = _name_set("dl menu ol table ul")
# Keywords in an element's class, id or role that identify it as boilerplate or as article content.
_BOILERPLATE_WORDS = _name_set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus foot "
    "footer gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice pager pagination "
    "popup promo recommended related replies reply search share sharing side sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget"
)
_ARTICLE_WORDS = _name_set("article articlebody content entry main post story")
_STATE_WORDS = _name_set("category has is layout no tag with without")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_FEED_CHARS = 1 << 16
_TEASER_FACTOR = 10


@dataclass(eq=False, repr=False, slots=True)
class _Region:
    """A container element linked to its parent. Containers explicitly marked as content have no parent."""

    parent: "_Region | None" = None


# Sentinel region for text outside any container. It is never the parent of another region.
_PAGE = _Region()


class _ElementContext(NamedTuple):
    """Parser state that text inherits from its enclosing elements."""

    tag: str
    unread: bool = False
    furniture: bool = False
    link: bool = False
    block: str = ""
    # Content priority: 3 inside an article, 2 inside the main element, 1 for an attribute keyword match only.
    standing: int = 0
    region: _Region = _PAGE
    declared_region: _Region = _PAGE


@dataclass(frozen=True)
class Line:
    """A text block and the number of tags since the previous block."""

    text: str
    n_links: int
    n_link_chars: int
    n_tags: int
    place: _ElementContext


def extract_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Add the main ``text`` of each row's ``html`` and its length, ``n_chars``. See :func:`main_text`.

    Pages are processed independently, without a shuffle. Null or empty HTML, or a page with no
    content, produces an empty string. Malformed markup is parsed best-effort and never raises.
    """

    def extract_batch(html_batch: pa.Array) -> Columns:
        return {"text": [main_text(html, sigma) for html in python_values(html_batch)]}

    extracted_df = with_computed_columns(
        pages, extract_batch, "text string", plain_text("html")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def main_text(html: str, sigma: float = 1.0) -> str:
    """Return content blocks in document order, one per line, with entities decoded and whitespace collapsed.

    ``sigma`` is the standard deviation of the smoothing kernel, in lines.
    """
    lines = read_lines(html)
    if not any(map(_is_prose, lines)) and any(
        line.place.block == "h1" for line in lines
    ):
        # Some frameworks wrap a whole page in one form.
        lines = read_lines(html, _BOILERPLATE_TAGS - {"form"})
    priority = _select_content_priority(lines)
    eligible = np.array(
        [
            not line.place.furniture and line.place.standing == priority
            for line in lines
        ],
        bool,
    )
    ratios = eligible * np.array(
        [(len(line.text) - line.n_link_chars) / max(line.n_tags, 1) for line in lines]
    )
    if not ratios.any():
        return ""
    # Use a log scale so that a single very long paragraph does not form its own cluster.
    smoothed = smooth(np.log1p(ratios), sigma)
    is_content = (smoothed >= cluster_threshold(smoothed[ratios > 0])) & (ratios > 0)
    return "\n".join(
        line.text
        for line in _select_content_lines(lines, eligible, is_content, priority)
    )


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Compute a Gaussian moving average, padding the edges with the first and last values."""
    kernel = _gaussian_kernel(sigma)
    radius = len(kernel) // 2
    return np.convolve(
        values.take(np.arange(-radius, len(values) + radius), mode="clip"),
        kernel,
        "valid",
    )


def cluster_threshold(values: np.ndarray) -> float:
    """Return the optimal k-means (k=2) split threshold, with the markup centroid fixed at zero."""
    descending = np.sort(values)[::-1]
    explained_sum_squares = np.cumsum(descending) ** 2 / np.arange(1, len(values) + 1)
    return float(descending[np.argmax(explained_sum_squares)])


def read_lines(
    html: str, boilerplate_tags: frozenset[str] = _BOILERPLATE_TAGS
) -> list[Line]:
    parser = _LineParser(boilerplate_tags)
    for start in range(0, len(html), _FEED_CHARS):
        parser.feed(html[start : start + _FEED_CHARS])
    parser.close()
    return parser.lines


@cache
def _gaussian_kernel(sigma: float) -> np.ndarray:
    distances = np.arange(-round(3 * sigma), round(3 * sigma) + 1)
    weights = np.exp(-0.5 * (distances / sigma) ** 2)
    return weights / weights.sum()


def _is_prose(line: Line) -> bool:
    return not line.place.furniture and 2 * line.n_link_chars <= len(line.text)


def _is_menu(line: Line) -> bool:
    """Return whether link density is at least 80%, exempting headings and paragraphs with up to two links."""
    is_linked_text = (
        line.place.block == "p" or line.place.block in _HEADING_TAGS
    ) and line.n_links <= 2
    return 5 * line.n_link_chars >= 4 * len(line.text) and not is_linked_text


def _select_content_priority(lines: list[Line]) -> int:
    """Return the highest priority that has prose, or the page title's priority if it has far more.

    The exception prevents a short teaser from being selected over the main text.
    """
    chars_by_priority: Counter[int] = Counter()
    for line in filter(_is_prose, lines):
        chars_by_priority[line.place.standing] += len(line.text)
    max_priority = max(chars_by_priority, default=0)
    titles = [line for line in lines if line.place.block == "h1" and _is_prose(line)]
    title_priority = max(
        (title.place.standing for title in titles), default=max_priority
    )
    return (
        title_priority
        if chars_by_priority[title_priority]
        > _TEASER_FACTOR * chars_by_priority[max_priority]
        else max_priority
    )


def _select_content_lines(
    lines: list[Line], eligible: np.ndarray, is_content: np.ndarray, priority: int
) -> list[Line]:
    """Return the lines in content regions and the headings directly before them, excluding link lists."""
    contexts = [
        line.place
        for line, is_content_line in zip(lines, is_content)
        if is_content_line and _is_prose(line)
    ]
    labels = {None: False} | {
        context.declared_region if priority else context.region: True
        for context in contexts
    }
    selected, next_selected = [], False
    for line, is_eligible in zip(reversed(lines), eligible[::-1]):
        if line.place.furniture:
            continue
        in_content_region = is_eligible and _resolve_region_label(
            line.place.region, labels
        )
        is_content_heading = (
            next_selected and line.place.block in _HEADING_TAGS and _is_prose(line)
        )
        if (
            next_selected := (in_content_region and not _is_menu(line))
            or is_content_heading
        ):
            selected.append(line)
    return selected[::-1]


def _resolve_region_label(
    region: _Region | None, labels: dict[_Region | None, bool]
) -> bool:
    """Return the label of the region or its nearest labeled ancestor.

    The result is cached in ``labels`` for every region on the path, so none is traversed twice.
    """
    visited = []
    while region not in labels:
        visited.append(region)
        region = region.parent
    labels.update(dict.fromkeys(visited, labels[region]))
    return labels[region]


class _LineParser(HTMLParser):
    """Convert parser events into lines, tracking only the stack of open elements."""

    def __init__(self, boilerplate_tags: frozenset[str]):
        super().__init__(convert_charrefs=True)
        self._furniture = boilerplate_tags
        self.lines: list[Line] = []
        self._open = [_ElementContext("")]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._first_place = self._open[0]
        self._link_sizes: list[int] = []
        self._n_tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].unread:
            self._end_line()
            if tag != "br":
                self._close_implied(tag)
        self._n_tags += 1
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(self._inner_place(tag, dict(attrs)))

    def handle_endtag(self, tag: str) -> None:
        self._n_tags += 1
        if tag in _BLOCK_TAGS and not self._open[-1].unread:
            self._end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        context = self._open[-1]
        if context.unread or (not self._pieces and data.isspace()):
            return
        if not self._pieces:
            self._first_place = context
        self._pieces.append(data)
        if context.link:
            self._link_sizes.append(len(data.strip()) + 1)

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![...>`` as browsers do. The base implementation raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()

    def _inner_place(
        self, tag: str, attributes: dict[str, str | None]
    ) -> _ElementContext:
        (
            _,
            is_ignored,
            in_boilerplate,
            in_link,
            block,
            priority,
            region,
            declared_region,
        ) = self._open[-1]
        has_boilerplate_hint = has_article_hint = False
        if attributes and tag not in ("html", "body"):
            names = " ".join(
                attributes.get(name) or ""
                for name in ("class", "id", "role", "itemprop")
            )
            has_boilerplate_hint, has_article_hint = _classify_element_names(
                names, bool(priority)
            )
            is_ignored |= "hidden" in attributes or bool(
                _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
            )
        # A header inside an article contains its title, so it is not boilerplate.
        is_boilerplate = has_boilerplate_hint or (
            tag in self._furniture and not (tag == "header" and priority > 1)
        )
        is_ignored |= tag in _IGNORED_TAGS or (
            is_boilerplate and tag not in _BLOCK_TAGS
        )
        if tag in _CONTAINER_TAGS and tag != "body":
            declared_priority = (
                3
                if tag == "article"
                else (
                    2
                    if "main" in (tag, attributes.get("role"))
                    else int(has_article_hint)
                )
            )
            if declared_priority >= max(priority, 1):
                region = declared_region = _Region()
            else:
                region = _Region(None if region is _PAGE else region)
            priority = max(priority, declared_priority)
        in_link |= tag == "a" and "href" in attributes
        in_boilerplate = (in_boilerplate or is_boilerplate) and tag != "main"
        return _ElementContext(
            tag,
            is_ignored,
            in_boilerplate,
            in_link,
            tag if tag in _BLOCK_TAGS else block,
            priority,
            region,
            declared_region,
        )

    def _close_implied(self, tag: str) -> None:
        """Apply implied end tags: a block closes an open paragraph; an item, cell or row closes the previous one."""
        self._close("p")
        if tag in _IMPLIED_END_TAGS:
            depth_stacks = (
                self._depths[name]
                for name in (*_SCOPE_TAGS, *_IMPLIED_END_TAGS[tag].split())
            )
            innermost_tag = self._open[
                max((stack[-1] for stack in depth_stacks if stack), default=0)
            ].tag
            if innermost_tag in _IMPLIED_END_TAGS:
                self._close(innermost_tag)

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any, along with its unclosed descendants."""
        closed_tag = None
        while self._depths[tag] and closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._depths[closed_tag].pop()

    def _end_line(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            if text:
                link_stats = len(self._link_sizes), min(
                    sum(self._link_sizes), len(text)
                )
                self.lines.append(
                    Line(text, *link_stats, self._n_tags, self._first_place)
                )
            self._pieces, self._link_sizes, self._n_tags = [], [], 0


@lru_cache(1 << 12)
def _classify_element_names(names: str, inside_article: bool) -> tuple[bool, bool]:
    """Return ``(is_boilerplate, is_article)`` from keywords in ``names``, ignoring modifiers like ``has-sidebar``."""
    words: set[str] = set()
    for name in names.split():
        parts = [part.lower() for part in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)]
        if _STATE_WORDS.isdisjoint(parts):
            words.update(parts)
    if inside_article or words & _ARTICLE_WORDS - {"main"}:
        words.discard("header")
    return bool(words & _BOILERPLATE_WORDS), bool(words & _ARTICLE_WORDS)
