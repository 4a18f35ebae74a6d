"""Extract the main text of web pages using the line-block distribution algorithm (Chen, 2010).

Markup is stripped, leaving one line per text block. Text density, the sum of line lengths over a sliding
window, rises sharply where the article starts and drops to zero where it ends. The lines in between are kept.

The original algorithm relies on the blank lines left by stripped markup. Minified pages have none, so they
are derived from the HTML structure instead: multi-line containers are padded with blank lines. Link text
doesn't count towards density. Elements marked as boilerplate are removed with their content, as is a
trailing section with a reader-comments heading. If no article remains and a boilerplate element contains
a headline and most of the text, it is treated as a mislabelled wrapper and its content is recovered.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from hazeline.llm.batches import lengths_to_offsets
from hazeline.llm.corpus import text_or_empty

# HTML tags, grouped by how they affect text extraction.
_RAW_TEXT_TAG_PATTERN = "script|style|title|textarea|noscript|iframe|template"
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = set("article body center div main section td".split())
_BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
_CONTROL_TAGS = set("audio button canvas object select svg video".split())
_OPTIONAL_END_TAGS = set("dd dt li option p td th tr".split())
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
_BLOCK_TAGS = (
    _CONTAINER_TAGS | _BOILERPLATE_TAGS | _OPTIONAL_END_TAGS | set(_HEADING_LEVELS)
)
_BLOCK_TAGS |= set(
    "address blockquote br caption details dl fieldset figcaption figure".split()
)
_BLOCK_TAGS |= set("header hgroup hr ol pre summary table ul".split())

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo related replies reply share sidebar social sponsor sponsored subscribe widget""".split()
)

_MARKUP_PATTERN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{_RAW_TEXT_TAG_PATTERN})(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*+>?"
    r"""|<(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?""",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# A class such as has-sidebar or tag-social describes the page, not the element.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")

# Comment section headings in English, German, French and Spanish, with an optional comment count.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:\d+ )?(?:(?:reader )?comments?|kommentare?|commentaires?|comentarios?)(?: \(\d+\))?:?"
    r"|\d+ (?:reply|replies|responses?)|leave a (?:comment|reply)",
    re.IGNORECASE,
)

# Outside an <article>, a line with a smaller fraction of non-link text is treated as a menu.
_MIN_UNLINKED_SHARE = 0.3
# A headline whose container has a smaller fraction of the page's text is treated as the site name.
_MIN_ARTICLE_SHARE = 0.15
# Boilerplate with a headline and fewer characters than this is treated as a site name and tagline, not an article.
_MIN_WRAPPED_LENGTH = 250

# Maximum number of open elements searched to match an end tag. Keeps parsing time linear on any page.
_MAX_SEARCH_DEPTH = 256


@dataclass(frozen=True)
class LineBlockConfig:
    """Settings for line-block text extraction.

    A block of `window` lines is dense if it has at least `surge` characters and at least `share` times
    as many as the densest block. On pages with little text, the densest block qualifies regardless of size.
    """

    window: int = 3
    surge: int = 80
    share: float = 0.5

    def main_text(self, page: str) -> str:
        """Extract the text from the first to the last dense block, extended to the nearest empty block on each side."""
        parser = _LineParser(page)
        if (headline_offset := parser.buried_headline()) is not None:
            parser = _LineParser(page, headline_offset)
        lines = _Outline(parser.lines, parser.containers).article_lines(
            self.window, self.surge
        )
        weights = np.array([line.weight for line in lines], np.int64)
        if not weights.any():
            return ""
        # Block n ends with line n.
        densities = np.convolve(weights, np.ones(self.window, np.int64))
        threshold = min(max(self.surge, self.share * densities.max()), densities.max())
        first_dense, last_dense = np.flatnonzero(densities >= threshold)[[0, -1]]
        empty_blocks = np.flatnonzero(np.pad(densities, 1) == 0) - 1
        start, stop = (
            empty_blocks[empty_blocks < first_dense].max() + 1,
            empty_blocks[empty_blocks > last_dense].min(),
        )
        preceding = np.flatnonzero(weights[:start])
        if (
            len(preceding)
            and lines[preceding[-1]].is_headline
            and not any(line.is_headline for line in lines[start:stop])
        ):
            start = preceding[-1]
        return "\n".join(
            line.text for line in lines[start : stop - self.window + 1] if line.text
        )


def extract_main_text(
    pages: DataFrame, config: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Add `text`, the article extracted from each row's `html`, and `n_chars`, its length in code points.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are
    joined with newlines. Nulls and pages without an article yield an empty string. Malformed markup is parsed
    on a best-effort basis, pages are never truncated, and rows are processed independently.
    """

    def extract(sources: pa.Array) -> pa.Array:
        return pa.array(
            (config.main_text(source.as_py()) for source in sources), pa.string()
        )

    extracted = pages.withColumn(
        "text", arrow_udf(extract, "string")(text_or_empty("html"))
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


class _ContentRank(IntEnum):
    """How strongly the markup indicates that an element belongs to the article."""

    NONE = 0
    MAIN = 1
    ARTICLE = 2


@dataclass
class _Line:
    text: str = ""
    weight: int = 0
    rank: _ContentRank = _ContentRank.NONE
    heading: int = 0
    set_off: bool = False

    @property
    def is_headline(self) -> bool:
        return self.heading == 1


@dataclass
class _Element:
    """An open element and its inherited state, such as the source offset of the innermost boilerplate element."""

    name: str = ""
    first_line: int = 0
    rank: _ContentRank = _ContentRank.NONE
    hidden: bool = False
    in_link: bool = False
    heading: int = 0
    furniture_place: int = -1
    is_furniture: bool = False


class _Outline:
    """Filters a page's lines using semantic tags and headings. `containers` are ranges of line indices."""

    def __init__(self, lines: list[_Line], containers: list[range]) -> None:
        self._rank = max(
            (line.rank for line in lines if line.weight), default=_ContentRank.NONE
        )
        self._lines = [
            line if line.rank == self._rank else _Line(set_off=line.set_off)
            for line in lines
        ]
        self._containers = containers
        self._page = range(len(lines))
        self._blank_comments()
        self._promote_lone_heading()

    def article_lines(self, padding: int, min_article_chars: int) -> list[_Line]:
        """Return the candidate article lines, with `padding` blank lines at each container boundary."""
        scope = self._around_headline(min_article_chars)
        padded_lines = []
        for line in self._lines[scope.start : scope.stop]:
            padded_lines += [_Line()] * (padding if line.set_off else 0)
            padded_lines += [line] if line.rank == self._rank else []
        return padded_lines

    def _blank_comments(self) -> None:
        """Clear lines from a comments heading to its container's end, unless an equal or higher heading follows."""
        start, min_level = None, len(_HEADING_LEVELS) + 1
        for index, line in zip(
            reversed(self._page), reversed(self._lines), strict=True
        ):
            if 0 < line.heading < min_level:
                if not line.is_headline and _COMMENTS_HEADING_PATTERN.fullmatch(
                    line.text
                ):
                    start = index
                else:
                    min_level = line.heading
        if start is not None:
            stop = min(
                (span for span in self._containers if start in span),
                key=len,
                default=self._page,
            ).stop
            self._lines[start:stop] = [_Line(rank=self._rank, set_off=True)] * (
                stop - start
            )

    def _promote_lone_heading(self) -> None:
        """Promote a page's only <h2> to headline if there is no <h1> and nearly all text follows it."""
        heading_indices = [
            index for index, line in enumerate(self._lines) if line.heading in (1, 2)
        ]
        text_sums = lengths_to_offsets([line.weight for line in self._lines])
        if (
            len(heading_indices) == 1
            and text_sums[heading_indices[0]] < text_sums[-1] * _MIN_ARTICLE_SHARE
        ):
            self._lines[heading_indices[0]].heading = 1

    def _around_headline(self, min_article_chars: int) -> range:
        """Return the smallest container with a headline and enough text, falling back to the whole page.

        Among <article> elements, choose the longest one with a headline, however much text the others contain.
        """
        headline_sums = lengths_to_offsets([line.is_headline for line in self._lines])
        text_sums = lengths_to_offsets(
            [0 if line.is_headline else line.weight for line in self._lines]
        )
        non_article_sums = lengths_to_offsets(
            [line.rank < _ContentRank.ARTICLE for line in self._lines]
        )

        def sum_range(prefix_sums: np.ndarray, span: range) -> int:
            return prefix_sums[span.stop] - prefix_sums[span.start]

        candidates = [
            span
            for span in self._containers
            if sum_range(headline_sums, span) and sum_range(text_sums, span)
        ]
        if self._rank == _ContentRank.ARTICLE:
            articles = (
                span for span in candidates if not sum_range(non_article_sums, span)
            )
            return max(
                articles,
                key=lambda span: sum_range(text_sums, span),
                default=self._page,
            )
        min_chars = max(min_article_chars, text_sums[-1] * _MIN_ARTICLE_SHARE)
        return min(
            (span for span in candidates if sum_range(text_sums, span) >= min_chars),
            key=len,
            default=self._page,
        )


class _LineParser:
    """Parses a page into `lines` and the line ranges of its `containers`. Menus are kept as blank lines.

    `headline_offset` is the source offset of a headline to include even though it is inside boilerplate.
    """

    def __init__(self, page: str, headline_offset: int | None = None) -> None:
        self.lines: list[_Line] = []
        self.containers: list[range] = []
        self._headline = headline_offset
        self._open = [_Element()]
        self._pieces: list[str] = []
        self._link_length = 0
        # Keyed by boilerplate element offset: the offset of its first headline, and the length of its own text.
        self._buried_headlines: dict[int, int] = {}
        self._buried_text: Counter[int] = Counter()

        position = 0
        for match in _MARKUP_PATTERN.finditer(page):
            self._add_text(page[position : match.start()])
            position = match.end()
            if match["closing"]:
                self._end(match["name"].lower())
            elif match["name"]:
                self._start(match["name"].lower(), match["attributes"], match.start())
        self._add_text(page[position:])
        self._end_line()

    def buried_headline(self) -> int | None:
        """Return the source offset of a headline to recover from boilerplate, or None.

        Applies only if no article was found and the boilerplate element has more text than all lines combined.
        """
        if any(line.weight and (line.is_headline or line.rank) for line in self.lines):
            return None
        wrapper_offset = max(
            self._buried_headlines,
            key=lambda offset: self._buried_text[offset],
            default=None,
        )
        threshold = max(_MIN_WRAPPED_LENGTH, sum(line.weight for line in self.lines))
        return (
            self._buried_headlines[wrapper_offset]
            if self._buried_text[wrapper_offset] > threshold
            else None
        )

    def _add_text(self, raw_text: str) -> None:
        element = self._open[-1]
        if raw_text and not element.hidden:
            self._pieces.append(html.unescape(raw_text))
            if element.in_link and element.heading != 1:
                self._link_length += len(self._pieces[-1].strip())
        elif raw_text and not element.in_link:
            self._buried_text[element.furniture_place] += len(raw_text.strip())

    def _end_line(self) -> None:
        element = self._open[-1]
        text = " ".join("".join(self._pieces).split())
        weight = (
            len(text)
            if element.rank == _ContentRank.ARTICLE
            else len(text) - self._link_length
        )
        if text:
            is_menu = weight < len(text) * _MIN_UNLINKED_SHARE
            self.lines.append(
                _Line(
                    *(("", 0) if is_menu else (text, weight)),
                    element.rank,
                    element.heading,
                )
            )
        self._pieces, self._link_length = [], 0

    def _start(self, tag: str, attributes: str, offset: int) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            if tag != "br" and self._open[-1].name in _OPTIONAL_END_TAGS & {tag, "p"}:
                self._open.pop()
        if tag in _VOID_TAGS or attributes.endswith("/") and tag != "a":
            return
        parent = self._open[-1]
        if parent.hidden and tag in ("main", "article", "h1"):
            self._reveal_wrappers(surely=tag == "main" or offset == self._headline)
        if parent.hidden and tag == "h1":
            self._buried_headlines.setdefault(parent.furniture_place, offset)
        rank = max(
            parent.rank,
            {"main": _ContentRank.MAIN, "article": _ContentRank.ARTICLE}.get(
                tag, _ContentRank.NONE
            ),
        )
        is_boilerplate = _is_boilerplate(tag, attributes, rank)
        element = _Element(
            tag,
            len(self.lines),
            rank,
            hidden=parent.hidden or is_boilerplate,
            in_link=parent.in_link or tag == "a",
            heading=_HEADING_LEVELS.get(tag, parent.heading),
            furniture_place=offset if is_boilerplate else parent.furniture_place,
            is_furniture=is_boilerplate,
        )
        self._open.append(element)

    def _reveal_wrappers(self, surely: bool) -> None:
        """Unhide the open elements as page wrappers if `surely` is set or forms are the only boilerplate among them."""
        wrappers = self._open[-_MAX_SEARCH_DEPTH:]
        if surely or all(
            element.name == "form" for element in wrappers if element.is_furniture
        ):
            for element in wrappers:
                element.hidden = element.is_furniture = False

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        for depth in range(
            len(self._open) - 1, max(0, len(self._open) - _MAX_SEARCH_DEPTH), -1
        ):
            element = self._open[depth]
            parent = self._open[depth - 1]
            if element.name == tag:
                del self._open[depth:]
                span = range(element.first_line, len(self.lines))
                # Containers nested in an <article> don't split it further.
                is_boundary = (
                    tag in _CONTAINER_TAGS
                    and len(span) > 1
                    and element.rank < _ContentRank.ARTICLE
                )
                if is_boundary or span and element.rank > parent.rank:
                    self.containers.append(span)
                    self.lines[span.start].set_off = True
                    self.lines.append(_Line(set_off=True))
                return


def _is_boilerplate(tag: str, attributes: str, rank: _ContentRank) -> bool:
    """Return whether an element is boilerplate. Headers inside the article are kept, as they contain its headline."""
    if tag in _BOILERPLATE_TAGS or tag in _CONTROL_TAGS or tag == "header" and not rank:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    attr_values = {
        key: "".join(value)
        for key, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    if "hidden" in attr_values or "display:none" in attr_values.get(
        "style", ""
    ).replace(" ", ""):
        return True
    labels = _DESCRIPTIVE_CLASS_PATTERN.sub(
        "", " ".join(attr_values.get(key, "") for key in ("class", "id", "role"))
    )
    words = re.findall("[a-z]+", labels)
    return not _BOILERPLATE_KEYWORDS.isdisjoint(words) or "header" in words and not rank
