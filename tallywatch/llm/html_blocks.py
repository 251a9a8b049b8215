"""Segment an HTML page into text blocks annotated with their markup context."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, replace
from enum import IntEnum
from html.parser import HTMLParser

# Tag groups: block boundaries, void elements (no end tag), elements whose text is ignored, and boilerplate.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Keywords in a class, id or role attribute that indicate boilerplate or main content.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe widget""".split()
)
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())
_MAIN_CONTENT_KEYWORDS = frozenset("content main".split())
# A class such as "has-sidebar" describes the surrounding layout, not the element itself.
_LAYOUT_KEYWORDS = frozenset("has no with without".split())
# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "a": {"a"},
}

_ATTRIBUTE_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class ContentLevel(IntEnum):
    """How specifically the markup identifies a page region as main content."""

    UNDECLARED = 0
    MAIN = 1
    ARTICLE = 2


@dataclass(frozen=True)
class ElementContext:
    """Properties that text inherits from its enclosing elements."""

    content: ContentLevel = ContentLevel.UNDECLARED
    frame: bool = False
    form: bool = False
    heading: bool = False
    link: bool = False
    silent: bool = False


@dataclass(frozen=True)
class TextBlock:
    """A paragraph, heading, table cell or list item, with whitespace collapsed to single spaces."""

    text: str
    link_density: float
    place: ElementContext


def parse_blocks(html: str) -> list[TextBlock]:
    """Parse a page into text blocks in document order. Tolerates unclosed, unmatched and misnested tags."""
    parser = _BlockParser()
    # Browsers treat marked sections as comments, whereas the stdlib parser fails on unrecognized ones.
    parser.feed(html.replace("<![", "<!"))
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[TextBlock] = []
        self._open: list[tuple[str, ElementContext]] = [("", ElementContext())]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[tuple[str, ElementContext]] = []
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self.end_block()
        if tag in _BLOCK_TAGS:
            self._close("p")
        if tag == "br":
            self._parts.append((" ", self._open[-1][1]))
            self._after_break = True
        if self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(self._open[-1][0])
        if tag not in _VOID_TAGS:
            self._open.append((tag, self._place_within(tag, dict(attrs))))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        context = self._open[-1][1]
        if not context.silent:
            self._parts.append((data, context))
            self._after_break &= data.isspace()

    def end_block(self) -> None:
        """Flush any buffered text into a new block."""
        parts, self._parts = self._parts, []
        # Drop inline boilerplate, such as an ad or share button, from the enclosing paragraph.
        if any(not context.frame and data.strip() for data, context in parts):
            parts = [(data, context) for data, context in parts if not context.frame]
        if text := " ".join("".join(data for data, _ in parts).split()):
            link_chars = sum(
                len(" ".join(data.split())) for data, context in parts if context.link
            )
            self.blocks.append(
                TextBlock(
                    text,
                    link_chars / len(text),
                    next(context for data, context in parts if data.strip()),
                )
            )

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any unclosed elements nested in it."""
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            self._open_tags[self._open.pop()[0]] -= 1

    def _place_within(
        self, tag: str, attributes: dict[str, str | None]
    ) -> ElementContext:
        context = self._open[-1][1]
        words = (
            _extract_attribute_words(attributes)
            if attributes and tag not in ("html", "body")
            else set()
        )
        if (
            tag in _IGNORED_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        ):
            return replace(context, silent=True)
        if tag == "form":
            return replace(context, form=True)
        if tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_KEYWORDS:
            return replace(context, frame=True)
        if not _ARTICLE_KEYWORDS.isdisjoint([tag, *words]):
            # Reset the form flag because some sites wrap the whole page in a form.
            context = replace(context, content=ContentLevel.ARTICLE, form=False)
        elif not context.content and not _MAIN_CONTENT_KEYWORDS.isdisjoint(
            [tag, *words]
        ):
            context = replace(context, content=ContentLevel.MAIN, form=False)
        if tag in _HEADINGS:
            # The title in an article's own header is content, not boilerplate.
            is_title = tag == "h1" and context.content and not self._open[-2][1].frame
            return replace(context, heading=True, frame=context.frame and not is_title)
        return (
            replace(context, link=True)
            if tag == "a" and "href" in attributes
            else context
        )


def _extract_attribute_words(attributes: dict[str, str | None]) -> set[str]:
    """Return the lowercased words in an element's class, id and role, skipping names that describe layout."""
    names = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role")
    ).split()
    words_per_name = (
        {word.lower() for word in _ATTRIBUTE_WORD_PATTERN.findall(name)}
        for name in names
    )
    return {
        word
        for words in words_per_name
        if not words & _LAYOUT_KEYWORDS
        for word in words
    }
