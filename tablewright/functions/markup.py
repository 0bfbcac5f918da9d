"""Lenient HTML parsing.

One small Arrow UDF flattens a page into its text and a list of its elements. Everything else, from matching classes
to extracting an element's text, is a native Spark expression over that list.
"""

import re
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import cache
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, get, size, transform
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tablewright.functions.expressions import let

# Elements are listed in document order, so an element's descendants are the next ``descendants`` entries.
PAGE_SCHEMA = (
    "text string, elements array<struct<tag: string, attributes: map<string, string>, "
    "position: int, parent: int, descendants: int, text_start: int, text_length: int>>"
)

# The HTML elements that never have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# An unterminated construct matches to the end of the page, so no character is scanned twice.
MARKUP_PATTERN = re.compile(
    r"""(<(?:
          script(?=[\s/>]) .*? (?:</script\b[^>]*>?|\Z)
        | style(?=[\s/>]) .*? (?:</style\b[^>]*>?|\Z)
        | /?[a-z] (?:[^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+ >?
        | !-- .*? (?:-->|\Z)
        | [!?] [^>]*+ >?
    ))""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
TAG_PATTERN = re.compile(
    r"(?ais)<(/?)(?!script[\s/>]|style[\s/>])([a-z][^\s/>]*+)(.*)>"
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)


def parse_html(html: Column | str, tags: Collection[str]) -> Column:
    """Parse HTML into a ``PAGE_SCHEMA`` struct listing the elements in ``tags``. Null input yields an empty page."""
    included_tags = frozenset(tags)
    page_type = to_arrow_type(StructType.fromDDL(PAGE_SCHEMA))

    @arrow_udf(PAGE_SCHEMA)
    def flatten_pages(pages: pa.Array) -> pa.Array:
        # Pages from the same site repeat tags, so cache the results to parse each distinct tag once per batch.
        cached_read_tag = cache(read_tag)
        return pa.array(
            [
                extract_text_and_elements(markup or "", included_tags, cached_read_tag)
                for markup in pages.to_pylist()
            ],
            page_type,
        )

    # Mark the UDF nondeterministic so predicate pushdown does not duplicate the call and parse pages more than once.
    return flatten_pages.asNondeterministic()(html)


def read_tag(markup: str) -> tuple[str, list[tuple[str, str]], bool, bool]:
    """Parse a tag into ``(name, attributes, is_opening, is_closing)``. Both flags are false for other markup."""
    match = TAG_PATTERN.fullmatch(markup)
    if not match:
        return "", [], False, False
    is_end_tag = bool(match[1])
    tag = match[2].lower()
    attribute_text = match[3]
    reversed_attributes = reversed(ATTRIBUTE_PATTERN.findall(attribute_text))
    attributes = {
        name.lower(): _decode_attribute("".join(value))
        for name, *value in reversed_attributes
    }
    is_self_closing = tag in VOID_TAGS or attribute_text[-2:] in ("/", " /", '"/', "'/")
    return tag, list(attributes.items()), not is_end_tag, is_end_tag or is_self_closing


def _decode_text(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python rejects numeric character references with thousands of digits. These must not fail the job.
        return unescape(re.sub("&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", text))


def _decode_attribute(value: str) -> str:
    """Decode the HTML entities in an attribute value.

    Named entities require a semicolon here, otherwise ``&region=1`` would start with a registered trademark sign.
    """
    return re.sub(r"&(?:\w+;|#\w+;?)", lambda entity: _decode_text(entity[0]), value)


def extract_text_and_elements(
    markup: str, tags: Collection[str], read: Callable = read_tag
) -> tuple[str, list[tuple]]:
    """Return a page's decoded text and its elements, skipping comments, scripts and styles.

    Unclosed elements end with their parent, and unmatched end tags are ignored.
    """
    tokens = MARKUP_PATTERN.split(markup)
    texts = list(map(_decode_text, tokens[::2]))
    elements, open_tags, open_counts = [], [], {}
    offset, parent = 0, -1

    def close_innermost() -> str:
        nonlocal parent
        tag = open_tags.pop()
        open_counts[tag] -= 1
        if tag in tags:
            attributes, position, parent, start = elements[parent]
            descendants = len(elements) - position - 1
            elements[position] = (
                tag,
                attributes,
                position,
                parent,
                descendants,
                start,
                offset - start,
            )
        return tag

    for text, (tag, attributes, is_opening, is_closing) in zip(
        texts, map(read, tokens[1::2])
    ):
        offset += len(text)
        if is_opening:
            open_tags.append(tag)
            open_counts[tag] = open_counts.get(tag, 0) + 1
            if tag in tags:
                elements.append((attributes, len(elements), parent, offset))
                parent = len(elements) - 1
        while is_closing and open_counts.get(tag):
            is_closing = close_innermost() != tag
    offset += len(texts[-1])
    while open_tags:
        close_innermost()
    return "".join(texts), elements


@dataclass(frozen=True)
class Element:
    """An element of the parsed ``page``, or the whole page if ``node`` is None.

    A selector is ``tag`` or ``tag.class``; classes match as whole words. Searching within a missing element, or
    accessing its text or attributes, returns null.
    """

    page: Column
    node: Column | None = None

    def find(
        self,
        selector: str,
        nth: int = 1,
        where: Callable[["Element"], Column] | None = None,
    ) -> "Element":
        """Return the ``nth`` descendant, in document order, that matches ``selector`` and satisfies ``where``."""
        return Element(self.page, get(self._matches(selector, where), nth - 1))

    def each(
        self,
        selector: str,
        read: Callable[["Element"], Column],
        where: Callable[["Element"], Column] | None = None,
    ) -> Column:
        """Apply ``read`` to every matching descendant and return the results as an array in document order."""
        return transform(
            self._matches(selector, where), lambda node: read(Element(self.page, node))
        )

    def each_later_sibling(
        self, tags: Collection[str], read: Callable[["Element"], Column]
    ) -> Column:
        """Apply ``read`` to every following sibling whose tag is in ``tags`` and return the results as an array.

        Elements are siblings if they share the same nearest ancestor in the page's element list.
        """
        elements = self.page["elements"]

        def find_siblings(node: Column) -> Column:
            following_elements = F.slice(elements, node["position"] + 2, size(elements))
            return F.filter(
                following_elements,
                lambda other: (other["parent"] == node["parent"])
                & other["tag"].isin(*tags),
            )

        return transform(
            let(self.node, find_siblings), lambda node: read(Element(self.page, node))
        )

    @property
    def exists(self) -> Column:
        """Whether the element was found."""
        return self.node.isNotNull()

    @property
    def text(self) -> Column:
        """The text of the element and its descendants, with HTML entities decoded."""
        return let(
            self.node,
            lambda node: self.page["text"].substr(
                node["text_start"] + 1, node["text_length"]
            ),
        )

    def attribute(self, name: str) -> Column:
        """Return the decoded attribute value, or null if it is missing. ``name`` must be lowercase."""
        return self.node["attributes"][name]

    def _matches(
        self, selector: str, where: Callable[["Element"], Column] | None
    ) -> Column:
        tag, _, css_class = selector.partition(".")

        def is_match(node: Column) -> Column:
            element = Element(self.page, node)
            condition = node["tag"] == tag
            if css_class:
                condition &= element.attribute("class").rlike(
                    rf"(?<!\S){re.escape(css_class)}(?!\S)"
                )
            return condition & where(element) if where else condition

        elements = self.page["elements"]
        if self.node is None:
            return F.filter(elements, is_match)
        return F.filter(
            let(
                self.node,
                lambda node: F.slice(
                    elements, node["position"] + 2, node["descendants"]
                ),
            ),
            is_match,
        )
