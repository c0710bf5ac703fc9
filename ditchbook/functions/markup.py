"""Column expressions that extract elements from captured HTML.

Spark has no HTML parser, and its XML functions reject typical pages, so elements are extracted in
Python, one Arrow batch at a time. Callers interpret the extracted text in Spark.

Text is returned as rendered: tags, comments, scripts and styles are removed, entities are decoded,
runs of ASCII whitespace collapse to a single space, and ``<br>`` becomes a newline.

A page that fails to parse is treated as empty, so it is quarantined without failing the batch.
"""

import logging
import re
import sys
from collections import Counter
from collections.abc import Callable, Iterator
from html import unescape

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TAG_BODY = r"""(?:[^>=]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))                              # comment
            | (script|style)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>|\Z)  # element that is not shown
            | (/?[a-z][^\s/>]*+)({_TAG_BODY})>                        # tag and attributes
            | [!?/][^>]*>?                                            # declaration
            | [a-z].*                                                 # tag that was cut off
         )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_LONG_NUMERIC_ENTITY = re.compile(r"&#([0-9]{8,})")
_SPACES = re.compile(r"[ \t\n\f\r]+")
# Placeholder for <br> while whitespace is collapsed. Valid text never contains a lone surrogate.
_BREAK_MARKER = "\ud800"

_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_TABLE_SECTION_TAGS = {"thead", "tbody", "tfoot", "/thead", "/tbody", "/tfoot"}
_TABLE_TAGS = {
    "table",
    "tr",
    "td",
    "th",
    "/table",
    "/tr",
    "/td",
    "/th",
    *_TABLE_SECTION_TAGS,
}

_OPTIONS_SCHEMA = "ARRAY<STRUCT<value STRING, label STRING>>"
_HEADINGS_AND_CELLS_SCHEMA = "headings ARRAY<STRING>, cells ARRAY<STRING>"


def headings(html: Column | str) -> Column:
    """Extract the text of each ``h1`` to ``h6`` element."""
    return _apply_page_parser(_Page.headings, "ARRAY<STRING>", html)


def options(html: Column | str, tag: str) -> Column:
    """Extract the ``value`` attribute (null if missing) and ``label`` of each ``tag`` element."""
    return _apply_page_parser(lambda page: page.options(tag), _OPTIONS_SCHEMA, html)


def extract_headings_and_cells(html: Column | str, keyword: str) -> Column:
    """Return a struct of ``headings`` and the ``cells`` of the first table containing ``keyword``.

    ``cells`` has the first ``td`` of each body row (null if missing), excluding nested tables' rows.
    """
    schema = f"STRUCT<{_HEADINGS_AND_CELLS_SCHEMA}>"
    return _apply_page_parser(
        lambda page: (page.headings(), page.first_cells(keyword)), schema, html
    )


def extract_page_outline(html: Column | str, tag: str, keyword: str) -> Column:
    """Extract a page's ``options``, ``headings``, ``cells`` and ``prose`` in a single parse.

    ``prose`` contains each ``text`` fragment outside tables, with the ``tag`` that precedes it.
    """

    def extract_outline(page: "_Page") -> tuple:
        return (
            page.options(tag),
            page.headings(),
            page.first_cells(keyword),
            page.prose(),
        )

    prose_schema = "prose ARRAY<STRUCT<tag STRING, text STRING>>"
    return _apply_page_parser(
        extract_outline,
        f"STRUCT<options {_OPTIONS_SCHEMA}, {_HEADINGS_AND_CELLS_SCHEMA}, {prose_schema}>",
        html,
    )


def _apply_page_parser(extract: Callable, schema: str, html: Column | str) -> Column:
    def parse_page(page: pa.Scalar) -> object:
        try:
            return extract(_Page((page.as_py() or b"").decode(errors="replace")))
        except Exception:
            logging.getLogger(__name__).exception(
                "Could not read a page; it counts as empty"
            )
            return extract(_Page(""))

    def parse_pages(pages: pa.Array) -> pa.Array:
        return pa.array(map(parse_page, pages.cast(pa.large_binary())), arrow_type)

    spark_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)
    return F.arrow_udf(parse_pages, spark_type)(html)


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Truncate to avoid Python's int parsing limit; eight digits already exceed any code point.
    return unescape(
        _LONG_NUMERIC_ENTITY.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )


class _Page:
    """A tokenized HTML page, stored as parallel lists of tags, attributes and trailing text.

    An element is an index range in these lists. Unclosed elements end where a browser ends them.
    """

    def __init__(self, html: str):
        parts = ["", "", "", *_MARKUP.split(html)]
        self.tags = [tag.lower() if tag else "" for tag in parts[1::4]]
        self.attributes = parts[2::4]
        self.texts = [
            _BREAK_MARKER + text if tag == "br" else text
            for tag, text in zip(self.tags, map(_decode_entities, parts[3::4]))
        ]

    def headings(self) -> list[str]:
        end_tags = {f"/{tag}" for tag in _HEADING_TAGS}
        return [
            self._text(start, end)
            for start, end in self._elements(_HEADING_TAGS, end_tags)
        ]

    def options(self, tag: str) -> list[tuple[str | None, str]]:
        return [
            (self._attribute(start, "value"), self._text(start, end))
            for start, end in self._elements({tag}, {f"/{tag}"})
        ]

    def first_cells(self, keyword: str) -> list[str | None]:
        for start, end in self._tables():
            if keyword.lower() in "".join(self.texts[start:end]).lower():
                return [
                    self._text(*cell) if cell else None
                    for cell in self._rows(start, end)
                ]
        return []

    def prose(self) -> list[tuple[str, str]]:
        bounds = [
            0,
            *(pos for table in self._tables() for pos in table),
            len(self.tags),
        ]
        return [
            (self.tags[pos], self._text(pos, pos + 1))
            for start, end in zip(bounds[::2], bounds[1::2])
            for pos in range(start, end)
            if self.texts[pos]
        ]

    def _text(self, start: int, end: int) -> str:
        return _SPACES.sub(" ", "".join(self.texts[start:end])).replace(
            _BREAK_MARKER, "\n"
        )

    def _attribute(self, pos: int, attribute_name: str) -> str | None:
        for name, *value in _ATTRIBUTE.findall(self.attributes[pos]):
            if name.lower() == attribute_name:
                return _decode_entities("".join(value))
        return None

    def _elements(
        self, start_tags: set[str], end_tags: set[str]
    ) -> Iterator[tuple[int, int]]:
        """Yield the index range of each matching element, for element types that do not nest."""
        boundary_tags = start_tags | end_tags
        bounds = [pos for pos, tag in enumerate(self.tags) if tag in boundary_tags]
        preceding_counts, scan_pos = Counter(), 0
        for start, limit in zip(bounds, [*bounds[1:], len(self.tags)]):
            if self.tags[start] in start_tags:
                preceding_counts.update(self.tags[scan_pos:start])
                scan_pos = start
                yield start, self._end_of_parent(start, limit, preceding_counts)

    def _end_of_parent(self, start: int, limit: int, preceding_counts: Counter) -> int:
        """Return the index of the first end tag that closes an ancestor, capped at ``limit``."""
        open_counts = Counter()
        for pos in range(start + 1, limit):
            tag = self.tags[pos]
            if not tag.startswith("/"):
                open_counts[tag] += 1
            elif open_counts[tag[1:]]:
                open_counts[tag[1:]] -= 1
            elif preceding_counts[tag[1:]] > preceding_counts[tag]:
                return pos
        return limit

    def _tables(self) -> Iterator[tuple[int, int]]:
        """Yield the index range of each top-level table."""
        depth = start = 0
        for pos, tag in enumerate(self.tags):
            if tag == "table":
                start = start if depth else pos
                depth += 1
            elif tag == "/table" and depth:
                depth -= 1
                if not depth:
                    yield start, pos
        if depth:
            yield start, len(self.tags)

    def _rows(self, start: int, end: int) -> list[list[int]]:
        """Return the range of the first ``td`` in each top-level body row (empty if missing)."""
        rows, nested_depth = [], 0
        in_body, row, open_cell = True, None, None
        for pos, tag in enumerate(self.tags[start + 1 : end], start + 1):
            if tag not in _TABLE_TAGS:
                continue
            if nested_depth or tag == "table":
                nested_depth += (tag == "table") - (tag == "/table")
                continue
            if open_cell:
                open_cell[1], open_cell = pos, None
            if tag == "tr" or (row is None and tag in ("td", "th")):
                row = []
                if in_body:
                    rows.append(row)
            if tag == "td" and not row:
                row += [pos, end]
                open_cell = row
            elif tag == "/tr":
                row = None
            elif tag in _TABLE_SECTION_TAGS:
                in_body, row = tag not in ("thead", "tfoot"), None
        return rows
