"""Extract the visible text of web pages. Each page is processed independently, so no shuffle is needed."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from wakeline.llm.arrays import make_text_udf
from wakeline.llm.html_layout import render_text
from wakeline.llm.html_tree import Element, parse_html
from wakeline.llm.rows import pack_rows, unpack_rows

_PAGE_TYPE = pa.struct({"title": pa.string(), "text": pa.string()})


def extract_text(pages: DataFrame, max_indent: int | None = None) -> DataFrame:
    """Add ``title`` and visible ``text`` columns extracted from the ``html`` column.

    Block elements start a new line, and blank lines surround paragraphs, headings, lists and tables. List items get a
    dash or a number, nested lists are indented, table cells are aligned in columns, and ``pre`` preserves whitespace.
    Scripts, templates, closed ``details`` and content unconditionally hidden by the ``hidden`` attribute or the page's
    own CSS are excluded. External stylesheets are not fetched, and navigation counts as visible text.

    ``text`` is null for null HTML and empty for a page with no visible text. Malformed markup is repaired, never
    rejected. ``title`` is the first title element, or null if there is none. Duplicate rows are preserved.

    Nesting depth and table size are unbounded, so a malicious page can produce whitespace quadratic in its size.
    ``max_indent`` caps block indentation and each table's column offsets; it never changes which text is included.
    """
    html_bytes = coalesce(col("html").cast("string"), lit("")).cast("binary")
    render_udf = make_text_udf(
        partial(_render_pages, max_indent=max_indent), "title string, text string"
    )
    rendered_df = pack_rows(
        pages, page=render_udf(html_bytes), has_html=col("html").isNotNull()
    )
    return unpack_rows(
        rendered_df,
        title=col("page.title"),
        text=when(col("has_html"), col("page.text")),
    )


def _render_pages(sources: pa.Array, max_indent: int | None) -> pa.Array:
    bodies = (parse_html(_decode(source)) for source in sources.to_pylist())
    return pa.array(
        [(_extract_title(body), render_text(body, max_indent)) for body in bodies],
        _PAGE_TYPE,
    )


def _decode(source: bytes) -> str:
    return (
        source.replace(b"\r\n", b"\n")
        .replace(b"\r", b"\n")
        .replace(b"\0", b"")
        .decode("utf-8-sig", "replace")
    )


def _extract_title(body: Element) -> str | None:
    titles = (
        child
        for child in body.children
        if isinstance(child, Element) and child.tag == "title"
    )
    return next((" ".join("".join(title.children).split()) for title in titles), None)
