"""Test HTML-to-text rendering on synthetic pages, including deliberately malformed ones."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    sort_rows_null_safe,
    with_conflicting_columns,
)
from wakeline.llm.html_layout import render_text
from wakeline.llm.html_text import extract_text
from wakeline.llm.html_tree import parse_html
from wakeline.sources.tables import create_small_dataframe

PAGES = {
    "blocks": (
        "<h1>Top</h1>a<div>b</div><div><div>c</div></div><p>d<p>e<hr>f",
        "Top\n\na\nb\nc\n\nd\n\ne\n\nf",
    ),
    "inline": (" a\n <b> b</b>c<i> </i> d<br>e<br><br>f ", "a bc d\ne\n\nf"),
    "references": (
        "&lt;a&gt; &amp &copy;&#x41;&nbsp;&nbsp;1 < 2 &#" + "9" * 5000,
        "<a> & ©A  1 < 2 �",
    ),
    "never_shown": (
        "<!DOCTYPE x><title>t</title><script>a='</p>'</script><style>p{}</style><!-- <p>c -->x",
        "x",
    ),
    "hidden": (
        '<p hidden>a<p style="color:red; DISPLAY : none">b<p>c<template><p>d</template><dialog>e',
        "c",
    ),
    "visibility": (
        '<div style="visibility:hidden">a<b style="visibility:visible">b</b>c</div>',
        "b",
    ),
    "sheet": (
        "<p class='a b'>a<p class=a>b<p id=c>c<h1>d</h1><p class=B>e<style>/* { */.a.b, #c, H1, .b {display:none",
        "b\n\ne",
    ),
    "cascade": (
        "<style>#a{display:block} .x{display:block} .x{display:none} p{display:block} .y{display:none!important}"
        "</style><p class=x id=a>a<p class=x>b<p class=x style=display:block>c<p class=y style=display:block>d",
        "a\n\nc",
    ),
    "doubtful_rules": (
        "<style media=print>p{display:none}</style><template><style>p{display:none}</style></template>"
        "<style>@import 'x'; .tab{display:none} main > .tab.on{display:block} @media print{p{display:none}} "
        "nav p, p:hover, :not(a, p, b), p[lang]{display:none}</style><main><p>a<p class='tab on'>b<p class=tab>c",
        "a\n\nb",
    ),
    "numbering": (
        "<ol reversed type=I><li>a<li hidden><li>b</ol><ol type=a start=26><li>c<li>d<li value=0>e</ol>"
        "<ol type=i start=1994><li>f",
        "II. a\nI. b\n\nz. c\naa. d\n0. e\n\nmcmxciv. f",
    ),
    "details": (
        "<details><summary>a</summary>b</details><details open><summary>c</summary>d",
        "a\nc\nd",
    ),
    "display": (
        '<div style="display:inline">a</div>b<span style="display:block">c</span>',
        "ab\nc",
    ),
    "lists": (
        "<ul><li>a<ol start=9><li>b<br>c<li>d<li value=3>e</ol><li>f</ul>g",
        "- a\n  9. b\n     c\n  10. d\n  3. e\n- f\n\ng",
    ),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>d<p>e</blockquote>",
        "a\n  b\nc\n\n  d\n\n  e",
    ),
    "preformatted": ("a<pre>\n x  <b>y</b>\n\n\tz\n</pre>b", "a\n\n x  y\n\n\tz\n\nb"),
    "table": (
        "<table><caption>Catch</caption><th>Gear<th>Tons<tr><td>拖网<td align=right>7<tr><td>gillnet<td>12</table>",
        "Catch\nGear     Tons\n拖网        7\ngillnet  12",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan=2>wide one<tr><td>b<br>c<td>d<tr hidden><td>e</table>",
        "a  wide one\n   b  d\n   c",
    ),
    "nested_table": (
        "<table><td>a<td><table><td>b<td>c<tr><td>dd</table><td>e</table>",
        "a  b   c  e\n   dd",
    ),
    "stray_table_text": (
        "<table><tfoot><td>z<tbody><tr>stray<td>a</table>",
        "stray\n\na\nz",
    ),
    "misnested": (
        "<b>a<div>b</b>c</div>d</i></p>e<h1>f</h2>g",
        "a\nbc\nd\n\ne\n\nf\n\ng",
    ),
    "misnested_in_a_table": ("<table><b><div>a</b>b<td>c", "ab\n\nc"),
    "quoted_bracket": (
        "<a title='x > y' href=a'b>link</a><svg><desc/><text>drawn</svg><a href=\"cut",
        "linkdrawn",
    ),
}

NESTING_DEPTH = 128
DISPLAY_NONE_ATTRIBUTES = ("hidden", "class=gone", "style=display:none")
VISIBILITY_ATTRIBUTES = st.sampled_from(
    [
        *[""] * 6,
        *DISPLAY_NONE_ATTRIBUTES,
        "style=visibility:hidden",
        "style=visibility:visible",
    ]
)
MARKUP = [
    f"<{slash}{tag}>"
    for slash in ("", "/")
    for tag in "p b a div ul li table tr td tbody caption pre br".split()
]


@pytest.mark.parametrize(("page", "text"), PAGES.values(), ids=PAGES)
def test_rendered_text_matches_visual_layout(page, text):
    assert render_text(parse_html(page)) == text


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from([*MARKUP, *["X"] * 6, " "]), max_size=40))
def test_malformed_html_does_not_drop_or_duplicate_visible_text(tokens):
    assert render_text(parse_html("".join(tokens))).count("X") == tokens.count("X")


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"{};,>*.#:@()[] p",
                "/*",
                "*/",
                "display:none",
                "!important",
                "<style/>",
                "<b>",
            ]
        )
    )
)
def test_malformed_css_does_not_override_important_inline_style(tokens):
    page = f"<body style='display:block!important'>X<svg><style>{''.join(tokens)}</style><style/>{''.join(tokens)}"
    assert render_text(parse_html(page)).startswith("X")


@pytest.mark.parametrize(
    "opening",
    ["<div>", "<b>", "<ul><li>", "<table><td>", "<table><tr><b>", "<tr><td rowspan=0>"],
)
def test_deep_nesting_preserves_all_text(opening):
    assert render_text(parse_html("<table>" + f"{opening}X" * 2000)).count("X") == 2000


@pytest.mark.parametrize("wrappers", range(4))
def test_deeply_nested_tables_preserve_text_order(wrappers):
    page = (
        "<div>" * wrappers
        + "".join(f"<table><td>{number}" for number in range(100))
        + "<table>100"
    )
    # As in a browser, the last number is moved before its table (foster parenting) and joins the enclosing cell's text.
    assert render_text(parse_html(page)).split() == [*map(str, range(99)), "99100"]


@settings(max_examples=500, deadline=None)
@given(
    st.integers(NESTING_DEPTH - 8, NESTING_DEPTH),
    st.lists(st.sampled_from([*MARKUP, *["X", "<table>", "<td>"] * 6])),
)
def test_deeply_nested_malformed_html_preserves_all_text(depth, tokens):
    assert render_text(parse_html("<div>" * depth + "".join(tokens))).count(
        "X"
    ) == tokens.count("X")


def test_misnested_table_renders_after_enclosing_table():
    page = "<div>" * (NESTING_DEPTH - 3) + "<table><p><button><table><table><b>X"
    assert render_text(parse_html(page)) == "X"


@pytest.mark.parametrize("opening", ["<font>", "<div>", "<table><td>"])
@pytest.mark.parametrize(
    "name", ["hidden", "visibility", "numbering", "lists", "spans", "details"]
)
def test_rendering_is_independent_of_nesting_depth(opening, name):
    page, text = PAGES[name]
    assert (
        render_text(
            parse_html(f"{opening * 2000}<div hidden><b>secret</b></div>{page}")
        )
        == text
    )


def test_deep_misnesting_renders_in_linear_time():
    assert (
        render_text(
            parse_html("<b>" * 30_000 + "<div>" * 30_000 + "</b>" * 30_000 + "X")
        )
        == "X"
    )


def test_wide_tables_are_aligned_unless_max_indent_is_set():
    page = (
        "<table><tr>"
        + f"<td>{'w' * 90}" * 100
        + "<tr>"
        + "<td>n" * 100
        + "<tr><td colspan=999999999>end"
    )
    assert render_text(parse_html(page)).split("\n")[1:] == [
        (" " * 91).join("n" * 100),
        "end",
    ]
    assert render_text(parse_html(page), max_indent=10).split("\n")[
        1
    ] == "n" + " " * 9 + "  ".join("n" * 99)
    assert (
        render_text(parse_html("<ol><li>a" * 3), max_indent=3)
        == "1. a\n   1. a\n   1. a"
    )


def written(node):
    """Serialize a word or a ``(tag, visibility_attr, children)`` node to HTML, omitting ``</li>`` end tags."""
    if isinstance(node, str):
        return f" {node} "
    tag, visibility_attr, children = node
    return f"<{tag} {visibility_attr}>{''.join(map(written, children))}{'' if tag == 'li' else f'</{tag}>'}"


def render_reference_text(node, visible=True, marker=""):
    """Render the expected text for a :func:`written` node, with line breaks and list markers but no indentation."""
    if isinstance(node, str):
        return f" {node} " * visible
    tag, visibility_attr, children = node
    if visibility_attr in DISPLAY_NONE_ATTRIBUTES:
        return ""
    visible = (
        visibility_attr.endswith("visible")
        or visible
        and not visibility_attr.endswith(":hidden")
    )
    displayed_children = [
        child
        for child in children
        if isinstance(child, str) or child[1] not in DISPLAY_NONE_ATTRIBUTES
    ]
    markers = (
        f"{number}." if tag == "ol" else "-"
        for number in range(1, len(displayed_children) + 1)
    )
    text = "".join(
        render_reference_text(child, visible, child_marker)
        for child, child_marker in zip(displayed_children, markers)
    )
    if tag == "li" and text.strip():
        text = f"{marker} {text.strip()}"
    return f" {text} " if tag in ("span", "b") else f"\n{text}\n"


def elements(nodes):
    list_items = st.lists(
        st.tuples(st.just("li"), VISIBILITY_ATTRIBUTES, st.lists(nodes, max_size=3)),
        max_size=4,
    )
    containers = st.tuples(
        st.sampled_from(["div", "section", "span", "b"]),
        VISIBILITY_ATTRIBUTES,
        st.lists(nodes, max_size=4),
    )
    return containers | st.tuples(
        st.sampled_from(["ol", "ul"]), VISIBILITY_ATTRIBUTES, list_items
    )


@settings(max_examples=300, deadline=None)
@given(st.recursive(st.sampled_from(["cod", "ling", "hake"]), elements))
def test_generated_pages_match_reference_renderer(node):
    texts = render_text(
        parse_html(f"<style>.gone{{display:none}}</style>{written(node)}")
    ), render_reference_text(node)
    actual, expected = (
        [line.split() for line in text.split("\n") if line.strip()] for text in texts
    )
    assert actual == expected


def test_extract_text_renders_every_row_without_truncation(spark):
    rows = [
        (1, None),
        (2, ""),
        *[(None, "﻿<title> A &amp;\r\nB </title>a\r\nb\0")] * 2,
        (3, "<p>word" * 50_000),
    ]
    pages = with_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id bigint, html string"),
        "text",
        "page",
    )
    rendered = extract_text(pages).collect()
    expected = [
        (1, None, None),
        (2, None, ""),
        *[(None, "A & B", "a b")] * 2,
        (3, None, "\n\n".join(["word"] * 50_000)),
    ]
    assert sort_rows_null_safe(
        [(row.page_id, row.title, row.text) for row in rendered]
    ) == sort_rows_null_safe(expected)
    assert_conflicting_columns_preserved(rendered)
    assert extract_text(pages.filter("page_id < 0")).collect() == []
