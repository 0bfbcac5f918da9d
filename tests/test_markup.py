"""Tests for HTML parsing and URL resolution. All markup is synthetic and intentionally malformed."""

import time

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tablewright.functions.markup import Element, extract_text_and_elements, parse_html
from tablewright.operators.urls import resolve_urls
from tests import html_tree
from tests.support import assert_rows, get_physical_plan

FRAGMENTS = [
    *(
        "<div>",
        "<DIV CLASS='x y' >",
        '<div data-k="a>b" class=x>',
        "</div>",
        "</DIV >",
        "<div/>",
    ),
    *(
        "<p>",
        "</p>",
        "<li>",
        "<b>",
        "</b>",
        "<br>",
        "<br/>",
        "</br>",
        "<!DOCTYPE html>",
    ),
    *(
        "<!-- <div>hidden</div> -->",
        "<script>var t='</div><div>';</script>",
        "<STYLE>p>b{}</style>",
    ),
    *("text ", "&amp;", "&nbsp;", "&#8364;", "1 < 2 ", "it's ", "🎲", "\n"),
]


def extract_divs(markup):
    text, elements = extract_text_and_elements(markup, {"div"})
    return [
        (dict(attributes), text[start : start + length], descendants)
        for _, attributes, _, _, descendants, start, length in elements
    ]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_extracted_elements_match_standard_parser(markup):
    expected = [
        (node.attributes, node.text, len(node.all("div")))
        for node in html_tree.parse(markup).all("div")
    ]
    assert extract_divs(markup) == expected


@pytest.mark.parametrize(
    "tail", ["<div", '<div class="a', "<!-- <div>", "<script><div>", "</di"]
)
def test_truncated_trailing_markup_is_ignored(tail):
    assert extract_divs(f"<div>kept{tail}") == [({}, "kept", 0)]


def test_bare_ampersand_in_attribute_is_not_decoded_as_entity():
    assert extract_divs("<div href='?a=1&region=2&amp;copy=3&#38;b'>") == [
        ({"href": "?a=1&region=2&copy=3&b"}, "", 0)
    ]


def test_invalid_numeric_character_references_become_replacement_characters():
    assert extract_divs(f"<div>&#xD800;&#{'9' * 5_000};&amp;") == [
        ({}, "\ufffd\ufffd&", 0)
    ]


@pytest.mark.parametrize(
    "piece", ["<div ", '<a href="', "<!--", "<script>", "<div>", "</p>", "<p></b>", "<"]
)
def test_pathological_markup_is_parsed_in_linear_time(piece):
    start_time = time.process_time()
    extract_text_and_elements(piece * 100_000, {"div", "a"})
    assert time.process_time() - start_time < 5


def test_elements_are_selected_by_class_position_and_sibling(table):
    pages = [
        (
            1,
            "<div class='adx'>no</div><div class='big\nad'>🎲<b>a</b><b title='&lt;'>b</div><b>outside</b>",
        ),
        (
            2,
            "<div class=ad></div><tr><td>k<td>nested</td></td><th>1</th><td>2</td></tr><tr><td>3</td></tr>",
        ),
        (3, None),
    ]
    page = Element(col("page"))
    advert = page.find("div.ad")
    cell = page.find("td")
    parsed_df = table(pages, "id int, html string").withColumn(
        "page", parse_html("html", ("div", "b", "tr", "td", "th"))
    )
    fields = [
        advert.text,
        advert.find("b", 2).attribute("title"),
        advert.each("b", lambda bold: bold.text),
    ]
    fields.append(cell.each_later_sibling(("td", "th"), lambda sibling: sibling.text))
    expected = [
        (1, "🎲ab", "<", ["a", "b"], None),
        (2, "", None, [], ["1", "2"]),
        (3, *[None] * 4),
    ]
    assert_rows(parsed_df.select("id", *fields), expected)
    assert (
        get_physical_plan(parsed_df.select(advert.text.alias("text")).dropna()).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_url_resolution_matches_rfc_3986_examples(table):
    expected = {
        **{
            "g:h": "g:h",
            "g": "http://a/b/c/g",
            "./g": "http://a/b/c/g",
            "g/": "http://a/b/c/g/",
            "/g": "http://a/g",
        },
        **{
            "//g": "http://g",
            "?y": "http://a/b/c/d;p?y",
            "#s": "http://a/b/c/d;p?q#s",
            "": "http://a/b/c/d;p?q",
        },
        **{
            ".": "http://a/b/c/",
            "..": "http://a/b/",
            "../g": "http://a/b/g",
            "../..": "http://a/",
        },
        **{
            "../../../../g": "http://a/g",
            "/./g": "http://a/g",
            "/../g": "http://a/g",
            "..g": "http://a/b/c/..g",
        },
        **{
            "./g/.": "http://a/b/c/g/",
            "g;x=1/../y": "http://a/b/c/y",
            "g?y/../x": "http://a/b/c/g?y/../x",
        },
        **{
            "g#s/../x": "http://a/b/c/g#s/../x",
            "http:g": "http:g",
            "g//h": "http://a/b/c/g//h",
        },
        **{
            "g?#": "http://a/b/c/g?#",
            "HTTP://X/%7e/./a": "HTTP://X/%7e/a",
            "//[::1": None,
            None: None,
        },
    }
    links_df = table(
        [("http://a/b/c/d;p?q#f", link) for link in expected],
        "base string, link string",
    )
    assert (
        dict(resolve_urls(links_df, "base", "link", "url").drop("base").collect())
        == expected
    )


def test_base_url_requires_scheme_but_not_path(table):
    links_df = table(
        [("http://a", "g"), ("nowhere/page", "g"), ("nowhere", "ftp://b/")],
        "base string, link string",
    )
    assert [
        row.url for row in resolve_urls(links_df, "base", "link", "url").collect()
    ] == ["http://a/g", None, "ftp://b/"]
