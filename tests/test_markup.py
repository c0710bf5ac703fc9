"""Tests for HTML element extraction. The malformed markup is synthetic test data."""

import pytest

from ditchbook.functions import markup
from tests.support import evaluate

HEADER = "<table><tr><th>Address</th></tr>"

TABLE_CASES = {
    "rendered text": (
        HEADER
        + "<tr><td> 1\n <b>N</b><!--x--> O&#97;k&nbsp;&amp;lt;<br/>2<style>p{}</style></td>",
        [None, " 1 N Oak\xa0&lt;\n2"],
    ),
    "end tags left out": (
        HEADER + "<tr><td>1<td>x<tr><th>y<td>2</table>z",
        [None, "1", "2"],
    ),
    "row tag left out": (
        "<table><td>address</td><td>x</td></tr><td>2</table>",
        ["address", "2"],
    ),
    "head and foot": (
        "<TABLE><THEAD><tr><td>ADDRESS<TBODY><tr><td>1<TFOOT><tr><td>sum</TFOOT><tr><td>2</TABLE>",
        ["1", "2"],
    ),
    "other tables around": (
        f"<table><tr><td>Key</td></tr></table>{HEADER}<tr><td>1</table>{HEADER}<tr><td>2</table>",
        [None, "1"],
    ),
    "table in a cell": (
        HEADER
        + "<tr><td>1<table><tr><td>a</td></tr></table>b</td></tr><tr><td>2</td></table>",
        [None, "1ab", "2"],
    ),
    "table in a second cell": (
        HEADER
        + "<tr><td>1</td><td><table><tr><td>6:00</td></tr></table></td></tr></table>",
        [None, "1"],
    ),
    "table in the foot": (
        HEADER
        + "<tr><td>1<tfoot><tr><td><table><tbody><tr><td>Total</table><tr><td>x</table>",
        [None, "1"],
    ),
    "very long character numbers": (
        f"{HEADER}<tr><td>&#{'9' * 5000};&#{'0' * 5000}65;",
        [None, "\ufffdA"],
    ),
    "keyword only in markup": (
        '<table id="address"><!-- address --><tr><td>1</table>',
        [],
    ),
    "keyword split by a tag": (
        "<table><tr><td>Ad<b>dress</b></td></table>",
        ["Address"],
    ),
    "markup in attributes": (
        HEADER + """<tr><td><a title="</td> > <!--" alt='"'>1</a> < 2</td></tr>""",
        [None, "1 < 2"],
    ),
    "cut off in a tag": (
        HEADER + '<tr><td>1</td></tr><tr><td>2<a title="a > b',
        [None, "1", "2"],
    ),
    "cut off in a script": (f"<script>'{HEADER}<tr><td>1</td></tr></table>'", []),
    "no page": (None, []),
}


@pytest.mark.parametrize("case", TABLE_CASES)
def test_extracts_first_cell_of_each_address_table_row(spark, case):
    html, expected_cells = TABLE_CASES[case]
    [page] = evaluate(
        spark,
        lambda column: markup.extract_headings_and_cells(column, "Address"),
        [html],
    )
    assert page["cells"] == expected_cells


def test_parses_large_page_without_truncation(spark):
    html = HEADER + "".join(f"<tr><td>{i}</td></tr>" for i in range(100_000))
    [page] = evaluate(
        spark,
        lambda column: markup.extract_headings_and_cells(column, "Address"),
        [html],
    )
    assert page["cells"] == [None, *map(str, range(100_000))]


def test_headings_ignore_comments_scripts_and_invalid_tags(spark):
    html = "<!--<h1>a</h1>--><script>'<h1>b</h1>'</SCRIPT ><H2 id=x>c <i>d</i></H2><h7>e</h7><h3>f"
    assert evaluate(spark, markup.headings, [html]) == [["c d", "f"]]


def test_parses_missing_empty_quoted_and_unquoted_option_values(spark):
    attributes = ['value="a&amp;b"', "VALUE = '4'", "value=5 id=6", 'value=""', "value"]
    attributes += ['data-value="7"', """title=' value="8"'""", ""]
    html = "".join(
        f"<mat-option {attribute}>x</mat-option>" for attribute in attributes
    )
    pages = [html + "<mat-option-group>y</mat-option-group>", '<mat-option value="1']
    parsed_pages = evaluate(
        spark, lambda column: markup.options(column, "mat-option"), pages
    )
    values = [[option["value"] for option in page] for page in parsed_pages]
    assert values == [["a&b", "4", "5", "", "", None, None, None], []]


def test_unclosed_element_ends_with_parent_and_ignores_unmatched_end_tags(spark):
    pages = [
        "<div><h2>Full schedule</div>more",
        "<h2>Full</b> <div>schedule</div></h2>",
    ]
    assert evaluate(spark, markup.headings, pages) == [["Full schedule"]] * 2
    html = "<mat-select><mat-option>Oak</mat-select><footer>Contact us</footer>"
    parsed_pages = evaluate(
        spark, lambda column: markup.options(column, "mat-option"), [html]
    )
    assert parsed_pages == [[{"value": None, "label": "Oak"}]]


def test_parse_error_returns_empty_result_without_affecting_other_pages(spark):
    def parse_ints(column):
        return markup._apply_page_parser(
            lambda page: list(map(int, page.headings())), "ARRAY<INT>", column
        )

    assert evaluate(spark, parse_ints, ["<h1>1</h1>", "<h1>x</h1>", "<h1>3</h1>"]) == [
        [1],
        [],
        [3],
    ]
