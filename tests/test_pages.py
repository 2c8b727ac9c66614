"""Tests for extracting data from synthetic HTML pages."""

from datetime import date
from decimal import Decimal

from tests.support import samples
from tests.support.frames import create_df, add_row_ids, collect_tuples
from tests.support.samples import NOON, render_page, split, render_table, week_date
from tierwatch.sources.pages import (
    get_empty_pages,
    extract_calendar,
    extract_table_rows,
    collect_offered_dates,
    parse_page_rows,
)

CELLS = samples.build_table_cells(split(60))


def pages(spark, *html_pages):
    return create_df(
        spark,
        "result_pages",
        add_row_ids((" 0056", week_date(0), NOON, html) for html in html_pages),
    )


def test_short_rows_are_dropped_but_counted_and_long_rows_are_truncated(spark):
    rows = [CELLS[0][:4], (*CELLS[1], "extra"), *CELLS[2:10]]
    pages_df = pages(spark, render_page(render_table(rows)))
    actual = sorted(
        collect_tuples(extract_table_rows(parse_page_rows(pages_df.union(pages_df))))
    )
    assert [row[1] for row in actual] == list(range(2, 11))
    assert actual[0] == (
        1,
        2,
        "0056",
        week_date(0),
        "1,000-5,000",
        2,
        50_000,
        40_000_000,
        Decimal(40),
    )


def test_pages_without_parsed_rows_are_reported(spark):
    invalid_pages = [
        None,
        "",
        render_page("<p>no data</p>"),
        render_page(render_table(CELLS[:9])),
        render_page(render_table(CELLS, samples.TABLE_HEADERS[:4])),
    ]
    parsed_df = parse_page_rows(
        pages(spark, *invalid_pages, render_page(render_table(CELLS))), keep_empty=True
    )
    assert sorted(collect_tuples(get_empty_pages(parsed_df), "page_id")) == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    assert extract_table_rows(parsed_df).count() == 16


def test_cell_text_matches_browser_rendering(spark):
    expected_by_html = {
        "<b>1</b>&#x2D;<i title='a>b'>999</i>": "1-999",
        "&nbsp;合&#12288;計\n": "合\u3000計",
        "&amp;lt; &lt;b&gt; 1 < 2": "&lt; <b> 1 < 2",
        "1&comma;000&#X20BB7;": "1,000𠮷",
        "R&D &unknown; &#1114112;": "R&D &unknown; &#1114112;",
        "a<!-- </td> -->b": "ab",
    }
    rows = [("1", label, "1", "1", "1") for label in expected_by_html] + CELLS
    actual = sorted(
        collect_tuples(
            parse_page_rows(pages(spark, render_page(render_table(rows)))),
            "row_no",
            "level_label",
        )
    )
    assert [label for _, label in actual[: len(expected_by_html)]] == list(
        expected_by_html.values()
    )


def test_parses_first_visible_large_table_regardless_of_offset(spark):
    other_table = render_table(samples.build_table_cells(split(1)))
    hidden_tables = f"<!--{other_table}--><script>x = '{other_table}'</script>"
    html = render_page(
        f"{hidden_tables}<p>{'filler ' * 100_000}</p>{render_table(CELLS).upper()}{other_table}"
    )
    assert collect_tuples(
        parse_page_rows(pages(spark, html)).where("seq_no = 15"), "pct"
    ) == [(Decimal(60),)]


def test_calendar_uses_first_select_element_with_exact_id(spark):
    html = """
        <select data-id="scaDate"><option value="20200101"></select>
        <select id="scadate" title=' id="scaDate"'><option value="20200102"></select>
        <SELECT class=wide ID = 'scaDate'>
          <OPTION selected VALUE='2025/1/3'>20200103</OPTION><option value="20250103"><option value=20250110>
          <option value=""><option value="20250230"><option data-value="20200104">20200105</option>
        </SELECT>
        <select id="scaDate"><option value="20200106"></select>"""
    pages_df = pages(spark, html, render_page("", [date(2025, 1, 3)]), None)
    assert dict(collect_tuples(extract_calendar(pages_df.union(pages_df)))) == {
        date(2025, 1, 3): 2,
        date(2025, 1, 10): 1,
    }
    assert collect_offered_dates(pages_df) == [date(2025, 1, 3), date(2025, 1, 10)]
