"""Tests for log, HTML table and ticker map parsing and for name matching, using synthetic text."""

from __future__ import annotations

import gzip
import json

from tests.builders import create_df
from tests.comparison import assert_rows_equal
from tickerloom.finance.names import match_names
from tickerloom.sources.access_logs import read_access_logs
from tickerloom.sources.manual_files import parse_figure_lines
from tickerloom.sources.ticker_maps import parse_ticker_mappings, find_unreadable_maps
from tickerloom.sources.web_tables import extract_table_cells
from tickerloom.tables import COMPANY, LANDED_FILES


def create_landed_files_df(spark, kind, *bodies):
    rows = [
        (file_id, kind, "name", None, body)
        for file_id, body in enumerate(bodies, start=1)
    ]
    return create_df(spark, LANDED_FILES, rows)


def test_reads_plain_and_gzipped_log_files(spark, tmp_path):
    (tmp_path / "a.log").write_text('192.0.2.1 - - [t1] "GET /" 200 5\nnoise\n')
    (tmp_path / "b.log.gz").write_bytes(
        gzip.compress(b'192.0.2.2 - ada [t2] "GET\n/x" 404 0')
    )
    single_line = ("192.0.2.1", "-", "t1", "GET /")
    multiline = ("192.0.2.2", "ada", "t2", "GET\n/x")
    for whole_files, expected in (
        (False, [single_line]),
        (True, [single_line, multiline]),
    ):
        logs_df = read_access_logs(spark, str(tmp_path), whole_files)
        assert_rows_equal(logs_df.drop("file_path", "record_no"), expected)


def test_parses_angle_brackets_in_html_attributes_and_text(spark):
    page = """<table><tr title="a>b"><td x='>'>1 < 2 <a y="<td>">and</a> 3 > 2</td></tr></table>"""
    assert_rows_equal(
        extract_table_cells(create_landed_files_df(spark, "page", page), 1),
        [(1, 1, 1, False, "1 < 2 and 3 > 2")],
    )


def test_unreadable_ticker_maps_are_reported(spark):
    files_df = create_landed_files_df(
        spark, "tickers", '{"A": 1}', "{}", None, '{"A": 1', "{'A': 1}"
    )
    assert_rows_equal(
        find_unreadable_maps(files_df).drop("file_name"),
        [(3, "body_lost"), (4, "not_a_ticker_map"), (5, "not_a_ticker_map")],
    )


def test_first_alias_takes_precedence_over_other_matches(spark):
    company_df = create_df(spark, COMPANY, [(1, "AAA.IS", "Alfa A.Ş.")])
    texts_df = create_df(
        spark, "id int, text string", enumerate(["Alfa", "Alfa Old Mill AAA.IS", None])
    )
    matched_df = match_names(
        texts_df, company_df, "id", "text", aliases={"Mill": 7, "Old": 8}
    )
    assert_rows_equal(
        matched_df.drop("cleaned"),
        [(0, 1, "one_word"), (1, 7, "alias"), (2, None, None)],
    )


def test_large_inputs_are_parsed_without_truncation(spark):
    size = 50_000
    ticker_map = json.dumps({f'T"{i}': i for i in range(size)})
    assert (
        parse_ticker_mappings(
            create_landed_files_df(spark, "tickers", ticker_map)
        ).count()
        == size
    )

    page = f"<table>{'<tr><td>x</td></tr>' * size}</table>"
    assert (
        extract_table_cells(create_landed_files_df(spark, "page", page), 1).count()
        == size
    )

    manual_csv = 'Symbol;Period;Item;Amount\n"' + 'a""' * size + '";;;1'
    assert (
        len(
            parse_figure_lines(create_landed_files_df(spark, "manual", manual_csv))
            .first()
            .symbol
        )
        == 2 * size
    )
