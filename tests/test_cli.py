"""End-to-end CLI tests, from store initialization through valuation to backup and restore."""

from __future__ import annotations

import pytest

from tests.builders import day, moment, statement_feed, write_parquet
from tests.comparison import assert_rows_equal
from tickerloom import Store, tables
from tickerloom.cli import main

TODAY = day("2025-09-03")


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that expands ``@name`` to a path under ``tmp_path`` and returns stdout."""
    # The company and its financials are synthetic.
    (tmp_path / "companies.csv").write_text(
        "ticker,company_name,sector\nAAA.IS,Alfa,Food\n"
    )
    inputs = {
        "prices": (tables.PRICE_FEED, (1, None, TODAY, "AAA.IS", "Close", 2.0)),
        "caps": (tables.MARKET_CAP_FEED, (1, None, "AAA", TODAY, 50.0)),
        "statements": (statement_feed("2025/6"), ("AAA", "Shareholders Equity", "10")),
        "logs": (tables.APP_LOGS, (1, moment("2025-09-03 10:30"), "web", "WARN")),
    }
    for name, (table, row) in inputs.items():
        write_parquet(tmp_path / name / "0.parquet", table, [row])

    def run_command(command_line, *literal_args):
        main(
            [
                *(arg.replace("@", f"{tmp_path}/") for arg in command_line.split()),
                *literal_args,
            ],
            spark,
        )
        return capsys.readouterr().out

    run_command("init @store --companies @companies.csv")
    return run_command


def test_individual_jobs_then_backup_and_restore(spark, store, run, tmp_path):
    assert "insert" in run("load-prices @store --prices @prices --market-caps @caps")
    assert "1 reports added" in run("load-statements @store --statements @statements")
    run("restate @store --statements @statements")
    run("ratios @store --by-calendar")
    run("multiples @store --lag-days 30")
    query = "SELECT pb FROM multiple JOIN company_snapshot USING (company_id)"
    assert "5.0" in run("sql @store", query)
    run("compact @store")
    assert "app_logs" in run("unused-folders @store")

    run("export @store --backup @backup")
    run("restore @copy --backup @backup")
    restored_store = Store(spark, str(tmp_path / "copy"))
    for table in tables.STORE_TABLES:
        assert_rows_equal(restored_store.read(table), store.read(table).collect())


def test_refresh_then_query(spark, run, tmp_path):
    run("refresh @store --prices @prices --market-caps @caps --statements @statements")
    assert "AAA.IS" not in run("remove-dormant @store")
    run("query @store company_labels --output @labels")
    assert spark.read.parquet(str(tmp_path / "labels")).first().cap_text == "50"


def test_streaming_commands(store, run):
    run("stream-prices @store --landing @prices --checkpoint @one --market-caps @caps")
    run("stream-multiples @store --landing @caps --checkpoint @two")
    run("stream-logs @store --landing @logs --checkpoint @three --files-per-batch 1")
    assert store.read(tables.PRICE).first().market_cap == 50
    assert store.read(tables.LIVE_MULTIPLE).first().market_cap == 50
    assert store.read(tables.HOURLY_LOG_COUNT).first().warnings == 1


def test_loads_and_validates_text_files_from_directories(store, run, tmp_path):
    content_by_dir = {
        "sheets": "Date,Close_AAA.IS\n2024-01-02,7\n",
        "typed": "From the filing\nSymbol;Period;Item;Amount\nAAA;2024/3;equity;8\n",
    }
    for dir_name, content in content_by_dir.items():
        (tmp_path / dir_name).mkdir()
        (tmp_path / dir_name / "file.csv").write_text(content)
        run(f"load-{dir_name} @store --files @{dir_name}")
    run("check-prices @store --prices @prices")
    assert "unmapped" in run("check-ticker-maps @store --files @typed")
    assert store.read(tables.QUARANTINE).first().reason == "not_a_ticker_map"
    assert store.read(tables.SHEET_PRICE).first().close == 7
    assert store.read(tables.MANUAL_FIGURE).first().amount == 8
    assert store.read(tables.PRICE_FEED_QUARANTINE).isEmpty()


def test_refresh_from_wide_sheets_with_custom_ticker_map_and_last_date(
    store, run, tmp_path
):
    (tmp_path / "sheets").mkdir()
    (tmp_path / "sheets" / "a.csv").write_text(
        "Date,Close_AAA.IS\n2025-09-03,2\n2025-09-04,3\n"
    )
    (tmp_path / "tickers.json").write_text('{"AAA.IS": 77}')
    run(
        "refresh @store --sheets @sheets --market-caps @caps --statements @statements"
        " --tickers @tickers.json --last-date 2025-09-03 --true-tax-rate --incremental"
    )
    assert store.read(tables.MULTIPLE).select("company_id", "pb").collect() == [
        (77, 5.0)
    ]
    output = run(
        "load-sheet-prices @store --files @sheets --market-caps @caps --tickers @tickers.json"
    )
    assert "insert" in output and "unchanged" in output
