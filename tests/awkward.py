"""A small edge-case dataset with many nulls, ties, zeros, gaps and malformed strings.

All names, figures, addresses and log lines are synthetic.
"""

from __future__ import annotations

import datetime
import math
import random

from tests.builders import day, moment, statement_feed
from tickerloom import tables
from tickerloom.sources.feeds import STANDARD_LABELS

_COMPANY_ROWS = [
    (1, "AAA.IS", "Alfa Gıda A.Ş.", "Food", moment("2020-03-08 02:30:00.000001")),
    (2, "B_B_C.IS", 'Beta, "the" HOLDING', "Food", moment("2025-12-31 23:59:59")),
    (3, "C.ISC.IS", " Gama\u00a0Enerji (old) A.Ş. ", None, None),
    (4, "DDD.IS", "Alfa Gıda", "", moment("1969-12-31 12:00:00")),
    (5, "EEE.IS", "Alfa", "food ", None),
    (6, "FFF.IS", "Two\r\nlines\\", "Banking", None),
    (7, "NOSUFFIX_", "", None, None),
    (2**53 + 1, "BIG.IS", "Büyük Şirket A.Ş.", "Food", None),
]
_PRICE_COMPANY_IDS = [1, 2, 3, 4, 5, 2**53 + 1, 99]
_SYMBOLS = ["AAA", "B_B_C", "C.ISC", "DDD", "FFF", "BIG", "aaa", " AAA", "ZZZ", None]
_TICKERS = [symbol and f"{symbol}.IS" for symbol in _SYMBOLS]
_DATES = [day("2024-10-25") + datetime.timedelta(days=n) for n in range(0, 215)]
_FEED_DATES = [
    *map(day, ["2024-11-14", "2024-11-15", "2025-05-15", "2025-05-16", "2025-06-30"])
]
_PERIODS = [
    "p2023_12",
    "p2024_3",
    "p2024_6",
    "p2024_9",
    "p2024_12",
    "p2025_3",
    "p2025_9",
]
_CELL_VALUES = [
    "0",
    " 12 ",
    "-4",
    "1e2",
    "+.5",
    "7.",
    "1,200",
    "NaN",
    "12d",
    "-",
    "",
    "1e999",
    None,
]

_LOG_MESSAGES = [
    None,
    "",
    ";;",
    "😀 retry 2 of 5; then #a#b #a #a. # #son",
    "retry 1234567890 of 3; retry 1 of 1234567890; Retry 1 of 2; retry 007 of 9 #çalış\t#a\n",
    '192.0.2.1 - - [01/Jan/2025] "GET /" 200 1\n192.0.2.2\t-\tşule_1 [a\nb] "x\ny" 404 0 tail',
    '1192.0.2.3 - bob [t] "r" 200 5192.0.2.4 - eve [t] "r" 200 6',
    '192.0.2.5 - two words [t] "r" 200 1; 192.0.2.6 - - [t] "cut',
]
_NAMES = [
    None,
    "",
    "(all gone)",
    "Alfa Gıda*[1] group",
    "Alfa\u00a0\u00a0Other",
    "alfa gıda",
    "see DDD.IS or AAA.IS",
    "Alfa Gıda BIG.IS",
    "Gama (a [b) c] Enerji",
    "Gama\tEnerji (open",
]
_AMOUNTS = [
    None,
    "",
    "...",
    "-",
    "1,200.50 TL",
    " -3 lira",
    "0",
    "a-,5.b",
    "1.2.3",
    "٣",
]
_PERIOD_TEXTS = [
    "2024/6",
    "2024/06",
    "2024/12",
    "2024/5",
    "2024/6\n",
    " 2024/3",
    "24/3",
    None,
]
_DATE_TEXTS = [
    "2024-05-16",
    " 2024-02-29 23:59:59 ",
    "2023-02-29",
    "2024-05-16 25:00:00",
    "2024-5-16",
    "5/16/2024",
    "6/5/2024",
    "6-5-2024",
    "6/5-2024",
    "1.2.68",
    "1.2.69",
    "1.2.2024",
    "16 mAy 2024",
    "SEPTEMBER 3, 2024",
    "Sept 3, 2024",
    "31 Apr 2024",
    "0000-01-01",
    "",
    None,
]
_LANDED_FILE_ROWS = [
    (
        "prices",
        "a",
        "Date,Close_AAA.IS,Close_AAA.IS,Volume_B_B_C.IS,Close\n2024-01-02,1,2,7.9,5\n",
    ),
    (
        "prices",
        "b",
        "\ufeffDate,Open_AAA.IS,Adj Close_X\r\n2024-01-02,NaN,3\r\n2024-01-03, 1e1 ",
    ),
    (
        "prices",
        "c",
        "Low_X,Low_ZZZ\n2024-02-30,1\n2024-1-3,1\n2024-01-03\n\n2024-01-03,-2,9\nx",
    ),
    ("prices", "d", "Date,High_AAA.IS\n2024-01-03,4\n2024-01-03,6"),
    ("prices", "e", None),
    ("prices", "f", ""),
    ("manual", "m", "Symbol;Period;Item;Amount\nOLD;2024/3;revenue;1"),
    (
        "manual",
        "m",
        '\ufeff SYMBOL; period;Item;Amount\r\n\r\n"A;""B";; x ;"1,2"\r\n \r\na;b;c',
    ),
    ("manual", "m", None),
    (
        "manual",
        "n",
        "a;b;c;1\n" + "symbol;period;item;amount\n" * 2 + '"";;;\na;b;c;"1',
    ),
    ("manual", "o", "symbol;period;item;amount\nGONE;2024/3;revenue;1"),
    ("manual", "o", "no header;b;c;1"),
    ("tickers", "t", '{"AAA.IS": 9, "AAA.IS": 1, "DDD.IS": 4, "Q\\"\\u00e7": -5}'),
    ("tickers", "t", ' {"DDD.IS":\n9223372036854775807, "": 0} '),
    ("tickers", "t", '{"EEE.IS": 5, "X": 9223372036854775808}'),
    ("tickers", "t", '{"EEE.IS": 5.0}'),
    ("tickers", "t", '{"EEE.IS": 5, "X": null}'),
    ("tickers", "t", '{"EEE.IS": "5"}'),
    ("tickers", "t", '{"EEE.IS": 5} trailing'),
    ("tickers", "t", '{"EEE.IS": 5,}'),
    ("tickers", "t", '[{"EEE.IS": 5}]'),
    ("tickers", "t", "{}"),
    ("tickers", "t", None),
    ("page", "p", "<table><tr><td>only</td></tr></table>"),
    (
        "page",
        "q",
        "<table></table><TABLE id=x><thead><tr><Th a='b'>A&nbsp;<b>B</b></th></TR></thead>"
        "<tr></tr><tr><td></td><td> &amp;lt;\n&lt;i&gt;&#39; </td></tr></table><table></table>",
    ),
    ("page", "r", None),
]


def generate_edge_case_tables(seed: int) -> dict[tables.TableSpec, list]:
    """Generate rows for every input table, guaranteeing only its declared keys and constraints."""
    rng = random.Random(seed)
    choice = rng.choice

    def add_row_ids(rows: list[tuple]) -> list[tuple]:
        return [(row_id, *row) for row_id, row in enumerate(rows, start=1)]

    def generate_price_values(*extra_values: float) -> tuple:
        quotes = (
            choice([None, 0.0, 10.0, 10.0, 10.0625, 12.5, 20.0, *extra_values])
            for _ in range(4)
        )
        volume = (
            None if rng.random() < 0.03 else choice([0, 1, 7, 3_000_000, 9_000_000])
        )
        return (
            *quotes,
            volume,
            choice([None, 0.0, 400.0, 640.0, 1234567.5, 1e9, 1e10, *extra_values]),
        )

    price_keys = [
        (company, date)
        for company in _PRICE_COMPANY_IDS
        for date in rng.sample(_DATES, 60)
    ]
    price_keys = [
        (company, date)
        for company, date in price_keys
        if company > 2 or date.year == 2024
    ]
    price_keys = [
        (company, date)
        for company, date in price_keys
        if company != 3 or date.month != 1
    ]
    price_keys = sorted(
        {
            *price_keys,
            *((company, date) for company in (4, 5) for date in _FEED_DATES[:3]),
        }
    )
    periods = [
        (year, month) for year in (2022, 2023, 2024, 2025) for month in (3, 6, 7, 9, 12)
    ]
    financial_rows = [
        (company, year, month, choice([None, *_DATES[::30]]))
        + tuple(
            choice([None, 0.0, -8.0, 16.0, 40.0, 64.0, 100.0])
            for _ in tables.FINANCIAL_MEASURES
        )
        for company in _PRICE_COMPANY_IDS[1:]
        for year, month in periods[: 20 - 2 * (company % 5)]
        if rng.random() < (0.1 if month == 7 else 0.85)
    ]
    dst_gap_ts = moment("2025-03-09 02:30:00")
    feed_values = [None, math.nan, math.inf, -30.0, -1.0, 0.0, 10.0, 10.0, 12.5]
    feed_fields = [*tables.FEED_FIELD_TO_COLUMN, "close", "Adj Close", None]
    item_names = [
        *(label.title().replace(" ", choice(" \u00a0")) for label in STANDARD_LABELS),
        "Other",
    ]

    def generate_cell_value(symbol: str | None, period: str) -> str | None:
        if (symbol, period) == ("DDD", "p2024_6"):
            return "-"
        return (
            choice(_CELL_VALUES) if rng.random() < 0.1 else str(4 * rng.randint(-5, 30))
        )

    line_items = [(symbol, name) for symbol in _SYMBOLS for name in [*item_names, None]]
    log_timestamps = [
        None,
        dst_gap_ts,
        moment("2025-01-31 00:00:00"),
        moment("1969-12-31 23:59:59.5"),
    ]
    return {
        tables.COMPANY: _COMPANY_ROWS,
        tables.PRICE: add_row_ids(
            [(*key, *generate_price_values()) for key in price_keys]
        ),
        tables.FINANCIAL: add_row_ids(financial_rows),
        tables.PORTFOLIO: add_row_ids(
            [
                (
                    choice([2, 3, 3, 3, 4, 99]),
                    choice(_DATES[::5]),
                    choice([1, 50]),
                    choice([0, 10.004, 15]),
                )
                for _ in range(120)
            ]
        ),
        tables.CHECKED_QUOTES: add_row_ids(
            [
                (
                    choice([None, 3, 4, 98]),
                    choice([None, *_DATES[::5]]),
                    *generate_price_values(math.nan, -1.0),
                )
                for _ in range(120)
            ]
        ),
        tables.APP_LOGS: add_row_ids(
            [
                (choice(log_timestamps), choice([None, "web", "Web"]), level, message)
                for level in ("INFO", "WARN", "ERROR", "warn", None)
                for message in _LOG_MESSAGES
            ]
        ),
        tables.PRICE_FEED: [
            (
                choice([1, 2, 3]),
                dst_gap_ts,
                choice([None, *_FEED_DATES]),
                choice(_TICKERS),
            )
            + (choice(feed_fields), choice(feed_values))
            for _ in range(1200)
        ],
        tables.MARKET_CAP_FEED: add_row_ids(
            [
                (
                    dst_gap_ts,
                    choice(_SYMBOLS),
                    choice([None, *_FEED_DATES]),
                    choice(feed_values),
                )
                for _ in range(120)
            ]
        ),
        statement_feed(*_PERIODS): [
            ("EEE", "Other", "1"),
            *(
                (
                    symbol,
                    name,
                    *(generate_cell_value(symbol, period) for period in _PERIODS),
                )
                for symbol, name in [*line_items, *rng.sample(line_items, 40)]
            ),
        ],
        tables.STATEMENT_LABELS: list(STANDARD_LABELS.items()),
        tables.MANUAL_ENTRIES: add_row_ids(
            [
                (
                    choice(
                        [None, None, None, 1, entry_id, entry_id - 1, entry_id + 1, 999]
                    ),
                    choice(_NAMES),
                )
                + (
                    choice(_SYMBOLS),
                    choice(_PERIOD_TEXTS),
                    choice(["revenue", "equity", "Equity", None]),
                )
                + (choice(_AMOUNTS), choice(_DATE_TEXTS))
                for entry_id in range(1, 400)
            ]
        ),
        tables.LANDED_FILES: add_row_ids(
            [(kind, name, dst_gap_ts, body) for kind, name, body in _LANDED_FILE_ROWS]
        ),
    }
