"""Fuzz the text parsers against Python reference implementations on corrupted synthetic text."""

from __future__ import annotations

import datetime
import json
import math
import random
import re

from tests.builders import evaluate_expression, create_df
from tests.comparison import assert_rows_equal
from tickerloom.functions.dates import parse_mixed_date
from tickerloom.functions.numbers import parse_decimal
from tickerloom.functions.text import strip_annotations
from tickerloom.sources.manual_files import parse_figure_lines
from tickerloom.sources.ticker_maps import parse_ticker_mappings, find_unreadable_maps
from tickerloom.tables import LANDED_FILES


def generate_corrupted_texts(originals, noise_chars, count=4000):
    """Return copies of the originals with up to three characters inserted, replaced or deleted."""
    rng = random.Random(0)
    texts = []
    for _ in range(count):
        chars = list(rng.choice(originals))
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(chars))
            chars[pos : pos + rng.randint(0, 1)] = rng.choice([*noise_chars, ""])
        texts.append("".join(chars))
    return texts


def check(spark, expression, reference_fn, texts):
    actual = evaluate_expression(spark, expression, "string", texts)
    assert dict(zip(texts, actual)) == {text: reference_fn(text) for text in texts}


def test_parse_decimal_matches_reference(spark):
    def reference_parse_decimal(text):
        try:
            number = float(text)
        except ValueError:
            return None
        return (
            number
            if set(text) <= set("0123456789+-.eE ") and math.isfinite(number)
            else None
        )

    texts = generate_corrupted_texts(
        ["12", "-0.5", " 1.5e+3 ", "7E300"], "09+-.eE dfx_,\t\n٣"
    )
    check(spark, parse_decimal("x"), reference_parse_decimal, texts)


def test_parse_mixed_date_matches_reference(spark):
    formats_by_pattern = {
        r"\d{4}-\d\d-\d\d": ["%Y-%m-%d"],
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d": ["%Y-%m-%d %H:%M:%S"],
        r"\d\d?[/-]\d\d?[/-]\d{4}": ["%d/%m/%Y", "%d-%m-%Y"],
        r"\d\d?\.\d\d?\.\d\d": ["%d.%m.%y"],
        r"\d\d? \w+ \d{4}": ["%d %b %Y", "%d %B %Y"],
        r"\w+ \d\d?, \d{4}": ["%b %d, %Y", "%B %d, %Y"],
    }

    def reference_parse_date(text):
        text = text.strip(" ")
        for pattern, formats in formats_by_pattern.items():
            for fmt in formats if re.fullmatch(pattern, text, re.ASCII) else []:
                try:
                    return datetime.datetime.strptime(text, fmt).date()
                except ValueError:
                    continue
        return None

    originals = [
        "2024-02-29",
        "2000-05-16 23:59:59",
        "31/5/2024",
        "1-12-2024",
        "16.5.69",
    ]
    originals += ["30 June 2024", "Mar 1, 2024"]
    check(
        spark,
        parse_mixed_date("x"),
        reference_parse_date,
        generate_corrupted_texts(originals, "012369-/.:, eyT\n$\\"),
    )


def test_strip_annotations_matches_reference(spark):
    def reference_strip_annotations(text):
        stripped, pos = "", 0
        while pos < len(text):
            end = (
                text.find({"(": ")", "[": "]"}[text[pos]], pos)
                if text[pos] in "(["
                else -1
            )
            stripped += text[pos] if end < 0 else ""
            pos = max(pos, end) + 1
        return " ".join(stripped.replace("*", "").split())

    texts = generate_corrupted_texts(
        ["Alfa (a) Gıda[1]", "A* [b (c] d) 😀"], "()[]* \t\n\xa0x"
    )
    check(spark, strip_annotations("x"), reference_strip_annotations, texts)


def parse_manual_line(line):
    """Split a semicolon-delimited line into fields, or return None if its quoting is malformed."""
    tokens = [""]
    for char in line:
        if char == ";" and tokens[-1].count('"') % 2 == 0:
            tokens.append("")
        else:
            tokens[-1] += char
    fields = []
    for token in tokens:
        is_quoted = len(token) > 1 and token[0] == token[-1] == '"'
        if '"' in (token[1:-1].replace('""', "") if is_quoted else token):
            return None
        fields.append(token[1:-1].replace('""', '"') if is_quoted else token)
    return fields


def test_parse_figure_lines_matches_reference(spark):
    lines = generate_corrupted_texts(
        ["A;2024/3;equity;1", '"A;😀";"";" ""x""";"1,200"'], '";" x\\'
    )
    expected = []
    for line_no, line in enumerate(lines, start=2):
        fields = parse_manual_line(line) or []
        values = (
            [field or None for field in fields[:3]] if len(fields) == 4 else [None] * 3
        )
        expected.append((line_no, len(fields) == 4, *values))
    body = "\r\n".join(["Symbol;Period;Item;Amount", *lines])
    parsed_df = parse_figure_lines(
        create_df(spark, LANDED_FILES, [(1, "manual", "name", None, body)])
    )
    assert_rows_equal(
        parsed_df.select("line_no", "accepted", "symbol", "period_text", "item"),
        expected,
    )


def test_ticker_map_parsing_matches_reference(spark):
    originals = [
        '{"A": 1, "B": -20}',
        '{"\\u00e7\\"": 0,\n"A": 9223372036854775807, "A": 3}',
    ]
    bodies = dict(
        enumerate(generate_corrupted_texts(originals, '{}[]":,.e-08 \t\\A😀'))
    )
    expected_mappings, expected_unreadable = {}, []
    for file_id, body in bodies.items():
        try:
            pairs = json.loads(body, object_pairs_hook=tuple)
        except ValueError:
            pairs = None
        if isinstance(pairs, tuple) and all(
            isinstance(value, int) and -(2**63) <= value < 2**63 for _, value in pairs
        ):
            expected_mappings |= {ticker: (value, file_id) for ticker, value in pairs}
        else:
            expected_unreadable.append((file_id,))
    rows = [
        (file_id, "tickers", "name", None, body) for file_id, body in bodies.items()
    ]
    files_df = create_df(spark, LANDED_FILES, rows)
    assert_rows_equal(
        find_unreadable_maps(files_df).select("file_id"), expected_unreadable
    )
    assert_rows_equal(
        parse_ticker_mappings(files_df),
        [(ticker, *ids) for ticker, ids in expected_mappings.items()],
    )
