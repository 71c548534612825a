"""Column functions for cleaning, searching and splitting strings."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerloom.functions.columns import ColumnOrName, as_column

NO_BREAK_SPACE = "\u00a0"


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Collapse each run of ASCII whitespace or no-break spaces to one space, then trim."""
    return F.trim(F.regexp_replace(text, rf"[\s{NO_BREAK_SPACE}]+", " "))


def strip_annotations(text: ColumnOrName) -> Column:
    """Remove notes in parentheses or square brackets and asterisks, then normalize whitespace."""
    return normalize_whitespace(
        F.regexp_replace(text, r"\([^)]*+\)|\[[^\]]*+\]|\*", "")
    )


def strip_suffix(text: ColumnOrName, suffix: str) -> Column:
    """Remove a trailing ``suffix``. Occurrences elsewhere in the string are preserved."""
    text = as_column(text)
    return F.when(
        text.endswith(suffix), F.left(text, F.length(text) - len(suffix))
    ).otherwise(text)


def text_before(text: ColumnOrName, separator: str) -> Column:
    """Return the substring before the first separator, or the whole string if there is none."""
    return F.substring_index(text, separator, 1)


def text_after(text: ColumnOrName, separator: str) -> Column:
    """Return the substring after the first separator, or null if there is none."""
    position = F.instr(text, separator)
    return F.when(position > 0, F.substr(text, position + len(separator)))


def ascii_upper(text: ColumnOrName) -> Column:
    """Convert ASCII letters to uppercase, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def ascii_lower(text: ColumnOrName) -> Column:
    """Convert ASCII letters to lowercase, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ascii_capitalize(text: ColumnOrName) -> Column:
    """Uppercase the first character and lowercase the rest. Only ASCII letters are affected."""
    return F.concat(
        ascii_upper(F.substring(text, 1, 1)), ascii_lower(F.substr(text, F.lit(2)))
    )


def like_ignoring_case(text: ColumnOrName, pattern: str) -> Column:
    """Apply a case-insensitive SQL LIKE. Unlike ``ilike``, only ASCII letters are case-folded."""
    return ascii_upper(text).like(pattern.encode().upper().decode())


def split_lines(text: ColumnOrName) -> Column:
    """Split text into lines on LF or CRLF, removing any leading byte-order mark."""
    return F.split(F.regexp_replace(text, "\\A\ufeff", ""), r"\r?\n")


def find_all(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Return an array of all non-overlapping matches in order, or one capture group of each."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def extract_fields(
    text: ColumnOrName, pattern: str, names: Sequence[str]
) -> dict[str, Column]:
    """Map ``names`` in order to the first match's capture groups, or to null if nothing matches."""
    return {
        name: F.get(find_all(text, pattern, group), 0)
        for group, name in enumerate(names, start=1)
    }


def match_position(text: ColumnOrName, pattern: str) -> Column:
    """Return the 1-based character position of the first match, or null if nothing matches.

    Avoids ``regexp_instr``, which counts characters outside the Basic Multilingual Plane, such as
    emoji, twice.
    """
    parts = F.split(text, pattern, 2)
    return F.when(F.array_size(parts) == 2, F.length(parts[0]) + 1)
