"""Synthetic texts and DataFrames for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import create_df

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "tu", "ne", "sa", "ri", "po", "ha", "wi"),
    "bb": ("sch", "ung", "ber", "ach", "ein", "tz", "gö", "pf", "lich", "dü"),
    "cc": ("до", "ра", "ни", "ко", "ве", "ст", "мы", "лю", "че", "бы"),
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "\0",
    "12 + 34 !",
    "😀️",
    "É",
    "a" * 70_000,
    "İß ǅ ſK",
)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score",
    "row",
    "label",
    "words",
    "tokens",
    "place",
    "group",
    "length",
    "set",
    "found",
)


def words(rng: random.Random, count: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_prose(rng: random.Random, count: int, language: str = "aa") -> str:
    """Generate roughly ``count`` words, grouped into sentences and lines."""
    sentences = (
        " ".join(words(rng, rng.randint(4, 12), language))
        for _ in range(count // 8 + 1)
    )
    return "".join(
        f"{sentence.capitalize()}.{rng.choice('  ' + chr(10))}"
        for sentence in sentences
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with zero-based IDs and extra columns with conflicting names."""
    return with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", enumerate(texts))
    )


def evaluate_on_texts(
    spark: SparkSession, expression: Column, texts: Sequence[str | None]
) -> list:
    """Evaluate an expression over the ``text`` column and return the values in input order."""
    rows = documents(spark, texts).coalesce(2).select("doc_id", expression).collect()
    return [value for _, value in sorted(rows, key=lambda row: row.doc_id)]
