"""Match free-text company names to registered companies."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.categories import (
    first_matching_phrase,
    first_matching_condition,
    recode,
)
from tickerloom.functions.text import strip_annotations, strip_suffix
from tickerloom.operators.changes import update_columns
from tickerloom.operators.joins import salted_join
from tickerloom.operators.reshape import explode_with_position

# Legal suffix of a joint-stock company, usually omitted in free text.
LEGAL_FORM_SUFFIX = " A.Ş."


def match_names(
    texts_df: DataFrame,
    company_df: DataFrame,
    id_col: str,
    text_col: str,
    aliases: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return each text's ``cleaned`` form, matching ``company_id`` and ``matched_by`` rule.

    Rules in priority order: the leftmost word that is a ticker (``ticker``), a company name without
    its legal suffix that equals the first two words (``two_words``), then one that equals the first
    word (``one_word``). Duplicate company names resolve to the smallest id. All rules use an
    equi-join, which avoids a cross join of texts and companies.

    ``aliases`` is a small, manually maintained phrase-to-id mapping for nicknames and former names.
    It overrides the rules above, using the first alias whose phrase occurs in the text.
    """
    short_name = strip_suffix(strip_annotations("company_name"), LEGAL_FORM_SUFFIX)
    names_df = company_df.groupBy(F.nullif(short_name, F.lit("")).alias("key")).agg(
        F.min("company_id").alias("company_id"), F.lit(False).alias("is_ticker")
    )
    tickers_df = company_df.selectExpr(
        "ticker AS key", "company_id", "true AS is_ticker"
    )

    # Candidate join keys in priority order: each word as a ticker, first two words, first word.
    cleaned_df = texts_df.select(id_col, strip_annotations(text_col).alias("cleaned"))
    tokenized_df = cleaned_df.withColumn("words", F.split("cleaned", " "))
    first_word = F.get("words", 0)
    second_word = F.get("words", 1)
    candidate_keys = F.concat(
        "words", F.array(F.concat(first_word, F.lit(" "), second_word), first_word)
    )
    candidates_df = (
        explode_with_position(tokenized_df, candidate_keys, "rank", "key")
        .filter(F.col("key").isNotNull())
        .select(id_col, "key", (F.col("rank") - F.array_size("words")).alias("rank"))
        .withColumn("is_ticker", F.col("rank") <= 0)
    )
    best_match_df = (
        salted_join(
            candidates_df,
            tickers_df.unionByName(names_df),
            ["is_ticker", "key"],
            "inner",
        )
        .groupBy(id_col)
        .agg(
            F.min_by("company_id", "rank").alias("company_id"),
            F.min("rank").alias("rank"),
        )
    )
    rank = F.col("rank")
    match_rule = first_matching_condition(
        {"ticker": rank <= 0, "two_words": rank == 1, "one_word": rank == 2}
    )
    matched_df = (
        cleaned_df.join(best_match_df, id_col, "left")
        .withColumn("matched_by", match_rule)
        .drop("rank")
    )
    if not aliases:
        return matched_df
    alias_company_id = recode(first_matching_phrase("cleaned", aliases), aliases)
    overrides = {"company_id": alias_company_id, "matched_by": F.lit("alias")}
    return update_columns(matched_df, overrides, where=alias_company_id.isNotNull())
