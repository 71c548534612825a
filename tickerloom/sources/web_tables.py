"""Parse HTML tables in landed web pages. Tables must not be nested or have unclosed elements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.text import NO_BREAK_SPACE, find_all, normalize_whitespace
from tickerloom.operators.reshape import explode_with_position
from tickerloom.sources.landed import filter_by_kind

# A quoted attribute value may contain a ">".
_TAG_SUFFIX_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>"""

# The ampersand comes last, so that "&amp;lt;" is decoded only once.
_HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&nbsp;": NO_BREAK_SPACE,
    "&amp;": "&",
}


def _find_elements(html: Column | str, tag: str) -> Column:
    return find_all(html, rf"(?is)<{tag}(?=[\s>]){_TAG_SUFFIX_PATTERN}.*?</{tag}\s*+>")


def _extract_visible_text(html: str) -> Column:
    text = F.regexp_replace(html, f"<[A-Za-z/!?]{_TAG_SUFFIX_PATTERN}", "")
    for entity, character in _HTML_ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return normalize_whitespace(text)


def extract_table_cells(files_df: DataFrame, table_no: int) -> DataFrame:
    """Extract the cells of each page's n-th table. Table, row and cell numbers are 1-based."""
    pages_df = filter_by_kind(files_df, "page")
    table_html = F.get(_find_elements("body", "table"), table_no - 1)
    rows_df = explode_with_position(
        pages_df, _find_elements(table_html, "tr"), "row_no", "row"
    )
    return explode_with_position(
        rows_df, _find_elements("row", "t[hd]"), "cell_no", "cell"
    ).select(
        "file_id",
        "row_no",
        "cell_no",
        F.col("cell").rlike(r"(?i)\A<th").alias("is_header"),
        _extract_visible_text("cell").alias("cell_text"),
    )
