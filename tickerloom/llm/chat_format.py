"""Convert conversations into one training example per reply, using only built-in Spark functions."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.columns import ColumnOrName, as_column
from tickerloom.session import get_shuffle_partitions

# Output size is quadratic in a conversation's turn count, so long conversations are split into
# chunks of this many turns to limit task skew.
TURNS_PER_CHUNK = 32


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    Roles and texts are escaped: each backslash is doubled, and each control string (a marker or one
    of ``reserved``) gets a backslash after its first character. This prevents text from injecting
    a turn and keeps the formatting reversible.
    """

    turn_start: str = "<|turn|>"
    role_end: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "<unk>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        markers = (self.turn_start, self.role_end, self.turn_end)
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters and may hold no backslash"
            )
        suffixes = [marker[i:] for marker in markers for i in range(1, len(marker))]
        if any(
            suffix[: len(marker)] == marker[: len(suffix)]
            for suffix in suffixes
            for marker in markers
        ):
            raise ValueError("no marker may be able to start inside a marker")

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings, which never appear in escaped text."""
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: ColumnOrName) -> Column:
        """Escape the backslashes and control strings in ``text``."""
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return F.regexp_replace(as_column(text), "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: ColumnOrName) -> Column:
        """Restore the original text from the output of ``escape``."""
        return F.regexp_replace(as_column(text), r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: ColumnOrName) -> Column:
        """Parse formatted text into an array of structs with the unescaped ``role`` and ``text``."""
        start, separator, end = map(
            re.escape, (self.turn_start, self.role_end, self.turn_end)
        )
        pattern = F.lit(f"(?s){start}(.*?){separator}(.*?){end}")
        return F.zip_with(
            F.regexp_extract_all(formatted, pattern, 1),
            F.regexp_extract_all(formatted, pattern, 2),
            lambda role, text: F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trainable_role: str = "assistant",
    train_turn_end: bool = False,
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one example per reply, with all earlier turns as context and loss on that reply only.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are
    ordered by ``turn`` with nulls last, then by role and text. Duplicate rows count as separate
    turns, a null role or text is treated as empty, and rows with a null ``conv_id`` form one
    conversation. Empty input produces empty output. Nothing is truncated, so each conversation must
    fit in a single row, as its last example does.

    Args:
        train_turn_end: Include the reply's end marker in the loss mask.
        keep_unanswered: If a conversation does not end with a reply, emit the full conversation as
            an example with an empty loss mask, so that every turn appears in the output.

    Returns:
        ``conv_id``, the example's ``n_turns`` and ``text``, and the loss mask as the half-open
        range from ``loss_start`` to ``loss_end``, in zero-based code points.
    """
    options = template, trainable_role, train_turn_end, keep_unanswered
    return DataFrame.unionByName(*expand_replies_by_length(turns, *options))


def expand_replies_by_length(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trainable_role: str = "assistant",
    train_turn_end: bool = False,
    keep_unanswered: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the ``expand_replies`` examples separately for short and long conversations.

    Short conversations have up to ``TURNS_PER_CHUNK`` turns. Their examples stay partitioned by
    ``conv_id``, so grouping by it again needs no shuffle. Long ones are repartitioned by chunk.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    turn_struct = F.struct(
        F.isnull("turn").alias("last"), "turn", role.alias("role"), text.alias("text")
    )

    def render_turn(turn: Column) -> Column:
        header = F.concat(
            F.lit(template.turn_start),
            template.escape(turn["role"]),
            F.lit(template.role_end),
        )
        return F.struct(
            F.concat(
                header, template.escape(turn["text"]), F.lit(template.turn_end)
            ).alias("text"),
            F.length(header).alias("head_chars"),
            (turn["role"] == trainable_role).alias("is_reply"),
        )

    def build_examples(chunks: DataFrame) -> DataFrame:
        chunk_turns = F.slice("turns", F.col("first") + 1, TURNS_PER_CHUNK)
        n_turns = F.col("first") + F.col("place") + 1
        is_reply = F.col("turn.is_reply")
        text_length = F.length("text").cast("bigint")
        reply_start = text_length - F.length("turn.text") + F.col("turn.head_chars")
        reply_end = text_length - (0 if train_turn_end else len(template.turn_end))
        return (
            chunks.withColumn("turns", F.transform("turns", render_turn))
            .select("*", F.posexplode_outer(chunk_turns).alias("place", "turn"))
            .filter(
                is_reply | (F.lit(keep_unanswered) & (n_turns == F.col("all_turns")))
            )
            .withColumn("text", F.array_join(F.slice("turns", 1, n_turns)["text"], ""))
            .select(
                "conv_id",
                n_turns.cast("bigint").alias("n_turns"),
                "text",
                F.when(is_reply, reply_start)
                .otherwise(text_length)
                .alias("loss_start"),
                F.when(is_reply, reply_end).otherwise(text_length).alias("loss_end"),
            )
        )

    conversations = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn_struct)).alias("turns"),
        F.count("*").cast("int").alias("all_turns"),
    )
    is_short = F.col("all_turns") <= TURNS_PER_CHUNK
    short_conversations = conversations.filter(is_short).withColumn("first", F.lit(0))
    return build_examples(short_conversations), build_examples(
        _split_into_chunks(conversations.filter(~is_short))
    )


def _split_into_chunks(conversations: DataFrame) -> DataFrame:
    """Return one row per chunk, with its start index ``first`` and all ``turns`` up to its end."""
    chunk_starts = F.sequence(F.lit(0), F.col("all_turns") - 1, F.lit(TURNS_PER_CHUNK))
    return (
        conversations.withColumn("first", F.explode(chunk_starts))
        .withColumn("turns", F.slice("turns", 1, F.col("first") + TURNS_PER_CHUNK))
        .repartition(
            get_shuffle_partitions(conversations.sparkSession), "conv_id", "first"
        )
    )


def loss_masked_text() -> Column:
    """Return the substring of an example's text covered by its loss mask, still escaped."""
    start = F.col("loss_start")
    return F.substr("text", start + 1, F.col("loss_end") - start)
