"""Chat formatting by perspective rotation: render a conversation with each participant as the assistant.

A multi-party conversation produces one training example per participant. That speaker's turns get
the assistant role and are included in the loss mask; the other speakers become named users, and
system turns keep their role.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode_outer,
    floor,
    length,
    lit,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from phraseloom.functions.columns import with_pushdown_barrier
from phraseloom.llm.expressions import prefix_scan, text_or_empty
from phraseloom.operators.joins import lookup_join, materialize_lookup
from phraseloom.operators.ordering import add_exclusive_running_sum

SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"
TURNS_PER_PART = 128
_TURN_ORDER = ("is_unnumbered", "turn", "speaker", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters for rendering chat messages. Defaults to ChatML.

    A rendered message consists of ``begin``, the role, `` name=`` and the name if present, a newline,
    the content, ``end`` and a trailing newline.
    """

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def render(self, message: Column) -> Column:
        """Render a ``(role, name, content)`` message as text."""
        header = concat_ws(" name=", message["role"], message["name"])
        return concat(
            lit(self.begin), header, lit("\n"), message["content"], lit(f"{self.end}\n")
        )

    def defused(self, text: Column) -> Column:
        """Escape delimiters by inserting a space after their first character, to prevent turn injection."""
        return regexp_replace(
            text, f"(?s)(?={re.escape(self.begin)}|{re.escape(self.end)}).", "$0 "
        )


def rotate_perspectives(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render ``turns`` (conv_id, turn, role, text), where ``role`` is the speaker, once per participant.

    Conversations longer than ``turns_per_part`` turns are split into parts to bound row and task size.
    Returns one row per ``conv_id``, ``part`` and ``perspective`` (a speaker in that part), with ``messages``
    (role, name, content), the rendered ``text`` and the loss mask ``loss_spans``. Each span is a half-open
    ``(start, end)`` range in code points that covers an assistant message's content and end delimiter.

    Turns are ordered by turn number (nulls last), then by speaker and text. Duplicate rows are removed.
    A null speaker becomes ``unknown`` and null text becomes an empty string. Rows with a null ``conv_id``
    are dropped. A part with only system turns produces one row with a null perspective and no spans.
    """
    parts = (
        _assign_parts(_normalise_turns(turns), turns_per_part)
        .groupBy("conv_id", "part")
        .agg(sort_array(collect_set(struct(*_TURN_ORDER))).alias("turns"))
    )

    def to_message(turn: Column) -> Column:
        speaker = turn["speaker"]
        role = (
            when(speaker == SYSTEM, SYSTEM)
            .when(speaker == col("perspective"), "assistant")
            .otherwise("user")
        )
        name = when(
            role == "user", regexp_replace(template.defused(speaker), r"\s", "_")
        )
        return struct(
            role.alias("role"),
            name.alias("name"),
            template.defused(turn["text"]).alias("content"),
        )

    def to_loss_span(message: Column, end_offset: Column) -> Column:
        end = end_offset - len("\n")
        start = end - len(template.end) - length(message["content"])
        return when(
            message["role"] == "assistant",
            struct(start.alias("start"), end.alias("end")),
        )

    end_offsets = prefix_scan(transform("rendered", length))
    return (
        parts.withColumn(
            "perspective",
            explode_outer(array_remove(array_distinct("turns.speaker"), SYSTEM)),
        )
        .withColumn("messages", with_pushdown_barrier(transform("turns", to_message)))
        .withColumn("rendered", transform("messages", template.render))
        .select(
            "conv_id",
            "part",
            "perspective",
            "messages",
            array_join("rendered", "").alias("text"),
            array_compact(zip_with("messages", end_offsets, to_loss_span)).alias(
                "loss_spans"
            ),
        )
    )


def _normalise_turns(turns: DataFrame) -> DataFrame:
    return turns.where(col("conv_id").isNotNull()).select(
        "conv_id",
        col("turn").isNull().alias("is_unnumbered"),
        "turn",
        coalesce("role", lit(UNKNOWN_SPEAKER)).alias("speaker"),
        text_or_empty("text").alias("text"),
    )


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add a ``part`` column. Only long conversations need row numbers, which come from a distributed running sum."""
    long_conv_ids = materialize_lookup(
        turns.groupBy("conv_id")
        .count()
        .where(col("count") > turns_per_part)
        .select("conv_id")
    )
    short_conv_turns = lookup_join(
        turns, long_conv_ids, ["conv_id"], "left_anti"
    ).withColumn("part", lit(0).cast("bigint"))
    long_conv_turns = lookup_join(
        turns, long_conv_ids, ["conv_id"], "left_semi"
    ).distinct()
    numbered_turns = add_exclusive_running_sum(
        long_conv_turns, "number", lit(1), ["conv_id"], _TURN_ORDER
    )
    return short_conv_turns.union(
        numbered_turns.select(*turns.columns, floor(col("number") / turns_per_part))
    )
