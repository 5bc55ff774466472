"""Render multi-party dialogues as training text, once from each participant's perspective.

Only DataFrame functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode_outer,
    floor,
    length,
    lit,
    nullif,
    regexp_replace,
    replace,
    sort_array,
    struct,
    when,
)

from tapetalk.operators.joins import join_lookup
from tapetalk.operators.ordered import assign_range_ids, with_running_sum
from tapetalk.stores.scratch import stored

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Special tokens and role headers used to format a turn as ``<start><header>\\n<text><end>\\n``."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    assistant: str = "assistant"
    named_user: str = "user name="


def render_speaker_perspectives(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_chars: int | None = None,
) -> DataFrame:
    """Render each conversation once per participant, with that speaker as the assistant.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (the speaker's name) and ``text``. The other
    participants become named users. The ``system`` role is unchanged and never becomes the assistant.

    Returns ``conv_id``, ``part``, ``speaker``, ``n_turns``, the rendered ``text``, and the loss ``mask``:
    the spans of the speaker's own text and end tokens, as zero-based, end-exclusive code point offsets.

    By default, a conversation of any length is rendered in full as part 0. A conversation with only
    system turns is returned once, with a null speaker.

    Pass ``part_chars`` for shorter training examples. Conversations are then split at turn boundaries
    roughly every ``part_chars`` characters, and each part is rendered as a separate conversation. If the
    first turn is a system turn, it is repeated at the start of every part and counted in ``n_turns``.

    Turns are ordered by turn number (nulls last), then role, then text. Duplicate rows are dropped.
    A null role becomes the speaker ``unknown``, null text is treated as empty, and rows with a null
    id form one conversation. Special tokens inside a text or name are escaped by inserting a space.
    Other columns are ignored, and empty input returns no rows.
    """
    normalized_turns = turns.select(
        "conv_id",
        "turn",
        coalesce("role", lit(UNKNOWN_SPEAKER)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    if part_chars is None:
        parts = (
            normalized_turns.repartition("conv_id")
            .distinct()
            .withColumn("part", lit(0).cast("bigint"))
        )
    else:
        overhead_chars = len(template.start + template.named_user + template.end) + 2
        parts = _split_conversations(
            normalized_turns,
            length("text") + length("role") + overhead_chars,
            part_chars,
        )

    part_window = Window.partitionBy("conv_id", "part")
    speakers = collect_set(nullif(col("role"), lit(SYSTEM))).over(part_window)
    perspectives = parts.withColumn("speakers", speakers).withColumn(
        "speaker", explode_outer("speakers")
    )

    is_assistant_turn = col("role") == col("speaker")
    user_name = _sanitize_special_tokens(regexp_replace("role", r"\s", "_"), template)
    header = (
        when(col("role") == SYSTEM, SYSTEM)
        .when(is_assistant_turn, template.assistant)
        .otherwise(concat(lit(template.named_user), user_name))
    )
    rendered = perspectives.withColumns(
        {
            "head": concat(lit(template.start), header, lit("\n")),
            "body": concat(
                _sanitize_special_tokens(col("text"), template), lit(template.end)
            ),
        }
    )
    cumulative_window = Window.partitionBy("conv_id", "part", "speaker").orderBy(
        *_turn_sort_keys()
    )
    end_offset = F.sum(length("head") + length("body") + 1).over(cumulative_window) - 1
    span = struct((col("end") - length("body")).alias("start"), "end")
    sorted_turns = sort_array(
        collect_list(struct("end", concat("head", "body", lit("\n")).alias("piece")))
    )
    return (
        rendered.withColumn("end", end_offset)
        .groupBy("conv_id", "part", "speaker")
        .agg(
            count("*").alias("n_turns"),
            array_join(sorted_turns["piece"], "").alias("text"),
            sort_array(collect_list(when(is_assistant_turn, span))).alias("mask"),
        )
    )


def _split_conversations(
    turns: DataFrame, turn_chars: Column, part_chars: int
) -> DataFrame:
    """Assign a ``part`` to each distinct turn, and repartition by conversation and part.

    Only long conversations need a distributed running sum. The text of all others is shuffled once.
    """
    keyed_turns = turns.withColumn("key", struct("conv_id"))
    conversation_sizes = keyed_turns.groupBy("key").agg(F.sum(turn_chars).alias("size"))
    long_keys = stored(
        conversation_sizes.filter(col("size") > part_chars).select("key")
    )
    short_convs, long_convs = (
        join_lookup(keyed_turns, long_keys, ["key"], join_type, spread_by="turn").drop(
            "key"
        )
        for join_type in ("left_anti", "left_semi")
    )
    turns_with_offsets = with_running_sum(
        assign_range_ids(long_convs.distinct(), ["conv_id"], _turn_sort_keys()),
        ["conv_id"],
        _turn_sort_keys(),
        turn_chars,
        "reach",
    )
    start_offset = col("reach") - turn_chars
    split_turns = stored(
        turns_with_offsets.select(
            *turns.columns,
            floor(start_offset / part_chars).alias("part"),
            (start_offset == 0).alias("opens"),
        )
    )
    parts = (
        split_turns.drop("opens")
        .unionByName(_repeat_system_turns(split_turns))
        .union(short_convs.withColumn("part", lit(0)))
    )
    return parts.repartition("conv_id", "part").distinct()


def _repeat_system_turns(split_turns: DataFrame) -> DataFrame:
    """Return a copy of each conversation's leading system turn for every part after the first."""
    join_key = struct("conv_id").alias("key")
    system_turns = (
        split_turns.filter(col("opens") & (col("role") == SYSTEM))
        .drop("part", "opens")
        .select(join_key, "*")
    )
    later_parts = split_turns.filter("part > 0").select(join_key, "part").distinct()
    return join_lookup(
        later_parts, stored(system_turns), ["key"], spread_by="part"
    ).drop("key")


def _turn_sort_keys() -> list[Column | str]:
    return [col("turn").asc_nulls_last(), "role", "text"]


def _sanitize_special_tokens(text: Column, template: ChatTemplate) -> Column:
    for token in filter(None, (template.start, template.end)):
        text = replace(text, lit(token), lit(f"{token[0]} {token[1:]}"))
    return text
