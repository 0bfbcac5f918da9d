"""Convert multi-party dialogues into chat training examples, one from each participant's perspective."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    expr,
    isnull,
    length,
    lit,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tablewright.operators.joins import skew_join
from tablewright.operators.ordering import add_row_number
from tablewright.sources.scratch import stored

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"
MAX_TURNS = 1_024


@dataclass(frozen=True)
class ChatTemplate:
    """ChatML message format: ``start``, role and optional name, newline, content, ``end``, newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def defuse(self, text: Column) -> Column:
        """Escape special tokens in the text by inserting a space, so that content cannot inject a forged turn."""
        for token in (self.start, self.end):
            text = replace(text, lit(token), lit(f"{token[:1]} {token[1:]}"))
        return text

    def message(self, turn: Column, assistant: Column) -> Column:
        """Render a turn's ``head`` and ``body`` from ``assistant``'s perspective; ``trained`` is its loss mask."""
        is_assistant = turn["speaker"].eqNullSafe(assistant)
        name = regexp_replace(self.defuse(turn["speaker"]), r"\s", "_")
        role = when(is_assistant, "assistant").when(turn["speaker"] == SYSTEM, SYSTEM)
        header = concat(
            lit(self.start), role.otherwise(concat(lit("user name="), name)), lit("\n")
        )
        body = concat(self.defuse(turn["content"]), lit(self.end))
        return struct(
            header.alias("head"), body.alias("body"), is_assistant.alias("trained")
        )


def render_per_speaker(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = MAX_TURNS,
    conversation: str = "conv_id",
    order: str = "turn",
    speaker: str = "role",
    text: str = "text",
) -> DataFrame:
    """Render each dialogue once per participant, with that participant as the assistant and the others as named users.

    Output rows have ``conv_id``, ``part``, ``assistant``, the rendered ``text``, a ``turn_mask`` that is true for the
    assistant's turns, and ``loss_spans``: the offsets of those turns' content and end tokens in ``text``, in code
    points (0-based, end-exclusive). ``system`` is not a participant and keeps its role; a system-only dialogue
    produces one row with a null assistant and no spans.

    A dialogue longer than ``max_turns`` is split into parts numbered from 0, each rendered for the participants who
    speak in it. This bounds the number of turns collected per group without dropping any.

    Turns are sorted by ``order``, nulls last, then by speaker and text. Duplicate rows remain separate turns. Null
    text is treated as empty, a null speaker becomes ``unknown``, and rows with a null conversation form one dialogue.
    """
    turn = struct(
        isnull(order).alias("unordered"),
        col(order).alias("order"),
        coalesce(speaker, lit(UNKNOWN_SPEAKER)).alias("speaker"),
        coalesce(text, lit("")).alias("content"),
    )
    parts_df = _split_long_dialogues(
        turns.select(col(conversation).alias("conv_id"), turn.alias("turn")), max_turns
    )
    dialogues_df = parts_df.groupBy("conv_id", "part").agg(
        sort_array(collect_list("turn")).alias("turns")
    )
    participants = array_remove(array_distinct(col("turns")["speaker"]), SYSTEM)
    examples_df = dialogues_df.withColumn(
        "assistant", explode_outer(participants)
    ).withColumn(
        "messages", transform("turns", lambda x: template.message(x, col("assistant")))
    )
    rendered = transform(
        "messages", lambda message: concat(message["head"], message["body"], lit("\n"))
    )
    return examples_df.select(
        "conv_id",
        "part",
        "assistant",
        array_join(rendered, "").alias("text"),
        col("messages")["trained"].alias("turn_mask"),
        _compute_loss_spans(col("messages")).alias("loss_spans"),
    )


def _split_long_dialogues(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add the ``part`` column. Only dialogues over ``max_turns`` get row numbers, using a distributed sort."""
    keyed_df = turns.withColumn("key", xxhash64("conv_id"))
    long_keys = stored(
        keyed_df.groupBy("key").count().filter(col("count") > max_turns).select("key"),
        "long-dialogues",
    )
    if long_keys.isEmpty():
        return turns.withColumn("part", lit(0).cast("long"))
    short_df, long_df = (
        skew_join(keyed_df, long_keys, ["key"], how).drop("key")
        for how in ("left_anti", "left_semi")
    )
    numbered_df = add_row_number(long_df, ["turn"], by=["conv_id"]).unionByName(
        short_df.withColumn("position", lit(1))
    )
    return numbered_df.select(
        "conv_id", "turn", expr(f"(position - 1) DIV {max_turns}").alias("part")
    )


def _compute_loss_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["length"] + length(message["head"])
        end = start + length(message["body"])
        with_span = concat(
            acc["spans"], array(struct(start.alias("start"), end.alias("end")))
        )
        spans = when(message["trained"], with_span).otherwise(acc["spans"])
        return struct((end + 1).alias("length"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    return aggregate(
        messages,
        struct(lit(0).alias("length"), empty_spans.alias("spans")),
        accumulate_spans,
    )["spans"]
