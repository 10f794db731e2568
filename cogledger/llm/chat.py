"""Convert multi-party dialogues into chat training examples, one per participant's perspective."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cogledger.operators.sizing import (
    lookup,
    checkpoint_with_size,
    add_row_numbers,
    checkpoint_rows,
    repartition_fixed,
)


class ChatTemplate(NamedTuple):
    """The markup of a turn: ``{start}{header}{body}{text}{end}{between}``."""

    start: str = "<|im_start|>"
    body: str = "\n"
    end: str = "<|im_end|>"
    between: str = "\n"
    system_header: str = "system"
    assistant_header: str = "assistant"
    user_header: str = "user name="


def rotate_perspectives(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    system_role: str = "system",
    turns_per_part: int = 512,
) -> DataFrame:
    """Render each conversation once per participant, as the assistant with others as named users.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``; other columns
    are ignored. The result has ``conv_id``, ``speaker``, ``part``, the rendered ``text``,
    ``loss_mask`` (true for each of the speaker's turns), ``loss_spans`` (the ``[start, end)``
    character ranges of the speaker's texts, including end markers) and ``n_loss_chars``.
    Conversations longer than ``turns_per_part`` turns are split into consecutive parts, so no task
    has to hold a very large conversation in memory.

    Turns are ordered by ``turn`` (nulls last), then role and text. Duplicate rows are kept. Null
    text is treated as empty; other text is never truncated or escaped, and markup inside it does
    not affect the mask. A null role is rendered as the user ``unknown``. Neither a null role nor
    ``system_role`` gets a perspective, so a conversation with only those roles produces no rows, as
    does an empty input. Rows with a null ``conv_id`` form one conversation.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    turns = conversations.select(
        # Wrap the id in a struct to make the join key null-safe.
        F.struct("conv_id").alias("key"),
        F.struct(F.isnull("turn").alias("unplaced"), "turn", "role", text).alias(
            "said"
        ),
    )
    sorted_turns = F.sort_array(F.collect_list("said")).alias("turns")
    long_conversations = checkpoint_with_size(
        turns.groupBy("key").count().filter(F.col("count") > turns_per_part)
    )

    def join_long_conversations(how: str) -> DataFrame:
        return lookup(turns, long_conversations, ["key"], how, spread_by=["said"])

    speakers = F.filter(
        F.array_distinct("turns.role"), lambda role: role != system_role
    )
    views = (
        (join_long_conversations("left_anti") if long_conversations.count else turns)
        .groupBy("key")
        .agg(sorted_turns)
        .withColumns({"part": F.lit(0).cast("long"), "speaker": F.explode(speakers)})
    )
    if long_conversations.count:
        numbered = add_row_numbers(
            join_long_conversations("left_semi"), ["key"], ["said"], "number"
        )
        part = F.expr(f"number DIV {turns_per_part}").alias("part")
        parts = checkpoint_rows(
            repartition_fixed(
                numbered.groupBy("key", part).agg(sorted_turns), "key", "part"
            )
        )
        participants = numbered.select("key", F.col("said.role").alias("speaker"))
        participants = participants.filter(F.col("speaker") != system_role).distinct()
        views = views.unionByName(
            lookup(parts, participants, ["key"], spread_by=["part"])
        )
    return _render_views(views, template, system_role)


def _render_views(
    views: DataFrame, template: ChatTemplate, system_role: str
) -> DataFrame:
    def build_segment(turn: Column) -> Column:
        is_speaker = turn["role"].eqNullSafe(F.col("speaker"))
        name = F.translate(F.coalesce(turn["role"], F.lit("unknown")), "\r\n<>", "____")
        header = (
            F.when(is_speaker, template.assistant_header)
            .when(turn["role"] == system_role, template.system_header)
            .otherwise(F.concat(F.lit(template.user_header), name))
        )
        return F.struct(
            is_speaker.alias("own"),
            F.concat(F.lit(template.start), header, F.lit(template.body)).alias("head"),
            F.concat(turn["text"], F.lit(template.end)).alias("content"),
        )

    def add_span(spans: Column, segment: Column) -> Column:
        segment_offset = F.try_element_at(spans, F.lit(-1))["end"] + len(
            template.between
        )
        start = F.zeroifnull(segment_offset) + F.length(segment["head"])
        end = start + F.length(segment["content"])
        return F.concat(
            spans, F.array(F.struct(start.alias("start"), end.alias("end")))
        )

    def render_segment(segment: Column) -> Column:
        return F.concat(segment["head"], segment["content"], F.lit(template.between))

    spans = F.aggregate(
        "pieces", F.array().cast("array<struct<start:int,end:int>>"), add_span
    )
    rendered = views.withColumn("pieces", F.transform("turns", build_segment)).select(
        "key.conv_id",
        "speaker",
        "part",
        F.array_join(F.transform("pieces", render_segment), "").alias("text"),
        F.col("pieces.own").alias("loss_mask"),
        F.filter(spans, lambda _, i: F.col("pieces")[i]["own"]).alias("loss_spans"),
    )
    n_loss_chars = F.aggregate(
        "loss_spans", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return rendered.withColumn("n_loss_chars", n_loss_chars)
