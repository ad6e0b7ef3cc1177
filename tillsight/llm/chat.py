"""Build training text from chat logs: replay each conversation's events into final messages, then render them.

An event has a ``conv_id``, a ``seq`` that orders events within the conversation, the ``turn`` and ``message_id`` of
the message it applies to, a ``kind``, a ``role`` and a ``text``. The supported kinds are:

- ``message`` creates a message with its role and any initial text;
- ``delta`` appends streamed text;
- ``edit`` replaces the text;
- ``regenerate`` resets the text and invalidates later turns that were based on the previous version;
- ``delete`` removes the message, unless a later non-delta event restores it.

Conversations are partitioned into parts of ``TURNS_PER_PART`` turns, so long ones are distributed across tasks.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_max,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    floor,
    greatest,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

MESSAGE, DELTA, EDIT, REGENERATE, DELETE = KINDS = (
    "message",
    "delta",
    "edit",
    "regenerate",
    "delete",
)
TURNS_PER_PART = 64

_LAST_PART = 2**62
_PART_KEY = ["conversation", "part"]
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, the role, ``role_end``, the text and ``turn_end``.

    Within roles and texts, these markers and the ``reserved`` tokens of other templates are escaped by inserting a
    backslash after their first character, and backslashes are doubled. This prevents message content from injecting
    a turn and guarantees that it can be parsed back losslessly.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<|endoftext|>",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )

    def __post_init__(self) -> None:
        markers = (self.turn_start, self.role_end, self.turn_end)
        if any(len(token) < 2 or "\\" in token for token in (*markers, *self.reserved)):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        suffixes = [marker[i:] for marker in markers for i in range(len(marker))]
        if (
            sum(
                suffix.startswith(marker) or marker.startswith(suffix)
                for suffix in suffixes
                for marker in markers
            )
            > 3
        ):
            raise ValueError("the markers must not overlap themselves or each other")

    def escape(self, text: Column) -> Column:
        control_tokens = (self.turn_start, self.role_end, self.turn_end, *self.reserved)
        token_pattern = "|".join(
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in control_tokens
        )
        return regexp_replace(text, rf"\\|{token_pattern}", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse rendered text into an array of ``role, text`` structs, one per turn."""

        def parse_turn(rendered: Column) -> Column:
            fields = split(
                substring_index(rendered, self.turn_end, 1), re.escape(self.role_end)
            )
            return struct(
                self.unescape(fields[0]).alias("role"),
                self.unescape(fields[1]).alias("text"),
            )

        return transform(
            array_remove(split(formatted, re.escape(self.turn_start)), ""), parse_turn
        )

    def loss_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped, concatenated text covered by the loss mask."""
        segments = transform(
            loss_spans,
            lambda span: self.unescape(substr(formatted, span.start + 1, span.length)),
        )
        return array_join(segments, "")


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: tuple[str, ...] = ("assistant",),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render chats into one row per ``conv_id`` and ``part``, with ``n_turns``, ``formatted`` and ``loss_spans``.

    Concatenating the parts in ascending order gives the full conversation. Each loss span holds the zero-based
    ``start`` and the ``length``, in code points, of the text of one message whose role is in ``trained_roles``.

    Messages are ordered by turn, with nulls last and ties broken by role and text. A null role or text is treated
    as empty. Duplicate events are deduplicated, a null ``seq`` sorts first, and ties on ``seq`` follow the order of
    ``KINDS``. Events of unknown kinds are ignored. Events with a null ``conv_id`` form a single conversation, and a
    conversation with no remaining messages produces no rows. Extra columns are ignored.
    """
    messages = _resolve_messages(events, part_turns)
    header = concat(
        lit(template.turn_start), template.escape(col("role")), lit(template.role_end)
    )
    escaped = messages.withColumns(
        {"opening": header, "body": template.escape(col("text"))}
    )
    rendered = concat("opening", "body", lit(template.turn_end))
    offset_window = (
        Window.partitionBy(*_PART_KEY)
        .orderBy("turn", "role", "text")
        .rowsBetween(*_PRECEDING_ROWS)
    )
    with_offsets = escaped.withColumn(
        "offset", zeroifnull(F.sum(length(rendered)).over(offset_window)).cast("int")
    )

    span = struct(
        (col("offset") + length("opening")).alias("start"),
        length("body").alias("length"),
    )
    parts = with_offsets.groupBy(*_PART_KEY).agg(
        count("*").alias("n_turns"),
        sort_array(collect_list(struct("offset", rendered.alias("text")))).alias(
            "turns"
        ),
        sort_array(collect_list(when(col("role").isin(*trained_roles), span))).alias(
            "loss_spans"
        ),
    )
    formatted = array_join("turns.text", "").alias("formatted")
    return parts.select(
        "conversation.conv_id", "part", "n_turns", formatted, "loss_spans"
    )


def reconstruct_messages(
    events: DataFrame, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Return the messages that :func:`format_chats` renders, as ``conv_id, turn, message_id, role, text``."""
    return _resolve_messages(events, part_turns).select(
        "conversation.conv_id", "turn", "message_id", "role", "text"
    )


def _resolve_messages(events: DataFrame, part_turns: int) -> DataFrame:
    """Replay events into the final state of each message.

    Text is shuffled only once, by conversation and part; all later steps reuse that partitioning.
    """
    event_log = events.filter(col("kind").isin(*KINDS)).select(
        struct("conv_id").alias("conversation"),
        coalesce(floor(col("turn") / part_turns), lit(_LAST_PART)).alias("part"),
        "turn",
        "message_id",
        "seq",
        "kind",
        "role",
        coalesce("text", lit("")).alias("text"),
    )
    last_regen_seq = F.max(when(col("kind") == REGENERATE, col("seq")))
    event = struct(
        "seq", array_position(lit(list(KINDS)), col("kind")), "kind", "role", "text"
    )
    histories = (
        event_log.repartition(*_PART_KEY)
        .groupBy(*_PART_KEY, "turn", "message_id")
        .agg(
            sort_array(collect_set(event)).alias("history"),
            last_regen_seq.alias("regenerated"),
            F.max(when(col("kind").isin(MESSAGE, REGENERATE), col("seq"))).alias(
                "opened"
            ),
            F.min("seq").alias("first_seen"),
        )
    )

    # A message is stale if an earlier turn, in this or a previous part, was regenerated after the message was created.
    prior_regen = F.max("regenerated").over(
        Window.partitionBy("conversation").orderBy("part").rowsBetween(*_PRECEDING_ROWS)
    )
    part_cutoffs = (
        event_log.groupBy(*_PART_KEY)
        .agg(last_regen_seq.alias("regenerated"))
        .select(*_PART_KEY, prior_regen.alias("carried"))
    )
    prior_turns_window = (
        Window.partitionBy(*_PART_KEY)
        .orderBy(zeroifnull("turn"))
        .rangeBetween(*_PRECEDING_ROWS)
    )
    local_regen = F.max("regenerated").over(prior_turns_window)
    with_cutoff = histories.join(part_cutoffs, _PART_KEY).withColumn(
        "rewound", greatest("carried", local_regen)
    )
    active = with_cutoff.filter(
        coalesce(col("rewound") <= coalesce("opened", "first_seen"), lit(True))
    )

    # The last non-delta event sets the base text, and subsequent deltas are appended to it.
    reset_positions = transform(
        "history", lambda event, i: when(event.kind != DELTA, i + 1).otherwise(1)
    )
    resolved = active.withColumn(
        "tail", F.slice("history", array_max(reset_positions), size("history"))
    )
    role = coalesce(try_element_at(array_compact("history.role"), lit(-1)), lit(""))
    return resolved.filter(col("tail")[0].kind != DELETE).select(
        *_PART_KEY,
        "turn",
        "message_id",
        role.alias("role"),
        array_join("tail.text", "").alias("text"),
    )
