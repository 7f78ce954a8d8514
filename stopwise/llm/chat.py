"""From the event log of a chat service to training texts with a loss mask. Only built-in functions run.

The log is partitioned once, by conversation and by stretch of turns, so that even a conversation with a
large share of all events is spread over many tasks. Folding and rendering reuse that partitioning.
"""

import re
from dataclasses import dataclass
from itertools import permutations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_max,
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    flatten,
    floor,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
)

# The kinds of events, in the order in which they apply if they have the same sequence number.
EVENT_KINDS = ["message", "edit", "regenerate", "delta", "delete"]

_PART_KEY = ["conv_id", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is `opening`, the role, `separator`, the text, `closing`.

    Inside roles and texts, `escape` is doubled, and put after the first character of these three and of
    the other `reserved` control strings. So none of them survives there, and the change can be undone.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self):
        controls = self.controls
        if len(self.escape) != 1 or any(
            len(one) < 2 or self.escape in one for one in controls
        ):
            raise ValueError(
                "the escape is one character, and control strings have two or more others"
            )
        overlap = any(
            a.endswith(b[:n])
            for a, b in product(controls, repeat=2)
            for n in range(1, len(b))
        )
        if overlap or any(a in b for a, b in permutations(controls, 2)):
            raise ValueError("control strings must not overlap or contain each other")

    @property
    def controls(self) -> list[str]:
        """All strings that have a meaning to the model."""
        return [self.opening, self.separator, self.closing, *self.reserved]

    def escaped(self, text: Column) -> Column:
        """The text without any control string."""
        text = replace(text, lit(self.escape), lit(2 * self.escape))
        for control in self.controls:
            text = replace(
                text, lit(control), lit(control[0] + self.escape + control[1:])
            )
        return text

    def unescaped(self, text: Column) -> Column:
        """The text from which `escaped` made this one."""
        return regexp_replace(text, f"(?s){re.escape(self.escape)}(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """The turns of a rendered text, as structs of the original role and text."""

        def turn(body: Column) -> Column:
            role = substring_index(body, self.separator, 1)
            text = substring_index(
                substring_index(body, self.separator, -1), self.closing, 1
            )
            return struct(
                self.unescaped(role).alias("role"), self.unescaped(text).alias("text")
            )

        bodies = F.filter(
            split(formatted, re.escape(self.opening)), lambda body: body != ""
        )
        return transform(bodies, turn)

    def masked_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """The original texts under a loss mask."""

        def text(span: Column) -> Column:
            return self.unescaped(
                substring(formatted, span["start"] + 1, span["end"] - span["start"])
            )

        return transform(loss_spans, text)


def resolve_final_messages(events: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """The final messages of a log: conv_id, part, turn, message_id, role, text.

    `events` has conv_id, turn and message_id, which together name a message, and seq, kind, role and
    text. In the order of `seq`, a `message`, `edit` or `regenerate` sets the text, a `delta` appends to
    it, and a `delete` removes the message until one of the first three brings it back. The role is the
    last that an event states. `part` numbers the stretches of `turns_per_part` turns.

    Events may arrive in any order, and one delivered twice counts once. Equal sequence numbers apply in
    the order of `EVENT_KINDS` and then of their texts; a null one comes first. Null texts and roles are
    empty, other kinds are ignored, and null is a value like any other for the three naming columns.
    """
    precedence = array_position(lit(EVENT_KINDS), col("kind"))
    event = struct("seq", precedence.alias("precedence"), "text", "kind", "role")
    histories = (
        events.where(col("kind").isin(EVENT_KINDS))
        .withColumn("part", floor(col("turn") / turns_per_part))
        .repartition(*_PART_KEY)
        .groupBy(*_PART_KEY, "turn", "message_id")
        .agg(sort_array(collect_set(event)).alias("history"))
    )
    # Whatever came before the last event that isn't a delta has been replaced by it.
    resets = transform(
        "history",
        lambda event, place: when(event["kind"] != "delta", place).otherwise(0),
    )
    current = F.slice("history", array_max(resets) + 1, size("history"))
    role = try_element_at(array_compact("history.role"), lit(-1))
    return (
        histories.withColumn("current", current)
        .where(col("current")[0]["kind"] != "delete")
        .select(
            *_PART_KEY,
            "turn",
            "message_id",
            coalesce(role, lit("")).alias("role"),
            array_join("current.text", "").alias("text"),
        )
    )


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: tuple[str, ...] = ("assistant",),
) -> DataFrame:
    """Render what `fold_events` leaves, a row per conversation: conv_id, n_turns, formatted, loss_spans.

    Messages go by turn, however turns are numbered, with those without one last, and then by role and text.
    `loss_spans` covers exactly the texts of `trained_roles`, in code points from 0 with the end exclusive.
    No events give no rows. For conversations that don't fit into a row there is `format_in_parts`.
    """
    in_order = Window.partitionBy("conv_id").orderBy(asc_nulls_last("part"))
    offset = (F.sum(length("formatted")).over(in_order) - length("formatted")).cast(
        "int"
    )

    def shifted(span: Column) -> Column:
        return struct(
            *((span[edge] + col("offset")).alias(edge) for edge in ("start", "end"))
        )

    parts = sort_array(collect_list(struct("offset", "formatted", "loss_spans")))
    return (
        format_conversation_parts(events, template, trained_roles)
        .withColumn("offset", offset)
        .withColumn("loss_spans", transform("loss_spans", shifted))
        .groupBy("conv_id")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            array_join(parts["formatted"], "").alias("formatted"),
            flatten(parts["loss_spans"]).alias("loss_spans"),
        )
    )


def format_conversation_parts(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: tuple[str, ...] = ("assistant",),
    turns_per_part: int = 256,
) -> DataFrame:
    """The rows of `format_conversations` before they are joined, so that no task holds a whole conversation.

    There is a row for each stretch of `turns_per_part` turn numbers, with its own `loss_spans`. A
    conversation is the concatenation of its rows by `part`, null last.
    """
    header = concat(
        lit(template.opening), template.escaped(col("role")), lit(template.separator)
    )
    in_order = Window.partitionBy(_PART_KEY).orderBy("turn", "role", "text")
    before = F.sum(length("rendered")).over(
        in_order.rowsBetween(Window.unboundedPreceding, -1)
    )
    start = col("offset") + length("header")
    span = struct(start.alias("start"), (start + length("body")).alias("end"))
    trained = collect_list(when(col("role").isin(*trained_roles), span))
    turns = sort_array(collect_list(struct("offset", "rendered")))
    return (
        resolve_final_messages(events, turns_per_part)
        .withColumns({"header": header, "body": template.escaped(col("text"))})
        .withColumn("rendered", concat("header", "body", lit(template.closing)))
        .withColumn("offset", coalesce(before, lit(0)).cast("int"))
        .groupBy(_PART_KEY)
        .agg(
            count("*").alias("n_turns"),
            array_join(turns["rendered"], "").alias("formatted"),
            sort_array(trained).alias("loss_spans"),
        )
    )
