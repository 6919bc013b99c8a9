"""From chat event logs to training text with a loss mask, by built-in functions only.

An event is a row (conv_id, turn, message_id, seq, kind, role, text). `turn` orders the messages of a
conversation, and `seq` orders the events. The kinds are:

    message      starts a message with this text
    delta        appends streamed text to it
    edit         replaces its text
    regenerate   discards the answer so far and starts again with this text
    delete       withdraws it, until it is started or edited again

The log is shuffled once, by conversation, and each record holds at most `turns_per_part` turns. Conversations
with too many events for one task give the same records by another plan: their messages are folded one
by one, without their superseded events, and numbered in range partitions.

Events that are delivered twice count once, and those of a null or unknown kind are ignored. A null `seq`
is earliest; at equal `seq` a delta comes last, and then kind and text decide. A null text or role is
empty. Null ids are ids like any other. Messages of one turn are ordered by role and text, and those
without a turn come last.
"""

from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    expr,
    lit,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from cytoweave.arguments import require_integer
from cytoweave.functions.arrays import let
from cytoweave.llm.documents import or_blank
from cytoweave.operators.joins import prepare_lookup, look_up
from cytoweave.operators.ordering import add_group_row_index

EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")
TURNS_PER_PART = 256

# The most events of one conversation that meet in a task.
TASK_EVENTS = 100_000

_MESSAGE_KEY = ["conv_id", "turn", "message_id"]


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as turn_start, role, role_end, text, turn_end.

    Within roles and texts, a backslash is put after the first character of every marker, of every
    `reserved` string and after every backslash. No control string survives that, and it can be undone.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    # Control strings of widely used tokenizers and chat formats.
    reserved: tuple[str, ...] = (
        "<|endoftext|>",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "control strings need at least two characters and no backslash"
            )
        for index, marker in enumerate(self.markers):
            others = self.markers[:index] + self.markers[index + 1 :]
            beginnings = tuple(marker[:size] for size in range(1, len(marker)))
            if any(marker in other for other in others) or any(
                own.endswith(beginnings) for own in self.markers
            ):
                raise ValueError(
                    f"the marker {marker!r} overlaps a marker, so turns could not be told apart"
                )

    @property
    def markers(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end

    @property
    def controls(self) -> tuple[str, ...]:
        return *self.markers, *self.reserved

    def escape(self, text: Column | str) -> Column:
        return regexp_replace(
            text,
            rf"(?s)(?=\\|{'|'.join(map(_quote_regex, self.controls))})(.)",
            r"$1\\",
        )

    def unescape(self, text: Column | str) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column | str) -> Column:
        """The (role, text) turns of a formatted text, as they were before rendering."""

        def turn(fields: Column) -> Column:
            return struct(
                self.unescape(fields[0]).alias("role"),
                self.unescape(fields[1]).alias("text"),
            )

        bodies = F.filter(
            split(formatted, _quote_regex(self.turn_start)), lambda _, index: index > 0
        )
        separators = f"{_quote_regex(self.role_end)}|{_quote_regex(self.turn_end)}"
        return transform(bodies, lambda body: let(split(body, separators), turn))

    def masked_texts(self, formatted: Column | str, loss_spans: Column | str) -> Column:
        """The unescaped text under each span of the loss mask."""
        return transform(
            loss_spans,
            lambda span: self.unescape(
                substring(formatted, span.start + 1, span.end - span.start)
            ),
        )


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Collection[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Fold an event log and render its conversations; see `render_chats` for the result."""
    require_integer("turns_per_part", turns_per_part, 1)
    rendered = [
        render_chats(messages, template, loss_roles, turns_per_part)
        for messages in _replay_by_conversation_size(events)
    ]
    return reduce(DataFrame.union, rendered)


def replay_events(events: DataFrame) -> DataFrame:
    """The messages that stand at the end of the log: (conv_id, turn, message_id, role, text, place from 0)."""
    return reduce(DataFrame.unionByName, _replay_by_conversation_size(events))


def _replay_by_conversation_size(events: DataFrame) -> list[DataFrame]:
    """The messages of the ordinary conversations, and those of the endless ones if there are any."""
    event = struct(
        "seq",
        (col("kind") == "delta").alias("appends"),
        "kind",
        or_blank("text").alias("text"),
        "role",
    )
    log = events.where(col("kind").isin(*EVENT_KINDS)).select(
        *_MESSAGE_KEY, event.alias("event")
    )
    sizes = log.groupBy(col("conv_id").alias("endless_id")).count()
    endless = prepare_lookup(sizes.where(col("count") > TASK_EVENTS))
    is_endless = expr("conv_id <=> endless_id")
    order = [col("turn").asc_nulls_last(), "role", "text", "message_id"]
    ordinary = _aggregate_message_events(
        log.join(endless, is_endless, "left_anti").repartition("conv_id")
    )
    place = (
        row_number().over(Window.partitionBy("conv_id").orderBy(*order)).cast("bigint")
        - 1
    )
    if endless.isEmpty():
        return [ordinary.withColumn("place", place)]
    others = _aggregate_message_events(
        _drop_superseded_events(log.join(endless, is_endless, "left_semi"))
    )
    return [
        ordinary.withColumn("place", place),
        add_group_row_index(others, ["conv_id"], order, "place").drop("group_size"),
    ]


def _aggregate_message_events(log: DataFrame) -> DataFrame:
    """A message is its last event that is no delta, and the deltas after it, with the last role that was named."""
    histories = log.groupBy(*_MESSAGE_KEY).agg(
        sort_array(collect_set("event")).alias("history")
    )
    restart = array_max(
        transform("history", lambda step, index: when(step.appends, 0).otherwise(index))
    )
    folded = histories.withColumn(
        "standing", F.slice("history", restart + 1, F.size("history"))
    )
    last_role = try_element_at(array_compact("history.role"), lit(-1))
    return folded.where(col("standing")[0]["kind"] != "delete").select(
        *_MESSAGE_KEY,
        or_blank(last_role).alias("role"),
        concat_ws("", "standing.text").alias("text"),
    )


def _drop_superseded_events(log: DataFrame) -> DataFrame:
    """Only the events that `_fold` would use, so that a message edited without end is still a small group."""
    keyed = log.withColumn("message", struct(*_MESSAGE_KEY))
    event = col("event")
    marks = keyed.groupBy("message").agg(
        F.max(when(~event.appends, event)).alias("restart"),
        F.max(when(event.role.isNotNull(), event)).alias("named"),
    )
    marked = look_up(keyed.distinct(), marks, "message", "event")
    return marked.where("restart IS NULL OR event >= restart OR event = named")


def render_chats(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Collection[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """From (conv_id, place, role, text) to rows (conv_id, part, n_turns, text, loss_spans), with parts from 0.

    The spans (start, end) count code points from 0, end excluded, and cover the texts of `loss_roles`.
    """
    head = concat(
        lit(template.turn_start),
        template.escape(or_blank("role")),
        lit(template.role_end),
    )
    part = expr(f"place DIV {turns_per_part}")
    turns = messages.withColumns(
        {"part": part, "head": head, "body": template.escape(or_blank("text"))}
    )
    in_order = Window.partitionBy("conv_id", "part").orderBy("place")
    length = F.length("head") + F.length("body") + len(template.turn_end)
    end = F.sum(length).over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - len(
        template.turn_end
    )
    span = struct((col("end") - F.length("body")).alias("start"), "end")
    rendered = struct(
        "end",
        concat("head", "body", lit(template.turn_end)).alias("text"),
        when(col("role").isin(*loss_roles), span).alias("span"),
    )
    parts = turns.withColumn("end", end.cast("int")).groupBy("conv_id", "part")
    return parts.agg(sort_array(collect_list(rendered)).alias("turns")).select(
        "conv_id",
        "part",
        F.size("turns").cast("bigint").alias("n_turns"),
        concat_ws("", "turns.text").alias("text"),
        array_compact("turns.span").alias("loss_spans"),
    )


def _quote_regex(literal: str) -> str:
    return rf"\Q{literal}\E"
