"""Format conversations for training, from a declarative template. Built-in expressions only.

A finite-state machine over the roles checks the order of the turns, and each turn emits text segments with a
flag that says whether the loss applies to them. Turns are handled in parts of bounded length. A part records where
the machine would end up from every state, so parts can be formatted apart and their verdicts chained afterwards.

The input has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A null role or text is empty.
Turns are ordered by number with null last, then by role and text. Repeated rows are all kept, and the rows
without a ``conv_id`` are one conversation. Conversations that break the rules are formatted too, and flagged.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwatch.operators.joins import KeyBloomFilter

TURNS_PER_PART = 1_000


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as ``turn_start``, role, ``role_end``, text, ``turn_end``, ``separator``.

    ``transitions`` maps a state to the roles that may follow and the states that they lead to; its first state
    is the initial one. Inside roles and texts, ``escape`` and a digit stand for each control string and for
    ``escape`` itself. The loss covers the texts of ``loss_roles``, and with ``loss_on_turn_end`` their end marks.
    """

    transitions: Mapping[str, Mapping[str, str]]
    final_states: tuple[str, ...]
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_turn_end: bool = False
    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    other_controls: tuple[str, ...] = ("<|endoftext|>",)
    escape: str = "␛"

    def __post_init__(self):
        marks = self.escaped_strings[1:]
        is_unfit = any(
            not mark or self.escape in mark or mark[0].isdigit() for mark in marks
        )
        if len(self.escape) != 1 or self.escape.isdigit() or len(marks) > 9 or is_unfit:
            raise ValueError(
                "need one escape character, and up to nine marks without it or a leading digit"
            )

    @property
    def escaped_strings(self) -> tuple[str, ...]:
        """What the digits after ``escape`` stand for. The last is escaped in roles only."""
        return (
            self.escape,
            self.turn_start,
            self.turn_end,
            *self.other_controls,
            self.role_end,
        )


CHATML = ChatTemplate(
    transitions={
        "new": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    },
    final_states=("answered",),
)


def escape_text(
    text: Column, template: ChatTemplate = CHATML, is_role: bool = False
) -> Column:
    """The text without any control string."""
    for digit, mark in enumerate(template.escaped_strings[: None if is_role else -1]):
        text = F.replace(text, F.lit(mark), F.lit(f"{template.escape}{digit}"))
    return text


def unescape_text(text: Column, template: ChatTemplate = CHATML) -> Column:
    """The inverse of ``escaped``."""
    for digit, mark in reversed(list(enumerate(template.escaped_strings))):
        text = F.replace(text, F.lit(f"{template.escape}{digit}"), F.lit(mark))
    return text


def parse_turns(formatted: Column, template: ChatTemplate = CHATML) -> Column:
    """The ``role`` and ``text`` of each turn, read back from a formatted conversation."""

    def read(turn: Column) -> Column:
        halves = F.split(
            F.substr(turn, F.lit(len(template.turn_start) + 1)),
            re.escape(template.role_end),
            2,
        )
        return F.struct(
            unescape_text(halves[0], template).alias("role"),
            unescape_text(halves[1], template).alias("text"),
        )

    return F.transform(
        F.array_remove(
            F.split(formatted, re.escape(template.turn_end + template.separator)), ""
        ),
        read,
    )


def _build_segments(turn: Column, template: ChatTemplate) -> Column:
    is_learned = turn.role.isin(*template.loss_roles)
    header = F.concat(
        F.lit(template.turn_start),
        escape_text(turn.role, template, is_role=True),
        F.lit(template.role_end),
    )
    segments = (
        (header, F.lit(False)),
        (escape_text(turn.text, template), is_learned),
        (F.lit(template.turn_end), is_learned & F.lit(template.loss_on_turn_end)),
        (F.lit(template.separator), F.lit(False)),
    )
    return F.array(
        *(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in segments)
    )


def _create_map(entries: Mapping[str, Column]) -> Column:
    return F.create_map(
        *(column for key, value in entries.items() for column in (F.lit(key), value))
    )


def _state_struct(state: Column, steps: Column) -> Column:
    """Where the machine stands. The state is null once a turn was not allowed, and ``steps`` then stops counting."""
    return F.struct(state, steps).cast("struct<state: string, steps: bigint>")


def _compute_transitions(turns: Column, template: ChatTemplate) -> Column:
    """For each state, the progress that the machine makes from there over the turns."""
    table = _create_map(
        {
            s: _create_map({role: F.lit(to) for role, to in out.items()})
            for s, out in template.transitions.items()
        }
    )

    def step(progress: Column, turn: Column) -> Column:
        state = table[progress.state][turn.role]
        return _state_struct(state, progress.steps + state.isNotNull().cast("int"))

    return _create_map(
        {
            state: F.aggregate(turns, _state_struct(F.lit(state), F.lit(0)), step)
            for state in template.transitions
        }
    )


def _turn_number() -> Column:
    return F.coalesce(F.col("turn").cast("bigint"), F.lit(2**63 - 1))


def _part_number(turns_per_part: int) -> Column:
    return F.call_function("div", _turn_number(), F.lit(turns_per_part))


def format_parts(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """One row for each ``turns_per_part`` turn numbers of a conversation, however long that is.

    It has ``conv_id``, ``part``, ``n_turns``, the ``segments`` (``text``, ``loss``) and the machine's ``moves``.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    turn = F.struct(_turn_number().alias("number"), role, text)
    narrow = turns.select(
        "conv_id", _part_number(turns_per_part).alias("part"), turn.alias("turn")
    )
    return (
        narrow.groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .select(
            "conv_id",
            "part",
            F.size("turns").cast("bigint").alias("n_turns"),
            F.flatten(
                F.transform("turns", lambda turn: _build_segments(turn, template))
            ).alias("segments"),
            F.map_entries(_compute_transitions(F.col("turns"), template)).alias(
                "moves"
            ),
        )
    )


def _combine_parts(
    parts: DataFrame, template: ChatTemplate, *carried: str
) -> DataFrame:
    """Run the machine through the parts of each conversation, and keep their ``carried`` columns in order."""

    def step(progress: Column, part: Column) -> Column:
        move = F.map_from_entries(part.moves)[progress.state]
        return _state_struct(move.state, progress.steps + F.zeroifnull(move.steps))

    ordered = F.sort_array(F.collect_list(F.struct("part", "moves", *carried))).alias(
        "parts"
    )
    start = _state_struct(F.lit(next(iter(template.transitions))), F.lit(0))
    end = F.col("end")
    chained = parts.groupBy("conv_id").agg(F.sum("n_turns").alias("n_turns"), ordered)
    status = F.when(end.state.isNull(), "out_of_order").when(
        end.state.isin(*template.final_states), "complete"
    )
    return chained.withColumn("end", F.aggregate("parts", start, step)).select(
        "conv_id",
        "n_turns",
        status.otherwise("unfinished").alias("status"),
        end.steps.alias("valid_turns"),
        *(F.col("parts")[name].alias(name) for name in carried),
    )


def validate_conversations(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Each ``conv_id`` with ``n_turns``, its ``status``, and the number of ``valid_turns`` before the first fault.

    The status is ``complete``, ``unfinished`` or ``out_of_order``. No text is read, and no task gathers the turns of
    a long conversation.
    """
    return _combine_parts(
        format_parts(turns.withColumn("text", F.lit("")), template, turns_per_part),
        template,
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """The rows of ``validate_conversations`` with their ``segments``, and those joined as ``formatted``.

    A conversation of one part is shuffled once. A longer one is formatted part by part and only then joined up, as
    its row must hold all of it. For conversations too long for that, use ``format_parts``.
    """
    several_parts = KeyBloomFilter(
        turns.where(_part_number(turns_per_part) != 0).select("conv_id")
    )
    routes = several_parts.impossible(turns, "conv_id").repartition(
        "conv_id"
    ), several_parts.possible(turns, "conv_id")
    short, long = (
        _combine_parts(
            format_parts(route, template, turns_per_part), template, "segments"
        )
        for route in routes
    )
    joined = short.union(long).withColumn("segments", F.flatten("segments"))
    return joined.withColumn("formatted", F.array_join(F.col("segments.text"), ""))
