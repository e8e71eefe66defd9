"""Formatting conversations for training, with a loss flag for each piece of text.

A declarative template names the marks around a turn, the roles that are learnt from, and a
finite-state machine of the roles that may follow one another. Everything is a DataFrame
expression. Marks that occur inside texts are escaped, and :func:`read_back` undoes it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Marks of a turn, which must begin with ``<|``, and the roles allowed after each state.

    A role is also the state after its turn. ``loss_roles`` are those whose texts are learnt.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    loss_roles: tuple[str, ...] = ("assistant",)
    start: str = "start"
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )


def escape(text: Column) -> Column:
    """Put one more backslash between every ``<`` and ``|``, so that no mark can start in a text."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def end_state(roles: Column, template: Template = Template()) -> Column:
    """The machine's state after all roles of an array; null once a role may not come where it does."""
    steps = [x for state, after in template.follows.items() for role in after for x in (f"{state}\n{role}", role)]
    machine = F.create_map(*map(F.lit, steps))
    return F.aggregate(
        roles, F.lit(template.start), lambda state, role: F.try_element_at(machine, F.concat(state, F.lit("\n"), role))
    )


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """(conv_id, formatted, segments, valid) for each conversation of ``turns`` (conv_id, turn, role, text).

    ``segments`` is an array of (text, loss) that joins to ``formatted``. ``valid`` tells whether
    the roles follow one another as the template allows; other conversations are formatted too.
    Turns of equal number are ordered by role and text, and repeated rows are turns of their own.
    Null roles and texts are empty, and line breaks in a role become spaces. Rows without a
    ``conv_id`` make one conversation.
    """
    role = F.regexp_replace(F.coalesce("role", F.lit("")), r"[\r\n]", " ")
    turn = F.struct("turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def segments(one: Column) -> Column:
        opening = F.concat(F.lit(template.turn_start), escape(one["role"]), F.lit("\n"))
        return F.array(
            F.struct(opening.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(one["text"]).alias("text"), one["role"].isin(*template.loss_roles).alias("loss")),
            F.struct(F.lit(template.turn_end + "\n").alias("text"), F.lit(False).alias("loss")),
        )

    out = grouped.select(
        "conv_id",
        F.flatten(F.transform("turns", segments)).alias("segments"),
        end_state(F.col("turns.role"), template).isNotNull().alias("valid"),
    )
    return out.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments", "valid")


def read_back(formatted: Column, template: Template = Template()) -> Column:
    """The array of (role, text) that a formatted conversation was made from."""
    turns = F.split(formatted, re.escape(template.turn_end) + "\n")

    def parse(turn: Column) -> Column:
        body = F.substr(turn, F.lit(len(template.turn_start) + 1))
        role = F.substring_index(body, "\n", 1)
        return F.struct(unescape(role).alias("role"), unescape(F.substr(body, F.length(role) + 2)).alias("text"))

    return F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), parse)


def learnt_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
