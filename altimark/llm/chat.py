"""Chat formatting: conversations become segments of training text with a loss flag each.

A template declares how each role's turns are marked and whether they are learned. A
finite-state machine over the roles checks the order of the turns. Texts that contain
control strings of the template are escaped, so that no text can pose as a marker, and
can be read back exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ESCAPE = "\\"


@dataclass(frozen=True)
class Template:
    """Markers before and after a role's turn, learned roles, and the turns allowed to follow.

    Roles without markers of their own get ``other``, which names the role.
    """

    markers: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>"),
    })
    other: tuple[str, str, str] = ("<turn>", "</turn>", "<end>")
    learned: frozenset[str] = frozenset({"assistant"})
    # State: the role before, or "" at the start.
    follows: dict[str, frozenset[str]] = field(default_factory=lambda: {
        "": frozenset({"system", "user"}), "system": frozenset({"user"}),
        "user": frozenset({"assistant"}), "assistant": frozenset({"user"}),
    })

    def controls(self) -> list[str]:
        return sorted({m for pair in self.markers.values() for m in pair} | set(self.other), key=len, reverse=True)


class Formatter:
    """Writes and reads the segments of one template."""

    def __init__(self, template: Template):
        self.template = template
        self.control = regex.compile("|".join(map(regex.escape, template.controls())))
        self.escaped = regex.compile(regex.escape(ESCAPE) + "(.?)", regex.DOTALL)

    def escape(self, text: str) -> str:
        """Double every escape character and break up control strings after their first letter."""
        text = text.replace(ESCAPE, 2 * ESCAPE)
        while (broken := self.control.sub(lambda m: m[0][0] + ESCAPE + m[0][1:], text)) != text:
            text = broken
        return text

    def unescape(self, text: str) -> str:
        return self.escaped.sub(r"\1", text)

    def turn(self, role: str, text: str) -> list[tuple[str, bool]]:
        """Segments ``(text, learned)`` of one turn: marker, text, marker."""
        if role in self.template.markers:
            before, after = self.template.markers[role]
        else:
            start, end, after = self.template.other
            before = start + self.escape(role) + end
        return [(before, False), (self.escape(text), role in self.template.learned), (after, False)]

    def role_of(self, marker: str) -> str:
        """The role that an opening marker stands for."""
        start, end, _ = self.template.other
        named = {before: role for role, (before, _) in self.template.markers.items()}
        return named[marker] if marker in named else self.unescape(marker[len(start) : -len(end)])


SEGMENTS = "conversation long, turn_no long, part int, segment string, learned boolean, valid boolean"


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Segments of all conversations, in reading order within each partition.

    Takes ``conv_id, turn, role, text``; returns ``SEGMENTS``, three parts for each turn.
    ``valid`` is false from the first turn on whose role may not follow the one before it;
    such turns are formatted like others. Turns come by number, nulls last, equal numbers
    by role and text, and repeated rows stay. A null role or text counts as empty. Turns
    stream through a task one by one, so a conversation of any length needs no more memory.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        formatter = Formatter(template)
        current, number, state, valid = object(), 0, "", True
        for batch in batches:
            rows = []
            for conversation, role, text in zip(batch.conv_id, batch.role, batch.text, strict=True):
                if conversation != current:
                    current, number, state, valid = conversation, 0, "", True
                number += 1
                valid = valid and role in template.follows.get(state, ())
                state = role
                for part, (segment, learned) in enumerate(formatter.turn(role, text)):
                    rows.append((conversation, number, part, segment, learned, valid))
            yield pd.DataFrame(rows, columns=[f.split()[0] for f in SEGMENTS.split(", ")])

    empty = F.lit("")
    ordered = turns.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", empty).alias("role"),
                           F.coalesce("text", empty).alias("text")).where("conv_id is not null")
    ordered = ordered.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text")
    return ordered.select("conv_id", "role", "text").mapInPandas(run, SEGMENTS)


DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
    "valid boolean"
)


def read_back(segments: DataFrame, template: Template = Template()) -> DataFrame:
    """One row of counts and digests per conversation, read from its formatted segments.

    ``segments`` must be in the order in which :func:`format_conversations` returns them.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        formatter = Formatter(template)
        names = [f.split()[0] for f in DIGESTS.split(", ")]
        current = None

        def closed() -> tuple:
            key, turns, loss, n_turns, n_loss, n_chars, valid = current
            return key, n_turns, turns.hexdigest(), n_loss, loss.hexdigest(), n_chars, valid

        for batch in batches:
            done = []
            for key, part, segment, learned, valid in zip(
                batch.conversation, batch.part, batch.segment, batch.learned, batch.valid, strict=True
            ):
                if current is None or key != current[0]:
                    if current is not None:
                        done.append(closed())
                    current = [key, hashlib.sha256(), hashlib.sha256(), 0, 0, 0, True]
                current[5] += len(segment)
                if part == 0:
                    current[1].update(f"{formatter.role_of(segment)}\n".encode("utf-8", "surrogatepass"))
                    current[3] += 1
                elif part == 1:
                    text = formatter.unescape(segment)
                    current[1].update(f"{text}\n".encode("utf-8", "surrogatepass"))
                    if learned:
                        current[2].update(text.encode("utf-8", "surrogatepass"))
                        current[4] += len(text)
                current[6] = bool(valid)
            yield pd.DataFrame(done, columns=names)
        if current is not None:
            yield pd.DataFrame([closed()], columns=names)

    return segments.mapInPandas(run, DIGESTS)
