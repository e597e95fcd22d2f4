"""Conversations as training text, with the place of every turn.

A template is a function of a list of turns that returns one text; nothing else
is known about it. Each conversation is rendered turn by turn: what a turn adds
to the rendering of the turns before it is the turn's span. If the earlier
output doesn't stay, the template rewrites its history, and the job stops with
an error, since a mask over such output would cover the wrong text. Where a
turn's text begins and ends within its span is found by rendering two different
probes in its place.

Conversations pass through a task as a stream, so one may have any number of
turns. Beyond ``HISTORY`` turns the oldest are left out of the rendering; that
this changes nothing is verified each time.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]  # role and text
HISTORY = 8
PROBES = ("a", "b")
LEARNED_ROLE = "assistant"

# Control strings of the tagged template, which texts may contain too.
_CONTROL = re.compile(r"\\|<(?=/?turn)")
_TAGGED = re.compile(r"<turn ((?:[^\\>]|\\.)*+)>\n((?:[^\\<]++|\\.|<(?!/turn>))*+)</turn>\n", re.DOTALL)


def tagged(turns: Sequence[Turn]) -> str:
    """Turns between tags; a backslash stands before control strings in texts."""
    return "".join(
        f"<turn {re.sub(r'[\\>]', r'\\\g<0>', role)}>\n{_CONTROL.sub(r'\\\g<0>', text)}</turn>\n" for role, text in turns
    )


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def read_tagged(text: str) -> list[Turn]:
    """The turns of a text that ``tagged`` has made."""
    turns, at = [], 0
    while at < len(text):
        match = _TAGGED.match(text, at)
        if not match:
            raise ValueError(f"no turn begins at character {at}")
        turns.append((unescaped(match[1]), unescaped(match[2])))
        at = match.end()
    return turns


class RewrittenHistory(ValueError):
    """A turn changes what the template made of the turns before it."""


class Formatter:
    """Renders one conversation turn by turn."""

    def __init__(self, template: Callable[[Sequence[Turn]], str]) -> None:
        self.template = template
        self.turns: list[Turn] = []
        self.before = self.opening = template([])  # an opening belongs to the first turn's span
        self.length = 0

    def _added(self, turn: Turn) -> str:
        whole = self.template([*self.turns, turn])
        if not whole.startswith(self.before):
            raise RewrittenHistory("the template changes earlier turns when one is added")
        return whole[len(self.before):]

    def add(self, role: str, text: str) -> tuple[str, int, int]:
        """What the turn adds, and start and end of its text in that."""
        if len(self.turns) == 2 * HISTORY:
            long_before = self._added((role, text))
            self.turns = self.turns[HISTORY:]
            self.before = self.template(self.turns)
            if self._added((role, text)) != long_before:
                raise RewrittenHistory(f"a turn's output depends on turns over {HISTORY} before it")
        span = self._added((role, text))
        one, two = (self._added((role, probe)) for probe in PROBES)
        start = len(os.path.commonprefix((one, two)))
        end = len(span) - len(os.path.commonprefix((one[::-1], two[::-1])))
        self.turns.append((role, text))
        self.before += span
        opening, self.opening = self.opening, ""
        self.length += len(opening) + len(span)
        return opening + span, len(opening) + start, len(opening) + end


def format_conversations(
    turns: DataFrame, template: Callable[[Sequence[Turn]], str] = tagged, learned_role: str = LEARNED_ROLE,
) -> DataFrame:
    """One row for each turn of ``turns`` (conv_id, turn, role, text): conv_id,
    place (from 0), role, formatted, start, text_start, text_end and learned.

    ``formatted`` is the turn's part of the conversation's text, which starts at
    character ``start``; the parts of a conversation in order are the whole.
    ``text_start`` and ``text_end`` bound the turn's own text in the whole, and
    ``learned`` tells if the loss covers it. Rows of a conversation lie together
    and in order.

    Turns are ordered by turn, nulls first, then by role and text. Repeated rows
    are turns of their own. Null roles and texts are empty; rows without conv_id
    are one conversation. Other columns are ignored."""

    def render(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, place, state = object(), 0, None
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3))):
                if conv_id != current:
                    current, place, state = conv_id, 0, Formatter(template)
                start = state.length
                span, first, last = state.add(role, text)
                rows.append((place, role, span, start, start + first, start + last, role == learned_role))
                place += 1
            made = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], names)

    names = ["conv_id", "place", "role", "formatted", "start", "text_start", "text_end", "learned"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
    conv_id = turns.schema["conv_id"].dataType.simpleString()
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    return (
        turns.select("conv_id", "turn", role, text)
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(render, f"conv_id {conv_id}, place long, role string, formatted string, start long, "
                            "text_start long, text_end long, learned boolean")
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from conversations in the tagged template.

    For each conversation of ``formatted``, as ``format_conversations`` returns
    it: conv_id, n_turns, turns_sha256 (role, line feed, text and line feed of
    every turn), loss_chars and loss_sha256 (the text that the loss covers) and
    formatted_chars."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = object(), None

        def result(done: list) -> pa.RecordBatch:
            rows = [(c, n, turns.hexdigest(), chars, loss.hexdigest(), size) for c, n, turns, chars, loss, size in done]
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

        for batch in batches:
            done, kinds = [], [batch.schema.field(0).type, *other_kinds]
            for conv_id, span, start, first, last, learned in zip(*(batch.column(i).to_pylist() for i in (0, 3, 4, 5, 6, 7))):
                if conv_id != current:
                    done += [state] if state else []
                    current, state = conv_id, [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_tagged(span):
                    state[1] += 1
                    state[2].update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                if learned:
                    text = unescaped(span[first - start:last - start])
                    state[3] += len(text)
                    state[4].update(text.encode("utf-8", "surrogatepass"))
                state[5] += len(span)
            yield result(done)
        if state:
            yield result([state])

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    other_kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    conv_id = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(read, f"conv_id {conv_id}, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")
