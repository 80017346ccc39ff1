r"""Format conversations for training so that nothing in them can be taken for
the template's own marks.

    [INST] what a user says [/INST]
    <s> what the assistant says</s>
    [ROLE]name
     what anybody else says[/ROLE]

A formatted turn is parsed again by a deterministic parser. If that doesn't
give back the turn, control strings in its text are escaped (a backslash after
their first character, one more where there are some) and it is tried again.
Turns stand for themselves, so a conversation of any length is formatted by
many tasks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKS = {"user": ("[INST] ", " [/INST]"), "assistant": ("<s> ", "</s>")}
OTHER = ("[ROLE]", "[/ROLE]")
_CONTROL = re.compile(r"([\[<])(\\*)(/?(?:INST|ROLE)\]|/?s>)")
_ESCAPED = re.compile(r"([\[<])\\(\\*)(/?(?:INST|ROLE)\]|/?s>)")
_TURN = re.compile(
    r"\[INST\] (?P<user>.*?) \[/INST\]|<s> (?P<assistant>.*?)</s>|\[ROLE\](?P<role>.*?)\n (?P<other>.*?)\[/ROLE\]", re.DOTALL
)


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def _render(role: str, text: str) -> str:
    if role in MARKS:
        return text.join(MARKS[role])
    return f"{OTHER[0]}{role}\n {text}{OTHER[1]}"


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """Every turn of a formatted text: role, text, and where its escaped text
    begins and ends. Raises ValueError where the text isn't turns in a row."""
    turns, at = [], 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found:
            raise ValueError(f"no turn begins at character {at}")
        kind = found.lastgroup
        role = unescape(found["role"]).replace("\\n", "\n").replace("\\\\", "\\") if kind == "other" else kind
        turns.append((role, unescape(found[kind]), *found.span(kind)))
        at = found.end()
    return turns


def format_turn(role: str, text: str) -> str:
    """The turn as the template has it; parsing it gives the turn back."""
    name = role if role in MARKS else role.replace("\\", "\\\\").replace("\n", "\\n")
    formatted = _render(name, text)
    for _ in range(3):
        try:
            if [turn[:2] for turn in parse(formatted)] == [(role, text)]:
                return formatted
        except ValueError:
            pass
        formatted = _render(escape(name) if name not in MARKS else name, escape(text))
    raise ValueError(f"a turn of role {role!r} can't be formatted reversibly")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format every row of (conv_id, turn, role, text); null role and text are
    empty. Returns conv_id, turn, role, formatted, and the part of `formatted` that a
    model learns from (loss_start, loss_end in characters): what the assistant
    says. A conversation is its rows' texts in order of turn, nothing between."""

    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("role").to_pylist(), batch.column("text").to_pylist())
            formatted = [format_turn(role or "", text or "") for role, text in rows]
            learnt = [(at, end) if role == "assistant" else (0, 0) for f in formatted for role, _, at, end in parse(f)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("conv_id", "turn", "role")), pa.array(formatted, pa.string())]
                + [pa.array([x[i] for x in learnt], pa.int64()) for i in (0, 1)],
                names=["conv_id", "turn", "role", "formatted", "loss_start", "loss_end"],
            )

    own = [F.col(c).cast(t) for c, t in (("conv_id", "long"), ("turn", "long"), ("role", "string"), ("text", "string"))]
    columns = "conv_id long, turn long, role string, formatted string, loss_start long, loss_end long"
    return turns.select(*own).mapInArrow(form, columns)


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of every conversation, from its formatted text alone: n_turns;
    turns_sha256 (role, newline, text, newline per turn); characters and digest
    of what a model learns from; formatted_chars.

    Rows arrive sorted and go through running digests, so a conversation may
    be longer than memory. Equal turn numbers are in order of role and text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if state is None or row["conv_id"] != current:
                    done += [close(current, state)] if state else []
                    current, state = row["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text, _, _ in parse(row["formatted"]):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode("utf-8", "replace"))
                learnt = unescape(row["formatted"][row["loss_start"] : row["loss_end"]])
                state[2] += len(learnt)
                state[3].update(learnt.encode("utf-8", "replace"))
                state[4] += len(row["formatted"])
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
        if state:
            yield pa.RecordBatch.from_pylist([close(current, state)], schema)

    def close(conv_id: int | None, state: list) -> dict:
        return dict(zip(schema.names, [conv_id, *(x if isinstance(x, int) else x.hexdigest() for x in state)]))

    kinds = [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string())]
    schema = pa.schema(kinds + [("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    columns = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    order = ("conv_id", "turn", F.coalesce("role", F.lit("")), "formatted")
    return formatted.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(read, columns)
