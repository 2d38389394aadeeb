"""Chat transcripts: roles recovered by a hidden Markov model, then rendered as turns.

Transcripts mark speakers in many ways and often not at all.  Each line has a hidden
state, a role that either begins or continues its turn.  Speaker markers and features
of the lines are what the states emit, and Viterbi's algorithm finds the likeliest
states of a whole transcript, so that unmarked turns get a role from their neighbours.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: Names that transcripts use for each role.
SPEAKERS = {
    "system": "system instruction instructions context prompt",
    "user": "user human you me customer client question q student asker",
    "assistant": "assistant ai bot agent model chatbot support answer a teacher",
}
_NAMES = {name: role for role, names in SPEAKERS.items() for name in names.split()}
_MARKER = re.compile(
    r"^\s*(?:[#>*\[(<|\-]+\s*)?(" + "|".join(sorted(_NAMES, key=len, reverse=True)) + r")\s*(?:[\])>|*]+\s*:?|:\**)\s*", re.I
)

#: A state is a role and whether the line begins a turn.
STATES = [(role, begins) for role in ROLES for begins in (True, False)]
#: Chance that a transcript begins with each role, and that a role's turn is followed by another's.
FIRST = {"system": 0.15, "user": 0.8, "assistant": 0.05}
NEXT = {
    "system": {"system": 0.02, "user": 0.9, "assistant": 0.08},
    "user": {"system": 0.01, "user": 0.04, "assistant": 0.95},
    "assistant": {"system": 0.01, "user": 0.95, "assistant": 0.04},
}
#: Chance that a role's turn goes on to another line.
GOES_ON = {"system": 0.4, "user": 0.35, "assistant": 0.75}
#: Chance of a marker on the first line of a turn: of its own role, of none, and of another role.
MARKED = (0.7, 0.2995, 0.0005)
#: Chance of a blank line before a turn's first line, and before any other line.
BLANK_BEFORE = {True: 0.4, False: 0.1}
#: Chance of a question and of each length (under 40, 160, 400 characters, and longer) by role.
QUESTION = {"system": 0.02, "user": 0.4, "assistant": 0.08}
LENGTHS = (40, 160, 400)
LENGTH = {
    "system": (0.2, 0.45, 0.25, 0.1),
    "user": (0.35, 0.45, 0.17, 0.03),
    "assistant": (0.15, 0.3, 0.35, 0.2),
}


def _transitions() -> list[list[float]]:
    def chance(before: tuple[str, bool], after: tuple[str, bool]) -> float:
        if after[1]:
            return (1 - GOES_ON[before[0]]) * NEXT[before[0]][after[0]]
        return GOES_ON[before[0]] if before[0] == after[0] else 0.0

    return [[math.log(chance(a, b) or 1e-30) for a in STATES] for b in STATES]


_MOVES = _transitions()
_START = [math.log(FIRST[role] if begins else 1e-30) for role, begins in STATES]


def _emissions(marker: str | None, line: str, after_blank: bool) -> list[float]:
    """Log chance of the line's features in each state."""
    question, size = line.rstrip().endswith("?"), sum(len(line) >= n for n in LENGTHS)
    own, none, other = MARKED
    out = []
    for role, begins in STATES:
        marked = (own if marker == role else other if marker else none) if begins else 1e-6 if marker else 1.0
        blank = BLANK_BEFORE[begins] if after_blank else 1 - BLANK_BEFORE[begins]
        asked = QUESTION[role] if question else 1 - QUESTION[role]
        out.append(math.log(marked * blank * asked * LENGTH[role][size]))
    return out


def viterbi(emissions: list[list[float]]) -> list[int]:
    """The likeliest state of each line."""
    best = [a + b for a, b in zip(_START, emissions[0])]
    back: list[list[int]] = []
    states = range(len(STATES))
    for line in emissions[1:]:
        came = [max(states, key=lambda a, m=moves: best[a] + m[a]) for moves in _MOVES]
        best = [best[a] + _MOVES[b][a] + line[b] for b, a in enumerate(came)]
        back.append(came)
    path = [max(states, key=best.__getitem__)]
    for came in reversed(back):
        path.append(came[path[-1]])
    return path[::-1]


def parse_transcript(text: str | None) -> list[tuple[str, str]]:
    """Turns of a transcript as (role, text); none for a null or blank one.

    Markers are taken off; blank lines inside a turn stay.
    """
    lines: list[tuple[str, int]] = []
    emissions = []
    blanks = 0
    for line in (text or "").replace("\r\n", "\n").split("\n"):
        if not line.strip():
            blanks += 1
            continue
        found = _MARKER.match(line)
        said = line[found.end() :] if found else line
        emissions.append(_emissions(_NAMES[found[1].lower()] if found else None, said, blanks > 0))
        lines.append((said, blanks))
        blanks = 0
    turns: list[tuple[str, list[str]]] = []
    for (line, blank), state in zip(lines, viterbi(emissions) if lines else ()):
        role, begins = STATES[state]
        if begins:
            turns.append((role, [line]))
        else:
            turns[-1][1].extend([*[""] * blank, line])
    return [(role, "\n".join(said).strip()) for role, said in turns]


def render(turns: list[tuple[str, str]], template: str = "<|{role}|>\n{text}\n<|end|>\n") -> str:
    return "".join(template.format(role=role, text=text) for role, text in turns)


def _parse(template: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [parse_transcript(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key"),
                    pa.array([[role for role, _ in t] for t in turns], pa.list_(pa.string())),
                    pa.array([render(t, template) for t in turns], pa.string()),
                ],
                names=["key", "roles", "chat"],
            )

    return run


def format_chats(
    transcripts: DataFrame, key: str, text: str, template: str = "<|{role}|>\n{text}\n<|end|>\n"
) -> DataFrame:
    """``key``, the ``roles`` of the recovered turns, and the ``chat`` that they render to.

    One row for each transcript, in no order; a null or blank one has no roles and an empty
    chat.  Repeated rows and null keys stay as they are; other columns are left out.
    """
    kind = transcripts.schema[key].dataType.simpleString()
    rows = transcripts.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(_parse(template), f"key {kind}, roles array<string>, chat string").withColumnRenamed("key", key)
