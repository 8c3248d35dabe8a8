"""Recover who speaks in chat transcripts and render their turns in one canonical form."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.storage import in_order, new_folder, store

ROLES = ("system", "user", "assistant")
#: What transcripts call each role, in role columns and in markers such as "Human:".
NAMES = {
    "system": "system", "developer": "system", "instructions": "system",
    "user": "user", "human": "user", "customer": "user", "question": "user", "q": "user",
    "assistant": "assistant", "bot": "assistant", "ai": "assistant", "gpt": "assistant", "model": "assistant",
    "answer": "assistant", "a": "assistant",
}
MARKER = re.compile(r"\s*[*#<\[(|]*\s*([A-Za-z]+)\s*[*#>\])|]*\s*:\s*[*]*\s*")
BEGIN, END = "<|im_start|>", "<|im_end|>"
TURNS = "conv_id long, turn string, part int, role string, text string, rendered string"


@dataclass
class TurnModel:
    """Log-probabilities of a hidden Markov model whose states are the roles.

    A name given by a marker is right with ``named``, one from the role column with
    ``known``. Without one, lines of a message stay with its speaker, and messages
    take turns.
    """

    named: float = 0.999
    known: float = 1 - 1e-12
    stays: float = 0.999
    start: tuple[float, float, float] = (0.1, 0.8, 0.1)
    after: tuple[tuple[float, float, float], ...] = ((0.05, 0.9, 0.05), (0.02, 0.08, 0.9), (0.02, 0.9, 0.08))
    question: tuple[float, float, float] = (0.05, 0.4, 0.15)
    long_line: tuple[float, float, float] = (0.3, 0.2, 0.5)

    def move(self, opens: bool, named: bool) -> np.ndarray:
        """Transition scores into a line that opens a message or carries a marker, or continues one."""
        if opens or named:
            return np.log(np.array(self.after))
        other = (1 - self.stays) / (len(ROLES) - 1)
        return np.log(np.full((len(ROLES), len(ROLES)), other) + np.eye(len(ROLES)) * (self.stays - other))

    def emit(self, name: str | None, marked: bool, line: str) -> np.ndarray:
        """How well each role explains a line and its speaker name."""
        asks, is_long = np.array(self.question), np.array(self.long_line)
        score = np.log(asks if line.rstrip().endswith("?") else 1 - asks) + np.log(is_long if len(line) > 200 else 1 - is_long)
        if name is not None:
            right = np.array([role == name for role in ROLES])
            trust = self.named if marked else self.known
            score = score + np.log(np.where(right, trust, (1 - trust) / (len(ROLES) - 1)))
        return score


def split_lines(text: str | None, role: str | None) -> list[tuple[str | None, bool, str]]:
    """Lines of a message as (speaker name, whether a marker stood there, text without the marker).

    A known name in the role column holds for all lines, whatever they look like.
    """
    known = NAMES.get((role or "").strip().lower())
    if known:
        return [(known, False, line) for line in (text or "").split("\n")]
    lines: list[tuple[str | None, bool, str]] = []
    for line in (text or "").split("\n"):
        found = MARKER.match(line)
        name = NAMES.get(found[1].lower()) if found else None
        lines.append((name, True, line[found.end() :]) if name else (None, False, line))
    return lines


def render(role: str, text: str) -> str:
    """One turn between its marks; marks inside the text are broken up."""
    text = text.replace("<|", "< |").strip()
    return f"{BEGIN}{role}\n{text}{END}\n"


def _steps(model: TurnModel, rows: pd.DataFrame) -> tuple[list[np.ndarray], list[np.ndarray], list[tuple[int, bool, str]]]:
    """Transition and emission scores of every line, and (row, marked, text) of each."""
    moves, emits, lines = [], [], []
    table = {key: model.move(*key) for key in ((False, False), (False, True), (True, False), (True, True))}
    for k, (text, role) in enumerate(zip(rows["text"], rows["role"], strict=True)):
        for n, (name, marked, line) in enumerate(split_lines(text, role)):
            moves.append(table[n == 0, marked])
            emits.append(model.emit(name, marked, line))
            lines.append((k, marked, line))
    return moves, emits, lines


def _best_path(moves: list[np.ndarray], emits: list[np.ndarray], enter: np.ndarray, leave: np.ndarray) -> list[int]:
    """Viterbi: the best roles between scores for entering and for leaving the lines."""
    score, back = enter, []
    for move, emit in zip(moves, emits, strict=True):
        through = score[:, None] + move
        back.append(through.argmax(axis=0))
        score = through.max(axis=0) + emit
    state = int((score + leave).argmax())
    path = []
    for pointers in reversed(back):
        path.append(state)
        state = int(pointers[state])
    return path[::-1]


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut sorted rows where the range part or the conversation changes."""
    held: pd.DataFrame | None = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        ids, parts = held["conv_id"].to_numpy(), held["position"].to_numpy() >> 33
        cuts = [0, *(np.flatnonzero((ids[1:] != ids[:-1]) | (parts[1:] != parts[:-1])) + 1)]
        for begin, end in pairwise(cuts):
            yield held.iloc[begin:end]
        held = held.iloc[cuts[-1] :]
    if held is not None and len(held):
        yield held


def _part(rows: pd.DataFrame) -> int:
    return int(rows["position"].iloc[0]) >> 33


def _conversations(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, bool, bool]]:
    """Yield (rows of one conversation, first of its range part, last of it)."""
    before, rows = None, None
    for after in _runs(batches):
        if rows is not None:
            yield rows, before is None or _part(before) != _part(rows), _part(after) != _part(rows)
        before, rows = rows, after
    if rows is not None:
        yield rows, before is None or _part(before) != _part(rows), True


def _summarizer(model: TurnModel) -> Callable:
    """For the first and last conversation of each range part: best scores from any role to any role."""

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, first, last in _conversations(batches):
            if first or last:
                best = np.where(np.eye(len(ROLES)), 0.0, -np.inf)
                moves, emits, _ = _steps(model, rows)
                for move, emit in zip(moves, emits, strict=True):
                    best = (best[:, :, None] + move[None]).max(axis=1) + emit
                yield pd.DataFrame({
                    "part": [_part(rows)], "conv_id": [int(rows["conv_id"].iloc[0])],
                    "first": [first], "last": [last], "best": [best.ravel().tolist()],
                })

    return summarize


def _borders(summaries: list, start: np.ndarray) -> dict[int, tuple[list[float], list[float]]]:
    """For each range part: scores of what precedes its first conversation and of what follows its last."""
    by_part: dict[int, dict[str, tuple[int, np.ndarray, bool]]] = {}
    for row in summaries:
        best = np.array(row["best"]).reshape(len(ROLES), -1)
        own = by_part.setdefault(row["part"], {})
        whole = row["first"] and row["last"]
        if row["first"]:
            own["first"] = (row["conv_id"], best, whole)
        if row["last"]:
            own["last"] = (row["conv_id"], best, whole)
    parts = sorted(by_part)
    enter, leave = {}, {}
    conversation, score = None, start
    for part in parts:
        first, last = by_part[part]["first"], by_part[part]["last"]
        before = score if first[0] == conversation else start
        enter[part] = before.tolist()
        score = ((before if last[2] else start)[:, None] + last[1]).max(axis=0)
        conversation = last[0]
    conversation, score = None, np.zeros(len(ROLES))
    for part in reversed(parts):
        first, last = by_part[part]["first"], by_part[part]["last"]
        after = score if last[0] == conversation else np.zeros(len(ROLES))
        leave[part] = after.tolist()
        score = (first[1] + (after if first[2] else np.zeros(len(ROLES)))[None, :]).max(axis=1)
        conversation = first[0]
    return {part: (enter[part], leave[part]) for part in parts}


def _rendered(turns: list[tuple]) -> pd.DataFrame:
    texts = ["\n".join(turn[4]) for turn in turns]
    rows = [(*turn[:4], text, render(turn[3], text)) for turn, text in zip(turns, texts, strict=True)]
    return pd.DataFrame(rows, columns=[field.split()[0] for field in TURNS.split(", ")])


def _decoder(model: TurnModel, borders: dict, start: np.ndarray) -> Callable:
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turns: list[tuple] = []
        for rows, first, last in _conversations(batches):
            border = borders[_part(rows)] if first or last else None
            enter = np.array(border[0]) if first else start
            leave = np.array(border[1]) if last else np.zeros(len(ROLES))
            moves, emits, lines = _steps(model, rows)
            ids = list(zip(rows["conv_id"], rows["turn"], strict=True))
            open_row, part = -1, 0
            for (k, marked, line), state in zip(lines, _best_path(moves, emits, enter, leave), strict=True):
                if k == open_row and not marked and turns[-1][3] == ROLES[state]:
                    turns[-1][4].append(line)
                else:
                    part = part + 1 if k == open_row else 0
                    turns.append((*ids[k], part, ROLES[state], [line]))
                open_row = k
            if len(turns) > 5000:
                yield _rendered(turns)
                turns = []
        yield _rendered(turns)

    return decode


def canonical_turns(messages: DataFrame, model: TurnModel | None = None) -> DataFrame:
    """Recover the role of every line and render the turns of all conversations.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; a text may be a
    whole transcript with markers such as "User:" at its lines. Where the role column
    names a known role, it decides and the text stays as it is. Other roles follow
    from markers and features of the lines, by the Viterbi algorithm over each whole
    conversation.

    Returns conv_id, turn, part (from 0, within the message), role, text (without
    markers) and rendered. A null or empty text gives one empty turn; null turns
    come first; repeated messages stay; each message without conv_id is a
    conversation of its own and keeps the null. A conversation may span many partitions: each
    contributes its best scores from role to role, from which every partition
    learns what precedes and follows it.
    """
    model = model or TurnModel()
    folder = new_folder(messages.sparkSession, "chat-turns")
    own = messages.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text",
        F.xxhash64("role", "text").alias("tie"), F.monotonically_increasing_id().alias("row"),
    )
    ordered = store(in_order(own, "conv_id", "turn", "tie", "row").drop("tie", "row"), f"{folder}/messages")
    # files keep the order and the parts of the range partitions, whatever splits a reader makes of them
    parts = ordered.withColumn("part", F.shiftright("position", 33)).repartition("part").sortWithinPartitions("position")
    # as text, because a missing number would turn the others into floating point
    parts = parts.withColumn("turn", F.col("turn").cast("string")).drop("part")
    start = np.log(np.array(model.start))
    schema = "part long, conv_id long, first boolean, last boolean, best array<double>"
    borders = _borders(parts.mapInPandas(_summarizer(model), schema).collect(), start)
    turns = parts.mapInPandas(_decoder(model, borders, start), TURNS).withColumn("turn", F.col("turn").cast("long"))
    alone = messages.filter("conv_id is null")
    if alone.isEmpty():
        return turns
    numbered = alone.withColumn("conv_id", F.monotonically_increasing_id())
    return turns.unionByName(canonical_turns(numbered, model).withColumn("conv_id", F.lit(None).cast("long")))
