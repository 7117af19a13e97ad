"""Turn plain transcripts into chat turns with a hidden Markov model over their lines.

Each line is the first or a further line of a turn by some role. The model sees two features of it: its
speaker marker, the word before a colon, bracket or similar sign, and its shape. Frequencies of markers, shapes and
transitions are counted on transcripts with known roles; Viterbi's algorithm then finds the likeliest roles,
also where a marker is missing, new or part of the text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKER = re.compile(r"^[\W_]{0,4}([^\W\d_]{1,20})[*\]) ]{0,4}[:>\]]\s*")
TURNS = "array<struct<role:string,content:string>>"


def marker(line: str) -> str:
    found = MARKER.match(line)
    return found[1].lower() if found else ""


def shape(line: str) -> str:
    """The line's length in steps that double, and whether it asks something."""
    return f"{len(line).bit_length()}{'?' if line.rstrip().endswith('?') else ''}"


@dataclass(frozen=True)
class RoleModel:
    """``states`` are (role, whether the turn begins); log frequencies have one column for each."""

    states: list[tuple[str, bool]]
    starts: np.ndarray
    moves: np.ndarray
    features: dict[tuple[str, str], np.ndarray]
    unseen: dict[str, np.ndarray]

    def path(self, lines: list[str]) -> list[int]:
        """The likeliest states by Viterbi's algorithm."""
        seen = [self.features.get(("marker", marker(x)), self.unseen["marker"])
                + self.features.get(("shape", shape(x)), self.unseen["shape"]) for x in lines]
        best, back = self.starts + seen[0], []
        for scores in seen[1:]:
            reach = best[:, None] + self.moves
            back.append(reach.argmax(0))
            best = reach.max(0) + scores
        states = [int(best.argmax())]
        for before in reversed(back):
            states.append(int(before[states[-1]]))
        return states[::-1]

    def turns(self, text: str | None) -> list[dict[str, str]]:
        """The text's turns without their markers; none for a text without a word."""
        if not (text or "").strip() or not self.states:
            return []
        found: list[tuple[str, list[str]]] = []
        lines = text.split("\n")
        for line, state in zip(lines, self.path(lines), strict=True):
            role, begins = self.states[state]
            if begins or not found:
                known = ("marker", marker(line)) in self.features
                found.append((role, [MARKER.sub("", line, count=1) if known else line]))
            else:
                found[-1][1].append(line)
        return [{"role": role, "content": "\n".join(lines).strip()} for role, lines in found]


def learn_roles(transcripts: DataFrame, text: str = "text", roles: str = "line_roles", max_markers: int = 1000) -> RoleModel:
    """Count a model on transcripts whose ``roles`` name each line's role, with a + where a turn begins.

    All rows are counted; the model keeps the ``max_markers`` most frequent markers. Rows in which lines and roles
    differ in number, and nulls, are left out. Without rows the model finds no turns.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for body, states in zip(batch["text"], batch["roles"], strict=True):
                lines = body.split("\n")
                if len(lines) == len(states):
                    seen.update(("move", a, b) for a, b in zip(["", *states], states, strict=False))
                    seen.update(("marker", s, marker(x)) for x, s in zip(lines, states, strict=True))
                    seen.update(("shape", s, shape(x)) for x, s in zip(lines, states, strict=True))
        yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["kind", "state", "value", "n"])

    rows = transcripts.select(transcripts[text].alias("text"), transcripts[roles].alias("roles")).dropna()
    counts = rows.mapInPandas(count, "kind string, state string, value string, n long").groupBy("kind", "state", "value")
    counts = counts.agg(F.sum("n").alias("n"))
    frequent = counts.where("kind = 'marker'").groupBy("value").agg(F.sum("n").alias("m")).orderBy(F.desc("m"), "value")
    frequent = [r["value"] for r in frequent.limit(max_markers).collect()]
    seen = counts.where((F.col("kind") != "marker") | F.col("value").isin(frequent)).collect()
    names = sorted({r["value"] for r in seen if r["kind"] == "move"})
    column = {s: i for i, s in enumerate(names)}
    moves = np.full((len(names) + 1, len(names)), 0.1)
    tables: dict[tuple[str, str], np.ndarray] = {}
    for r in seen:
        if r["kind"] == "move":
            moves[column.get(r["state"], -1), column[r["value"]]] += r["n"]
        else:
            tables.setdefault((r["kind"], r["value"]), np.full(len(names), 0.1))[column[r["state"]]] += r["n"]
    sums = {kind: sum((v for (k, _), v in tables.items() if k == kind), np.full(len(names), 0.1)) for kind in ("marker", "shape")}
    moves = np.log(moves / moves.sum(1, keepdims=True)) if names else moves
    return RoleModel([(s.rstrip("+"), s.endswith("+")) for s in names], moves[-1], moves[:-1],
                     {k: np.log(v / sums[k[0]]) for k, v in tables.items()},
                     {kind: np.log(0.1 / total) for kind, total in sums.items()})


def render(turns: list[dict[str, str]]) -> str:
    """The canonical text of a chat: a line with the role, the content, a line that ends the turn."""
    return "".join(f"<|{t['role']}|>\n{t['content']}\n<|end|>\n" for t in turns)


def format_chats(transcripts: DataFrame, model: RoleModel, keep: tuple[str, ...] = ("conv_id",), text: str = "text") -> DataFrame:
    """The ``keep`` columns of every row with ``turns`` and ``chat``, their canonical text; '' where there are none."""
    shared = transcripts.sparkSession.sparkContext.broadcast(tuple(vars(model).values()))

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = RoleModel(*shared.value)
        for batch in batches:
            turns = [model.turns(t) for t in batch.pop("_text")]
            yield batch.assign(turns=turns, chat=[render(t) for t in turns])

    rows = transcripts.select(*(transcripts[c] for c in keep), transcripts[text].alias("_text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInPandas(parse, f"{fields}, turns {TURNS}, chat string")
