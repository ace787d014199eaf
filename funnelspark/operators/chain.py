"""Absorbing Markov chain over observed stage moves.

Spark does the heavy part: counting moves ``(from, to)`` over the whole log,
with map-side combining. The result has one row per distinct pair of stage
values, so its size is bounded by the stage vocabulary, not by the log. The
linear systems are then solved on that small table in one pandas task by
eliminating one state after another. Only observed moves are stored, so memory
follows the table and not the square of the number of states.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHAIN_SCHEMA = "state string, exits long, win_probability double, steps double"


def move_counts(rows: DataFrame, weight: str | None = None) -> DataFrame:
    """Counts of moves between different values: ``old_value, new_value, n``.

    A row stands for one move, or for as many as its column ``weight`` says.
    """
    return (rows.filter(F.col("old_value") != F.col("new_value"))
            .groupBy("old_value", "new_value").agg(F.sum(weight or F.lit(1)).alias("n")))


def _reaching(rows: dict[str, dict[str, float]], targets: set[str]) -> set[str]:
    """States from which some target can be reached, the targets included."""
    before: dict[str, list[str]] = {}
    for state, moves in rows.items():
        for other in moves:
            before.setdefault(other, []).append(state)
    found, open_states = set(targets), list(targets)
    while open_states:
        new = set(before.get(open_states.pop(), ())) - found
        found |= new
        open_states += new
    return found


def _solve(rows: dict[str, dict[str, float]], right: dict[str, float]) -> dict[str, float]:
    """Solve ``x(a) = right(a) + sum_b rows[a][b] x(b)`` over the keys of ``right``.

    States with few moves go first, which keeps the rows of the others short.
    """
    left = {a: {b: w for b, w in rows.get(a, {}).items() if b in right} for a in right}
    right, entering = dict(right), {a: set() for a in right}
    for a, moves in left.items():
        for b in moves:
            entering[b].add(a)
    order = sorted(right, key=lambda s: (len(left[s]) * len(entering[s]), s))
    for s in order:
        stay = 1.0 - left[s].pop(s, 0.0)
        left[s] = {b: w / stay for b, w in left[s].items()}
        right[s] /= stay
        for b in left[s]:
            entering[b].discard(s)
        for a in entering[s] - {s}:
            weight = left[a].pop(s)
            right[a] += weight * right[s]
            for b, w in left[s].items():
                left[a][b] = left[a].get(b, 0.0) + weight * w
                entering[b].add(a)
    solved: dict[str, float] = {}
    for s in reversed(order):
        solved[s] = right[s] + sum(w * solved[b] for b, w in left[s].items())
    return solved


def solve_chain(moves: pd.DataFrame, won: str, lost: tuple[str, ...], certain: float = 1e-9,
                dead_ends_close: bool = False) -> pd.DataFrame:
    """Win probability and expected steps to absorption for every non-absorbing state.

    ``win_probability`` is the least non-negative solution of
    ``p(a) = sum_b P(a, b) p(b)`` with ``p(won) = 1`` and ``p(lost) = 0``;
    ``steps`` solves ``e(a) = 1 + sum_b P(a, b) e(b)`` over the states from which
    absorption is certain and is null elsewhere. With ``dead_ends_close`` a path also
    ends in a state that no move leaves; otherwise absorption means a close.
    """
    exits = moves.groupby("old_value")["n"].sum().to_dict()
    closed = {won, *lost}
    rows: dict[str, dict[str, float]] = {}
    for a, b, n in moves[["old_value", "new_value", "n"]].itertuples(index=False):
        if a not in closed:
            rows.setdefault(a, {})[b] = rows.get(a, {}).get(b, 0.0) + n / exits[a]

    def absorption(targets: set[str]) -> dict[str, float]:
        live = _reaching(rows, targets) & set(rows)
        return _solve(rows, {a: sum(w for b, w in rows[a].items() if b in targets) for a in live})

    dead_ends = {b for moves_out in rows.values() for b in moves_out} - set(rows) if dead_ends_close else set()
    wins, any_close = absorption({won}), absorption(closed | dead_ends)
    steps = _solve(rows, {a: 1.0 for a, p in any_close.items() if p >= 1.0 - certain})
    states = sorted(rows)
    return pd.DataFrame({
        "state": states, "exits": np.array([exits[s] for s in states], "int64"),
        "win_probability": [min(1.0, max(0.0, wins.get(s, 0.0))) for s in states],
        "steps": np.array([steps.get(s, np.nan) for s in states], float)})


def absorbing_chain(moves: DataFrame, won: str, lost: tuple[str, ...], dead_ends_close: bool = False) -> DataFrame:
    """Chain measures per non-absorbing state appearing as an old value, from :func:`move_counts`."""
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        return solve_chain(pdf, won, tuple(lost), dead_ends_close=dead_ends_close)

    return (moves.withColumn("_chain", F.lit(0))
            .groupBy("_chain")
            .applyInPandas(lambda pdf: solve(pdf.drop(columns=["_chain"])), CHAIN_SCHEMA))
