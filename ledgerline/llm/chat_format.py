"""Repairs the turn order of conversations at the lowest cost and renders them.

A conversation may open with a system message; then user and assistant
alternate, the user first. Turns that break this are merged with the message
before, given another role, or preceded by an empty user message. A dynamic
program over the roles chooses the cheapest repair of a whole conversation.

Turns are sorted into ranges, so a conversation of any length may span many
tasks. Each task sums up its part of such a conversation in a small table of
costs from each role before it to each role after it. Joined in order, these
tables tell the role at each border, and every task then repairs its own part.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import materialize

ROLES = ("system", "user", "assistant")
NOTHING = 3  # before the first message
MERGE, INSERT, RELABEL, LABEL = 2, 4, 5, 1
NEVER = 1 << 40

#: Cost of a message's role (column) after the role before it (row).
FOLLOWS = np.array(
    [
        [MERGE, 0, INSERT],
        [NEVER, MERGE, 0],
        [NEVER, 0, MERGE],
        [0, 0, INSERT],
    ],
    dtype=np.int64,
)

PIECES = "conv_id long, place long, turn long, role string, action string, piece string"


def role_costs(role: str | None) -> np.ndarray:
    """Cost of giving a turn each role: none for its own; little if it has no known role."""
    known = (role or "").strip().lower()
    return np.array([RELABEL if known in ROLES else LABEL] * 3) * (np.array(ROLES) != known)


def border_costs(roles: list[str | None]) -> np.ndarray:
    """Least cost of these turns for each role before (row) and after them (column)."""
    costs = np.full((4, 4), NEVER, dtype=np.int64)
    np.fill_diagonal(costs, 0)
    for role in roles:
        step = FOLLOWS + role_costs(role)
        costs = np.c_[np.minimum((costs[:, :, None] + step[None]).min(axis=1), NEVER), np.full(4, NEVER)]
    return costs


def repair(roles: list[str | None], before: int = NOTHING, last: int | None = None) -> list[int]:
    """The cheapest new role of each turn; of equal ones the first in ``ROLES``.

    ``before`` is the role before the turns, ``last`` the one that they must end with.
    """
    costs, came_from = np.full(4, NEVER, dtype=np.int64), []
    costs[before] = 0
    for role in roles:
        ways = costs[:, None] + FOLLOWS + role_costs(role)
        came_from.append(ways.argmin(axis=0))
        costs = np.r_[np.minimum(ways.min(axis=0), NEVER), NEVER]
    at, chosen = int(costs.argmin()) if last is None else last, []
    for ways in reversed(came_from):
        chosen.append(at)
        at = int(ways[at])
    return chosen[::-1]


def border_roles(parts: list[tuple[int, np.ndarray]]) -> dict[int, tuple[int, int]]:
    """The roles before and at the end of each task's part of one conversation, given in order."""
    costs, ways = np.full(4, NEVER, dtype=np.int64), []
    costs[NOTHING] = 0
    for _, table in parts:
        through = costs[:, None] + table
        ways.append(through.argmin(axis=0))
        costs = np.minimum(through.min(axis=0), NEVER)
    at, found = int(costs.argmin()), {}
    for (task, _), way in zip(reversed(parts), reversed(ways)):
        found[task] = (int(way[at]), at)
        at = int(way[at])
    return found


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, list[dict]]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, turns in groupby(rows, key=lambda r: r["conv_id"]):
        yield conv_id, list(turns)


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost tables of the first and the last conversation of a task, which others may share."""
    task, found = TaskContext.get().partitionId(), []
    for conv_id, roles in groupby(((i, r) for b in batches for i, r in zip(b.column(0).to_pylist(), b.column(1).to_pylist())), key=lambda x: x[0]):
        roles = [r for _, r in roles]
        found = found[:1] + [(conv_id, roles)]
    for conv_id, roles in found:
        table = border_costs(roles).ravel().tolist()
        yield pa.RecordBatch.from_arrays([pa.array([task], pa.int32()), pa.array([conv_id], pa.int64()), pa.array([table], pa.list_(pa.int64()))], names=["task", "conv_id", "costs"])


def _render(turns: list[dict], roles: list[int], before: int, ends: bool) -> Iterator[tuple]:
    for turn, role in zip(turns, roles):
        text = (turn["text"] or "").replace("<|", "< |")  # a text can't open a message
        close = "" if before == NOTHING else "<|end|>\n"
        if FOLLOWS[before, role] == INSERT:
            yield turn["conv_id"], 2 * turn["place"], None, "user", "insert", f"{close}<|user|>\n"
            before, close = 1, "<|end|>\n"
        if role == before:
            action, piece = "merge", f"\n{text}"
        else:
            action = "keep" if role_costs(turn["role"])[role] == 0 else "relabel"
            piece = f"{close}<|{ROLES[role]}|>\n{text}"
        if ends and turn is turns[-1]:
            piece += "<|end|>\n"
        yield turn["conv_id"], 2 * turn["place"] + 1, turn["turn"], ROLES[role], action, piece
        before = role


def format_conversations(turns: DataFrame) -> DataFrame:
    """The rendered pieces of each repaired conversation.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``. Returns a row
    for each turn and each inserted message: ``conv_id``, ``place`` (pieces of a
    conversation read in this order make its transcript), ``turn``, the new
    ``role``, ``action`` (keep, merge, relabel or insert) and ``piece``.

    Turns without a number come last; turns of one number follow by role and
    text, repeated ones too. A null ``conv_id`` is a conversation of its own, an
    unknown role takes the one that fits, and a null text is empty. An empty
    table gives no rows.
    """
    slim = turns.selectExpr("cast(conv_id as long) as conv_id", "role", "text", "cast(turn as long) as turn")
    order = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_last(), F.col("role").asc_nulls_last(), F.col("text").asc_nulls_last()]
    ranges = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Both passes must see the same ranges, so the sorted turns are kept.
    ranged = materialize(
        slim.repartitionByRange(ranges, *order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    )
    parts = ranged.select("conv_id", "role").mapInArrow(_borders, "task int, conv_id long, costs array<long>").collect()  # two rows a task at most
    borders: dict[tuple[int, int | None], tuple[int, int, bool]] = {}
    for conv_id, own in groupby(sorted(parts, key=lambda p: (p.conv_id is not None, p.conv_id or 0, p.task)), key=lambda p: p.conv_id):
        tables = [(p.task, np.array(p.costs).reshape(4, 4)) for p in own]
        shared = border_roles(tables)
        borders |= {(task, conv_id): (*shared[task], task == tables[-1][0]) for task, _ in tables}

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, rows = TaskContext.get().partitionId(), []

        def batch():
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            return pa.RecordBatch.from_arrays(columns, names=["conv_id", "place", "turn", "role", "action", "piece"])

        for conv_id, own in _conversations(batches):
            before, last, ends = borders.get((task, conv_id), (NOTHING, None, True))
            rows += _render(own, repair([t["role"] for t in own], before, last), before, ends)
            if len(rows) >= 5000:
                yield batch()
                rows = []
        yield batch()

    return ranged.mapInArrow(rendered, PIECES)


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation, repaired and rendered for training."""
    return format_conversations(spark.read.parquet(f"{data_dir}/conversations.parquet"))
