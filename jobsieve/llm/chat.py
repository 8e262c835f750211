"""Repairing the turns of conversations at least cost, and rendering them.

Legal conversations are the paths of a small automaton: an optional system turn,
then user and assistant in alternation. Dynamic programming chooses for every
turn whether it keeps its role, is relabelled, is merged into the turn before or
has empty turns put before it, so that the whole conversation is legal at the
least total cost.

Conversations are cut where Spark's range partitions end, so a very long one is
spread over tasks. Each stretch is first summed up by the least cost from every
state before it to every state after it; these small tables are combined in
order, which tells each stretch its first and last state.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.llm.staging import staged

ROLES = ("system", "user", "assistant")

# States are the role of the last turn; START is none yet.
START = 3
_LEGAL = {(START, 0), (START, 1), (0, 1), (1, 2), (2, 1)}
MERGE, INSERT, RELABEL = 1.0, 2.0, 3.0
_UNKNOWN_ROLE = 0.5

_SPLIT = "conv_id long, part int, steps array<double>"
_BOUNDS = "conv_id long, part int, before int, after int, final boolean"
_TURNS = ("conv_id long, part int, place long, turn long, role string, given_role string, action string, "
          "inserted int, piece string")


def _inserted(before: int, role: int) -> tuple[int, ...] | None:
    """The fewest empty turns that make ``role`` legal after ``before``."""
    if (before, role) in _LEGAL:
        return ()
    for one in (1, 2):
        if (before, one) in _LEGAL and (one, role) in _LEGAL:
            return (one,)
    return None


def _step_costs(given: int) -> np.ndarray:
    """Least cost of one turn of role ``given`` (START: none known) from each
    state to each state."""
    costs = np.full((4, 4), np.inf)
    for before in range(4):
        for role in range(3):
            change = 0.0 if role == given else _UNKNOWN_ROLE if given == START else RELABEL
            if before == role:
                costs[before, role] = change + MERGE
            if (put := _inserted(before, role)) is not None:
                costs[before, role] = min(costs[before, role], change + INSERT * len(put))
    return costs


STEPS = [_step_costs(given) for given in range(4)]


def _through(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Least costs of two stretches one after the other."""
    return (first[:, :, None] + second[None]).min(axis=1)


def _best_states(steps: list[np.ndarray], before: int, after: int | None) -> list[int]:
    """States along the cheapest way through the steps, ties to the first role."""
    cost = np.full(4, np.inf)
    cost[before] = 0
    came = []
    for step in steps:
        total = cost[:, None] + step
        came.append(total.argmin(axis=0))
        cost = total.min(axis=0)
    states = [int(cost.argmin()) if after is None else after]
    for back in reversed(came):
        states.append(int(back[states[-1]]))
    return states[::-1]


# What begins and ends a turn in the default template.
MARKERS = ("<|im_start|>", "<|im_end|>")


def chatml(role: str, text: str | None) -> tuple[str, str]:
    """How a turn begins, with its text, and how it ends."""
    return f"{MARKERS[0]}{role}\n{text or ''}", f"{MARKERS[1]}\n"


def _escaped(text: str | None, markers: tuple[str, ...]) -> str:
    """A text whose markers have a backslash after their first character."""
    text = text or ""
    for marker in markers:
        text = text.replace(marker, f"{marker[0]}\\{marker[1:]}")
    return text


def _codes(roles: list[str | None]) -> list[int]:
    known = {role: code for code, role in enumerate(ROLES)}
    return [known.get((role or "").strip().lower(), START) for role in roles]


def _in_order(rows: pa.Table) -> pa.Table:
    return rows.sort_by([("turn", "ascending"), ("mark", "ascending")])


def _sum_up(key: tuple, rows: pa.Table) -> pa.Table:
    total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for code in _codes(_in_order(rows)["role"].to_pylist()):
        total = _through(total, STEPS[code])
    return pa.table({"conv_id": [key[0].as_py()], "part": pa.array([key[1].as_py()], pa.int32()),
                     "steps": [total.reshape(-1).tolist()]}, pa.schema([
                         ("conv_id", pa.int64()), ("part", pa.int32()), ("steps", pa.list_(pa.float64()))]))


def _bounds(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("part")
    states = _best_states([np.array(step).reshape(4, 4) for step in rows["steps"].to_pylist()], START, None)
    return pa.table({"conv_id": rows["conv_id"], "part": rows["part"], "before": pa.array(states[:-1], pa.int32()),
                     "after": pa.array(states[1:], pa.int32()),
                     "final": [place == len(rows) - 1 for place in range(len(rows))]})


def _render(template: Callable[[str, str | None], tuple[str, str]], markers: tuple[str, ...]):
    def render(key: tuple, rows: pa.Table) -> pa.Table:
        rows = _in_order(rows)
        given, texts = rows["role"].to_pylist(), [_escaped(text, markers) for text in rows["text"].to_pylist()]
        before, after, final = (rows[name][0].as_py() for name in ("before", "after", "final"))
        codes = _codes(given)
        states = _best_states([STEPS[code] for code in codes], START if before is None else before, after)
        out: dict[str, list] = {name: [] for name in ("role", "action", "inserted", "piece")}
        for (last, role), code, text in zip(pairwise(states), codes, texts, strict=True):
            put = _inserted(last, role)
            merged = put is None or (last == role and INSERT * len(put) >= MERGE)
            close = "" if last == START else template(ROLES[last], "")[1]
            if merged:
                piece = "\n" + text
            else:
                piece = close + "".join("".join(template(ROLES[one], "")) for one in put) + template(ROLES[role], text)[0]
            out["role"].append(ROLES[role])
            out["action"].append("merge" if merged else "keep" if role == code else "relabel")
            out["inserted"].append(0 if merged else len(put))
            out["piece"].append(piece)
        if final is not False:
            out["piece"][-1] += template(ROLES[states[-1]], "")[1]
        count = len(rows)
        return pa.table({
            "conv_id": rows["conv_id"], "part": rows["part"], "place": pa.array(range(count), pa.int64()),
            "turn": rows["turn"], "role": out["role"], "given_role": rows["role"], "action": out["action"],
            "inserted": pa.array(out["inserted"], pa.int32()), "piece": out["piece"]})
    return render


def format_conversations(turns: DataFrame, template: Callable[[str, str | None], tuple[str, str]] = chatml,
                         markers: tuple[str, ...] = MARKERS) -> DataFrame:
    """One row per turn: its repaired role, what was done, and the piece of the
    rendered conversation that it gives.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. The
    pieces of a conversation, joined by (part, place), are its rendered text, so
    not even the longest conversation must fit one task. ``markers`` of the template
    that stand in a text are escaped, so that no text can pretend to be a turn. Turns of equal or null
    number are ordered by a hash of role and text, nulls last. A null or unknown
    role is relabelled at little cost, a null text is empty, rows without a
    conv_id form one conversation, repeated rows are turns of their own, and an
    empty table gives no rows.
    """
    mark = F.xxhash64("role", "text")
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    rows = staged(rows.withColumn("mark", mark)
                  .repartitionByRange("conv_id", F.asc_nulls_last("turn"), "mark")
                  .withColumn("part", F.spark_partition_id()), "turns")
    cut = (rows.groupBy("conv_id").agg(F.min("part").alias("low"), F.max("part").alias("high"))
           .where("low < high").select(F.col("conv_id").alias("cut_id")))
    pieces = rows.drop("text").join(cut, F.col("conv_id").eqNullSafe(F.col("cut_id")), "left_semi")
    bounds = staged(pieces.groupBy("conv_id", "part").applyInArrow(_sum_up, _SPLIT)
                    .groupBy("conv_id").applyInArrow(_bounds, _BOUNDS), "bounds").select(
        F.col("conv_id").alias("of"), F.col("part").alias("of_part"), "before", "after", "final")
    placed = rows.join(bounds, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")), "left")
    return placed.drop("of", "of_part").groupBy("conv_id", "part").applyInArrow(_render(template, markers), _TURNS)
