"""Exact budgeted selection inside one bounded group (NumPy).

These functions run inside Spark tasks, one call per group, on groups that
Spark has already pruned to a size that does not depend on the input
(:mod:`pitchside.operators.knapsack`). They need only NumPy and Arrow and are
pickled by value, so executors need no installed copy of this package.

Order of preference between two sets of candidates, everywhere:

1. the larger total value (values are whole millionths, so sums are exact);
2. then the lower total cost;
3. then the smaller sum of 2**number, numbering candidates in input order.

Rule 3 means a later candidate is avoided whenever an equal set without it
exists. The dynamic programme below processes candidates in input order and,
on a full tie, keeps the set without the current candidate; because 2**i
exceeds the sum of all smaller powers, that is exactly rule 3.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

try:
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass

def undominated(costs: np.ndarray, values: np.ndarray, k: int) -> np.ndarray:
    """Indices (ascending) of candidates that can be part of a best set of at most ``k``.

    A candidate is dominated when ``k`` others are at least as good: no dearer,
    worth at least as much, and earlier in input order when equal in both. Any
    set holding a dominated candidate can swap it for a dominator it lacks and
    be preferred, so dropping dominated candidates never changes the answer,
    for one cost limit or a shared one.
    """
    n = len(costs)
    if k <= 0:
        return np.arange(0)
    if n <= k:
        return np.arange(n)
    order = np.lexsort((np.arange(n), -values, costs))
    best: list[int] = []
    keep = np.zeros(n, dtype=bool)
    for i, v in zip(order.tolist(), values[order].tolist()):
        if len(best) < k or v > best[0]:
            keep[i] = True
            best.append(v)
            best.sort()
            if len(best) > k:
                best.pop(0)
    return np.nonzero(keep)[0]


def _score_type(largest: int) -> type:
    """The type of scores up to ``largest``: Python's own whole numbers where 64 bits are too few."""
    return np.int64 if largest < 1 << 62 else object


def line_table(costs: np.ndarray, values: np.ndarray, k: int, cap: int):
    """Fill the selection table for candidates in input order.

    Returns ``(value, cost, take)``: ``value[c]`` and ``cost[c]`` describe the best
    set of at most ``k`` candidates with total cost at most ``c``, and
    ``take[i, j, c]`` records whether the best set of at most ``j``, restricted to
    the first ``i + 1`` candidates, contains candidate ``i``. One table answers
    every cost limit up to ``cap``.
    """
    # Costs stay below ``scale``, so one number orders sets by value, then by cost.
    scale = cap + 1
    score = np.zeros((k + 1, scale), dtype=_score_type((k * int(np.abs(values).max(initial=0)) + 1) * scale))
    take = np.zeros((len(costs), k + 1, scale), dtype=bool)
    for i, (w, v) in enumerate(zip(costs.tolist(), values.tolist())):
        if w <= cap:
            cand, old = score[:-1, : scale - w] + (v * scale - w), score[1:, w:]
            np.greater(cand, old, out=take[i, 1:, w:])
            np.maximum(cand, old, out=old)
    cost = -score[k] % scale
    return ((score[k] + cost) // scale).astype(np.int64), cost.astype(np.int64), take


def walk_back(take: np.ndarray, costs: np.ndarray, k: int, limit: int) -> list[int]:
    """Indices (ascending) of the best set of at most ``k`` candidates within ``limit``."""
    chosen = []
    c, end = limit, take.shape[0]
    for j in range(k, 0, -1):
        taken = np.flatnonzero(take[:end, j, c])
        if len(taken) == 0:
            break
        end = int(taken[-1])
        chosen.append(end)
        c -= int(costs[end])
    chosen.reverse()
    return chosen


def solve_line(costs: np.ndarray, values: np.ndarray, k: int, cap: int):
    """The best sets of at most ``k`` candidates for every cost limit up to ``cap``.

    Returns ``(value, cost, chosen)``: arrays by cost limit, and a function that
    gives the ascending indices of a limit's set.
    """
    costs = np.asarray(costs, dtype=np.int64)
    values = np.asarray(values, dtype=np.int64)
    kept = undominated(costs, values, k)
    value, cost, take = line_table(costs[kept], values[kept], k, cap)
    return value, cost, lambda limit: kept[walk_back(take, costs[kept], k, limit)].tolist()


def best_line_sets(costs: np.ndarray, values: np.ndarray, k: int, limits: list[int]) -> dict[int, list[int]]:
    """For each cost limit, the best set of at most ``k`` candidates (ascending indices)."""
    _, _, chosen = solve_line(costs, values, k, max(limits, default=0))
    return {limit: chosen(limit) for limit in limits}


def best_squad_sets(
    lines: list[tuple[np.ndarray, np.ndarray, int]], cap: int
) -> list[list[int]]:
    """The best selection over several lines under one shared cost limit.

    ``lines`` holds ``(costs, values, quota)`` per line, in line order; the
    candidate numbering runs through the lines in that order, so a later line's
    candidates weigh more in the tie-break. Returns each line's chosen indices.
    The lines are combined one at a time: the best result with cost at most
    ``c`` over the first ``p`` lines is the best, over the costs ``x`` of line
    ``p``'s best sets, of that set plus the best result of the first ``p - 1``
    lines within ``c - x``. A set that a cheaper one equals in value is never needed.
    """
    scale = cap + 1
    largest = sum(int(quota) * int(np.abs(values).max(initial=0)) + 1 for _, values, quota in lines) * scale
    score = np.zeros(scale, dtype=_score_type(largest))
    choices = []
    for costs, values, quota in lines:
        value, cost, chosen = solve_line(costs, values, int(quota), cap)
        sets = {x: chosen(x) for x in np.unique(cost).tolist()}
        # Every result is worth more than this, as some set costs nothing.
        combined, choice = np.full_like(score, -scale), np.zeros(scale, dtype=np.int64)
        # Equal results keep the set that comes first in the tie-break: the smaller sum of 2**index.
        for x in sorted(sets, key=lambda x: sets[x][::-1]):
            cand, old = score[: scale - x] + (int(value[x]) * scale - x), combined[x:]
            choice[x:][cand > old] = x
            np.maximum(cand, old, out=old)
        score = combined
        choices.append((choice, sets))
    result = []
    c = cap
    for choice, sets in reversed(choices):
        x = int(choice[c])
        result.append(sets[x])
        c -= x
    return result[::-1]


# ---------------------------------------------------------------------------
# Grouped functions for applyInArrow (one call per pool, with the candidates of all metrics)
# ---------------------------------------------------------------------------


def _metric_lines(table: pa.Table, positions: list[str]):
    """Per metric, its name and, for each position, the costs, values in millionths, ids, values and quota of its candidates.

    Candidates are in input order. Rows with a NULL position only mark that the
    metric exists, so a metric without candidates still gets its (empty) lines.
    """
    metrics = pc.unique(table["metric"]).to_pylist()
    metric = pc.index_in(table["metric"], value_set=pa.array(metrics, pa.string())).to_numpy()
    place = pc.fill_null(pc.index_in(table["position"], value_set=pa.array(positions, pa.string())), -1).to_numpy()
    line = metric.astype(np.int64) * (len(positions) + 1) + place + 1
    order = np.lexsort((table["id"].to_numpy(), table["src_pos"].to_numpy(), line))
    columns = [table[c].to_numpy()[order] for c in ("cost", "value_micro", "id", "value", "quota")]
    starts = np.searchsorted(line[order], np.arange(len(metrics) * (len(positions) + 1) + 1)).tolist()
    for m, name in enumerate(metrics):
        first = m * (len(positions) + 1) + 1
        lines = []
        for start, end in zip(starts[first:], starts[first + 1 : first + 1 + len(positions)]):
            *line_columns, quotas = (column[start:end] for column in columns)
            lines.append((*line_columns, int(quotas[0]) if len(quotas) else 0))
        yield name, lines


def _grouped(pool_cols, schema, rows_of):
    """A grouped function that returns the rows ``rows_of`` gives for the table, each after the pool's own columns."""

    def solve(table):
        pool = [table[c][0].as_py() for c in pool_cols]
        columns = zip(*((*pool, *row) for row in rows_of(table)))
        return pa.table([pa.array(column, field.type) for column, field in zip(columns, schema)], schema=schema)

    return solve


def line_solver(pool_cols, positions, budgets, cost_scale, schema):
    """A grouped function: every line's best set at each of its budgets.

    ``positions`` lists the lines in squad order and ``budgets`` maps each line
    to its budgets in money units.
    """

    def rows(table):
        for metric, lines in _metric_lines(table, positions):
            for order, (position, (costs, micros, ids, values, k)) in enumerate(zip(positions, lines)):
                sets = best_line_sets(costs, micros, k, [int(b) * cost_scale for b in budgets[position]])
                for b, idx in zip(budgets[position], sets.values()):
                    yield (
                        metric, position, order, int(b), float(values[idx].sum()), int(micros[idx].sum()),
                        int(costs[idx].sum()), len(idx), ids[idx].tolist(), values[idx].tolist(),
                    )

    return _grouped(pool_cols, schema, rows)


def best_split(values, costs):
    """Index of the split worth most, then the cheapest, then the first."""
    return int(np.lexsort((costs, -values))[0])


def split_solver(pool_cols, positions, cost_scale, splits, schema):
    """A grouped function: per squad budget, the lines of its best split, with the split's totals.

    ``splits`` maps each squad budget to its splits in ascending order, each with
    one line budget per position. Only the players of the best split are looked up.
    """
    limits = {b: np.array(parts).T * cost_scale for b, parts in splits.items()}
    caps = [max(int(of_budget[i].max()) for of_budget in limits.values()) for i in range(len(positions))] if limits else []

    def rows(table):
        for metric, lines in _metric_lines(table, positions):
            solved = [solve_line(costs, micros, k, cap) for (costs, micros, _, _, k), cap in zip(lines, caps)]
            for squad_budget, line_limits in limits.items():
                value, cost = (sum(line[i][of_line] for line, of_line in zip(solved, line_limits)) for i in range(2))
                best = best_split(value, cost)
                sets = [chosen(int(of_line[best])) for (_, _, chosen), of_line in zip(solved, line_limits)]
                total = sum(float(line[3][idx].sum()) for line, idx in zip(lines, sets))
                totals = list(splits[squad_budget][best]), total, int(cost[best]), sum(map(len, sets))
                slot = 0
                for order, (position, line, idx) in enumerate(zip(positions, lines, sets)):
                    yield metric, squad_budget, position, order, slot, line[2][idx].tolist(), line[3][idx].tolist(), *totals
                    slot += len(idx)

    return _grouped(pool_cols, schema, rows)


def squad_solver(pool_cols, positions, cap, schema):
    """A grouped function: the best selection over all lines under one shared cost limit."""

    def rows(table):
        for metric, lines in _metric_lines(table, positions):
            chosen = best_squad_sets([(costs, micros, quota) for costs, micros, _, _, quota in lines], cap)
            slot = 0
            for order, (position, line, idx) in enumerate(zip(positions, lines, chosen)):
                costs, _, ids, values = (column[idx] for column in line[:4])
                yield metric, position, order, slot, ids.tolist(), values.tolist(), int(costs.sum()), float(values.sum())
                slot += len(ids)

    return _grouped(pool_cols, schema, rows)
