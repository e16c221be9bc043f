"""The in-group selection solver against worked cases and brute force."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchside.operators.solver import best_line_sets, best_squad_sets


def brute_line(costs, values, k, limit):
    best = None
    n = len(costs)
    for r in range(0, k + 1):
        for combo in combinations(range(n), r):
            c = sum(costs[i] for i in combo)
            if c > limit:
                continue
            v = sum(values[i] for i in combo)
            key = (-v, c, sum(1 << i for i in combo))
            if best is None or key < best[0]:
                best = (key, list(combo))
    return best[1]


def line(rows, k=2, limit=100):
    costs = [c for c, _ in rows]
    values = [v for _, v in rows]
    return best_line_sets(costs, values, k, [limit])[limit]


def test_worked_cases():
    # Rows are (cost, value) in input order; values in whole units.
    assert line([(60, 10), (50, 7), (50, 7), (40, 3)]) == [1, 2]  # greedy is wrong; limit inclusive
    assert line([(90, 20), (40, 5), (40, 5)]) == [0]  # at most k, not exactly k
    assert line([(50, 9), (50, 6), (45, 6)]) == [0, 2]  # cheaper wins a value tie
    assert line([(45, 5), (45, 5), (45, 5)]) == [0, 1]  # earlier wins a full tie
    assert line([(40, 4), (45, 5), (55, 7), (60, 8)]) == [1, 2]  # avoid the latest row
    assert line([(40, 0), (40, 1)]) == [1]  # a zero value never improves a set
    assert line([(40, 0), (120, 9)]) == []  # nothing fits: an empty line


def test_one_table_answers_every_limit():
    costs = [40, 45, 55, 60, 38, 71]
    values = [4, 5, 7, 8, 3, 9]
    limits = list(range(0, 200, 7))
    got = best_line_sets(costs, values, 3, limits)
    for limit in limits:
        assert got[limit] == brute_line(costs, values, 3, limit)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 12), st.integers(0, 6)), min_size=0, max_size=9),
    st.integers(0, 4),
    st.integers(0, 40),
)
def test_line_matches_brute_force(rows, k, limit):
    # Small costs and values force many ties.
    costs = [c for c, _ in rows]
    values = [v for _, v in rows]
    assert best_line_sets(costs, values, k, [limit])[limit] == brute_line(costs, values, k, limit)


def brute_squad(lines, cap):
    flat = []  # (line, index, cost, value) numbered through the lines in order
    for p, (costs, values, _) in enumerate(lines):
        for i, (c, v) in enumerate(zip(costs, values)):
            flat.append((p, i, c, v))
    quotas = [q for _, _, q in lines]
    best = None
    for r in range(0, sum(quotas) + 1):
        for combo in combinations(range(len(flat)), r):
            counts = [0] * len(lines)
            for j in combo:
                counts[flat[j][0]] += 1
            if any(cnt > q for cnt, q in zip(counts, quotas)):
                continue
            c = sum(flat[j][2] for j in combo)
            if c > cap:
                continue
            v = sum(flat[j][3] for j in combo)
            key = (-v, c, sum(1 << j for j in combo))
            if best is None or key < best[0]:
                best = (key, combo)
    out = [[] for _ in lines]
    for j in best[1]:
        out[flat[j][0]].append(flat[j][1])
    return out


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.tuples(st.integers(0, 9), st.integers(0, 5)), min_size=0, max_size=4),
            st.integers(0, 2),
        ),
        min_size=1,
        max_size=3,
    ),
    st.integers(0, 25),
)
def test_squad_matches_brute_force(spec, cap):
    lines = [([c for c, _ in rows], [v for _, v in rows], q) for rows, q in spec]
    assert best_squad_sets(lines, cap) == brute_squad(lines, cap)


def test_squad_prefers_one_budget_over_fixed_parts():
    # Line 0 can use money line 1 does not need.
    lines = [([5, 9], [1, 10], 1), ([1, 8], [1, 2], 1)]
    assert best_squad_sets(lines, 10) == [[1], [0]]
    assert np.array_equal(best_line_sets([5, 9], [1, 10], 1, [5])[5], [0])


def test_free_candidates_do_not_win_ties():
    # Both sets of line 1 end in the same value and cost, and the one with the earlier candidate comes first.
    lines = [([3], [2], 1), ([3, 0], [7, 5], 1)]
    assert best_squad_sets(lines, 3) == brute_squad(lines, 3)


def test_values_beyond_64_bit_scores():
    lines = [([3, 4, 5], [1 << 52, (1 << 52) + 1, 1 << 53], 2), ([1, 2], [1 << 52, 1 << 51], 1)]
    assert best_squad_sets(lines, 900) == brute_squad(lines, 900)
    costs, values, k = lines[0]
    assert best_line_sets(costs, values, k, [8, 900]) == {x: brute_line(costs, values, k, x) for x in (8, 900)}
