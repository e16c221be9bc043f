"""Budgeted selection as Spark jobs, against brute force over small made-up pools."""

from __future__ import annotations

import re
from itertools import combinations, product

import pytest
from landed import POSITIONS, write_landed

from pitchside.plans import squads as S

QUOTAS = {"Goalkeeper": 2, "Defender": 5, "Midfielder": 5, "Forward": 3}
MINIMUMS = (8, 25, 30, 20)
NAMES = {i: n for i, n, _, _ in POSITIONS}
VALID = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")


@pytest.fixture(scope="module")
def landed(spark, scratch):
    return str(write_landed(spark, scratch / "squads-landed", snapshot_ids=(1, 2, 3)))


def available(spark, folder):
    """(snapshot, position) -> [(cost, points)] of distinct, valid, available players."""
    rows = spark.read.parquet(f"{folder}/elements.parquet").dropDuplicates(["snapshot_id", "id"]).collect()
    pools = {}
    for r in rows:
        texts = [r[c] for c in ("selected_by_percent", "form", "points_per_game", "value_season", "influence",
                                "creativity", "threat", "ict_index")]
        ok = all(t is None or t.strip() == "" or VALID.match(t.strip()) for t in texts)
        if ok and r.news == "" and r.element_type in NAMES:
            pools.setdefault((r.snapshot_id, NAMES[r.element_type]), []).append((r.now_cost, r.total_points))
    return pools


def best_line(players, k, limit):
    best = 0
    for n in range(1, k + 1):
        for combo in combinations(players, n):
            if sum(c for c, _ in combo) <= limit:
                best = max(best, sum(v for _, v in combo))
    return best


def all_lines(players, k):
    """Every (cost, value) of a group of at most k players, the empty group included."""
    out = [(0, 0)]
    for n in range(1, k + 1):
        for combo in combinations(players, n):
            out.append((sum(c for c, _ in combo), sum(v for _, v in combo)))
    return out


def splits(budget):
    out = []
    for s in product(range(budget + 1), repeat=3):
        parts = (*s, budget - sum(s))
        if parts[3] >= 0 and all(p >= m for p, m in zip(parts, MINIMUMS)) and list(parts) == sorted(parts):
            out.append(parts)
    return out


def brute_squad_value(pools, snapshot, budget=100):
    best = 0
    for split in splits(budget):
        total = sum(best_line(pools.get((snapshot, p), []), QUOTAS[p], b * 10)
                    for p, b in zip(QUOTAS, split))
        best = max(best, total)
    return best


def squad_totals(df):
    out = {}
    for r in df.collect():
        out[r.snapshot_id] = out.get(r.snapshot_id, 0) + r.total_points
    return out


def check_squad_shape(df, budget=100):
    by_snapshot = {}
    for r in df.collect():
        by_snapshot.setdefault(r.snapshot_id, []).append(r)
    for rows in by_snapshot.values():
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
        assert sum(r.actual_cost for r in rows) <= budget + 1e-9
        for p, q in QUOTAS.items():
            assert sum(r.position == p for r in rows) <= q


def test_split_count_matches_enumeration():
    from pitchside.operators.splits import enumerate_splits

    assert enumerate_splits(100) == splits(100)
    assert len(splits(100)) == 67


def test_optimal_squad_is_best_over_splits(spark, landed):
    pools = available(spark, landed)
    got = S.optimal_squad(spark, landed)
    check_squad_shape(got)
    totals = squad_totals(got)
    for sid in (1, 2, 3):
        assert totals.get(sid, 0) == brute_squad_value(pools, sid)


def test_best_split_value_matches(spark, landed):
    pools = available(spark, landed)
    got = {r.snapshot_id: r for r in S.best_split(spark, landed).collect()}
    for sid in (1, 2, 3):
        assert got[sid].total_value == pytest.approx(brute_squad_value(pools, sid))


def test_best_lines_match_brute_force(spark, landed):
    pools = available(spark, landed)
    rows = S.best_lines(spark, landed).collect()
    assert rows
    for r in rows:
        expected = best_line(pools.get((r.snapshot_id, r.position), []), QUOTAS[r.position], r.budget * 10)
        assert r.line_value == pytest.approx(expected), (r.snapshot_id, r.position, r.budget)


def test_global_squad_is_best_under_one_budget(spark, landed):
    pools = available(spark, landed)
    got = S.optimal_squad_global(spark, landed)
    check_squad_shape(got)
    totals = squad_totals(got)
    for sid in (1, 2, 3):
        lines = [all_lines(pools.get((sid, p), []), q) for p, q in QUOTAS.items()]
        best = 0
        for combo in product(*lines):
            if sum(c for c, _ in combo) <= 1000:
                best = max(best, sum(v for _, v in combo))
        assert totals.get(sid, 0) == best


def test_squads_by_metric_cover_every_metric(spark, landed):
    got = S.optimal_squads_by_metric(spark, landed)
    seen = {(r.snapshot_id, r.metric) for r in got.select("snapshot_id", "metric").distinct().collect()}
    assert seen == {(s, m) for s in (1, 2, 3) for m in S.SQUAD_METRICS}
    check_squad_shape(got.where("metric = 'total_points'"))


def test_budget_sweep_agrees_at_default_budget(spark, landed):
    rows = S.squad_value_by_budget(spark, landed, budgets=range(95, 106)).collect()
    by_snapshot = {}
    for r in rows:
        by_snapshot.setdefault(r.snapshot_id, {})[r.budget] = r.total_value
    pools = available(spark, landed)
    for sid, values in by_snapshot.items():
        assert values[100] == pytest.approx(brute_squad_value(pools, sid))


def test_current_squads_equal_full_run_on_newest_snapshot(spark, landed):
    got = sorted(tuple(r) for r in S.current_squads_by_league(spark, landed).collect())
    # The made-up manifest takes snapshots three hours apart, so the newest is the last id.
    newest = S.optimal_squads_by_metric(spark, landed).where("snapshot_id = 3")
    expected = sorted(tuple(r) for r in newest.selectExpr("'L1' AS league_code", *S.SQUAD_COLUMNS).collect())
    assert got == expected
    assert got
