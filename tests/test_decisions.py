"""Transfers, lineups and the comparison of metrics, against plain Python over small made-up pools."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import pandas as pd
import pytest
from landed import write_landed
from test_squads import NAMES

from pitchside.operators.transfers import best_transfers
from pitchside.plans import decisions as D
from pitchside.plans import squads as S

SNAPSHOTS = (1, 2, 3, 4)


@pytest.fixture(scope="module")
def landed(spark, scratch):
    return str(write_landed(spark, scratch / "decisions-landed", snapshot_ids=SNAPSHOTS, seed=11))


@pytest.fixture(scope="module")
def players(spark, landed):
    """Valid players by (snapshot, id)."""
    return {(r.snapshot_id, r.id): r for r in spark.read.parquet(f"{landed}/elements.parquet").where("form <> 'n/a'").collect()}


@pytest.fixture(scope="module")
def metric_squads(spark, landed):
    return S.optimal_squads_by_metric(spark, landed).collect()


def every_choice(held, candidates, bank):
    """All choices of up to two swaps, best first; players are (id, position, price, worth)."""
    found = [(0, 0, -bank, [], [])]
    for count in (1, 2):
        for out in combinations(held, count):
            for into in product(candidates, repeat=count):
                left = bank + sum(p[2] for p in out) - sum(p[2] for p in into)
                if len(set(into)) == count and left >= 0 and all(a[1] == b[1] for a, b in zip(out, into)):
                    gain = sum(p[3] for p in into) - sum(p[3] for p in out)
                    found.append((-gain, count, -left, sorted(p[0] for p in into), sorted(p[0] for p in out)))
    return min(found)


def test_transfers_equal_brute_force_with_many_ties():
    rng = random.Random(4)
    columns = ["id", "position", "price", "worth"]
    for _ in range(60):
        ids = rng.sample(range(100), 22)
        rows = [(i, rng.choice("GDM"), rng.randrange(40, 46), rng.randrange(0, 4)) for i in ids]
        held, candidates, bank = rows[:6], [r for r in rows[6:] if r[3]], rng.randrange(0, 4)
        out, into, gain, left = best_transfers(pd.DataFrame(held, columns=columns), pd.DataFrame(candidates, columns=columns), bank)
        assert (-gain, len(out), -left, into, out) == every_choice(held, candidates, bank)
    nobody = pd.DataFrame([], columns=columns).astype({"id": int, "price": int, "worth": int})
    assert best_transfers(nobody, nobody, 1000) == ([], [], 0, 1000)


def test_planned_transfers(spark, landed, players):
    squads = defaultdict(list)
    for r in S.optimal_squad(spark, landed).collect():
        squads[r.snapshot_id].append(r)
    rows = {r.snapshot_id: r for r in D.plan_transfers(spark, landed).collect()}
    assert sorted(rows) == [2, 3, 4] and any(r.n_transfers == 2 for r in rows.values())
    for s, r in rows.items():
        can_come = {i: p for (t, i), p in players.items() if t == s and p.news == "" and p.element_type in NAMES and p.total_points > 0}
        held = []
        for x in squads[s - 1]:
            now = players.get((s, x.id))
            price = now.now_cost if now else players[s - 1, x.id].now_cost
            held.append((x.id, x.position, price, can_come[x.id].total_points if x.id in can_come else 0))
        mine = {h[0] for h in held}
        others = [(i, NAMES[p.element_type], p.now_cost, p.total_points) for i, p in can_come.items() if i not in mine]
        bank = 1000 - sum(players[s - 1, i].now_cost for i in mine)
        got = (-r.gain, r.n_transfers, -r.money_left, r.players_in, r.players_out)
        assert got == every_choice(held, others, bank) and r.previous_snapshot_id == s - 1


def lineup_of(squad, limits):
    """The best eleven by trying all: slots in the lineup, or None."""
    found = []
    for eleven in combinations(squad, 11):
        counts = Counter(p["position"] for p in eleven)
        if all(low <= counts[position] <= high for position, (low, high) in limits.items()):
            value = sum(int(p["metric_value"] * 1e6 + 0.5) for p in eleven)
            found.append((-value, round(10 * sum(p["actual_cost"] for p in eleven)), sum(2 ** p["slot"] for p in eleven), {p["slot"] for p in eleven}))
    return min(found, key=lambda x: x[:3])[3] if found else None


def test_lineups_equal_brute_force(spark):
    rng = random.Random(9)
    limits = {"Goalkeeper": (1, 1), "Defender": (3, 5), "Midfielder": (2, 5), "Forward": (1, 3)}
    types = spark.createDataFrame([(p, *x) for p, x in limits.items()] + [("Manager", None, None)], "singular_name string, squad_min_play long, squad_max_play long")
    squads, rows = {}, []
    for s in range(1, 25):
        line = [p for p, most in (("Goalkeeper", 2), ("Defender", 5), ("Midfielder", 5), ("Forward", 3)) for _ in range(rng.choice([most, most, most - 1]))]
        squads[s] = [{"slot": i, "position": p, "metric_value": rng.choice([1.5, 2.0, 7.0]), "actual_cost": rng.choice([4.5, 5.0])} for i, p in enumerate(line)]
        rows += [(s, "form", x["slot"], 100 + x["slot"], "n", x["position"], x["actual_cost"], x["metric_value"]) for x in squads[s]]
    rows += [(99, "form", i, i, "n", "Defender", 5.0, 1.0) for i in range(12)]  # no goalkeeper
    df = spark.createDataFrame(rows, "snapshot_id long, metric string, slot int, id long, name string, position string, actual_cost double, metric_value double")
    got = defaultdict(dict)
    for r in D.lineups(df, D.formations(types)).collect():
        got[r.snapshot_id][r.slot] = r.role
    want = {s: lineup_of(x, limits) for s, x in squads.items()}
    assert sorted(got) == sorted(s for s, eleven in want.items() if eleven)
    for s, roles in got.items():
        captain = min((x for x in squads[s] if x["slot"] in want[s]), key=lambda x: (-x["metric_value"], x["slot"]))["slot"]
        assert roles == {x["slot"]: "captain" if x["slot"] == captain else "starter" if x["slot"] in want[s] else "bench" for x in squads[s]}


def test_lineups_of_optimal_squads(spark, landed, metric_squads):
    rows = D.starting_lineups(spark, landed).collect()
    sizes = Counter((r.snapshot_id, r.metric) for r in metric_squads)
    assert Counter((r.snapshot_id, r.metric) for r in rows) == {k: n for k, n in sizes.items() if n >= 11}
    assert all(n == 1 for n in Counter((r.snapshot_id, r.metric) for r in rows if r.role == "captain").values())
    must_manage = spark.createDataFrame([("Manager", 1, 1)], "singular_name string, squad_min_play long, squad_max_play long")
    assert D.formations(must_manage) == [] and D.lineups(S.optimal_squad(spark, landed), []).count() == 0


def test_backtest(spark, landed, players, metric_squads):
    gains = dict.fromkeys(product((1, 2, 3), S.SQUAD_METRICS), 0)
    for r in metric_squads:
        if r.snapshot_id < 4 and (r.snapshot_id + 1, r.id) in players:
            gains[r.snapshot_id, r.metric] += players[r.snapshot_id + 1, r.id].total_points - r.total_points
    won = Counter(m for (s, m), g in gains.items() if g == max(gains[s, x] for x in S.SQUAD_METRICS))
    total = {m: sum(gains[s, m] for s in (1, 2, 3)) for m in S.SQUAD_METRICS}
    ranks = {m: i for i, m in enumerate(sorted(total, key=lambda m: (-total[m], m)), 1)}
    got = [tuple(r) for r in D.backtest_squad_metrics(spark, landed).collect()]
    assert sorted(got) == sorted(("L1", m, 3, total[m], total[m] / 3, won[m], ranks[m]) for m in S.SQUAD_METRICS)
