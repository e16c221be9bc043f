"""Reports and variants of squad selection, against plain Python over small made-up pools."""

from __future__ import annotations

from itertools import product

import pytest
from landed import write_landed
from pyspark.sql import functions as F
from test_squads import MINIMUMS, NAMES, QUOTAS, best_line, splits

from pitchside.plans import squads as S

SNAPSHOTS = (1, 2, 3)


@pytest.fixture(scope="module")
def landed(spark, scratch):
    """Two goalkeepers share both names, and every third player is owned by too many managers to be a differential."""
    folder = write_landed(spark, scratch / "reports-landed", snapshot_ids=SNAPSHOTS)
    path = f"{folder}/elements.parquet"
    rows = spark.read.parquet(path).withColumns({
        "first_name": F.when(F.col("id") <= 2, "Sam").otherwise(F.col("first_name")),
        "second_name": F.when(F.col("id") <= 2, "Same").otherwise(F.col("second_name")),
        "selected_by_percent": F.when(F.col("id") % 3 == 0, "20.1").otherwise("20.0"),
    })
    spark.createDataFrame(rows.collect(), rows.schema).write.mode("overwrite").parquet(path)
    return str(folder)


@pytest.fixture(scope="module")
def players(spark, landed):
    """Valid players by (snapshot, id)."""
    rows = spark.read.parquet(f"{landed}/elements.parquet").where("form <> 'n/a'").collect()
    return {(r.snapshot_id, r.id): r for r in rows}


@pytest.fixture(scope="module")
def squad(spark, landed):
    """The optimal squads' rows, whose values other tests check."""
    return S.optimal_squad(spark, landed).collect()


@pytest.fixture(scope="module")
def metric_squads(spark, landed):
    return S.optimal_squads_by_metric(spark, landed).collect()


def pool(players, snapshot, position, keep=lambda r: r.news == ""):
    return [(r.now_cost, r.total_points) for (s, _), r in players.items()
            if s == snapshot and NAMES.get(r.element_type) == position and keep(r)]


def line_values(players, snapshot, keep=lambda r: r.news == ""):
    """Value of the best line by (position, budget)."""
    return {(p, b): best_line(pool(players, snapshot, p, keep), q, b * 10) for p, q in QUOTAS.items() for b in range(8, 46)}


def grouped(rows, *keys):
    out = {}
    for r in rows:
        out.setdefault(tuple(r[k] for k in keys), []).append(r)
    return out


def test_split_scores(spark, landed, players):
    rows = grouped(S.split_scores(spark, landed).collect(), "snapshot_id")
    for s in SNAPSHOTS:
        lines = line_values(players, s)
        expected = {split: sum(lines[p, b] for p, b in zip(QUOTAS, split)) for split in splits(100)}
        got = {(r.goalkeepers, r.defenders, r.midfielders, r.forwards): r.total_value for r in rows[s,]}
        assert got == expected


def test_select_within_budget(spark, landed, players):
    rows = S.select_within_budget(spark, landed).collect()
    assert len(rows) == 4 * len(SNAPSHOTS)
    for r in rows:
        assert r.line_value == best_line(pool(players, r.snapshot_id, r.position), QUOTAS[r.position], 1000)


def test_squad_over_all_splits(spark, landed, players):
    rows = grouped(S.optimal_squad_all_splits(spark, landed).collect(), "snapshot_id")
    every = [s for head in product(range(8, 46), repeat=3) if (s := (*head, 100 - sum(head))) and all(b >= m for b, m in zip(s, MINIMUMS))]
    for s in SNAPSHOTS:
        lines = line_values(players, s)
        assert sum(r.total_points for r in rows[s,]) == max(sum(lines[p, b] for p, b in zip(QUOTAS, x)) for x in every)


def test_differential_squad(spark, landed, players):
    rows = grouped(S.differential_squad(spark, landed).collect(), "snapshot_id")
    for s in SNAPSHOTS:
        lines = line_values(players, s, lambda r: r.news == "" and float(r.selected_by_percent) <= 20)
        assert sum(r.total_points for r in rows[s,]) == max(sum(lines[p, b] for p, b in zip(QUOTAS, x)) for x in splits(100))
        assert all(r.id % 3 for r in rows[s,])


def test_scheduled_squads_pick_from_all_players(spark, landed, players, publish_root):
    rows = S.scheduled_squads_all_players(spark, landed).collect()
    assert {r.metric for r in rows} == set(S.SCHEDULED_METRICS)
    by_snapshot = grouped([r for r in rows if r.metric == "total_points"], "snapshot_id")
    for s in SNAPSHOTS:
        lines = line_values(players, s, lambda r: True)
        assert sum(r.total_points for r in by_snapshot[s,]) == max(sum(lines[p, b] for p, b in zip(QUOTAS, x)) for x in splits(100))


def test_summaries(spark, landed, metric_squads):
    squads = grouped(metric_squads, "snapshot_id", "metric")
    rows = S.squad_summaries(spark, landed).collect()
    assert len(rows) == len(SNAPSHOTS) * len(S.SQUAD_METRICS)
    for r in rows:
        picked = squads[r.snapshot_id, r.metric]
        assert (r.n_players, r.squad_total_points) == (len(picked), sum(x.total_points for x in picked))
        assert r.total_cost == pytest.approx(sum(x.actual_cost for x in picked))
        assert r.total_value == pytest.approx(sum(x.metric_value for x in picked))
        assert r.goalkeepers + r.defenders + r.midfielders + r.forwards == 100


def test_identity_by_name_gives_every_namesake(spark, landed, players, squad):
    expected = sorted((r.snapshot_id, r.slot, i) for r in squad for (s, i), p in players.items()
                      if s == r.snapshot_id and (p.first_name, p.second_name) == (r.first_name, r.second_name))
    got = sorted((r.snapshot_id, r.slot, r.id) for r in S.attach_identity_by_name(spark, landed).collect())
    assert got == expected and len(got) > len(squad)


def test_overlap_and_club_counts(spark, landed, squad, metric_squads):
    overlap = {(r.snapshot_id, r.id): (r.n_metrics, r.metrics) for r in S.squad_overlap_by_metric(spark, landed).collect()}
    assert overlap == {k: (len(v), sorted(x.metric for x in v)) for k, v in grouped(metric_squads, "snapshot_id", "id").items()}
    clubs = {(r.snapshot_id, r.team_name): r.n_players for r in S.team_squad_counts(spark, landed).collect()}
    assert clubs == {k: len(v) for k, v in grouped(squad, "snapshot_id", "team_name").items()}


def test_changes_and_price_pressure(spark, landed, players, squad):
    squads = {s: {r.id for r in rows} for (s,), rows in grouped(squad, "snapshot_id").items()}
    got = {(r.previous_snapshot_id, r.snapshot_id): (r.players_in, r.players_out, r.n_changes)
           for r in S.squad_changes_between_snapshots(spark, landed).collect()}
    pairs = [(1, 2), (2, 3)]
    assert got == {(a, b): (sorted(squads[b] - squads[a]), sorted(squads[a] - squads[b]), len(squads[a] ^ squads[b])) for a, b in pairs}

    pressure = {(r.snapshot_id, r.id): r for r in S.squad_price_pressure(spark, landed).collect()}
    expected = {(b, i) for a, b in pairs for i in squads[a] if players[a, i].now_cost != players[b, i].now_cost}
    assert set(pressure) == expected and expected
    for (b, i), r in pressure.items():
        a = b - 1
        old, new = (sum(players[s, x].now_cost for x in squads[a]) for s in (a, b))
        assert (r.old_cost, r.new_cost, r.change) == (players[a, i].now_cost, players[b, i].now_cost, r.new_cost - r.old_cost)
        assert (r.squad_old_cost, r.squad_new_cost, r.over_budget) == (old, new, new > 1000)


def test_next_fixtures_of_the_squad(spark, landed, squad):
    # The made-up season has one match a week, of which the first two are over.
    matches = [(m, f"Club {1 + m % 4}", f"Club {1 + (m + 1) % 4}") for m in range(3, 9)]
    expected = []
    for r in squad:
        mine = [(h, a) for _, h, a in matches if r.team_name in (h, a)][:5]
        expected += [(r.snapshot_id, r.slot, r.id, k, *(("Home", a) if h == r.team_name else ("Away", h)))
                     for k, (h, a) in enumerate(mine, 1)]
    got = S.squad_next_fixtures(spark, landed).select("snapshot_id", "slot", "id", "fixture_rank", "fixture_home_away", "opponent")
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)
