"""Small landed tables built by the tests, written as Parquet in the landed layout.

The players are made up for the tests: random prices and points per snapshot,
plus odd rows (a re-delivered copy, NULL and non-empty news, a price above any
budget, zero and negative points, text that fails numeric validation).
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

from pitchside.schemas import ELEMENT_TYPES, ELEMENTS, FIXTURES, SNAPSHOTS, TEAMS

POSITIONS = ((1, "Goalkeeper", "GKP", "Goalkeepers"), (2, "Defender", "DEF", "Defenders"),
             (3, "Midfielder", "MID", "Midfielders"), (4, "Forward", "FWD", "Forwards"))
# How many made-up players of each position a snapshot gets.
PER_POSITION = {1: 3, 2: 6, 3: 6, 4: 4}


def _player(snapshot_id, src_pos, pid, element_type, team, cost, points, news="", ownership="5.0"):
    row = {f.name: None for f in ELEMENTS.fields}
    row.update(
        snapshot_id=snapshot_id, src_pos=src_pos, id=pid, first_name=f"First{pid}", second_name=f"Second{pid}",
        web_name=f"Player{pid}", team=team, element_type=element_type, status="a", news=news, now_cost=cost,
        cost_change_start=0, minutes=900, goals_scored=1, assists=1, clean_sheets=0, goals_conceded=0,
        yellow_cards=0, red_cards=0, saves=0, bonus=points % 7, transfers_in=0, transfers_out=0, starts=10,
        total_points=points, in_dreamteam=False, selected_by_percent=ownership, form="2.5",
        points_per_game="3.1", value_season="1.0", influence="10.0", creativity="5.0", threat="3.0",
        ict_index="4.2",
    )
    return row


def snapshot_players(snapshot_id: int, seed: int) -> list[dict]:
    rng = random.Random(seed)
    rows, pid = [], 1
    for element_type, n in PER_POSITION.items():
        for _ in range(n):
            rows.append(_player(snapshot_id, len(rows), pid, element_type, 1 + pid % 4,
                                rng.randrange(40, 140, 5), rng.randrange(0, 250)))
            pid += 1
    odd = [
        _player(snapshot_id, len(rows), 100, 2, 1, 45, 300, news=None),  # NULL news: not available
        _player(snapshot_id, len(rows) + 1, 101, 3, 2, 45, 300, news="Knock - 75% chance of playing"),
        _player(snapshot_id, len(rows) + 2, 102, 4, 3, 990, 400),  # costs more than any line budget
        _player(snapshot_id, len(rows) + 3, 103, 3, 3, 50, -3),  # negative points
        _player(snapshot_id, len(rows) + 4, 104, 2, 4, 50, 0),  # zero points
        {**_player(snapshot_id, len(rows) + 5, 105, 1, 2, 40, 280), "form": "n/a"},  # fails validation
        _player(snapshot_id, len(rows) + 6, 106, 5, 1, 50, 500),  # position id that does not resolve
    ]
    rows.extend(odd)
    rows.append(dict(rows[0]))  # a re-delivered copy
    return rows


def write_landed(spark, folder: Path, snapshot_ids=(1, 2, 3), seed: int = 7) -> Path:
    """Write the five landed tables for ``snapshot_ids`` into ``folder``; returns ``folder``."""
    folder.mkdir(parents=True, exist_ok=True)
    players, teams, fixtures, manifest = [], [], [], []
    start = datetime(2024, 8, 1)
    for i, sid in enumerate(snapshot_ids):
        players += snapshot_players(sid, seed * 1000 + sid)
        teams += [dict(snapshot_id=sid, id=t, code=t, name=f"Club {t}", short_name=f"C{t}", strength=3)
                  for t in range(1, 5)]
        fixtures += [
            dict(snapshot_id=sid, id=m, code=m, event=m, finished=m <= 2, finished_provisional=m <= 2,
                 started=m <= 2, kickoff_time=(start + timedelta(days=7 * m)).strftime("%Y-%m-%dT%H:%M:%SZ"),
                 team_h=1 + m % 4, team_a=1 + (m + 1) % 4, team_h_score=1 if m <= 2 else None,
                 team_a_score=0 if m <= 2 else None, team_h_difficulty=2, team_a_difficulty=3)
            for m in range(1, 9)
        ]
        taken = start + timedelta(hours=3 * i)
        manifest.append(dict(snapshot_id=sid, league_code="L1", season="2024-25", taken_at=taken,
                             landed_at=taken + timedelta(minutes=5), source_file=f"snap-{sid}.json",
                             current_gameweek=1))
    types = [dict(id=i, singular_name=n, singular_name_short=s, plural_name=p, squad_select=q, squad_min_play=1,
                  squad_max_play=q) for (i, n, s, p), q in zip(POSITIONS, (2, 5, 5, 3))]
    for name, rows, schema in (("elements", players, ELEMENTS), ("teams", teams, TEAMS),
                               ("fixtures", fixtures, FIXTURES), ("snapshots", manifest, SNAPSHOTS),
                               ("element_types", types, ELEMENT_TYPES)):
        ordered = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(ordered, schema).coalesce(1).write.mode("overwrite").parquet(str(folder / f"{name}.parquet"))
    return folder
