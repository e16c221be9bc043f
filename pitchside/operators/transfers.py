"""The best one or two transfers of a squad that can't be rebuilt.

Of all players that could come in, few matter. One with two others of the same
position ahead of him, worth at least as much for no more money, is never needed:
one of the two is free to take his place. What is left is small enough to try
every pair of swaps.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Executors need no installed copy of this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: What a row stands for: the squad itself, a player it holds, or one that could come in.
SQUAD, HELD, CANDIDATE = 0, 1, 2


def worth_trying(players: pd.DataFrame) -> pd.DataFrame:
    """Players of one position without two others that are ahead of them, best first."""
    ordered = players.sort_values(["worth", "price", "id"], ascending=[False, True, True])
    kept, cheapest = [], [np.inf, np.inf]
    for k, price in enumerate(ordered["price"].tolist()):
        if price < cheapest[1]:
            kept.append(k)
            cheapest = sorted([*cheapest, price])[:2]
    return ordered.iloc[kept]


def _arrivals(choices: Sequence[pd.DataFrame]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Worth, price and ascending ids of every way to take one or two players, one from each table."""
    if len(choices) == 2 and choices[0] is choices[1]:
        rows = np.triu_indices(len(choices[0]), 1)
    else:
        rows = np.indices([len(c) for c in choices]).reshape(len(choices), -1)
    worth, price = (sum(c[x].to_numpy()[row] for c, row in zip(choices, rows, strict=True)) for x in ("worth", "price"))
    ids = np.sort([c["id"].to_numpy()[row] for c, row in zip(choices, rows, strict=True)], axis=0)
    return worth, price, ids


def best_transfers(held: pd.DataFrame, candidates: pd.DataFrame, bank: int) -> tuple[list[int], list[int], int, int]:
    """Players out, players in, gain and money left of the best choice of up to two swaps.

    Both tables have ``id``, ``position``, ``price`` and ``worth``. The order of
    preference is most gain, fewest transfers, most money left, smallest players
    in, smallest players out. The players who can come in for the same positions are
    combined once, and only tried where the most they are worth could gain as much as the best so far.
    """
    into = {p: worth_trying(rows) for p, rows in candidates.groupby("position")}
    squad = list(zip(*(held[c].tolist() for c in ("position", "id", "price", "worth")), strict=True))
    arrivals, best = {}, (0, 0, -bank, [], [])
    for count in (1, 2):
        for out in combinations(squad, count):
            positions, ids, prices, worths = zip(*out, strict=True)
            places = tuple(sorted(positions, key=str))
            if not into.keys() >= set(places):
                continue
            if places not in arrivals:
                arrivals[places] = _arrivals([into[p] for p in places])
            worth, price, players_in = arrivals[places]
            if worth.max(initial=0) - sum(worths) < -best[0]:
                continue
            money = bank + sum(prices)
            tried = np.flatnonzero(price <= money)
            if len(tried):
                tried = tried[worth[tried] == worth[tried].max()]
                tried = tried[price[tried] == price[tried].min()]
                gain, left = int(worth[tried[0]]) - sum(worths), money - int(price[tried[0]])
                best = min(best, (-gain, count, -left, min(players_in[:, tried].T.tolist()), sorted(ids)))
    gain, _, left, players_in, players_out = best
    return players_out, players_in, -gain, -left


def transfer_planner(keys: Sequence[str], budget: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A grouped function: one row per squad with its best transfers within ``budget``."""

    def plan(rows: pd.DataFrame) -> pd.DataFrame:
        held, candidates = rows[rows["kind"] == HELD], rows[rows["kind"] == CANDIDATE]
        out, into, gain, left = best_transfers(held, candidates, int(budget - held["old_price"].sum()))
        found = {"n_transfers": len(out), "players_out": [out], "players_in": [into], "gain": gain, "money_left": left}
        return rows[list(keys)].head(1).reset_index(drop=True).assign(**found)

    return plan
