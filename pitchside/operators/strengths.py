"""Attack and defence of clubs that explain the goals of their matches."""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Executors need no installed copy of this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def settled_strengths(matches: np.ndarray, scored: np.ndarray, conceded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Attack and defence with ``a = (1 + scored) / (1 + matches @ d)`` and ``d = (1 + conceded) / (1 + matches @ a)``.

    ``matches[i, j]`` counts the results of club i against club j. Each half step
    solves one equation for given values of the other side. Both are steps uphill
    to the same single maximum of a likelihood, so they settle from any start.
    """
    attack, defence = np.ones(len(scored)), np.ones(len(scored))
    while True:
        new_attack = (1 + scored) / (1 + matches @ defence)
        new_defence = (1 + conceded) / (1 + matches @ new_attack)
        change = max(np.abs(new_attack / attack - 1).max(), np.abs(new_defence / defence - 1).max())
        attack, defence = new_attack, new_defence
        if change < 1e-14:
            return attack, defence


def strength_solver(pool: str) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A grouped function over pairs of clubs: one row per club with its attack and defence."""

    def solve(pairs: pd.DataFrame) -> pd.DataFrame:
        clubs = np.unique(pairs[["team_id", "opponent_id"]].to_numpy())
        own, other = (np.searchsorted(clubs, pairs[c]) for c in ("team_id", "opponent_id"))
        matches = np.zeros((len(clubs), len(clubs)))
        np.add.at(matches, (own, other), pairs["matches"])
        scored, conceded = (np.bincount(own, pairs[c], len(clubs)) for c in ("goals_for", "goals_against"))
        attack, defence = settled_strengths(matches, scored, conceded)
        return pd.DataFrame({pool: pairs[pool].iloc[0], "team_id": clubs, "attack": attack, "defence": defence})

    return solve
