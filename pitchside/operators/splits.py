"""Budget splits: how a squad budget is divided over the four lines.

A split gives each line (goalkeepers, defenders, midfielders, forwards) a
whole number of money units; the parts sum to the squad budget and each part
meets its line's minimum. By default the parts are also non-decreasing from
goalkeepers to forwards, which is the search space of the original tool: for
a budget of 100 and minimums 8 / 25 / 30 / 20 that is 67 splits, against
1,140 when the order is not imposed.

The table depends only on parameters, never on data, and its size has a
closed-form bound, so it is always safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from math import comb

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

#: Lines of a squad in squad order, with the minimum budget of each line.
LINE_POSITIONS = ("Goalkeeper", "Defender", "Midfielder", "Forward")
SPLIT_COLUMNS = ("goalkeepers", "defenders", "midfielders", "forwards")
DEFAULT_BUDGET = 100
DEFAULT_MINIMUMS = (8, 25, 30, 20)

#: Largest split table built unless the caller allows more; far above any real budget.
MAX_SPLITS = 2_000_000


def split_count_bound(budget: int, minimums: Sequence[int] = DEFAULT_MINIMUMS) -> int:
    """Upper bound on the number of splits: compositions of the slack into four parts."""
    slack = budget - sum(minimums)
    return comb(slack + 3, 3) if slack >= 0 else 0


def enumerate_splits(
    budget: int, minimums: Sequence[int] = DEFAULT_MINIMUMS, ordered: bool = True, max_splits: int = MAX_SPLITS
) -> list[tuple[int, int, int, int]]:
    """All splits of ``budget``, in ascending order of (goalkeepers, defenders, midfielders, forwards).

    A budget that could have more than ``max_splits`` is an error, since the list is built in one process.
    """
    if split_count_bound(budget, minimums) > max_splits:
        raise ValueError(f"budget {budget} may give more than {max_splits} splits; raise max_splits to allow it")
    m_gk, m_def, m_mid, m_fwd = minimums
    out = []
    for gk in range(m_gk, budget - m_def - m_mid - m_fwd + 1):
        for de in range(max(m_def, gk if ordered else 0), budget - gk - m_mid - m_fwd + 1):
            for mid in range(max(m_mid, de if ordered else 0), budget - gk - de - m_fwd + 1):
                fwd = budget - gk - de - mid
                if fwd >= m_fwd and (not ordered or fwd >= mid):
                    out.append((gk, de, mid, fwd))
    return out


def line_budgets(splits: Iterable[tuple[int, int, int, int]]) -> dict[str, list[int]]:
    """The distinct budgets each line takes over a set of splits."""
    seen: dict[str, set[int]] = {p: set() for p in LINE_POSITIONS}
    for split in splits:
        for position, b in zip(LINE_POSITIONS, split):
            seen[position].add(b)
    return {p: sorted(v) for p, v in seen.items()}


SPLITS_LONG_SCHEMA = StructType(
    [StructField(c, IntegerType(), False) for c in ("squad_budget", *SPLIT_COLUMNS)]
    + [StructField("position", StringType(), False), StructField("budget", IntegerType(), False)]
)


def splits_long(spark: SparkSession, splits: Mapping[int, Sequence[tuple[int, int, int, int]]]) -> DataFrame:
    """Splits by squad budget as a table with one row per split and line: (split..., position, budget)."""
    rows = [
        (b, *s, position, part) for b, parts in splits.items() for s in parts for position, part in zip(LINE_POSITIONS, s)
    ]
    return spark.createDataFrame(rows, SPLITS_LONG_SCHEMA)
