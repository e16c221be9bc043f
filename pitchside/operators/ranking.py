"""Per-group ordering operators: numbered top-n and the first row per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``n`` rows of each group under a total order, numbered from 1.

    ``row_number`` filtered by a literal lets Spark insert a partial group limit
    before the shuffle, so a hot group is cut to ``n`` rows per map task before
    it moves. ``order_by`` must be a total order for a stable result.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(n))


def first_per_group(df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """The first row of each group under ``order_by``, without a rank column."""
    rn = "__first_rn"
    return top_n_per_group(df, group_cols, order_by, 1, rn).drop(rn)
