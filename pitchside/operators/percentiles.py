"""Per-group percentiles with averaged ties.

For a value v in a group of n non-NULL values, with L values smaller than v and
E values equal to it, the percentile is (L + (E + 1) / 2) / n: the average
1-based rank of the ties divided by the count. A NULL value or a NULL group key
gives NULL. Infinities order normally; NaN never reaches this operator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def unpivoted_percentiles(ranked: DataFrame, metrics: Sequence[str], key_cols: Sequence[str], suffix: str = "_percentile") -> DataFrame:
    """One row per (row of ``ranked``, metric): ``key_cols``, metric, value, percentile."""
    return ranked.select(*key_cols, F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"), F.col(f"{m}{suffix}").alias("percentile"))
        for m in metrics
    ])))


def counted_percentiles(
    df: DataFrame, metrics: Sequence[str], group_cols: Sequence[str], key_cols: Sequence[str], suffix: str = "_percentile"
) -> DataFrame:
    """What :func:`percentile_columns` adds, for groups that are too large for one task.

    Equal values are counted by many tasks first, so only distinct values are put in order.
    ``key_cols`` name a row; one without a group gets NULL.
    """
    keys = [*group_cols, *[k for k in key_cols if k not in group_cols]]
    listed = F.array(*[F.struct(F.lit(i).alias("metric"), F.col(m).cast("double").alias("value")) for i, m in enumerate(metrics)])
    values = df.select(*keys, F.inline(listed)).dropna(subset=[*group_cols, "value"])
    place = [*group_cols, "metric", "value"]
    whole = Window.partitionBy(*group_cols, "metric")
    n, upto = F.col("n"), F.sum("n").over(whole.orderBy("value"))
    ranks = values.groupBy(*place).agg(F.count(F.lit(1)).alias("n")).select(
        *place, ((2 * upto - n + 1) / F.lit(2.0) / F.sum("n").over(whole)).alias("percentile")
    )
    names = [f"{m}{suffix}" for m in metrics]
    columns = [F.max(F.when(F.col("metric") == i, F.col("percentile"))).alias(name) for i, name in enumerate(names)]
    ranked = values.join(ranks.hint("merge"), place).groupBy(*key_cols).agg(*columns)
    return df.join(ranked.hint("merge"), list(key_cols), "left").select(*df.columns, *names)


def percentile_columns(
    df: DataFrame,
    metrics: Sequence[str],
    group_cols: Sequence[str],
    suffix: str = "_percentile",
    nullable_group_col: str | None = None,
) -> DataFrame:
    """Add ``<metric><suffix>`` for each metric, ranked within ``group_cols``.

    All metrics share the same groups, so the rows move at most once, and not at
    all when they are already partitioned by some of ``group_cols``; each metric
    then costs a sort within the task. With L values smaller than v and C values
    up to and including it, the averaged rank is (L + C + 1) / 2.
    """
    percentiles = {}
    for m in metrics:
        upto = Window.partitionBy(*group_cols).orderBy(F.asc_nulls_last(m))
        # In the same order, so that one pass over the sorted rows gives all three numbers.
        whole = upto.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        twice = F.rank().over(upto) + F.count(m).over(upto)
        valid = F.col(m).isNotNull()
        if nullable_group_col is not None:
            valid = valid & F.col(nullable_group_col).isNotNull()
        percentiles[f"{m}{suffix}"] = F.when(valid, twice / F.lit(2.0) / F.count(m).over(whole))
    # The other columns travel through the sorts as one.
    others = [c for c in df.columns if c not in {*group_cols, *metrics}]
    packed = df.select(*group_cols, *metrics, F.struct(*others).alias("_others"))
    unpacked = [F.col("_others")[c].alias(c) if c in others else F.col(c) for c in df.columns]
    return packed.withColumns(percentiles).select(*unpacked, *percentiles)
