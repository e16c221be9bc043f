"""Chances of price moves: their error, and that nothing later changes them."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pitchside.plans import price_forecasts
from pitchside.schemas import ELEMENTS


def error(chances, outcome):
    return sum((c - (o == outcome)) ** 2 for c, o in zip(chances, ("rise", "fall", "same")))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_chances_beat_the_shares_of_outcomes(spark, data_dir, publish_root, folder):
    rows = price_forecasts.forecast_price_moves(spark, str(data_dir / folder)).collect()
    by_league = defaultdict(Counter)
    for r in rows:
        by_league[r.league_code][r.outcome] += 1
        assert min(r.rise_chance, r.fall_chance) >= 0 and r.rise_chance + r.fall_chance <= 1 + 1e-12
        assert r.outcome == ("rise" if r.new_cost > r.old_cost else "fall" if r.new_cost < r.old_cost else "same")
    learned = sum(error((r.rise_chance, r.fall_chance, 1 - r.rise_chance - r.fall_chance), r.outcome) for r in rows)
    shares = {k: [v[o] / v.total() for o in ("rise", "fall", "same")] for k, v in by_league.items()}
    usual = sum(error(shares[r.league_code], r.outcome) for r in rows)
    assert rows and learned / len(rows) <= 0.01 + 0.8 * usual / len(rows)


def test_later_prices_change_no_chance(spark, data_dir, scratch, publish_root):
    folder = str(data_dir / "sf0.001")
    found = {r.id: r for r in price_forecasts.forecast_price_moves(spark, folder).collect()}
    assert price_forecasts.kept_price_model(spark, folder) is not None
    one = next(iter(found.values()))
    taken = {r.snapshot_id: (r.league_code, r.taken_at) for r in spark.read.parquet(f"{folder}/snapshots.parquet").collect()}
    league, origin = taken[one.origin_snapshot_id]
    later = F.col("snapshot_id").isin([s for s, (code, t) in taken.items() if code == league and t > origin])
    copy = scratch / "later-prices"
    for name in ("snapshots", "teams", "element_types"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{copy}/{name}.parquet")
    spark.read.schema(ELEMENTS).parquet(f"{folder}/elements.parquet").withColumns(
        {c: F.when(later, F.col(c) * 2 + 7).otherwise(F.col(c)) for c in ("now_cost", "cost_change_start")}
    ).write.parquet(f"{copy}/elements.parquet")
    again = {r.id: r for r in price_forecasts.forecast_price_moves(spark, str(copy)).collect()}
    assert {i: r.rise_chance for i, r in again.items()} == pytest.approx({i: r.rise_chance for i, r in found.items()}, abs=1e-6)
    assert {i: r.fall_chance for i, r in again.items()} == pytest.approx({i: r.fall_chance for i, r in found.items()}, abs=1e-6)
    assert any(again[i].outcome != r.outcome for i, r in found.items())
