"""Cheaper players of the same kind and pairs of clubs, against SQL over all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from oracle import assert_same_rows, duckdb_frame
from pitchside.plans import alternatives


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_alternatives_equal_sql(spark, data_dir, folder):
    found = alternatives.find_cheaper_alternatives(spark, str(data_dir / folder))
    want = duckdb_frame(data_dir / folder, alternatives.CHEAPER_ALTERNATIVES_SQL)
    assert_same_rows(found, want, ["snapshot_id", "id", "rank"])


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_club_pairs_equal_sql(spark, data_dir, folder):
    found = alternatives.plan_club_rotation(spark, str(data_dir / folder))
    want = duckdb_frame(data_dir / folder, alternatives.CLUB_ROTATION_SQL)[found.columns]
    assert_same_rows(found, want, ["snapshot_id", "team_id", "partner_id"])
