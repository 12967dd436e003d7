"""Review reports return the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from marketlens.operators.reviews import REVIEW_SCORE_BY_DELAY_SQL
from marketlens.plans import reports
from oracle import assert_same, duck, rows_of


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_review_score_by_delay(spark, data_dir, size):
    folder = f"{data_dir}/{size}"
    con = duck(folder)
    found = reports.review_score_by_delay(spark, folder)
    assert_same(rows_of(found), con.execute(REVIEW_SCORE_BY_DELAY_SQL).fetchall(), found.columns)
