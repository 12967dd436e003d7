"""Every report with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import importlib

import pytest

from marketlens.plans import reports
from oracle import assert_same, duck, rows_of

MODULES = ["facts", "revenue", "delivery", "dashboard", "trends", "leaders", "customers",
           "payments", "quality"]


def _pairs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"marketlens.operators.{m}")
        for attr in dir(mod):
            if attr.endswith("_SQL"):
                name = attr[:-4].lower()
                if hasattr(reports, name):
                    out.append((name, getattr(mod, attr)))
    return sorted(out)


PAIRS = _pairs()


def test_most_reports_have_reference_sql():
    assert len(PAIRS) >= 50


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_report_matches_reference_sql(spark, folder, con, name, sql):
    df = getattr(reports, name)(spark, folder)
    assert_same(rows_of(df), con.execute(sql).fetchall(), df.columns)
