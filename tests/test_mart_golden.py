"""The mart and dashboard tiles on a hand-made case that pins ties, thresholds, NULLs and zero divisors."""

from __future__ import annotations

from datetime import date

import pytest

from tradescope import schemas
from tradescope.operators import analytics, reports
from tradescope.operators.mart import build_mart

# Invented rows: three suppliers, three chapters, a total row and rows with missing labels.
USD = [
    ("Alpha", 1, 1, "27", "FUELS", 40.0, 25.0, 24.99),
    ("Beta", 1, 1, "27", "FUELS", 40.004, 24.996, 5.0),
    ("Gamma", 1, 1, "27", "FUELS", 10.0, 4.99, -4.99),
    ("Alpha", 1, 2, "85", "ELECTRICAL", 90.0, -5.0, None),
    ("Beta", 1, 2, "85", "ELECTRICAL", None, None, 0.0),
    ("Gamma", 1, 2, "85", "ELECTRICAL", None, None, None),
    ("Alpha", 1, 3, "09", "SPICES", 15.0, 5.0, -5.0),
    ("Gamma", 1, 3, None, "UNCODED", 5.0, 0.0, 30.0),
    ("Alpha", 1, None, None, "Total", 145.0, 1.0, 1.0),
    (None, 1, 1, "27", "FUELS", 999.0, 1.0, 1.0),
    ("Beta", 1, 3, "10", None, 999.0, 1.0, 1.0),
    ("Alpha", 2, 1, "27", "FUELS", 0.0, -100.0, -50.0),
]
QTY = [
    ("Alpha", 1, 1, "27", "FUELS", "TON", 3000.0),
    ("Beta", 1, 1, "27", "FUELS", "TON", 0.004),
    ("Alpha", 1, 2, "85", "ELECTRICAL", "NOS", 450.0),
    ("Beta", 1, 2, "85", "ELECTRICAL", "NOS", 7.0),
    ("Alpha", 1, 3, "09", "SPICE", "KGS", 10.0),
    ("Gamma", 1, 3, None, "UNCODED", "KGS", 1.0),
    ("Delta", 1, 1, "27", "FUELS", "TON", 5.0),
    ("Alpha", 1, None, None, "Total", None, 3460.0),
    ("Alpha", 2, 1, "27", "FUELS", "TON", 8.0),
]

EXPECTED = {
    ("Alpha", date(2025, 1, 1), "27"): ("TON", 200.0, 20.0, 1, 1, 13333.333333, "high_growth", "moderate_growth"),
    ("Beta", date(2025, 1, 1), "27"): ("TON", 200.0, 20.0, 1, 1, None, "high_growth", "moderate_growth"),
    ("Gamma", date(2025, 1, 1), "27"): (None, 200.0, 5.0, 3, 1, None, "stable", "stable"),
    ("Alpha", date(2025, 1, 1), "85"): ("NOS", 200.0, 45.0, 1, 1, 200000.0, "decline", "decline"),
    ("Beta", date(2025, 1, 1), "85"): ("NOS", 200.0, None, 2, 1, None, "decline", "stable"),
    ("Alpha", date(2025, 1, 1), "09"): (None, 200.0, 7.5, 1, 2, None, "moderate_growth", "decline"),
    ("Gamma", date(2025, 1, 1), None): (None, 200.0, 2.5, 1, 3, None, "stable", "high_growth"),
    ("Alpha", date(2025, 2, 1), "27"): ("TON", 0.0, None, 1, 1, 0.0, "decline", "decline"),
}


@pytest.fixture(scope="module")
def mart(spark):
    usd = spark.createDataFrame(
        [(c, 2025, m, date(2025, m, 1), s, h, k, None, v, g, None, None, y) for c, m, s, h, k, v, g, y in USD],
        schemas.IMPORTS_USD)
    qty = spark.createDataFrame(
        [(c, 2025, m, date(2025, m, 1), s, h, k, u, None, v, None, None, None, None)
         for c, m, s, h, k, u, v in QTY],
        schemas.IMPORTS_QUANTITY)
    return build_mart(usd, qty).cache()


def test_mart_rows(mart):
    rows = mart.collect()
    assert len(rows) == len(EXPECTED)
    got = {(r.country_name, r.report_date, r.hs_code): (
        r.unit, r.total_monthly_imports_usd, r.import_share_pct, r.country_rank_by_commodity,
        r.commodity_rank, r.price_proxy_usd_per_unit, r.growth_category, r.ytd_growth_category)
        for r in rows}
    assert got == EXPECTED


def test_mart_schema(mart):
    assert mart.columns == schemas.MART_COLUMNS
    types = dict(mart.dtypes)
    assert types["country_rank_by_commodity"] == "bigint"
    assert types["commodity_rank"] == "bigint"


def test_top_partners(mart):
    rows = reports.top_partners(mart).collect()
    got = {(r.country_name, r.growth_category): r.total_usd for r in rows}
    assert got == {("Alpha", "high_growth"): 40.0, ("Alpha", "moderate_growth"): 15.0,
                   ("Alpha", "decline"): 90.0, ("Beta", "high_growth"): 40.0,
                   ("Beta", "decline"): None, ("Gamma", "stable"): 15.0}
    totals = {r.country_name: (r.country_position, r.country_total_usd) for r in rows}
    assert totals == {"Alpha": (1, 145.0), "Beta": (2, 40.0), "Gamma": (3, 15.0)}


def test_commodity_mix_without_mapping(mart):
    got = {r.commodity_clean: r.total_usd for r in reports.commodity_mix(mart, None).collect()}
    assert got == {"FUELS": 90.0, "ELECTRICAL": 90.0, "SPICES": 15.0, "UNCODED": 5.0}


def test_import_pulse(mart):
    got = [(r.report_date, r.total_usd, r.volume) for r in reports.import_pulse(mart).collect()]
    assert got == [(date(2025, 1, 1), 200.0, 3457.0), (date(2025, 2, 1), 0.0, 8.0)]


def test_not_null_tests(mart):
    got = {r.column_name: (r.failures, r.passed) for r in analytics.mart_not_null_tests(mart).collect()}
    assert got == {"country_name": (0, True), "report_date": (0, True), "hs_code": (1, False)}


def test_not_null_tests_on_empty_mart(mart):
    rows = analytics.mart_not_null_tests(mart.limit(0)).collect()
    assert sorted((r.column_name, r.failures, r.passed) for r in rows) == [
        ("country_name", 0, True), ("hs_code", 0, True), ("report_date", 0, True)]


def test_shares_sum_to_hundred(mart):
    for r in analytics.monthly_total_and_share(mart).groupBy("report_date").sum("import_share_pct").collect():
        total = r["sum(import_share_pct)"]
        assert total is None or abs(total - 100.0) < 0.01


def test_plan_has_no_python_worker(mart):
    plan = mart._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
