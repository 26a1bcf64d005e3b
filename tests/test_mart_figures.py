"""Analyses and tiles over a small mart with hand-worked figures."""

from datetime import date

import pytest

from tradescope.operators import analytics, reports

COLUMNS = ("country_name string, report_date date, hs_code string, commodity string, unit string, month_curr_year_usd double, "
           "month_curr_year_qty double, commodity_rank long, price_proxy_usd_per_unit double, growth_category string")


def mart(spark, *rows):
    """Rows of (country, date, code, value) and, if given, rank and price."""
    return spark.createDataFrame(
        [(country, when, code, f"Text {code}", "KGS", value, 1.0, *(rest or (1, 1.0)), "stable") for country, when, code, value, *rest in rows],
        COLUMNS)


JAN, FEB, LAST = date(2025, 1, 1), date(2025, 2, 1), date(2024, 1, 1)


def test_tiles_cut_at_their_limits(spark):
    rows = [(f"C{k:02}", JAN, f"{min(k, 12):02}", 100.0 - k, max(13 - k, 1), 1.0) for k in range(1, 18)]
    table = mart(spark, *rows, ("C17", FEB, "01", 500.0, 1, 1.0))
    chosen = reports.top_partners(table, months=[JAN]).collect()
    assert {r.country_name: r.country_position for r in chosen} == {f"C{k:02}": k for k in range(1, 16)}
    assert reports.top_partners(table).orderBy("country_position").first().country_name == "C17"
    mapping = spark.createDataFrame([("12", " Tools "), ("12", "Zinc"), ("11", " ")], "hs_code string, commodity_clean string")
    mix = {r.commodity_clean: r.total_usd for r in reports.commodity_mix(table.where("report_date = '2025-01-01'"), mapping).collect()}
    assert set(mix) == {"Tools"} | {f"Text {k:02}" for k in range(3, 12)}
    assert mix["Tools"] == sum(100.0 - k for k in range(12, 18))
    assert [(r[0], r[1]) for r in reports.available_months(table).orderBy("report_date").collect()] == [(JAN, 17), (FEB, 1)]


def test_suppliers_and_concentration(spark):
    table = mart(spark, ("A", JAN, "01", 30.0), ("A", JAN, "01", 30.0), ("B", JAN, "01", 40.0), ("C", JAN, "01", 0.0), ("A", JAN, None, 9.0),
                 ("B", LAST, "01", 1.0), ("C", LAST, "01", 2.0), ("A", FEB, "01", 5.0))
    found = {(r.report_date, r.country_name): (r.status, r.value_usd) for r in analytics.new_and_lost_suppliers(table).collect()}
    assert found == {(JAN, "A"): ("new", 60.0), (JAN, "C"): ("lost", 2.0)}
    january = analytics.partner_concentration(table).where("report_date = '2025-01-01'").collect()
    assert [tuple(r)[2:] for r in january] == [(2, 100.0, 60.0, pytest.approx(5200.0))]


def test_prices_far_from_the_median(spark):
    prices = [1.0, 2.0, 2.0, 20.0, 20.1, 0.19]
    table = mart(spark, *((f"C{k}", JAN, "01", 1.0, 1, price) for k, price in enumerate(prices)), ("D", JAN, "02", 1.0, 1, 900.0))
    found = {r.country_name: (r.median_price, r.ratio) for r in analytics.price_proxy_outliers(table).collect()}
    assert found == {"C4": (2.0, pytest.approx(10.05)), "C5": (2.0, pytest.approx(0.095))}
