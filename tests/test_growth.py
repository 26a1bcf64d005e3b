"""Growth analyses with hand-worked figures, and against plain Python over the sample facts."""

import math
from collections import defaultdict
from datetime import date

import pytest

from tests.test_history_checks import line, table
from tradescope import schemas
from tradescope.operators import growth


def facts(spark, *rows):
    return table(spark, [line(*r) for r in rows], schemas.IMPORTS_USD)


MART = ("country_name string, report_date date, hs_code string, unit string, month_curr_year_usd double, "
        "month_prev_year_usd double, month_curr_year_qty double, month_prev_year_qty double")


def test_prices_and_volumes(spark):
    when = date(2025, 1, 1)
    rows = [("A", when, "0101", "KGS", 6.0, 2.0, 3.0, 2.0), ("A", when, "0101", "KGS", 6.0, 2.0, 3.0, 2.0),  # 1 to 2 a unit
            ("B", when, "0202", "KGS", 4.0, 2.0, 8.0, 4.0),  # twice the volume at the same price
            ("C", when, "0202", None, 4.0, 2.0, 8.0, 4.0), ("C", when, "0202", "NOS", 4.0, 0.0, 8.0, 4.0)]
    found = {r.chapter: r for r in growth.import_price_index(spark.createDataFrame(rows, MART)).collect()}
    assert set(found) == {"01", "02", "all"} and found["all"].n_rows == 2
    assert tuple(found["02"])[3:] == pytest.approx((200, 100, 100, 100, 200))
    assert tuple(found["01"])[3:] == pytest.approx((300, 200, 200, 200, 150))
    laspeyres, paasche = 100 * (4 + 2) / 4, 100 * 10 / (3 + 4)
    assert tuple(found["all"])[3:] == pytest.approx(
        (250, laspeyres, paasche, math.sqrt(laspeyres * paasche), 25000 / math.sqrt(laspeyres * paasche)))


def test_contributions_add_up_to_the_growth(spark):
    usd = facts(spark, ("A", 2024, 1, 1, "0101", 6.0, 4.0), ("A", 2024, 1, 1, "0101", 6.0, 4.0), ("B", 2024, 1, 1, "0202", 5.0, None),
                ("B", 2024, 1, 2, None, 1.0, 6.0), ("B", 2024, 1, None, None, 99.0, 99.0), ("A", 2024, 2, 1, "0101", 1.0, 0.0))
    found = {(r.report_date.month, r.dimension, r.member): r.contribution_pp for r in growth.growth_contributions(usd).collect()}
    assert found == {(1, "country", "A"): 20.0, (1, "country", "B"): 0.0, (1, "chapter", "01"): 20.0, (1, "chapter", "02"): 50.0,
                     (1, "chapter", None): -50.0, (2, "country", "A"): None, (2, "chapter", "01"): None}


def test_alike_baskets(spark, tiny):
    usd = facts(spark, ("A", 2024, 1, 1, "01", 1.0), ("A", 2024, 2, 1, "02", 3.0), ("B", 2024, 1, 1, "01", 10.0),
                ("B", 2024, 1, 2, "02", 30.0), ("C", 2024, 1, 1, "02", 2.0), ("C", 2024, 1, 2, "03", 2.0), ("D", 2024, 1, 1, "04", 1.0))
    found = {(r.country_a + r.country_b): (r.n_common_codes, r.similarity_pct) for r in growth.supplier_similarity(usd).collect()}
    assert found == {"AB": (2, 100.0), "AC": (1, 50.0), "BC": (1, 50.0)}
    usd = spark.read.parquet(f"{tiny}/imports_usd.parquet")
    values, totals = defaultdict(dict), {}
    for r in growth.distinct_lines(usd).where("hs_code is not null").groupBy("country_name", "hs_code").sum("month_curr_year").collect():
        if (r[2] or 0) > 1e-9:
            values[r[0]][r[1]] = r[2]
    totals = {c: sum(codes.values()) for c, codes in values.items()}
    expected = {(a, b): 100 * sum(min(values[a][k] / totals[a], values[b][k] / totals[b]) for k in values[a].keys() & values[b])
                for a in values for b in values if a < b and values[a].keys() & values[b]}
    assert {(r.country_a, r.country_b): r.similarity_pct for r in growth.supplier_similarity(usd).collect()} == pytest.approx(expected)


def test_loaded_months_take_no_stated_figures(spark):
    usd = facts(spark, ("A", 2024, 1, 1, "01", 5.0, 4.0), ("A", 2024, 1, 2, "02", None, 3.0), ("A", 2023, 1, 1, "01", 1.0, 2.0),
                ("B", 2024, 1, 1, "01", 7.0, None), ("B", 2024, 2, 1, "01", 7.0, 6.0), ("B", 2024, 2, 2, "01", 1.0, 1.0))
    found = sorted((r.country_name, r.report_date.isoformat()[:7], r.hs_code, r.value_usd, r.source)
                   for r in growth.extended_value_history(usd).collect())
    assert found == [("A", "2022-01", "01", 2.0, "stated"), ("A", "2023-01", "01", 1.0, "loaded"), ("A", "2024-01", "01", 5.0, "loaded"),
                     ("B", "2023-02", "01", 7.0, "stated"), ("B", "2024-01", "01", 7.0, "loaded"), ("B", "2024-02", "01", 8.0, "loaded")]


def test_effects_add_up_to_the_change(spark):
    usd = facts(spark, ("A", 2024, 1, 1, "01", 30.0, 10.0), ("A", 2024, 2, 1, "02", 10.0, 10.0), ("B", 2024, 1, 1, "01", 10.0, 10.0),
                ("B", 2024, 1, 2, "03", 5.0, 0.0), ("C", 2023, 1, 1, "01", 5.0, 0.0), ("C", 2024, 1, 1, "01", 5.0, None))
    found = {(r.year, r.country_name): tuple(r)[2:] for r in growth.supplier_shift_share(usd).collect()}
    g, first = 55 / 30, 2.0
    assert found[2024, "A"] == pytest.approx((20, 40, 20 * (g - 1), 10 * (first - g) + 10 * (1 - g), 10, ), abs=1e-6)
    assert found[2024, "B"] == pytest.approx((10, 15, 10 * (g - 1), 10 * (first - g), -10 + 5), abs=1e-6)
    assert found[2023, "C"] == (0.0, 5.0, None, None, None)
