"""Column helpers on small invented values."""

from __future__ import annotations

from pyspark.sql import functions as F

from tradescope.functions import (
    country_slug,
    display_name,
    growth_bucket,
    normalize_hs_code,
    strip_space,
    target_period,
    to_number,
)


def _one(spark, expr, values, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalize_hs_code(spark):
    values = ["1232272.0", "1", "27.0", "nan", "NaN", " 85171300 ", "", None, "0902", "abc"]
    assert _one(spark, normalize_hs_code, values) == [
        "01232272", "01", "27", None, None, "85171300", None, None, "0902", "abc"]


def test_slug_and_display_name(spark):
    names = ["KOREA, REP. (SOUTH)", "COTE D'IVOIRE", "ST. ALVEN-MARO", "ÅLVERA"]
    slugs = _one(spark, country_slug, names)
    assert slugs == ["korea_rep_south", "cote_d'ivoire", "st_alven_maro", "ålvera"]
    assert _one(spark, display_name, slugs) == ["Korea Rep South", "Cote D'Ivoire", "St Alven Maro", "Ålvera"]
    assert _one(spark, display_name, ["a1b"]) == ["a1b".title()]


def test_strip_space(spark):
    assert _one(spark, strip_space, ["\n\t ROSHALORE \t", "  "]) == ["ROSHALORE", ""]


def test_to_number(spark):
    values = ["1.0", "-16.67", "1,234.5", "-", "abc", "", "1d", "NaN", ".5"]
    assert _one(spark, to_number, values) == [1.0, -16.67, None, None, None, None, None, None, 0.5]


def test_growth_bucket(spark):
    values = [25.0, 24.99, 5.0, 4.99, -4.99, -5.0, None]
    assert _one(spark, growth_bucket, values, "v double") == [
        "high_growth", "moderate_growth", "moderate_growth", "stable", "stable", "decline", "decline"]


def test_target_period(spark):
    df = spark.createDataFrame([("2026-04-10",), ("2026-01-10",)], "d string")
    got = [str(r[0]) for r in df.select(target_period(F.to_date("d"))).collect()]
    assert got == ["2026-01-01", "2025-10-01"]
