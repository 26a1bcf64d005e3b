"""Staging of the fact tables.

Staging renames the measures per metric and flags total rows; the detail
view additionally removes total rows and normalises the commodity code.
Both are projections and filters only, so Catalyst pushes the label filters
into the Parquet scan and prunes unused columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradescope.functions import month_start, normalize_hs_code, round_half_up
from tradescope.schemas import MEASURES

_USD_RENAMES = {
    "month_prev_year": "month_prev_year_usd",
    "month_curr_year": "month_curr_year_usd",
    "month_growth_pct": "month_growth_pct",
    "ytd_prev_year": "ytd_prev_year_usd",
    "ytd_curr_year": "ytd_curr_year_usd",
    "ytd_growth_pct": "ytd_growth_pct",
}
_QTY_RENAMES = {m: f"{m}_qty" for m in MEASURES}

# Keys on which a value line meets its quantity line.
MATCH_KEYS = ["country_name", "year", "month", "hs_code", "commodity"]


def _labelled(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("country_name").isNotNull() & F.col("commodity").isNotNull())


def stage_usd(facts: DataFrame) -> DataFrame:
    """Value facts with `_usd` amounts and an `is_total_row` flag; unlabeled rows dropped."""
    return _labelled(facts).select(
        "country_name", "year", "month", "report_date", "hs_code", "commodity",
        F.col("sno").isNull().alias("is_total_row"),
        *[F.col(m).cast("double").alias(n) for m, n in _USD_RENAMES.items()],
    )


def stage_quantity(facts: DataFrame) -> DataFrame:
    """Quantity facts with all six measures suffixed `_qty`; unit kept as stored."""
    return _labelled(facts).select(
        "country_name", "year", "month", "report_date", "hs_code", "commodity", "unit",
        F.col("sno").isNull().alias("is_total_row"),
        *[F.col(m).cast("double").alias(n) for m, n in _QTY_RENAMES.items()],
    )


def detail_rows(facts: DataFrame) -> DataFrame:
    """Labelled non-total fact rows with a normalised commodity code."""
    return (facts
            .where(F.col("sno").isNotNull() & F.col("country_name").isNotNull()
                   & F.col("commodity").isNotNull())
            .withColumn("hs_code", normalize_hs_code("hs_code")))


def _rounded_detail(facts: DataFrame, renames: dict[str, str], extra: list[str]) -> DataFrame:
    return detail_rows(facts).select(
        *MATCH_KEYS,
        month_start("year", "month").alias("report_date"),
        *extra,
        *[round_half_up(F.col(m).cast("double"), 2).alias(n) for m, n in renames.items()],
    )


def usd_detail(facts: DataFrame) -> DataFrame:
    """Value detail rows, measures rounded to 2 places and suffixed for the mart."""
    return _rounded_detail(facts, _USD_RENAMES, [])


def quantity_detail(facts: DataFrame) -> DataFrame:
    """Quantity detail rows, measures rounded to 2 places and suffixed `_qty`."""
    return _rounded_detail(facts, _QTY_RENAMES, ["unit"])
