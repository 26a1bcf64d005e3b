"""The enriched monthly import mart.

Value lines are matched to quantity lines, then every row gets its month's
total value, its share of that total, the rank of its country within the
month and commodity code, the rank of its code within the month, a unit price
and two growth buckets.

Scale design: a month or a commodity code can hold a large part of all rows,
so no window runs over raw mart rows. Totals and ranks are computed on
aggregates whose size is bounded by months x codes x distinct values
(partial aggregation collapses repeats map-side) and joined back once.
Adaptive execution broadcasts that side when it is small at run time and
falls back to a shuffled join (with skew splitting) when it is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradescope.functions import exact_sum, growth_bucket, round_half_up
from tradescope.operators.staging import MATCH_KEYS, quantity_detail, usd_detail
from tradescope.schemas import MART_COLUMNS

VALUE = "month_curr_year_usd"
QTY = "month_curr_year_qty"


def join_value_quantity(usd_facts: DataFrame, qty_facts: DataFrame) -> DataFrame:
    """Left-match value detail rows to quantity detail rows.

    Matching is on country, year, month, normalised code and exact label.
    NULL keys never match, repeats on either side multiply, and quantity rows
    without a value partner are dropped. ``matched`` tells whether a quantity
    row was found.
    """
    usd = usd_detail(usd_facts)
    qty = quantity_detail(qty_facts).drop("report_date").withColumn("matched", F.lit(True))
    return (usd.join(qty, MATCH_KEYS, "left")
            .withColumn("matched", F.coalesce(F.col("matched"), F.lit(False))))


def commodity_totals(joined: DataFrame) -> DataFrame:
    """Sum of the rounded value per month and code; a NULL code is its own group."""
    return (joined.groupBy("report_date", "hs_code")
            .agg(exact_sum(VALUE).alias("commodity_total_usd"), F.count(F.lit(1)).alias("n_rows")))


def keep_measured(joined: DataFrame) -> DataFrame:
    """Rows with a value, or with both a quantity and a code."""
    return joined.where(F.col(VALUE).isNotNull()
                        | (F.col(QTY).isNotNull() & F.col("hs_code").isNotNull()))


def rank_commodities(code_totals: DataFrame) -> DataFrame:
    """Dense rank of each code's total within its month, largest first.

    A NULL code never carries a total, so it ranks last together with codes
    whose total is NULL. One row per month and code: the window's partitions
    are bounded by the number of codes, not by the number of fact rows.
    """
    total = F.when(F.col("hs_code").isNotNull(), F.col("commodity_total_usd"))
    ranked = code_totals.select("report_date", "hs_code", total.alias("commodity_total_usd"))
    w = Window.partitionBy("report_date").orderBy(F.col("commodity_total_usd").desc_nulls_last())
    return ranked.withColumn("commodity_rank", F.dense_rank().over(w).cast("bigint"))


def value_range(value: str) -> Column:
    """A number for the range that a value lies in; ranges are in the order of their values and 0.1 % wide."""
    size = F.floor(F.least(F.log(F.abs(value)), F.lit(800.0)) * 1024) + 2 ** 20  # no double has a logarithm of 800
    return F.signum(value) * size


def value_ranks(rows: DataFrame, group: list[str], value: str, rank_name: str) -> DataFrame:
    """Competition rank of ``value`` (largest first, NULL last) within ``group``.

    Computed as 1 + the number of rows in the group with a strictly larger
    value, over per-value counts: repeated values collapse in the map-side
    partial aggregation. Values are ranked within narrow ranges, to which the
    counts of the ranges above are added, so no task holds a whole group.
    """
    def above(part: list[str], order: str) -> Column:
        before = (Window.partitionBy(*part).orderBy(F.col(order).desc_nulls_last())
                  .rowsBetween(Window.unboundedPreceding, -1))
        return F.coalesce(F.sum("_n").over(before), F.lit(0))

    counts = (rows.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_range", value_range(value)))
    ranged = [*group, "_range"]
    carried = (counts.groupBy(*ranged).agg(F.sum("_n").alias("_n"))
               .select(*ranged, above(group, "_range").alias("_carried")))
    within = counts.select(*ranged, value, above(ranged, value).alias("_within"))
    return null_safe_join(within, carried, ranged).select(
        *group, value, (F.col("_within") + F.col("_carried") + 1).cast("bigint").alias(rank_name))


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` where NULL equals NULL, keeping the left key columns."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def _month_enrichment(measured: DataFrame, code_totals: DataFrame) -> DataFrame:
    """One small row per (month, code, value): month total, code rank and supplier rank."""
    month_totals = (measured.groupBy("report_date")
                    .agg(exact_sum(VALUE).alias("total_monthly_imports_usd")))
    supplier_ranks = value_ranks(measured, ["report_date", "hs_code"], VALUE,
                                 "country_rank_by_commodity")
    code_ranks = rank_commodities(code_totals).drop("commodity_total_usd")
    per_code = null_safe_join(supplier_ranks, code_ranks, ["report_date", "hs_code"])
    return per_code.join(month_totals, "report_date", "left")


def share_pct(value: Column, total: Column) -> Column:
    """100 x value / total to 4 places; NULL when the total is 0 or NULL."""
    return round_half_up(F.try_divide(value * 100, total), 4)


def price_proxy(value: Column, qty: Column) -> Column:
    """USD per unit: value (millions of USD) x 1,000,000 / quantity, to 6 places."""
    return round_half_up(F.try_divide(value * 1000000, qty), 6)


def matched_rows(usd_facts: DataFrame, qty_facts: DataFrame) -> DataFrame:
    """The mart's rows without month totals, shares and ranks, so each fact table is read once."""
    return keep_measured(join_value_quantity(usd_facts, qty_facts)).select(
        *MART_COLUMNS[:17], price_proxy(F.col(VALUE), F.col(QTY)).alias("price_proxy_usd_per_unit"),
        growth_bucket("month_growth_pct").alias("growth_category"),
        growth_bucket("ytd_growth_pct").alias("ytd_growth_category"))


def enrich(joined: DataFrame) -> DataFrame:
    """Totals, shares, ranks, price and growth buckets over matched rows."""
    code_totals = commodity_totals(joined)
    measured = keep_measured(joined)
    small = _month_enrichment(measured, code_totals)
    mart = null_safe_join(measured, small, ["report_date", "hs_code", VALUE])
    return mart.select(
        *[c for c in MART_COLUMNS[:17]],
        F.col("total_monthly_imports_usd"),
        share_pct(F.col(VALUE), F.col("total_monthly_imports_usd")).alias("import_share_pct"),
        F.col("country_rank_by_commodity"),
        F.col("commodity_rank"),
        price_proxy(F.col(VALUE), F.col(QTY)).alias("price_proxy_usd_per_unit"),
        growth_bucket("month_growth_pct").alias("growth_category"),
        growth_bucket("ytd_growth_pct").alias("ytd_growth_category"),
    )


def build_mart(usd_facts: DataFrame, qty_facts: DataFrame) -> DataFrame:
    """The 24-column mart from the two fact tables (lazy; nothing is written)."""
    return enrich(join_value_quantity(usd_facts, qty_facts))
