"""Dashboard queries over the mart: partners, commodity mix, monthly pulse.

Each is an aggregation whose output is bounded by countries, labels or
months, so partial aggregation keeps the shuffle small whatever the number of
mart rows; the top-k step runs on the already aggregated rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradescope.functions import exact_sum, strip_space

DEFAULT_TOP_PARTNERS = 15
DEFAULT_TOP_COMMODITIES = 10


def select_months(mart: DataFrame, months: Iterable[date] | None = None) -> DataFrame:
    """The dashboard's month control: keep only the given report dates (all when None)."""
    if months is None:
        return mart
    chosen = list(months)
    return mart.where(F.col("report_date").isin(chosen))


def partner_breakdown(mart: DataFrame) -> DataFrame:
    """Value per country and growth category."""
    return (mart.groupBy("country_name", "growth_category")
            .agg(exact_sum("month_curr_year_usd").alias("total_usd")))


def top_partners(mart: DataFrame, k: int = DEFAULT_TOP_PARTNERS,
                 months: Iterable[date] | None = None) -> DataFrame:
    """The k countries with the largest value, each split by growth category.

    Countries are ordered by total value, ties broken by name; each keeps one
    row per growth category it has, with that category's value.
    """
    rows = select_months(mart, months)
    totals = (rows.groupBy("country_name")
              .agg(exact_sum("month_curr_year_usd").alias("country_total_usd")))
    top = (totals.orderBy(F.col("country_total_usd").desc_nulls_last(), F.col("country_name"))
           .limit(k))
    # The window runs over the k rows left after the limit.
    order = Window.orderBy(F.col("country_total_usd").desc_nulls_last(), F.col("country_name"))
    ranked = top.withColumn("country_position", F.row_number().over(order))
    return (ranked.join(partner_breakdown(rows), "country_name", "left")
            .select("country_name", "growth_category", "total_usd", "country_total_usd", "country_position"))


def country_standing(mart: DataFrame, when: str) -> DataFrame:
    """Rows, value and rank by value of each country and month, in columns that end in ``when``.

    Countries without a value come last and share a rank. The window runs over one row per country.
    """
    sums = mart.groupBy("report_date", "country_name").agg(
        F.count(F.lit(1)).alias(f"rows_{when}"), exact_sum("month_curr_year_usd").alias(f"value_{when}"))
    order = Window.partitionBy("report_date").orderBy(F.col(f"value_{when}").desc_nulls_last())
    return sums.withColumn(f"rank_{when}", F.rank().over(order).cast("long"))


def clean_labels(mapping: DataFrame) -> DataFrame:
    """One clean label per code: trimmed, blanks ignored, smallest label when several."""
    label = strip_space("commodity_clean")
    return (mapping.select("hs_code", label.alias("label"))
            .where(F.col("hs_code").isNotNull() & F.col("label").isNotNull() & (F.col("label") != ""))
            .groupBy("hs_code").agg(F.min("label").alias("label")))


def label_rows(mart: DataFrame, mapping: DataFrame | None) -> DataFrame:
    """Add ``commodity_clean`` (mapping label, else the row's own label) and ``from_mapping``."""
    if mapping is None:
        return mart.withColumns({"commodity_clean": F.col("commodity"),
                                 "from_mapping": F.lit(False)})
    labels = clean_labels(mapping)
    return (mart.join(labels, "hs_code", "left")
            .withColumn("from_mapping", F.col("label").isNotNull())
            .withColumn("commodity_clean", F.coalesce(F.col("label"), F.col("commodity")))
            .drop("label"))


def label_commodities(mart: DataFrame, mapping: DataFrame | None) -> DataFrame:
    """One row per distinct (code, label) of the mart with its clean label."""
    pairs = mart.select("hs_code", "commodity").distinct()
    return label_rows(pairs, mapping).select("hs_code", "commodity", "commodity_clean", "from_mapping")


def top_commodities(mart: DataFrame, k: int = DEFAULT_TOP_COMMODITIES) -> DataFrame:
    """Rows whose code is among the month's k highest-ranked codes, ties included."""
    return mart.where(F.col("commodity_rank") <= k)


def commodity_mix(mart: DataFrame, mapping: DataFrame | None, k: int = DEFAULT_TOP_COMMODITIES,
                  months: Iterable[date] | None = None) -> DataFrame:
    """Value per clean commodity label over each month's top-k codes."""
    rows = top_commodities(select_months(mart, months), k)
    return (label_rows(rows, mapping)
            .groupBy("commodity_clean")
            .agg(exact_sum("month_curr_year_usd").alias("total_usd"),
                 F.count(F.lit(1)).alias("n_rows")))


def import_pulse(mart: DataFrame, qty_scale: float = 1.0) -> DataFrame:
    """Total value and scaled volume per month, over all months, in time order.

    The volume adds quantities of different units as they are.
    """
    return (mart.groupBy("report_date")
            .agg(exact_sum("month_curr_year_usd").alias("total_usd"),
                 (exact_sum("month_curr_year_qty") / F.lit(float(qty_scale))).alias("volume"))
            .orderBy("report_date"))


def available_months(mart: DataFrame) -> DataFrame:
    """Months offered by the month control, with the mart's row count for each."""
    return (mart.groupBy("report_date").agg(F.count(F.lit(1)).alias("n_rows"))
            .orderBy("report_date"))


def mapping_conflicts(mapping: DataFrame) -> DataFrame:
    """Mapping codes with several rows, a NULL or blank label, or a padded label."""
    label = F.col("commodity_clean")
    trimmed = strip_space(label)
    blank = label.isNull() | (trimmed == "")
    padded = label.isNotNull() & (trimmed != label)
    agg = mapping.groupBy("hs_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_set(F.when(~blank, trimmed))).alias("labels"),
        F.max(blank).alias("has_blank"), F.max(padded).alias("has_padding"))
    return (agg.where((F.col("n_rows") >= 2) | F.col("has_blank") | F.col("has_padding"))
            .select("hs_code", "n_rows", F.size("labels").cast("bigint").alias("n_labels"), "labels",
                    "has_blank", "has_padding"))
