"""Which reports should exist, and at which stage each one is.

A report is one country, metric and month. Stages are: fetched pages, lake
objects and loaded fact rows. Countries are compared through the name the
lake's file naming gives them (the title-cased slug), since that is the only
name the fact tables carry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradescope.functions import country_slug, display_name, strip_space
from tradescope.functions.columns import METRIC_QUANTITY, METRIC_VALUE, raw_path
from tradescope.operators.extract import page_outcomes
from tradescope.operators.ingest import path_columns


def report_periods(pages: DataFrame) -> DataFrame:
    """Distinct (year, month) pairs of the fetched pages."""
    return pages.select(F.col("year").cast("int").alias("year"),
                        F.col("month").cast("int").alias("month")).distinct()


def expected_reports(catalogue: DataFrame, periods: DataFrame) -> DataFrame:
    """Every catalogue country x metric x period, with the report's lake path.

    The periods (bounded by the calendar) are folded into one array by a
    scalar subquery and exploded per country, so the plan has no cartesian
    join and the country side is never shuffled.
    """
    period_list = periods.select(F.array_sort(F.collect_set(F.struct("year", "month")))).scalar()
    metrics = F.array(F.lit(METRIC_VALUE), F.lit(METRIC_QUANTITY))
    rows = (catalogue.select("country_code", "country_name", F.explode(period_list).alias("p"))
            .select("country_code", "country_name", "p.year", "p.month",
                    F.explode(metrics).alias("metric")))
    slug = country_slug("country_name")
    return rows.select("country_code", F.col("metric").cast("int").alias("metric"), "year", "month",
                       "country_name", raw_path(F.col("year"), F.col("month"), slug, F.col("metric")).alias("path"))


def missing_reports(expected: DataFrame, pages: DataFrame, lake: DataFrame,
                    usd: DataFrame, qty: DataFrame) -> DataFrame:
    """Expected reports found nowhere: not in the lake, never fetched with a table, not loaded."""
    fetches = page_outcomes(pages)
    keys = ["country_code", "year", "month", "metric"]
    fetched_ok = (fetches.where(F.col("has_table"))
                  .select("country_code", F.col("year").cast("int").alias("year"),
                          F.col("month").cast("int").alias("month"), F.col("metric").cast("int").alias("metric"))
                  .distinct())
    loaded = (usd.select(F.lit(METRIC_VALUE).alias("metric"), "country_name", "year", "month")
              .unionByName(qty.select(F.lit(METRIC_QUANTITY).alias("metric"), "country_name", "year", "month"))
              .select(F.col("metric").cast("int").alias("metric"), F.col("country_name").alias("_display"),
                      F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))
              .distinct())
    candidates = (expected.join(lake.select("path"), "path", "left_anti")
                  .join(fetched_ok, keys, "left_anti")
                  .withColumn("_display", display_name(country_slug("country_name")))
                  .join(loaded, ["metric", "_display", "year", "month"], "left_anti"))
    last_failure = (fetches.groupBy("country_code", F.col("year").cast("int").alias("year"),
                                    F.col("month").cast("int").alias("month"),
                                    F.col("metric").cast("int").alias("metric"))
                    .agg(F.max_by("reason", F.struct("fetched_at", "page_id")).alias("last_reason")))
    return (candidates.join(last_failure, keys, "left")
            .select("country_code", "metric", "year", "month", "country_name", "last_reason"))


def report_coverage(pages: DataFrame, lake: DataFrame, usd: DataFrame, qty: DataFrame) -> DataFrame:
    """Per month: countries with a usable fetch, with a lake CSV, with loaded rows, and in any stage."""
    fetches = page_outcomes(pages)
    paged = (fetches.where(F.col("has_table"))
             .select(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
                     display_name(country_slug(strip_space("country_name"))).alias("country"),
                     F.lit(1).alias("paged")))
    p = F.col("path")
    in_lake = (lake.where(p.rlike(r"^raw/[0-9]{4}/[0-9]{2}/") & p.rlike("_(usd|quantity)[.]csv$"))
               .select("path", *path_columns())
               .select("year", "month", F.col("country_name").alias("country"), F.lit(1).alias("in_lake")))
    loaded = (usd.select("year", "month", "country_name").unionByName(qty.select("year", "month", "country_name"))
              .select(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
                      F.col("country_name").alias("country"), F.lit(1).alias("loaded")))
    stages = (paged.unionByName(in_lake, allowMissingColumns=True)
              .unionByName(loaded, allowMissingColumns=True)
              .where(F.col("country").isNotNull() & F.col("year").isNotNull()))
    per_country = (stages.groupBy("year", "month", "country")
                   .agg(F.max("paged").alias("paged"), F.max("in_lake").alias("in_lake"),
                        F.max("loaded").alias("loaded")))
    return (per_country.groupBy("year", "month")
            .agg(F.count(F.col("paged")).alias("paged"), F.count(F.col("in_lake")).alias("in_lake"),
                 F.count(F.col("loaded")).alias("loaded"), F.count(F.lit(1)).alias("anywhere")))
