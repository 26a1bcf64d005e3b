"""Runnable jobs over a folder of stored tables.

Each job takes a session and the folder holding the input tables, creates a
fresh warehouse in the session's shared folder (``spark.checkpoint.dir``),
initialises it with the stored lake and fact tables, runs one pipeline step
that writes, and returns the written or reported rows. Repeated calls never
share state.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradescope.functions import stored_sum
from tradescope.operators import completion
from tradescope.plans import pipeline
from tradescope.plans.warehouse import Warehouse
from tradescope.schemas import MART_COLUMNS
from tradescope.session import new_run_dir
from tradescope.streaming import jobs as streams
from tradescope.sources.tables import read_table

DEFAULT_YEAR = 2025
DEFAULT_RUN_DATE = date(2026, 1, 10)


def fresh_warehouse(spark: SparkSession, location: str, label: str,
                    tables: tuple[str, ...] = ("raw_files", "imports_usd", "imports_quantity")) -> Warehouse:
    """A new warehouse under the shared folder, holding copies of the stored tables."""
    return Warehouse(spark, new_run_dir(spark, label)).seed_from(location, tables)


def reading_warehouse(spark: SparkSession, location: str, label: str, *tables: str) -> Warehouse:
    """A new warehouse under the shared folder that reads the named tables where they are stored."""
    return Warehouse(spark, new_run_dir(spark, label)).attach(location, tables)


def build_mart_imports(spark: SparkSession, location: str) -> DataFrame:
    """Write the whole mart (partitioned by month) and return it."""
    wh = reading_warehouse(spark, location, "mart", "imports_usd", "imports_quantity")
    return pipeline.build_mart_table(wh).select(*MART_COLUMNS)


def backfill_year(spark: SparkSession, location: str) -> DataFrame:
    """Store and load every month of 2025 from the stored pages and lake."""
    wh = fresh_warehouse(spark, location, "backfill", ("raw_files",))  # all fact months of the year are loaded anew
    return pipeline.backfill(wh, read_table(spark, location, "report_pages"), DEFAULT_YEAR)


def monthly_run(spark: SparkSession, location: str) -> DataFrame:
    """The scheduled run of 2026-01-10: load 2025-10 and refresh its mart rows."""
    wh = fresh_warehouse(spark, location, "monthly", ("raw_files",))  # the month's facts are loaded anew
    return pipeline.monthly_run(wh, read_table(spark, location, "report_pages"), DEFAULT_RUN_DATE)


def reload_month(spark: SparkSession, location: str) -> DataFrame:
    """Reload January 2025 from the lake into both fact tables."""
    wh = reading_warehouse(spark, location, "reload", "raw_files").seed_from(
        location, ("imports_usd", "imports_quantity"), F.col("report_date") == date(DEFAULT_YEAR, 1, 1))
    return pipeline.reload_month(wh, DEFAULT_YEAR, 1)


def refresh_mart_months(spark: SparkSession, location: str) -> DataFrame:
    """Build the mart, then rebuild the first quarter of 2025 from the fact tables."""
    wh = reading_warehouse(spark, location, "refresh", "imports_usd", "imports_quantity")
    pipeline.build_mart_table(wh)
    return pipeline.refresh_mart(wh, [date(DEFAULT_YEAR, m, 1) for m in (1, 2, 3)])


def merge_reports_into_facts(spark: SparkSession, location: str) -> DataFrame:
    """Upsert every report of the lake into the stored fact tables."""
    wh = reading_warehouse(spark, location, "merge", "raw_files").seed_from(location, ("imports_usd", "imports_quantity"))
    return pipeline.merge_reports_into_facts(wh)


def load_raw_files(spark: SparkSession, location: str) -> DataFrame:
    """Load every month folder of the lake into the fact tables; return the loaded rows."""
    wh = reading_warehouse(spark, location, "load", "raw_files")
    return pipeline.load_lake(wh)


def skipped_files(spark: SparkSession, location: str) -> DataFrame:
    """Load the lake and return the stored list of rejected files."""
    wh = reading_warehouse(spark, location, "skipped", "raw_files")
    pipeline.load_lake(wh)
    return wh.read("skipped_files").select("path", "metric", "n_cols", "headers", "line")


def store_raw_reports(spark: SparkSession, location: str) -> DataFrame:
    """Store every stored page's report in the lake; one outcome row per report."""
    wh = fresh_warehouse(spark, location, "store", ("raw_files",))
    pages = read_table(spark, location, "report_pages")
    return pipeline.store_all(wh, pages)


def failure_log(spark: SparkSession, location: str) -> DataFrame:
    """Write and return the audit lines of failed fetches."""
    wh = Warehouse(spark, new_run_dir(spark, "failures"))
    out = pipeline.write_failure_log(wh, read_table(spark, location, "report_pages"))
    return out.select("page_id", "ts", "country", "metric", "reason", "year", "month", "line")


def publish_staging_views(spark: SparkSession, location: str) -> DataFrame:
    """Publish the staged facts as views and summarise what they show per month."""
    wh = fresh_warehouse(spark, location, "views", ("imports_usd", "imports_quantity"))
    pipeline.publish_staging_views(wh)
    return pipeline.staging_summary(wh)


def rebuild_warehouse(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild facts, views, mart, data tests and dashboard tiles from the stored pages and the lake."""
    wh = fresh_warehouse(spark, location, "rebuild", ("raw_files",))
    return pipeline.rebuild(wh, read_table(spark, location, "report_pages"), read_table(spark, location, "hs_code_mapping"))


def apply_report_revisions(spark: SparkSession, location: str) -> DataFrame:
    """Load the lake, then bring its reports up to date with later fetches."""
    wh = reading_warehouse(spark, location, "revisions", "raw_files")
    pipeline.load_periods(wh, pipeline.lake_months(wh))
    return pipeline.apply_report_revisions(wh, read_table(spark, location, "report_pages"))


def catch_up_warehouse(spark: SparkSession, location: str) -> DataFrame:
    """Build the mart, then bring facts and mart up to date with all waiting reports; what changed per country and month."""
    wh = fresh_warehouse(spark, location, "catch-up")
    pipeline.build_mart_table(wh)
    return pipeline.catch_up(wh, read_table(spark, location, "report_pages"))


def complete_commodity_mapping(spark: SparkSession, location: str) -> DataFrame:
    """Write and return a clean label for every commodity code of the value facts."""
    wh = Warehouse(spark, new_run_dir(spark, "mapping"))
    return pipeline.write_result(wh, "completed_mapping", completion.complete_commodity_mapping(
        read_table(spark, location, "imports_usd"), read_table(spark, location, "hs_code_mapping")))


def estimate_missing_months(spark: SparkSession, location: str) -> DataFrame:
    """Write monthly totals completed by estimates, and return both figures of each country and month."""
    wh = Warehouse(spark, new_run_dir(spark, "estimates"))
    return pipeline.write_completed_months(wh, read_table(spark, location, "imports_usd"))


def dedupe_facts(spark: SparkSession, location: str) -> DataFrame:
    """Write and return the value facts with exact repeats collapsed."""
    wh = reading_warehouse(spark, location, "dedupe", "imports_usd")
    return pipeline.write_deduplicated(wh, "imports_usd")


def invalid_fact_rows(spark: SparkSession, location: str) -> DataFrame:
    """Write and return the quarantined detail rows."""
    wh = reading_warehouse(spark, location, "quarantine", "imports_usd", "imports_quantity")
    return pipeline.write_quarantine(wh)


def extract_country_catalogue(spark: SparkSession, location: str) -> DataFrame:
    """Write and return the country catalogue."""
    wh = Warehouse(spark, new_run_dir(spark, "catalogue"))
    return pipeline.write_catalogue(wh, read_table(spark, location, "country_forms"))


def country_catalogue_history(spark: SparkSession, location: str) -> DataFrame:
    """Merge the form pages' name history into a stored history table and return it."""
    wh = Warehouse(spark, new_run_dir(spark, "history"))
    return pipeline.update_catalogue_history(wh, read_table(spark, location, "country_forms"))


def stream_ingest_raw_files(spark: SparkSession, location: str) -> DataFrame:
    """Run the lake ingestion stream over the stored lake; fact rows per table and month after it."""
    wh = fresh_warehouse(spark, location, "stream-ingest", ("raw_files",))
    streams.ingest_lake_stream(wh, f"{wh.root}/_checkpoints/ingest")
    counts = [wh.read(t).groupBy("report_date").agg(
        F.count(F.lit(1)).alias("n_rows"), stored_sum("month_curr_year").alias("value_sum"))
              .select("report_date", F.lit(metric).alias("metric"), "n_rows", "value_sum")
              for t, metric in (("imports_usd", "usd"), ("imports_quantity", "quantity"))]
    return counts[0].unionByName(counts[1])


def stream_extract_pages(spark: SparkSession, location: str) -> DataFrame:
    """Land the stored pages and run the extraction stream; the outcome of each report."""
    wh = fresh_warehouse(spark, location, "stream-extract", ("raw_files",))
    landing = streams.land(spark, read_table(spark, location, "report_pages"), f"{wh.root}/_landing/pages")
    streams.extract_pages_stream(wh, landing, f"{wh.root}/_checkpoints/extract")
    return streams.extracted_reports(wh)


def stream_failure_counts(spark: SparkSession, location: str) -> DataFrame:
    """Land the stored pages and maintain fetch failure counts per month with a stream."""
    root = new_run_dir(spark, "stream-failures")
    landing = streams.land(spark, read_table(spark, location, "report_pages"), f"{root}/_landing/pages")
    target = f"{root}/failure_counts"
    streams.failure_counts_stream(spark, landing, f"{root}/_checkpoints/failures", target)
    return spark.read.parquet(target)


def stream_country_month_totals(spark: SparkSession, location: str) -> DataFrame:
    """Land the value facts and maintain value per country and month with a stream."""
    root = new_run_dir(spark, "stream-totals")
    source = streams.land(spark, read_table(spark, location, "imports_usd"), f"{root}/_landing/usd")
    target = f"{root}/country_month_totals"
    streams.country_month_totals_stream(spark, source, f"{root}/_checkpoints/totals", target)
    return spark.read.parquet(target)


def stream_refresh_mart(spark: SparkSession, location: str) -> DataFrame:
    """Keep a stored mart current from the fact tables with a stream; rows and total per month."""
    wh = fresh_warehouse(spark, location, "stream-mart", ("imports_usd", "imports_quantity"))
    streams.refresh_mart_stream(wh, f"{wh.root}/_checkpoints/mart")
    return (wh.read("mart_imports").groupBy("report_date")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.max("total_monthly_imports_usd").alias("total_monthly_imports_usd")))
