"""Structured Streaming versions of the recurring jobs.

Sources are Parquet folders that grow by appended files (the lake, landed
pages, fact tables). Every stream runs with a checkpoint in the shared folder,
so a stopped or failed run resumes where it left off and an
``availableNow`` trigger processes only what arrived since.

No watermark is used: backfilled months arrive years late and must not be
dropped. Stateful aggregates are keyed by month (and country), bounded by the
calendar and the catalogue.

Batches are idempotent: a batch only names the months it touches, and those
months are rebuilt in full from the tables, so a replayed batch, or one month
split over two batches, gives the same tables.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradescope import schemas
from tradescope.functions import stored_sum
from tradescope.operators import extract, ingest
from tradescope.plans import pipeline
from tradescope.plans.warehouse import Warehouse
from tradescope.sources.html import report_page_status
from tradescope.sources.tables import table_exists

REPORT_PAGES_SCHEMA = ("page_id bigint, year int, month int, country_code string, country_name string, "
                       "metric int, fetched_at timestamp, html string, error string")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_lake_stream(wh: Warehouse, checkpoint: str) -> None:
    """Keep both fact tables current from new lake objects (one availableNow run).

    Each micro-batch yields the month folders its objects belong to; those
    months are reloaded in full from the lake table.
    """
    spark = wh.spark
    wh.ensure("raw_files")
    stream = spark.readStream.schema(schemas.LAKE_OBJECTS).parquet(wh.location("raw_files"))

    def apply(batch: DataFrame, _batch_id: int) -> None:
        y, m = ingest.folder_period(F.col("path"))
        periods = [(r.year, r.month) for r in batch.select(y.alias("year"), m.alias("month"))
                   .where(F.col("year").isNotNull()).distinct().collect()]
        if periods:
            pipeline.load_periods(wh, periods)

    _run(stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())


def extract_pages_stream(wh: Warehouse, landing: str, checkpoint: str) -> None:
    """Store each newly landed report page's CSV in the lake, first write wins.

    A batch's outcomes are kept before its objects are stored, and a batch that runs again after a crash
    leaves them as they are, so its own objects don't count as found. Failures add to their month's log.
    """
    spark = wh.spark
    pages = spark.readStream.schema(REPORT_PAGES_SCHEMA).parquet(landing)

    def apply(batch: DataFrame, batch_id: int) -> None:
        objects, outcomes, failures = extract.store_raw_reports(batch, wh.read("raw_files"))
        objects = objects.checkpoint()
        kept = f"{wh.location('report_outcomes')}/batch={batch_id}"
        if not table_exists(spark, f"{kept}/_SUCCESS"):
            outcomes.write.mode("overwrite").parquet(kept)
        wh.append("raw_files", objects)
        months = failures.select("year", "month").distinct()
        logged = wh.read("failures").join(months, ["year", "month"], "left_semi")
        failures = logged.unionByName(failures.select(logged.columns)).distinct().checkpoint()
        touched = [r.asDict() for r in failures.select("year", "month").distinct().collect()]
        wh.replace_partitions("failures", failures, touched)

    _run(pages.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())


def extracted_reports(wh: Warehouse) -> DataFrame:
    """The outcome of each report over all batches: stored by any of them, else found, else failed."""
    outcomes = wh.spark.read.parquet(wh.location("report_outcomes"))
    rank = F.when(F.col("outcome") == "stored", 0).when(F.col("outcome") == "exists", 1).otherwise(2)
    return outcomes.groupBy("year", "month", "country_name", "metric").agg(
        F.first("path").alias("path"), F.min_by("outcome", rank).alias("outcome"))


def failure_counts_stream(spark: SparkSession, landing: str, checkpoint: str, target: str) -> None:
    """Maintain fetches and failures per report month while pages arrive.

    The running state holds one row for each report, so that a late success clears an earlier failure.
    """
    pages = spark.readStream.schema(REPORT_PAGES_SCHEMA).parquet(landing)
    status = report_page_status(pages, ["page_id", "year", "month", "country_code", "metric"])
    reports = status.groupBy("year", "month", "country_code", "metric").agg(
        F.count(F.lit(1)).alias("fetches"), F.count_if(F.col("status") != "ok").alias("failures"))

    def apply(batch: DataFrame, _batch_id: int) -> None:
        batch.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")).agg(
            F.sum("fetches").alias("n_fetches"), F.sum("failures").alias("n_failed_fetches"),
            F.count_if(F.col("fetches") == F.col("failures")).alias("n_failed_reports")
        ).write.mode("overwrite").parquet(target)

    _run(reports.writeStream.outputMode("complete").foreachBatch(apply)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def country_month_totals_stream(spark: SparkSession, source: str, checkpoint: str, target: str) -> None:
    """Maintain value per country and month while value fact rows are appended."""
    rows = spark.readStream.schema(schemas.IMPORTS_USD).parquet(source)
    detail = rows.where(F.col("sno").isNotNull() & F.col("country_name").isNotNull()
                        & F.col("commodity").isNotNull())
    totals = (detail.groupBy("country_name", "report_date")
              .agg(stored_sum("month_curr_year").alias("value_usd"), F.count(F.lit(1)).alias("n_rows")))

    def apply(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    _run(totals.writeStream.outputMode("complete").foreachBatch(apply)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def refresh_mart_stream(wh: Warehouse, checkpoint: str) -> None:
    """Keep the stored mart current as fact rows arrive, rebuilding only touched months."""
    spark = wh.spark
    wh.ensure("imports_usd")
    wh.ensure("imports_quantity")
    usd = spark.readStream.schema(schemas.IMPORTS_USD).parquet(wh.location("imports_usd"))
    qty = spark.readStream.schema(schemas.IMPORTS_QUANTITY).parquet(wh.location("imports_quantity"))
    touched = usd.select("report_date").union(qty.select("report_date"))

    def apply(batch: DataFrame, _batch_id: int) -> None:
        dates = [r.report_date for r in batch.distinct().collect() if r.report_date is not None]
        if dates:
            pipeline.refresh_mart(wh, dates)

    _run(touched.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())


def land(spark: SparkSession, rows: DataFrame, folder: str) -> str:
    """Append rows as new files in a landing folder watched by a stream."""
    rows.write.mode("append").parquet(folder)
    return folder


def country_month_totals_batch(usd: DataFrame) -> DataFrame:
    """The batch result the country-month stream maintains, for comparison."""
    detail = usd.where(F.col("sno").isNotNull() & F.col("country_name").isNotNull()
                       & F.col("commodity").isNotNull())
    return (detail.groupBy("country_name", "report_date")
            .agg(stored_sum("month_curr_year").alias("value_usd"), F.count(F.lit(1)).alias("n_rows")))
