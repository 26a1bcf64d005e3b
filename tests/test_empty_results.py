"""Jobs that find nothing to report, and months whose failures are gone."""

from pyspark.sql import functions as F

from tradescope.plans import pipeline
from tradescope.plans.warehouse import Warehouse
from tradescope.session import new_run_dir
from tradescope.sources.html import report_page_status

EMPTY_REPORT = '<table id="example1"><thead><tr><th>S.No.</th><th>HSCode</th></tr></thead><tbody></tbody></table>'


def test_no_invalid_rows_give_an_empty_result(spark):
    assert pipeline.write_quarantine(Warehouse(spark, new_run_dir(spark, "empty"))).count() == 0


def test_report_table_without_rows_has_a_status(spark):
    pages = spark.createDataFrame([(1, EMPTY_REPORT, None), (2, None, "timeout")], "page_id long, html string, error string")
    found = {r.page_id: r.status for r in report_page_status(pages, ["page_id"]).collect()}
    assert found == {1: "ok", 2: "fetch_error"}


def test_failures_of_a_month_go_when_a_new_run_has_none(spark, tiny):
    pages = spark.read.parquet(f"{tiny}/report_pages.parquet")
    failed = pages.where("error is not null").first()
    warehouse = Warehouse(spark, new_run_dir(spark, "failures"))
    month = pages.where((F.col("year") == failed.year) & (F.col("month") == failed.month))
    pipeline.store_months(warehouse, month, failed.year, [failed.month])
    assert warehouse.read("failures").count() > 0
    pipeline.store_months(warehouse, month.limit(0), failed.year, [failed.month])
    assert warehouse.read("failures").count() == 0
