"""Writing jobs: reruns change nothing, chosen months are replaced, streams equal batches."""

from __future__ import annotations

from datetime import date

from tests.helpers import rows_of
from tradescope.plans import jobs, pipeline
from tradescope.sources.tables import read_table
from tradescope.streaming import jobs as streams


def test_reload_month_is_idempotent(spark, tiny):
    wh = jobs.fresh_warehouse(spark, tiny, "test-reload")
    first = {r.table_name: (r.rows_before, r.rows_after) for r in pipeline.reload_month(wh, 2025, 1).collect()}
    second = {r.table_name: (r.rows_before, r.rows_after) for r in pipeline.reload_month(wh, 2025, 1).collect()}
    for table in ("imports_usd", "imports_quantity"):
        assert second[table] == (first[table][1], first[table][1])


def test_reload_append_mode_doubles(spark, tiny):
    wh = jobs.fresh_warehouse(spark, tiny, "test-append")
    base = {r.table_name: r.rows_after for r in pipeline.reload_month(wh, 2025, 1).collect()}
    again = {r.table_name: r.rows_after for r in pipeline.reload_month(wh, 2025, 1, mode="append").collect()}
    assert again == {t: 2 * n for t, n in base.items()}


def test_backfill_rerun_stores_nothing(spark, tiny):
    wh = jobs.fresh_warehouse(spark, tiny, "test-backfill")
    pages = read_table(spark, tiny, "report_pages")
    year = pages.agg({"year": "max"}).first()[0]
    first = {r.month: r for r in pipeline.backfill(wh, pages, year).collect()}
    lake_after = wh.read("raw_files").count()
    usd_after = rows_of(wh.read("imports_usd").collect())
    second = {r.month: r for r in pipeline.backfill(wh, pages, year).collect()}
    assert all(r.reports_stored == 0 for r in second.values())
    assert wh.read("raw_files").count() == lake_after
    assert rows_of(wh.read("imports_usd").collect()) == usd_after
    assert [r.usd_rows for r in first.values()] == [r.usd_rows for r in second.values()]


def test_refresh_matches_full_build(spark, tiny):
    wh = jobs.fresh_warehouse(spark, tiny, "test-refresh", ("imports_usd", "imports_quantity"))
    full = pipeline.build_mart_table(wh)
    dates = sorted(r.report_date for r in full.select("report_date").distinct().collect())[-2:]
    before = rows_of(full.collect())
    pipeline.refresh_mart(wh, dates + [date(1990, 1, 1)])
    assert rows_of(wh.read("mart_imports").collect()) == before


def test_stream_equals_batch(spark, tiny):
    got = jobs.stream_country_month_totals(spark, tiny).collect()
    expected = streams.country_month_totals_batch(read_table(spark, tiny, "imports_usd")).collect()
    assert rows_of(got) == rows_of(expected)
