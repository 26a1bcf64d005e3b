"""From fetched report pages to lake objects, with outcomes and failures.

Pages are parsed once on the executors (see ``sources.html``); everything
after that — outcomes, the resume rule, CSV rendering, failure lines and
counts — is DataFrame work on report keys. The resume rule is an anti-join
against the lake's paths, so a rerun stores nothing twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradescope.functions import (
    country_slug,
    iso_micros,
    metric_name,
    normalize_hs_code,
    raw_path,
    strip_space,
)
from tradescope.operators.ingest import tokenize
from tradescope.sources.html import report_page_status, report_table_rows

REPORT_KEY = ["year", "month", "country_code", "metric"]
NO_TABLE_REASON = "No table returned"
# Digits in groups of three, or of two before the last three.
_THOUSANDS_NUMBER = r"^[+-]?[0-9]{1,3}(,[0-9]{2,3})*,[0-9]{3}(\.[0-9]*)?$"


def extract_report_rows(pages: DataFrame) -> DataFrame:
    """Rows of every page's report table; one status row for a page without one.

    A report table without rows gives none.
    """
    return report_table_rows(pages).where((F.col("status") != "ok") | F.col("row_no").isNotNull())


def page_outcomes(pages: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Every fetch with its metadata, ``has_table`` and failure ``reason``.

    Only the few status rows of failed pages are joined back to the page
    metadata; the HTML itself never enters a shuffle.
    """
    parsed = report_page_status(pages, ["page_id"]) if parsed is None else parsed
    failed = parsed.where(F.col("status") != "ok").select("page_id", "status")
    meta = pages.select("page_id", "year", "month", "country_code", "country_name", "metric",
                        "fetched_at", "error")
    out = meta.join(failed, "page_id", "left")
    reason = (F.when(F.col("status").isNull(), F.lit(None).cast("string"))
              .when(F.col("error").isNotNull(), F.col("error"))
              .otherwise(F.lit(NO_TABLE_REASON)))
    return out.select(*meta.columns, F.col("status").isNull().alias("has_table"),
                      reason.alias("reason"))


def failure_log(outcomes: DataFrame) -> DataFrame:
    """One audit line per failed fetch: time, country, metric and reason, by month."""
    failed = outcomes.where(~F.col("has_table"))
    ts = F.col("fetched_at")
    line = F.format_string("%s | %s | %s | %s", iso_micros(ts), F.col("country_name"),
                           metric_name("metric"), F.col("reason"))
    return failed.select("page_id", ts.alias("ts"), F.col("country_name").alias("country"),
                         metric_name("metric").alias("metric"), "reason",
                         F.col("year").cast("int").alias("year"),
                         F.col("month").cast("int").alias("month"), line.alias("line"))


def run_summary(outcomes: DataFrame) -> DataFrame:
    """Reports per scraped month: total, succeeded (any fetch with the table) and failed."""
    reports = outcomes.groupBy(*REPORT_KEY).agg(F.max("has_table").alias("ok"))
    return (reports.groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("total"), F.count_if("ok").alias("succeeded"),
                 F.count_if(~F.col("ok")).alias("failed")))


def latest_fetch_per_report(outcomes: DataFrame) -> DataFrame:
    """For each report with a usable fetch: the latest such fetch, and fetch counts."""
    latest = F.max(F.when(F.col("has_table"), F.struct("fetched_at", "page_id")))
    agg = outcomes.groupBy(*REPORT_KEY).agg(
        latest.alias("_latest"), F.count(F.lit(1)).alias("n_fetches"),
        F.count_if(~F.col("has_table")).alias("n_failed"))
    return (agg.where(F.col("_latest").isNotNull())
            .select(*REPORT_KEY, F.col("_latest.page_id").alias("page_id"),
                    F.col("_latest.fetched_at").alias("fetched_at"), "n_fetches", "n_failed"))


def report_path(name: Column, year: Column, month: Column, metric: Column) -> Column:
    """Lake path of a report from the country name as listed in the form."""
    return raw_path(year, month, country_slug(strip_space(name)), metric)


def _first_successful(outcomes: DataFrame) -> DataFrame:
    """Per path, the report whose earliest successful fetch is earliest (ties: smaller page id)."""
    ok = outcomes.where(F.col("has_table")).withColumn(
        "path", report_path(F.col("country_name"), F.col("year"), F.col("month"), F.col("metric")))
    first = ok.groupBy("path").agg(F.min(F.struct("fetched_at", "page_id")).alias("_first"))
    return (ok.join(first.select("path", F.col("_first.page_id").alias("page_id")), ["path", "page_id"])
            .select("year", "month", "country_code", "country_name", "metric", "path", "page_id",
                    "fetched_at"))


def _fresh_reports(outcomes: DataFrame, lake: DataFrame) -> DataFrame:
    return _first_successful(outcomes).join(lake.select("path"), "path", "left_anti")


def new_reports(outcomes: DataFrame, lake: DataFrame) -> DataFrame:
    """Reports fetched with a table whose lake object does not exist yet (first write wins)."""
    fresh = _fresh_reports(outcomes, lake)
    return fresh.select(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
                        strip_space("country_name").alias("country_name"), F.col("metric").cast("int").alias("metric"), "path",
                        "page_id", "fetched_at")


def _csv_field(c: Column) -> Column:
    """A CSV field: numbers lose thousands separators; text with , \" or line breaks is quoted."""
    plain = F.when(c.rlike(_THOUSANDS_NUMBER), F.replace(c, F.lit(","), F.lit(""))).otherwise(c)
    needs_quotes = plain.rlike('[,"\r\n]')
    return (F.when(needs_quotes, F.concat(F.lit('"'), F.replace(plain, F.lit('"'), F.lit('""')), F.lit('"')))
            .otherwise(F.coalesce(plain, F.lit(""))))


def _csv_line(cells: Column) -> Column:
    return F.array_join(F.transform(cells, _csv_field), ",")


def render_csv(parsed: DataFrame, page_ids: DataFrame) -> DataFrame:
    """One CSV body (header plus rows) per chosen page, rendered from its parsed table rows.

    A report is bounded by the commodity catalogue, so collecting one page's
    lines into one body stays small whatever the number of pages.
    """
    rows = (parsed.where(F.col("status") == "ok")
            .join(page_ids.select("page_id"), "page_id", "left_semi"))
    bodies = rows.groupBy("page_id").agg(
        F.first("headers").alias("headers"),
        F.array_sort(F.collect_list(F.struct("row_no", _csv_line(F.col("cells")).alias("line"))))
        .alias("lines"))
    text = F.concat(_csv_line(F.col("headers")), F.lit("\n"),
                    F.array_join(F.transform("lines", lambda x: F.concat(x["line"], F.lit("\n"))), ""))
    return bodies.select("page_id", text.alias("body"))


def report_outcomes(fetches: DataFrame, lake: DataFrame) -> DataFrame:
    """What becomes of each report (year, month, trimmed name, metric), with its earliest usable fetch.

    'failed': no fetch has a table, or the name holds a slash and makes no file name. 'exists': the lake, or
    a report of this run that was fetched earlier, has the path. Else 'stored'.
    """
    fetch = F.struct("fetched_at", "page_id")
    reports = fetches.groupBy(
        F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        strip_space("country_name").alias("country_name"), F.col("metric").cast("int").alias("metric")).agg(
        F.min(F.when(F.col("has_table"), fetch)).alias("first"), F.max_by("reason", fetch).alias("error"))
    failed = F.col("first").isNull() | F.coalesce(F.col("country_name").contains("/"), F.lit(True))
    reports = reports.withColumns({
        "path": report_path(F.col("country_name"), F.col("year"), F.col("month"), F.col("metric")), "failed": failed})
    winners = reports.where(~F.col("failed")).groupBy("path").agg(F.min("first").alias("winner")).join(
        lake.select("path"), "path", "left_anti")
    stores = F.coalesce(F.col("first") == F.col("winner"), F.lit(False))
    return reports.join(winners, "path", "left").select(
        "year", "month", "country_name", "metric", "path",
        F.when(F.col("failed"), "failed").when(stores, "stored").otherwise("exists").alias("outcome"),
        F.when(F.col("failed"), F.coalesce("error", F.lit(NO_TABLE_REASON))).alias("reason"),
        F.col("first.page_id").alias("page_id"), F.col("first.fetched_at").alias("fetched_at"))


def store_raw_reports(pages: DataFrame, lake: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Plan the lake objects, outcomes and failures of a batch of fetched pages.

    Returns (objects, outcomes, failures): new lake objects for reports whose
    path is not yet in the lake; one outcome per report ('stored', 'exists'
    or 'failed'); one failure line per failed fetch. Pages are parsed once; no table is changed here.
    """
    parsed = report_table_rows(pages).checkpoint()
    fetches = page_outcomes(pages, parsed)
    outcomes = report_outcomes(fetches, lake).checkpoint()
    fresh = outcomes.where("outcome = 'stored'")
    objects = (fresh.join(render_csv(parsed, fresh), "page_id")
               .select("path", "body", F.octet_length("body").cast("bigint").alias("size"),
                       F.col("fetched_at").alias("uploaded_at")))
    return objects, outcomes.drop("page_id", "fetched_at"), failure_log(fetches)


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    """Stored, existing and failed reports per month."""
    return outcomes.groupBy("year", "month").agg(
        F.count_if(F.col("outcome") == "stored").alias("reports_stored"),
        F.count_if(F.col("outcome") == "exists").alias("reports_existing"),
        F.count_if(F.col("outcome") == "failed").alias("reports_failed"))


def _numeric_cell(c: Column) -> Column:
    cleaned = F.replace(c, F.lit(","), F.lit(""))
    return F.when(cleaned.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), cleaned.try_cast("double"))


def report_revisions(pages: DataFrame, lake: DataFrame) -> DataFrame:
    """Fetches whose table differs from the lake object that first-write-wins kept.

    Both sides are reduced to (normalised code -> current-month value): the
    page's rows from its parsed table, the object's rows from its CSV body
    bound by position. A full outer join on (path, page, code) then counts
    changed codes, codes only on the page (added) and only in the object
    (removed). Total rows count on neither side. Only pages whose path has an
    object are compared.
    """
    parsed = report_table_rows(pages)
    meta = pages.select("page_id", report_path(F.col("country_name"), F.col("year"), F.col("month"),
                                               F.col("metric")).alias("path"), "metric")
    page_value_at = F.when(F.col("metric") == 1, F.lit(4)).otherwise(F.lit(5))
    page_rows = (parsed.where(F.col("status") == "ok").join(meta, "page_id")
                 .select("path", "page_id",
                         normalize_hs_code(F.get(F.col("cells"), 1)).alias("hs_code"),
                         _numeric_cell(F.get(F.col("cells"), page_value_at)).alias("page_value"))
                 .where(F.col("hs_code").isNotNull()))
    tokens = tokenize(lake.join(meta.select("path").distinct(), "path", "left_semi"))
    kept = F.filter(F.col("_cells"), lambda c, i: F.coalesce(F.get(F.col("keep"), i), F.lit(False)))
    object_value_at = F.when(F.col("metric") == "usd", F.lit(4)).otherwise(F.lit(5))
    object_rows = (tokens.select("path", "metric", "keep", F.explode("body_records").alias("_cells"))
                   .select("path", "metric", kept.alias("cells"))
                   .select("path", normalize_hs_code(F.get(F.col("cells"), 1)).alias("hs_code"),
                           _numeric_cell(F.get(F.col("cells"), object_value_at)).alias("object_value"))
                   .where(F.col("hs_code").isNotNull()))
    pairs = (page_rows.select("path", "page_id").distinct()
             .join(object_rows.select("path").distinct(), "path"))
    no_total = F.lower("hs_code") != "total"
    on_page = (page_rows.where(no_total).join(lake.select("path").distinct(), "path", "left_semi")
               .withColumn("in_page", F.lit(True)))
    in_object = object_rows.where(no_total).join(pairs, "path").withColumn("in_object", F.lit(True))
    both = on_page.join(in_object, ["path", "page_id", "hs_code"], "full")
    counts = both.groupBy("path", "page_id").agg(
        F.count_if(F.col("in_page") & F.col("in_object")
                   & ~F.col("page_value").eqNullSafe(F.col("object_value"))).alias("n_codes_changed"),
        F.count_if(F.col("in_page") & F.col("in_object").isNull()).alias("n_codes_added"),
        F.count_if(F.col("in_object") & F.col("in_page").isNull()).alias("n_codes_removed"))
    return counts.where((F.col("n_codes_changed") + F.col("n_codes_added") + F.col("n_codes_removed")) > 0)
