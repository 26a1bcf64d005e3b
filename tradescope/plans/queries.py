"""Read-only queries over a folder of stored tables.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame; the caller decides when to run it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradescope.operators import analytics, catalogue, coverage, extract, growth, ingest, quality, reports, staging
from tradescope.operators import mart as mart_ops
from tradescope.sources.tables import read_facts, read_table


def mart_imports(spark: SparkSession, location: str) -> DataFrame:
    """The 24-column mart computed from the fact tables in ``location``."""
    usd, qty = read_facts(spark, location)
    return mart_ops.build_mart(usd, qty)


def _matched(spark: SparkSession, location: str) -> DataFrame:
    """The mart's rows for analyses that need no month totals, shares or ranks."""
    return mart_ops.matched_rows(*read_facts(spark, location))


def top_partners(spark: SparkSession, location: str) -> DataFrame:
    """The 15 largest supplying countries by value, each split by growth category."""
    return reports.top_partners(_matched(spark, location))


def commodity_mix(spark: SparkSession, location: str) -> DataFrame:
    """Value per clean commodity label over each month's ten highest-ranked codes."""
    return reports.commodity_mix(mart_imports(spark, location),
                                 read_table(spark, location, "hs_code_mapping"))


def import_pulse(spark: SparkSession, location: str) -> DataFrame:
    """Total value and volume per month, in time order."""
    return reports.import_pulse(_matched(spark, location))


def available_months(spark: SparkSession, location: str) -> DataFrame:
    """Months in the mart with their row counts."""
    return reports.available_months(_matched(spark, location))


def label_commodities(spark: SparkSession, location: str) -> DataFrame:
    """Clean label of every distinct code and label in the mart."""
    return reports.label_commodities(_matched(spark, location),
                                     read_table(spark, location, "hs_code_mapping"))


def _facts(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    return read_facts(spark, location)


def _lake(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "raw_files")


def _pages(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "report_pages")


def _forms(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "country_forms")


# Mart-level analyses.

def mart_not_null_tests(spark: SparkSession, location: str) -> DataFrame:
    """The mart's three not-null data tests."""
    return analytics.mart_not_null_tests(_matched(spark, location))


def stage_usd(spark: SparkSession, location: str) -> DataFrame:
    """Staged value facts."""
    return staging.stage_usd(_facts(spark, location)[0])


def stage_quantity(spark: SparkSession, location: str) -> DataFrame:
    """Staged quantity facts."""
    return staging.stage_quantity(_facts(spark, location)[1])


def join_value_quantity(spark: SparkSession, location: str) -> DataFrame:
    """Value detail rows matched with their quantity rows."""
    usd, qty = _facts(spark, location)
    return (mart_ops.join_value_quantity(usd, qty)
            .select("country_name", "report_date", "hs_code", "commodity", "unit",
                    "month_curr_year_usd", "month_curr_year_qty", "matched"))


def commodity_totals(spark: SparkSession, location: str) -> DataFrame:
    """Rounded value per month and code over all matched rows."""
    usd, qty = _facts(spark, location)
    return mart_ops.commodity_totals(mart_ops.join_value_quantity(usd, qty))


def monthly_total_and_share(spark: SparkSession, location: str) -> DataFrame:
    """Each mart row's month total and share."""
    return analytics.monthly_total_and_share(mart_imports(spark, location))


def rank_suppliers(spark: SparkSession, location: str) -> DataFrame:
    """Country rank within month and code for each mart row."""
    return analytics.rank_suppliers(mart_imports(spark, location))


def rank_commodities(spark: SparkSession, location: str) -> DataFrame:
    """Code totals and dense ranks within each month."""
    return analytics.rank_commodities(mart_imports(spark, location))


def price_proxy(spark: SparkSession, location: str) -> DataFrame:
    """Unit price of each mart row."""
    return analytics.price_proxy(_matched(spark, location))


def growth_categories(spark: SparkSession, location: str) -> DataFrame:
    """Growth buckets of each mart row."""
    return analytics.growth_categories(_matched(spark, location))


def chapter_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Mart rolled up to two-digit chapters per country and month."""
    return analytics.chapter_rollup(_matched(spark, location))


def country_month_totals(spark: SparkSession, location: str) -> DataFrame:
    """Value, lines and codes per country and month."""
    return analytics.country_month_totals(_matched(spark, location))


def country_import_share(spark: SparkSession, location: str) -> DataFrame:
    """Country shares of monthly value and their ranks."""
    return analytics.country_import_share(_matched(spark, location))


def partner_concentration(spark: SparkSession, location: str) -> DataFrame:
    """Herfindahl index of supply per month and code."""
    return analytics.partner_concentration(_matched(spark, location))


def growth_category_distribution(spark: SparkSession, location: str) -> DataFrame:
    """Rows and value per growth category and month."""
    return analytics.growth_category_distribution(_matched(spark, location))


def import_volume_by_unit(spark: SparkSession, location: str) -> DataFrame:
    """Quantity and value per month and unit."""
    return analytics.import_volume_by_unit(_matched(spark, location))


def commodity_rank_movers(spark: SparkSession, location: str) -> DataFrame:
    """Code ranks against the same month a year earlier."""
    return analytics.commodity_rank_movers(mart_imports(spark, location))


def new_and_lost_suppliers(spark: SparkSession, location: str) -> DataFrame:
    """Supply links gained or lost against a year earlier."""
    return analytics.new_and_lost_suppliers(_matched(spark, location))


def approx_distinct_suppliers(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct suppliers per code."""
    return analytics.approx_distinct_suppliers(_matched(spark, location))


def approx_price_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate median and 90th percentile unit price per unit."""
    return analytics.approx_price_quantiles(_matched(spark, location))


def price_proxy_outliers(spark: SparkSession, location: str) -> DataFrame:
    """Rows priced tenfold away from their code-unit median."""
    return analytics.price_proxy_outliers(_matched(spark, location))


def top_supplier_per_commodity(spark: SparkSession, location: str) -> DataFrame:
    """Leading country of every code in every month."""
    return analytics.top_supplier_per_commodity(mart_imports(spark, location))


def top_commodities_per_country(spark: SparkSession, location: str) -> DataFrame:
    """Each country's five largest codes per year."""
    return analytics.top_commodities_per_country(_matched(spark, location))


def yearly_partner_totals(spark: SparkSession, location: str) -> DataFrame:
    """Yearly country totals with year subtotals and a grand total."""
    return analytics.yearly_partner_totals(_matched(spark, location))


def unit_value_change(spark: SparkSession, location: str) -> DataFrame:
    """Unit values against the same month a year earlier."""
    return analytics.unit_value_change(_matched(spark, location))


def value_quantity_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Share of value rows that found a quantity row, per month."""
    usd, qty = _facts(spark, location)
    return analytics.value_quantity_coverage(mart_ops.join_value_quantity(usd, qty))


def forecast_commodity_imports(spark: SparkSession, location: str) -> DataFrame:
    """Three-month value forecast per chapter."""
    return analytics.forecast_commodity_imports(_matched(spark, location))


def value_anomaly_scores(spark: SparkSession, location: str) -> DataFrame:
    """Unusual values or unit prices per country, code and month."""
    return analytics.value_anomaly_scores(_matched(spark, location))


# Fact-level quality checks.

def normalize_hs_codes(spark: SparkSession, location: str) -> DataFrame:
    """Stored code texts and their normalised codes."""
    return quality.normalize_hs_codes(*_facts(spark, location))


def double_loaded_reports(spark: SparkSession, location: str) -> DataFrame:
    """Reports loaded more than once."""
    return quality.double_loaded_reports(*_facts(spark, location))


def commodity_label_drift(spark: SparkSession, location: str) -> DataFrame:
    """Codes with several description texts."""
    return quality.commodity_label_drift(*_facts(spark, location))


def growth_recompute_check(spark: SparkSession, location: str) -> DataFrame:
    """Stated growth that disagrees with its own figures."""
    return quality.growth_recompute_check(*_facts(spark, location))


def label_mismatches(spark: SparkSession, location: str) -> DataFrame:
    """Value rows losing their quantity to a label difference."""
    return quality.label_mismatches(*_facts(spark, location))


def unit_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Quantity keys reported in several units."""
    return quality.unit_conflicts(_facts(spark, location)[1])


def missing_months_per_country(spark: SparkSession, location: str) -> DataFrame:
    """Gaps in each country's monthly value series."""
    return quality.missing_months_per_country(_facts(spark, location)[0])


def total_row_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Stated total rows against the sums of their reports' lines."""
    return quality.total_row_reconciliation(*_facts(spark, location))


def yoy_from_history(spark: SparkSession, location: str) -> DataFrame:
    """Stated prior-year values against the values loaded a year earlier."""
    return quality.yoy_from_history(_facts(spark, location)[0])


def fiscal_ytd_consistency(spark: SparkSession, location: str) -> DataFrame:
    """Stated year-to-date figures against running monthly sums."""
    return quality.fiscal_ytd_consistency(*_facts(spark, location))


def mapping_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Mapping codes with several, blank or padded labels."""
    return reports.mapping_conflicts(read_table(spark, location, "hs_code_mapping"))


# Lake, pages and catalogue.

def list_raw_files(spark: SparkSession, location: str) -> DataFrame:
    """CSV objects of the lake for 2025, all months."""
    return ingest.list_raw_files(_lake(spark, location), 2025)


def parse_raw_paths(spark: SparkSession, location: str) -> DataFrame:
    """Country and metric of every lake CSV path."""
    return ingest.parse_raw_paths(_lake(spark, location))


def load_raw_files(spark: SparkSession, location: str) -> DataFrame:
    """Typed rows of every accepted lake CSV."""
    return ingest.load_raw_files(_lake(spark, location))


def measure_parse_failures(spark: SparkSession, location: str) -> DataFrame:
    """Blank and unparsed measure cells per accepted lake file."""
    return ingest.measure_parse_failures(ingest.tokenize(_lake(spark, location)))


def load_summary(spark: SparkSession, location: str) -> DataFrame:
    """Files found, skipped and rows loaded per month folder."""
    lake = _lake(spark, location)
    tokens = ingest.tokenize(lake)
    return ingest.load_summary(lake, tokens, ingest.load_rows(tokens))


def lake_inventory(spark: SparkSession, location: str) -> DataFrame:
    """Objects and bytes per top folder and month."""
    return ingest.lake_inventory(_lake(spark, location))


def late_reports(spark: SparkSession, location: str) -> DataFrame:
    """Objects uploaded long after their month ended."""
    return ingest.late_reports(_lake(spark, location))


def extract_report_rows(spark: SparkSession, location: str) -> DataFrame:
    """Parsed rows of every stored report page."""
    return extract.extract_report_rows(_pages(spark, location))


def run_summary(spark: SparkSession, location: str) -> DataFrame:
    """Report outcomes per scraped month."""
    return extract.run_summary(extract.page_outcomes(_pages(spark, location)))


def latest_fetch_per_report(spark: SparkSession, location: str) -> DataFrame:
    """Latest usable fetch of every report."""
    return extract.latest_fetch_per_report(extract.page_outcomes(_pages(spark, location)))


def new_reports(spark: SparkSession, location: str) -> DataFrame:
    """Fetched reports without a lake object yet."""
    return extract.new_reports(extract.page_outcomes(_pages(spark, location)), _lake(spark, location))


def report_revisions(spark: SparkSession, location: str) -> DataFrame:
    """Fetches that differ from the stored lake object."""
    return extract.report_revisions(_pages(spark, location), _lake(spark, location))


def country_code_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Codes listed under several names."""
    return catalogue.country_code_conflicts(_forms(spark, location))


def country_slugs(spark: SparkSession, location: str) -> DataFrame:
    """Slugs and display names of catalogue countries."""
    return catalogue.country_slugs(catalogue.extract_country_catalogue(_forms(spark, location)))


def country_identity_components(spark: SparkSession, location: str) -> DataFrame:
    """Codes the lake's file naming cannot tell apart."""
    return catalogue.country_identity_components(spark, _forms(spark, location), _pages(spark, location))


def expected_reports(spark: SparkSession, location: str) -> DataFrame:
    """Every country x metric x period that should have a report."""
    cat = catalogue.extract_country_catalogue(_forms(spark, location))
    return coverage.expected_reports(cat, coverage.report_periods(_pages(spark, location)))


def missing_reports(spark: SparkSession, location: str) -> DataFrame:
    """Expected reports found at no stage."""
    pages = _pages(spark, location)
    expected = coverage.expected_reports(catalogue.extract_country_catalogue(_forms(spark, location)),
                                         coverage.report_periods(pages))
    usd, qty = _facts(spark, location)
    return coverage.missing_reports(expected, pages, _lake(spark, location), usd, qty)


def report_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Countries per month at each stage."""
    usd, qty = _facts(spark, location)
    return coverage.report_coverage(_pages(spark, location), _lake(spark, location), usd, qty)


def target_periods(spark: SparkSession, location: str, lag: int = 3) -> DataFrame:
    """Report month each fetch date should target under the publication lag, and how many fetches did."""
    fetches = _pages(spark, location).select("year", "month", F.to_date("fetched_at").alias("run_date"))
    target = F.add_months(F.trunc("run_date", "month"), -lag)
    on_target = (F.col("year") == F.year(target)) & (F.col("month") == F.month(target))
    return (fetches.groupBy("run_date").agg(F.count(F.lit(1)).alias("n_fetches"), F.count_if(on_target).alias("n_on_target"))
            .select("run_date", F.year(target).alias("target_year"), F.month(target).alias("target_month"),
                    "n_fetches", "n_on_target"))


# What drives growth.

def import_price_index(spark: SparkSession, location: str) -> DataFrame:
    """Price and volume indices per month and chapter."""
    return growth.import_price_index(_matched(spark, location))


def growth_contributions(spark: SparkSession, location: str) -> DataFrame:
    """Percentage points that each country and chapter adds to a month's growth."""
    return growth.growth_contributions(_facts(spark, location)[0])


def supplier_similarity(spark: SparkSession, location: str) -> DataFrame:
    """How alike the commodity baskets of each pair of countries are."""
    return growth.supplier_similarity(_facts(spark, location)[0])


def extended_value_history(spark: SparkSession, location: str) -> DataFrame:
    """Monthly values with months that only later reports tell about."""
    return growth.extended_value_history(_facts(spark, location)[0])


def supplier_shift_share(spark: SparkSession, location: str) -> DataFrame:
    """Each country's yearly change, split into growth, mix and own effects."""
    return growth.supplier_shift_share(_facts(spark, location)[0])
