"""Column names, order and types that users of these results rely on."""

import pytest

from tradescope.plans import jobs
from tradescope.plans import queries as q

COLUMNS = {
    q.top_partners: "country_name string, growth_category string, total_usd double, country_total_usd double, "
                    "country_position int",
    q.top_supplier_per_commodity: "report_date date, hs_code string, country_name string, month_curr_year_usd double, "
                                  "n_tied bigint",
    q.unit_value_change: "country_name string, hs_code string, unit string, report_date date, unit_value double, "
                         "unit_value_year_ago double, change_pct double",
    q.unit_conflicts: "country_name string, report_date date, hs_code string, commodity string, n_units bigint, "
                      "units array<string>, n_rows bigint",
    q.yearly_partner_totals: "level string, year int, country_name string, value_usd double, n_rows bigint",
    q.top_commodities_per_country: "country_name string, year int, hs_code string, value_usd double, rank bigint",
    q.value_quantity_coverage: "report_date date, value_rows bigint, matched_rows bigint, coverage_pct double, "
                               "value_matched_usd double",
    q.target_periods: "run_date date, target_year int, target_month int, n_fetches bigint, n_on_target bigint",
    q.total_row_reconciliation: "table_name string, country_name string, report_date date, n_total_rows bigint, "
                                "stated_total double, detail_sum double, diff double",
    q.yoy_from_history: "country_name string, hs_code string, report_date date, stated_prev double, loaded_prev double, "
                        "matches boolean",
    q.report_revisions: "path string, page_id bigint, n_codes_changed bigint, n_codes_added bigint, n_codes_removed bigint",
    jobs.stream_country_month_totals: "country_name string, report_date date, value_usd double, n_rows bigint",
    jobs.stream_failure_counts: "year int, month int, n_fetches bigint, n_failed_fetches bigint, n_failed_reports bigint",
    jobs.stream_ingest_raw_files: "report_date date, metric string, n_rows bigint, value_sum double",
}


@pytest.mark.parametrize("query", COLUMNS, ids=lambda q: q.__name__)
def test_columns(spark, tiny, query):
    found = query(spark, tiny)
    assert ", ".join(f"{name} {kind}" for name, kind in found.dtypes) == COLUMNS[query]
    found.collect()
