"""Each query with a plain SQL statement returns the same rows as that statement run on DuckDB."""

from __future__ import annotations

import pytest

from tests.helpers import assert_same_rows, duck
from tradescope.operators import fact_sql
from tradescope.plans import queries as q

CASES = {
    "stage_usd": (q.stage_usd, fact_sql.STAGE_USD_SQL),
    "stage_quantity": (q.stage_quantity, fact_sql.STAGE_QUANTITY_SQL),
    "normalize_hs_codes": (q.normalize_hs_codes, fact_sql.NORMALIZE_HS_CODES_SQL),
    "commodity_label_drift": (q.commodity_label_drift, fact_sql.COMMODITY_LABEL_DRIFT_SQL),
    "growth_recompute_check": (q.growth_recompute_check, fact_sql.GROWTH_RECOMPUTE_CHECK_SQL),
    "double_loaded_reports": (q.double_loaded_reports, fact_sql.DOUBLE_LOADED_REPORTS_SQL),
    "lake_inventory": (q.lake_inventory, fact_sql.LAKE_INVENTORY_SQL),
    "mapping_conflicts": (q.mapping_conflicts, fact_sql.MAPPING_CONFLICTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, folder, name):
    location = str(data_root / folder)
    query, sql = CASES[name]
    got = query(spark, location).collect()
    expected = duck(location).execute(sql).fetchall()
    assert_same_rows(got, expected)
