"""Plain SQL of what queries over the facts, the lake and the mapping return, for tests on DuckDB."""

from __future__ import annotations


def rounded(expr: str, places: int) -> str:
    """Round a double half away from zero, through its shortest decimal text."""
    return f"round(CAST(CAST(CAST(({expr}) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), {places})::DOUBLE"


def normalized_code(expr: str) -> str:
    """The normalised commodity code of a stored code text."""
    t = f"trim({expr}, ' \t\n\r\f' || chr(11) || chr(160))"
    nulled = f"(CASE WHEN {t} IS NULL OR {t} = '' OR lower({t}) = 'nan' THEN NULL ELSE {t} END)"
    cut = f"regexp_replace({nulled}, '\\.0$', '')"
    return (f"(CASE WHEN regexp_full_match({cut}, '[0-9]+') AND length({cut}) % 2 = 1 "
            f"THEN '0' || {cut} ELSE {cut} END)")

STAGE_USD_SQL = """
SELECT country_name, year, month, report_date, hs_code, commodity, sno IS NULL AS is_total_row,
       month_prev_year AS month_prev_year_usd, month_curr_year AS month_curr_year_usd, month_growth_pct,
       ytd_prev_year AS ytd_prev_year_usd, ytd_curr_year AS ytd_curr_year_usd, ytd_growth_pct
FROM imports_usd WHERE country_name IS NOT NULL AND commodity IS NOT NULL
"""

STAGE_QUANTITY_SQL = """
SELECT country_name, year, month, report_date, hs_code, commodity, unit, sno IS NULL AS is_total_row,
       month_prev_year AS month_prev_year_qty, month_curr_year AS month_curr_year_qty,
       month_growth_pct AS month_growth_pct_qty, ytd_prev_year AS ytd_prev_year_qty,
       ytd_curr_year AS ytd_curr_year_qty, ytd_growth_pct AS ytd_growth_pct_qty
FROM imports_quantity WHERE country_name IS NOT NULL AND commodity IS NOT NULL
"""

NORMALIZE_HS_CODES_SQL = f"""
WITH t AS (SELECT hs_code, 1 AS u, 0 AS q FROM imports_usd
           UNION ALL SELECT hs_code, 0, 1 FROM imports_quantity)
SELECT hs_code AS raw_hs_code, {normalized_code('hs_code')} AS hs_code,
       sum(u)::BIGINT AS usd_rows, sum(q)::BIGINT AS quantity_rows
FROM t GROUP BY t.hs_code
"""

_DETAIL_BOTH = f"""
SELECT 'imports_usd' AS table_name, country_name, report_date, {normalized_code('hs_code')} AS hs_code,
       sno, commodity, month_prev_year, month_curr_year, month_growth_pct, ytd_prev_year,
       ytd_curr_year, ytd_growth_pct
FROM imports_usd WHERE sno IS NOT NULL AND country_name IS NOT NULL AND commodity IS NOT NULL
UNION ALL
SELECT 'imports_quantity', country_name, report_date, {normalized_code('hs_code')}, sno, commodity,
       month_prev_year, month_curr_year, month_growth_pct, ytd_prev_year, ytd_curr_year, ytd_growth_pct
FROM imports_quantity WHERE sno IS NOT NULL AND country_name IS NOT NULL AND commodity IS NOT NULL
"""

COMMODITY_LABEL_DRIFT_SQL = f"""
WITH d AS ({_DETAIL_BOTH}),
per AS (
  SELECT hs_code, commodity, count(*) AS n_rows, min(report_date) AS first_date,
         max(report_date) AS last_date
  FROM d WHERE hs_code IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM per WHERE hs_code IN (SELECT hs_code FROM per GROUP BY hs_code HAVING count(*) >= 2)
"""

GROWTH_RECOMPUTE_CHECK_SQL = f"""
WITH d AS ({_DETAIL_BOTH}),
c AS (
  SELECT table_name, country_name, report_date, hs_code, sno, 'month' AS measure,
         month_growth_pct AS stated,
         CASE WHEN month_curr_year IS NOT NULL AND month_prev_year IS NOT NULL AND month_prev_year > 0
              THEN {rounded('(month_curr_year - month_prev_year) * 100 / month_prev_year', 2)} END AS expected
  FROM d
  UNION ALL
  SELECT table_name, country_name, report_date, hs_code, sno, 'ytd', ytd_growth_pct,
         CASE WHEN ytd_curr_year IS NOT NULL AND ytd_prev_year IS NOT NULL AND ytd_prev_year > 0
              THEN {rounded('(ytd_curr_year - ytd_prev_year) * 100 / ytd_prev_year', 2)} END
  FROM d
)
SELECT * FROM c WHERE expected IS NOT NULL AND (stated IS NULL OR abs(stated - expected) > 0.011)
"""

DOUBLE_LOADED_REPORTS_SQL = """
WITH per_sno AS (
  SELECT 'imports_usd' AS table_name, country_name, report_date, sno, count(*) AS n FROM imports_usd GROUP BY ALL
  UNION ALL
  SELECT 'imports_quantity', country_name, report_date, sno, count(*) FROM imports_quantity GROUP BY ALL
), per AS (
  SELECT table_name, country_name, report_date, sum(n)::BIGINT AS n_rows, max(n)::BIGINT AS load_count
  FROM per_sno GROUP BY ALL
), dist AS (
  SELECT 'imports_usd' AS table_name, country_name, report_date, count(*) AS n_distinct_rows
  FROM (SELECT DISTINCT * FROM imports_usd) GROUP BY ALL
  UNION ALL
  SELECT 'imports_quantity', country_name, report_date, count(*)
  FROM (SELECT DISTINCT * FROM imports_quantity) GROUP BY ALL
)
SELECT p.table_name, p.country_name, p.report_date, p.n_rows, d.n_distinct_rows, p.load_count
FROM per p JOIN dist d ON p.table_name = d.table_name AND p.country_name = d.country_name
 AND p.report_date = d.report_date
WHERE p.load_count >= 2
"""

LAKE_INVENTORY_SQL = """
WITH p AS (
  SELECT *, regexp_matches(path, '^[^/]+/[0-9]{4}/[0-9]{2}/') AS ok FROM raw_files
)
SELECT CASE WHEN ok THEN regexp_extract(path, '^([^/]+)/', 1) END AS top,
       CASE WHEN ok THEN CAST(regexp_extract(path, '^[^/]+/([0-9]{4})/', 1) AS INT) END AS year,
       CASE WHEN ok THEN CAST(regexp_extract(path, '^[^/]+/[0-9]{4}/([0-9]{2})/', 1) AS INT) END AS month,
       count(*) AS n_objects, count(*) FILTER (WHERE path LIKE '%.csv') AS n_csv,
       count(*) FILTER (WHERE size = 0) AS n_empty, sum(size)::BIGINT AS bytes,
       max(uploaded_at) AS last_upload
FROM p GROUP BY 1, 2, 3
"""

MAPPING_CONFLICTS_SQL = """
WITH m AS (
  SELECT hs_code, commodity_clean AS label, trim(commodity_clean, ' \t\n\r') AS t FROM hs_code_mapping
), agg AS (
  SELECT hs_code, count(*) AS n_rows,
         list_sort(list_distinct(coalesce(list(t) FILTER (WHERE label IS NOT NULL AND t <> ''), []))) AS labels,
         bool_or(label IS NULL OR t = '') AS has_blank,
         bool_or(label IS NOT NULL AND t <> label) AS has_padding
  FROM m GROUP BY hs_code
)
SELECT hs_code, n_rows, len(labels)::BIGINT AS n_labels, labels, has_blank, has_padding FROM agg
WHERE n_rows >= 2 OR has_blank OR has_padding
"""
