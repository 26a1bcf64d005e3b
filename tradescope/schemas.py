"""Explicit schemas of the stored tables.

Every cell of a lake CSV is read as text and cast once into these types; no
schema is inferred at load time.
"""

from __future__ import annotations

from pyspark.sql import types as T

MEASURES = [
    "month_prev_year", "month_curr_year", "month_growth_pct",
    "ytd_prev_year", "ytd_curr_year", "ytd_growth_pct",
]

# Positional column names of a lake CSV, per metric.
USD_COLUMNS = ["sno", "hs_code", "commodity", *MEASURES]
QUANTITY_COLUMNS = ["sno", "hs_code", "commodity", "unit", *MEASURES]


def _fact_schema(with_unit: bool) -> T.StructType:
    fields = [
        T.StructField("country_name", T.StringType()),
        T.StructField("year", T.LongType()),
        T.StructField("month", T.LongType()),
        T.StructField("report_date", T.DateType()),
        T.StructField("sno", T.LongType()),
        T.StructField("hs_code", T.StringType()),
        T.StructField("commodity", T.StringType()),
    ]
    if with_unit:
        fields.append(T.StructField("unit", T.StringType()))
    fields += [T.StructField(m, T.DoubleType()) for m in MEASURES]
    return T.StructType(fields)


IMPORTS_USD = _fact_schema(with_unit=False)
IMPORTS_QUANTITY = _fact_schema(with_unit=True)

FACT_COLUMNS = {
    "imports_usd": [f.name for f in IMPORTS_USD.fields],
    "imports_quantity": [f.name for f in IMPORTS_QUANTITY.fields],
}

LAKE_OBJECTS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("uploaded_at", T.TimestampType()),
])

MART_COLUMNS = [
    "country_name", "report_date", "hs_code", "commodity", "unit",
    "month_curr_year_usd", "month_prev_year_usd", "month_growth_pct",
    "month_curr_year_qty", "month_prev_year_qty", "month_growth_pct_qty",
    "ytd_curr_year_usd", "ytd_prev_year_usd", "ytd_growth_pct",
    "ytd_curr_year_qty", "ytd_prev_year_qty", "ytd_growth_pct_qty",
    "total_monthly_imports_usd", "import_share_pct", "country_rank_by_commodity",
    "commodity_rank", "price_proxy_usd_per_unit", "growth_category", "ytd_growth_category",
]
