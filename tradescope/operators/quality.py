"""Data-quality checks over the loaded fact tables.

The checks look for what silently distorts the mart: reports loaded twice,
codes that change label, stated growth that disagrees with its own figures,
rows that cannot reach the mart, quantity keys with several units. Each is a
filter, an aggregate or an equi-join on report keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradescope.functions import month_start, normalize_hs_code, round_half_up, stored_sum
from tradescope.operators.staging import MATCH_KEYS, detail_rows
from tradescope.schemas import MEASURES

GROWTH_TOLERANCE = 0.011


def _tagged(usd: DataFrame, qty: DataFrame, columns: list[str]) -> DataFrame:
    """Both fact tables stacked with a ``table_name`` column."""
    return (usd.select(F.lit("imports_usd").alias("table_name"), *columns)
            .unionByName(qty.select(F.lit("imports_quantity").alias("table_name"), *columns)))


def normalize_hs_codes(usd: DataFrame, qty: DataFrame) -> DataFrame:
    """Every stored code text (NULL included) with its normalised code and row counts per table."""
    both = _tagged(usd, qty, ["hs_code"])
    return (both.groupBy(F.col("hs_code").alias("raw_hs_code"))
            .agg(F.count_if(F.col("table_name") == "imports_usd").alias("usd_rows"),
                 F.count_if(F.col("table_name") == "imports_quantity").alias("quantity_rows"))
            .select("raw_hs_code", normalize_hs_code("raw_hs_code").alias("hs_code"),
                    "usd_rows", "quantity_rows"))


def double_loaded_reports(usd: DataFrame, qty: DataFrame) -> DataFrame:
    """Reports (table, country, month) whose lines occur more than once.

    The load count is the largest number of times one serial number (NULL
    included) occurs in the report.
    """
    out = []
    for name, facts in (("imports_usd", usd), ("imports_quantity", qty)):
        key = ["country_name", "report_date"]
        per_sno = (facts.groupBy(*key, "sno").agg(F.count(F.lit(1)).alias("n"))
                   .groupBy(*key).agg(F.sum("n").alias("n_rows"), F.max("n").alias("load_count")))
        distinct_rows = (facts.distinct().groupBy(*key)
                         .agg(F.count(F.lit(1)).alias("n_distinct_rows")))
        out.append(per_sno.where(F.col("load_count") >= 2)
                   .join(distinct_rows, key)
                   .select(F.lit(name).alias("table_name"), *key, "n_rows", "n_distinct_rows",
                           "load_count"))
    return out[0].unionByName(out[1])


def dedupe_facts(facts: DataFrame) -> DataFrame:
    """Exact repeated rows collapsed (NULLs equal), with how often each occurred."""
    return facts.groupBy(*facts.columns).agg(F.count(F.lit(1)).alias("n_copies"))


def commodity_label_drift(usd: DataFrame, qty: DataFrame) -> DataFrame:
    """Codes whose description text varies, one row per code and label."""
    cols = ["hs_code", "commodity", "report_date"]
    rows = _tagged(detail_rows(usd), detail_rows(qty), cols).where(F.col("hs_code").isNotNull())
    per_label = (rows.groupBy("hs_code", "commodity")
                 .agg(F.count(F.lit(1)).alias("n_rows"),
                      F.min("report_date").alias("first_date"),
                      F.max("report_date").alias("last_date")))
    drifting = (per_label.groupBy("hs_code").agg(F.count(F.lit(1)).alias("n_labels"))
                .where(F.col("n_labels") >= 2))
    return per_label.join(drifting, "hs_code", "left_semi")


def _expected_growth(curr: Column, prev: Column) -> Column:
    return F.when(curr.isNotNull() & prev.isNotNull() & (prev > 0),
                  round_half_up((curr - prev) * 100 / prev, 2))


def growth_recompute_check(usd: DataFrame, qty: DataFrame,
                           tolerance: float = GROWTH_TOLERANCE) -> DataFrame:
    """Detail rows whose stated growth disagrees with their own current and prior figures."""
    cols = ["country_name", "report_date", "hs_code", "sno", *MEASURES]
    rows = _tagged(detail_rows(usd), detail_rows(qty), cols)
    checks = F.explode(F.array(
        F.struct(F.lit("month").alias("measure"), F.col("month_growth_pct").alias("stated"),
                 _expected_growth(F.col("month_curr_year"), F.col("month_prev_year")).alias("expected")),
        F.struct(F.lit("ytd").alias("measure"), F.col("ytd_growth_pct").alias("stated"),
                 _expected_growth(F.col("ytd_curr_year"), F.col("ytd_prev_year")).alias("expected")),
    )).alias("c")
    flat = rows.select("table_name", "country_name", "report_date", "hs_code", "sno", checks)
    flat = flat.select("table_name", "country_name", "report_date", "hs_code", "sno", "c.*")
    return flat.where(F.col("expected").isNotNull()
                      & (F.col("stated").isNull()
                         | (F.abs(F.col("stated") - F.col("expected")) > tolerance)))


def invalid_fact_rows(usd: DataFrame, qty: DataFrame) -> DataFrame:
    """Detail rows that cannot contribute to the mart, with the first reason that applies."""
    cols = ["country_name", "report_date", "sno", "hs_code", "commodity", *MEASURES]
    rows = _tagged(usd, qty, cols).where(F.col("sno").isNotNull())
    code = normalize_hs_code("hs_code")
    no_measures = reduce(lambda a, b: a & b, [F.col(m).isNull() for m in MEASURES])
    reason = (F.when(F.col("country_name").isNull(), "no_country")
              .when(F.col("commodity").isNull(), "no_commodity")
              .when(code.isNull(), "no_code")
              .when(~code.rlike("^([0-9]{2}){1,4}$"), "bad_code")
              .when(no_measures, "no_measures"))
    return (rows.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("table_name", "country_name", "report_date", "sno", "hs_code", "commodity",
                    "reason"))


def _collapse_space(c: Column) -> Column:
    return F.regexp_replace(F.trim(F.lower(c)), r"\s+", " ")


def label_mismatches(usd: DataFrame, qty: DataFrame) -> DataFrame:
    """Value rows that lose their quantity only because the label differs.

    An anti-join on the full match keys finds value rows without a partner;
    a join on the keys less the label finds those that have a quantity line
    for the same code, and its smallest label is reported.
    """
    u = detail_rows(usd).select(*MATCH_KEYS, "report_date")
    q = detail_rows(qty).select(*MATCH_KEYS)
    unmatched = u.join(q.distinct(), MATCH_KEYS, "left_anti")
    code_keys = ["country_name", "year", "month", "hs_code"]
    labels = q.groupBy(*code_keys).agg(F.min("commodity").alias("qty_commodity"))
    out = unmatched.join(labels, code_keys)
    return out.select(
        "country_name", month_start("year", "month").alias("report_date"), "hs_code",
        F.col("commodity").alias("usd_commodity"), "qty_commodity",
        (_collapse_space(F.col("commodity")) == _collapse_space(F.col("qty_commodity")))
        .alias("same_ignoring_case"))


def unit_conflicts(qty: DataFrame) -> DataFrame:
    """Quantity keys reported in more than one unit; each extra unit duplicates value rows in the mart."""
    rows = detail_rows(qty)
    return (rows.groupBy(*MATCH_KEYS)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.array_sort(F.collect_set("unit")).alias("units"))
            .where(F.size("units") > 1)
            .select("country_name", month_start("year", "month").alias("report_date"), "hs_code",
                    "commodity", F.size("units").cast("bigint").alias("n_units"), "units", "n_rows"))


def missing_months_per_country(usd: DataFrame) -> DataFrame:
    """Gaps in each country's monthly value series between its first and last month.

    The span per country is at most the calendar's months, so it is generated
    with ``sequence``; gaps are runs found by the month-index minus row-number
    trick over the (bounded) missing months of one country.
    """
    present = (usd.where(F.col("sno").isNotNull())
               .select("country_name", F.trunc("report_date", "month").alias("report_date"))
               .distinct())
    spans = present.groupBy("country_name").agg(F.min("report_date").alias("lo"),
                                                F.max("report_date").alias("hi"))
    months = spans.select("country_name", F.explode(
        F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("report_date"))
    missing = months.join(present, ["country_name", "report_date"], "left_anti")
    index = F.year("report_date") * 12 + F.month("report_date")
    run = index - F.row_number().over(Window.partitionBy("country_name").orderBy("report_date"))
    missing = missing.withColumn("_run", run)
    return missing.select(
        "country_name", "report_date",
        F.count(F.lit(1)).over(Window.partitionBy("country_name", "_run")).alias("gap_length"))


def total_row_reconciliation(usd: DataFrame, qty: DataFrame) -> DataFrame:
    """Each report's stated total row against the sum of its detail rows, as stored."""
    key = ["table_name", "country_name", "report_date"]
    rows = _tagged(usd, qty, ["country_name", "report_date", "sno", "month_curr_year"])
    is_total = F.col("sno").isNull()
    sums = rows.groupBy(*key).agg(
        F.count_if(is_total).alias("n_total_rows"),
        stored_sum(F.when(is_total, F.col("month_curr_year"))).alias("stated_total"),
        stored_sum(F.when(~is_total, F.col("month_curr_year"))).alias("detail_sum"))
    return sums.withColumn("diff", F.col("stated_total") - F.col("detail_sum"))


def yoy_from_history(usd: DataFrame) -> DataFrame:
    """Stated prior-year value of each country, code and month against the value loaded a year earlier.

    Repeated lines count by their first value: smallest line number, then smallest value.
    """
    key = ["country_name", "hs_code", "report_date"]
    lines = detail_rows(usd).where(F.col("hs_code").isNotNull())
    value = F.col("month_curr_year")
    first = lines.groupBy(*key).agg(F.min(F.struct(
        "sno", value.isNull().alias("blank"), value.alias("now"), F.col("month_prev_year").alias("before"))).alias("_line"))
    history = first.select(*key[:2], F.add_months("report_date", 12).alias("report_date"),
                           F.col("_line.now").alias("loaded_prev"))
    joined = first.select(*key, F.col("_line.before").alias("stated_prev")).join(history, key, "left")
    return joined.withColumn("matches", round_half_up("stated_prev", 2) == round_half_up("loaded_prev", 2))


def fiscal_ytd_consistency(usd: DataFrame, qty: DataFrame, first_month: int = 4,
                           tolerance_per_month: float = 0.006) -> DataFrame:
    """Stated year-to-date figures against the running sum of monthly figures.

    The reporting year starts in ``first_month`` (April). Per table, country,
    code and reporting year, monthly lines are summed from the first month on
    and compared with the stated year-to-date figure; a year with a missing
    month is 'incomplete'. Rows that are equal in all columns count once.
    """
    cols = ["country_name", "report_date", "hs_code", "month_curr_year", "ytd_curr_year"]
    rows = _tagged(detail_rows(usd.distinct()), detail_rows(qty.distinct()), cols).where(F.col("hs_code").isNotNull())
    key = ["table_name", "country_name", "hs_code"]
    lines = (rows.groupBy(*key, "report_date")
             .agg(stored_sum("month_curr_year").alias("month_value"),
                  stored_sum("ytd_curr_year").alias("stated_ytd")))
    shifted = F.add_months("report_date", -(first_month - 1))
    lines = lines.withColumns({"fiscal_year": F.year(shifted),
                               "fiscal_month": F.month(shifted)})
    order = (Window.partitionBy(*key, "fiscal_year").orderBy("report_date")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = lines.select(
        *key, "report_date", "fiscal_year", "fiscal_month", "month_value", "stated_ytd",
        F.sum(F.col("month_value").cast("decimal(38,10)")).over(order).cast("double").alias("running_sum"),
        F.count(F.lit(1)).over(order).alias("months_present"))
    diff = F.col("stated_ytd") - F.col("running_sum")
    status = (F.when(F.col("months_present") < F.col("fiscal_month"), "incomplete")
              .when(F.col("stated_ytd").isNull() | F.col("running_sum").isNull(), "missing_value")
              .when(F.abs(diff) <= F.col("fiscal_month") * tolerance_per_month, "consistent")
              .otherwise("inconsistent"))
    return running.select(*key, "report_date", "fiscal_year", "fiscal_month", "stated_ytd",
                          "running_sum", "months_present", round_half_up(diff, 2).alias("difference"),
                          status.alias("status"))
