"""Analyses over the mart: shares, ranks, concentration, movers and anomalies.

Every analysis first aggregates to a grain bounded by the catalogue (months,
countries, codes, units), so shuffles carry partial aggregates rather than
mart rows, and windows only ever run over those bounded aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradescope.functions import exact_sum, round_half_up
from tradescope.operators.mart import null_safe_join, value_range

VALUE = "month_curr_year_usd"
QTY = "month_curr_year_qty"


def monthly_total_and_share(mart: DataFrame) -> DataFrame:
    """Each mart row with its month's total value and its share of it."""
    return mart.select("country_name", "report_date", "hs_code", VALUE,
                       "total_monthly_imports_usd", "import_share_pct")


def rank_suppliers(mart: DataFrame) -> DataFrame:
    """Each mart row with its country's rank within the month and code."""
    return mart.select("country_name", "report_date", "hs_code", VALUE, "country_rank_by_commodity")


def rank_commodities(mart: DataFrame) -> DataFrame:
    """One row per month and code of the mart with the code's total and dense rank."""
    return (mart.groupBy("report_date", "hs_code")
            .agg(exact_sum(VALUE).alias("commodity_total_usd"),
                 F.min("commodity_rank").alias("commodity_rank"))
            .withColumn("commodity_total_usd",
                        F.when(F.col("hs_code").isNotNull(), F.col("commodity_total_usd"))))


def price_proxy(mart: DataFrame) -> DataFrame:
    """Each mart row with its value, quantity and unit price."""
    return mart.select("country_name", "report_date", "hs_code", "unit", VALUE, QTY,
                       "price_proxy_usd_per_unit")


def growth_categories(mart: DataFrame) -> DataFrame:
    """Each mart row's rounded growth figures with their buckets."""
    return mart.select("country_name", "report_date", "hs_code", "month_growth_pct",
                       "ytd_growth_pct", "growth_category", "ytd_growth_category")


def mart_not_null_tests(mart: DataFrame) -> DataFrame:
    """The mart's three not-null data tests: failures per tested column.

    One aggregate pass counts all three; the result always has three rows.
    """
    tested = ["country_name", "report_date", "hs_code"]
    counts = mart.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in tested])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("failures"))
        for c in tested])).alias("t")).select("t.*")
    return stacked.withColumn("passed", F.col("failures") == 0)


def chapter_rollup(mart: DataFrame) -> DataFrame:
    """Tariff lines rolled up to two-digit chapters per country and month."""
    return (mart.withColumn("chapter", F.substring("hs_code", 1, 2))
            .groupBy("country_name", "report_date", "chapter")
            .agg(exact_sum(VALUE).alias("value_usd"),
                 exact_sum("month_prev_year_usd").alias("prev_usd"),
                 F.count(F.lit(1)).alias("n_lines")))


def country_month_totals(mart: DataFrame) -> DataFrame:
    """Value, line count and distinct codes per country and month."""
    return (mart.groupBy("country_name", "report_date")
            .agg(exact_sum(VALUE).alias("value_usd"),
                 F.count(F.lit(1)).alias("n_lines"),
                 F.count_distinct("hs_code").alias("n_codes")))


def country_import_share(mart: DataFrame) -> DataFrame:
    """Each country's share of the month's value and its rank among countries.

    The window runs over country-month totals, at most one row per country.
    """
    per_country = (mart.groupBy("country_name", "report_date")
                   .agg(exact_sum(VALUE).alias("value_usd")))
    month = Window.partitionBy("report_date")
    total = F.sum(F.col("value_usd").cast("decimal(28,2)")).over(month).cast("double")
    ranked = Window.partitionBy("report_date").orderBy(F.col("value_usd").desc_nulls_last())
    return per_country.select(
        "country_name", "report_date", "value_usd",
        round_half_up(F.try_divide(F.col("value_usd") * 100, total), 4).alias("share_pct"),
        F.rank().over(ranked).cast("bigint").alias("country_rank"))


def partner_concentration(mart: DataFrame) -> DataFrame:
    """Herfindahl index and top supplier share per month and code.

    HHI = 10000 x sum(country value^2) / total^2, so one aggregate over
    country values gives it without a second pass over shares.
    """
    per_country = (mart.where(F.col("hs_code").isNotNull() & F.col(VALUE).isNotNull())
                   .groupBy("report_date", "hs_code", "country_name")
                   .agg(exact_sum(VALUE).alias("cv")))
    agg = per_country.groupBy("report_date", "hs_code").agg(
        F.count_if(F.col("cv") > 0).alias("n_suppliers"),
        F.sum(F.col("cv").cast("decimal(28,2)")).cast("double").alias("total_usd"),
        F.max("cv").alias("top"),
        F.sum(F.col("cv") * F.col("cv")).alias("sq"))
    return agg.select(
        "report_date", "hs_code", "n_suppliers", "total_usd",
        F.try_divide(F.col("top") * 100, F.col("total_usd")).alias("top_share_pct"),
        F.try_divide(F.col("sq") * 10000, F.col("total_usd") * F.col("total_usd")).alias("hhi"))


def growth_category_distribution(mart: DataFrame) -> DataFrame:
    """Rows and value per growth category each month, with the category's share of rows."""
    per = (mart.groupBy("report_date", "growth_category")
           .agg(F.count(F.lit(1)).alias("n_rows"), exact_sum(VALUE).alias("value_usd")))
    month_rows = F.sum("n_rows").over(Window.partitionBy("report_date"))
    return per.withColumn("share_of_rows_pct",
                          round_half_up(F.col("n_rows") * 100.0 / month_rows, 2))


def import_volume_by_unit(mart: DataFrame) -> DataFrame:
    """Quantity and value per month and unit of measure."""
    return (mart.groupBy("report_date", "unit")
            .agg(exact_sum(QTY).alias("quantity"), exact_sum(VALUE).alias("value_usd"),
                 F.count(F.lit(1)).alias("n_rows")))


def commodity_rank_movers(mart: DataFrame) -> DataFrame:
    """Each code's rank against its rank in the same month a year earlier."""
    ranks = (rank_commodities(mart).where(F.col("hs_code").isNotNull())
             .select("report_date", "hs_code", F.col("commodity_rank").alias("rank_now")))
    earlier = ranks.select(F.add_months("report_date", 12).alias("report_date"), "hs_code",
                           F.col("rank_now").alias("rank_year_ago"))
    return (ranks.join(earlier, ["report_date", "hs_code"], "left")
            .withColumn("change", F.col("rank_year_ago") - F.col("rank_now")))


def supply_links(mart: DataFrame) -> DataFrame:
    """Value per (month, country, code) over rows with a code and a positive value."""
    return (mart.where(F.col("hs_code").isNotNull() & (F.col(VALUE) > 0))
            .groupBy("report_date", "country_name", "hs_code")
            .agg(exact_sum(VALUE).alias("value_usd")))


def new_and_lost_suppliers(mart: DataFrame) -> DataFrame:
    """Supply links that appeared or disappeared against the same month a year earlier.

    Only months whose year-earlier month also has mart rows are compared.
    """
    months = mart.select("report_date").distinct()
    comparable = (months.join(months.select(F.add_months("report_date", 12).alias("report_date")),
                              "report_date"))
    links = supply_links(mart)
    now = links.select("report_date", "country_name", "hs_code", F.col("value_usd").alias("v_now"))
    before = links.select(F.add_months("report_date", 12).alias("report_date"), "country_name",
                          "hs_code", F.col("value_usd").alias("v_before"))
    both = (now.join(before, ["report_date", "country_name", "hs_code"], "full")
            .join(comparable, "report_date", "left_semi"))
    return (both.where(F.col("v_now").isNull() | F.col("v_before").isNull())
            .select("report_date", "country_name", "hs_code",
                    F.when(F.col("v_before").isNull(), "new").otherwise("lost").alias("status"),
                    F.coalesce("v_now", "v_before").alias("value_usd")))


def approx_distinct_suppliers(mart: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct supplying countries per code (HyperLogLog++), with exact row counts."""
    return (mart.where(F.col("hs_code").isNotNull() & (F.col(VALUE) > 0))
            .groupBy("hs_code")
            .agg(F.approx_count_distinct("country_name", rsd).cast("double").alias("suppliers_approx"),
                 F.count(F.lit(1)).alias("n_rows")))


def approx_price_quantiles(mart: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile unit price per unit (mergeable sketches)."""
    rows = mart.where(F.col("unit").isNotNull() & F.col("price_proxy_usd_per_unit").isNotNull())
    q = F.percentile_approx("price_proxy_usd_per_unit", [0.5, 0.9], accuracy)
    return (rows.groupBy("unit").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
            .select("unit", "n_rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def lower_median(rows: DataFrame, group: list[str], value: str, name: str) -> DataFrame:
    """Exact lower median (the floor((n+1)/2)-th smallest value) per group; NULL groups are left out.

    Repeated values collapse into counts first. Counts per narrow range of
    values tell which range holds the median, and only the values of that
    range are put in order, so no task holds a whole group.
    """
    counts = (rows.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
              .withColumn("_range", value_range(value)))
    ranges = counts.groupBy(*group, "_range").agg(F.sum("_c").alias("_c"))

    def up_to(order: str) -> Column:
        return F.sum("_c").over(Window.partitionBy(*group).orderBy(order)
                                .rowsBetween(Window.unboundedPreceding, Window.currentRow))

    middle = F.floor((F.sum("_c").over(Window.partitionBy(*group)) + 1) / 2)
    holding = (ranges.select(*group, "_range", (middle - up_to("_range") + F.col("_c")).alias("_place"), "_c")
               .where((F.col("_place") > 0) & (F.col("_place") <= F.col("_c"))).drop("_c"))
    return (counts.join(holding, [*group, "_range"]).select(*group, value, "_place", up_to(value).alias("_upto"))
            .where(F.col("_upto") >= F.col("_place"))
            .groupBy(*group).agg(F.min(value).alias(name)))


def price_proxy_outliers(mart: DataFrame, factor: float = 10.0) -> DataFrame:
    """Rows whose unit price is over ``factor`` times, or under 1/``factor`` of, its code-unit median."""
    rows = mart.where(F.col("hs_code").isNotNull() & F.col("unit").isNotNull()
                      & (F.col("price_proxy_usd_per_unit") > 0))
    medians = lower_median(rows, ["hs_code", "unit"], "price_proxy_usd_per_unit", "median_price")
    price = F.col("price_proxy_usd_per_unit")
    return (rows.join(medians, ["hs_code", "unit"])
            .where((price > F.col("median_price") * factor) | (price < F.col("median_price") / factor))
            .select("country_name", "report_date", "hs_code", "unit", "price_proxy_usd_per_unit",
                    "median_price", (price / F.col("median_price")).alias("ratio")))


def top_supplier_per_commodity(mart: DataFrame) -> DataFrame:
    """Mart rows that rank first in their month and code; ``n_tied`` tells how many share the place."""
    first = mart.where((F.col("country_rank_by_commodity") == 1) & F.col(VALUE).isNotNull())
    tied = F.count(F.lit(1)).over(Window.partitionBy("report_date", "hs_code"))
    return first.select("report_date", "hs_code", "country_name", VALUE, tied.alias("n_tied"))


def top_commodities_per_country(mart: DataFrame, k: int = 5) -> DataFrame:
    """Each country's k largest codes by value per calendar year, ties included."""
    per = (mart.where(F.col("hs_code").isNotNull())
           .groupBy("country_name", F.year("report_date").alias("year"), "hs_code")
           .agg(exact_sum(VALUE).alias("value_usd")))
    order = Window.partitionBy("country_name", "year").orderBy(F.col("value_usd").desc_nulls_last())
    return per.withColumn("rank", F.rank().over(order).cast("bigint")).where(F.col("rank") <= k)


def yearly_partner_totals(mart: DataFrame) -> DataFrame:
    """Yearly value per country, a subtotal per year and a grand total, in one rollup."""
    level = F.when(F.col("_g") == 0, "country").when(F.col("_g") == 1, "year").otherwise("all")
    return (mart.withColumn("year", F.year("report_date")).rollup("year", "country_name")
            .agg(exact_sum(VALUE).alias("value_usd"), F.count(F.lit(1)).alias("n_rows"), F.grouping_id().alias("_g"))
            .select(level.alias("level"), "year", "country_name", "value_usd", "n_rows"))


def unit_value_change(mart: DataFrame) -> DataFrame:
    """Unit value of each (country, code, unit) link against the same month a year earlier."""
    key = ["country_name", "hs_code", "unit", "report_date"]
    priced = mart.where(F.col("hs_code").isNotNull() & F.col("unit").isNotNull()
                        & F.col("price_proxy_usd_per_unit").isNotNull())
    links = priced.groupBy(*key).agg(
        F.try_divide(exact_sum(VALUE) * 1000000, exact_sum(QTY)).alias("unit_value"))
    before = links.select(*key[:3], F.add_months("report_date", 12).alias("report_date"),
                          F.col("unit_value").alias("unit_value_year_ago"))
    change = F.try_divide((F.col("unit_value") - F.col("unit_value_year_ago")) * 100, F.col("unit_value_year_ago"))
    return links.join(before, key).select(*key, "unit_value", "unit_value_year_ago", change.alias("change_pct"))


def value_quantity_coverage(joined: DataFrame) -> DataFrame:
    """Per month: value rows, how many found a quantity row, their share, and their value."""
    return joined.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("value_rows"), F.count_if("matched").alias("matched_rows"),
        round_half_up(F.count_if("matched") * 100.0 / F.count(F.lit(1)), 2).alias("coverage_pct"),
        exact_sum(F.when(F.col("matched"), F.col(VALUE))).alias("value_matched_usd"))


def forecast_commodity_imports(mart: DataFrame, horizon: int = 3) -> DataFrame:
    """Seasonal forecast of value per two-digit chapter for the next ``horizon`` months.

    The forecast for a month is the same month a year earlier scaled by the
    chapter's growth over the last twelve months. Growth compares only months
    that are loaded in both years; without such a month a year earlier, the
    forecast is the mean of the last twelve months. All chapters start after
    the last loaded month; one without values in the year before has no forecast.
    """
    series = (mart.where(F.col("hs_code").isNotNull())
              .groupBy(F.substring("hs_code", 1, 2).alias("chapter"), "report_date")
              .agg(exact_sum(VALUE).alias("value_usd")))
    seasonal = series.select("chapter", F.add_months("report_date", 12).alias("report_date"),
                             F.col("value_usd").alias("same_month_last_year"))
    last = series.select(F.max("report_date")).scalar()
    both = F.col("same_month_last_year").isNotNull()
    trend = series.join(seasonal, ["chapter", "report_date"], "left").where(
        F.col("report_date") > F.add_months(last, -12)).groupBy("chapter").agg(
        F.avg("value_usd").alias("mean"), F.sum(F.when(both, F.col("value_usd"))).alias("recent"),
        F.sum("same_month_last_year").alias("previous"))
    targets = trend.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).withColumn(
        "report_date", F.add_months(last, F.col("horizon")))
    growth = F.coalesce(F.try_divide(F.col("recent"), F.col("previous")), F.lit(1.0))
    forecast = F.coalesce(F.col("same_month_last_year") * growth, F.col("mean"))
    return (targets.join(seasonal, ["chapter", "report_date"], "left")
            .select("chapter", "report_date", "horizon",
                    round_half_up(forecast, 2).alias("forecast_usd"),
                    F.col("same_month_last_year"),
                    round_half_up(growth, 4).alias("trend_ratio")))


def value_anomaly_scores(mart: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Score each country-code month for unusual value or unit price.

    ``z_history`` compares the month's log value with the link's own months;
    ``z_peer`` compares its log unit price with other countries' prices of the
    same code, unit and month; links without a unit form a group too. Both use mean and deviation aggregates over
    bounded groups (a link's months, a code's suppliers).
    """
    links = (mart.where(F.col("hs_code").isNotNull() & (F.col(VALUE) > 0))
             .groupBy("country_name", "hs_code", "unit", "report_date")
             .agg(exact_sum(VALUE).alias("value_usd"), exact_sum(QTY).alias("quantity"))
             .withColumn("log_value", F.log(F.col("value_usd")))
             .withColumn("log_price", F.when(F.col("quantity") > 0,
                                             F.log(F.col("value_usd") * 1000000 / F.col("quantity")))))
    history = (links.groupBy("country_name", "hs_code", "unit")
               .agg(F.avg("log_value").alias("h_mean"), F.stddev_samp("log_value").alias("h_sd")))
    peers = (links.groupBy("hs_code", "unit", "report_date")
             .agg(F.avg("log_price").alias("p_mean"), F.stddev_samp("log_price").alias("p_sd")))
    scored = null_safe_join(null_safe_join(links, history, ["country_name", "hs_code", "unit"]),
                            peers, ["hs_code", "unit", "report_date"])
    z_hist = F.try_divide(F.col("log_value") - F.col("h_mean"), F.col("h_sd"))
    z_peer = F.try_divide(F.col("log_price") - F.col("p_mean"), F.col("p_sd"))
    scored = scored.select(
        "country_name", "hs_code", "unit", "report_date", "value_usd",
        round_half_up(F.try_divide(F.col("value_usd") * 1000000, F.col("quantity")), 6).alias("unit_price"),
        round_half_up(z_hist, 4).alias("z_history"), round_half_up(z_peer, 4).alias("z_peer"))
    score = F.greatest(F.abs(F.coalesce("z_history", F.lit(0.0))),
                       F.abs(F.coalesce("z_peer", F.lit(0.0))))
    return scored.withColumn("score", score).withColumn("is_anomaly", F.col("score") > threshold)
