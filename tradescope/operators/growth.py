"""What drives the growth of imports: prices and volumes, countries and chapters, and who could replace whom.

All analyses work on the lines of the value facts, in which rows that are equal in all columns count once.
Sums are exact; nothing is rounded unless a result says so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradescope.functions import round_half_up, stored_sum
from tradescope.operators.staging import detail_rows

NOW, BEFORE = "month_curr_year", "month_prev_year"


def distinct_lines(usd: DataFrame) -> DataFrame:
    """Lines with number, country and label, repeats removed, and the code normalised."""
    return detail_rows(usd.distinct())


def _grouped(rows: DataFrame, keys: list[str], total: str, *sums: Column) -> DataFrame:
    """Sums per key and, from the same pass, over all values of the last key, which is then ``total``."""
    *outer, last = keys
    either = F.explode(F.array(F.col(last), F.lit(total)))
    return rows.withColumn(last, either).groupBy(*keys).agg(*sums)


def import_price_index(matched: DataFrame) -> DataFrame:
    """Price and volume indices against the year before, per month and chapter and for all chapters ('all').

    ``matched`` has the mart's rows. A row counts if it has a code and a unit, and value and quantity are above 0 in
    both years. Laspeyres weighs price changes by last year's values, Paasche by this year's quantities; Fisher is the
    geometric mean of both, and the volume index is what it leaves of the change in value.
    """
    v1, v0, q1, q0 = (F.col(f"month_{year}_year_{kind}") for kind in ("usd", "qty") for year in ("curr", "prev"))
    rows = matched.distinct().where(
        F.col("hs_code").isNotNull() & F.col("unit").isNotNull() & (v1 > 0) & (v0 > 0) & (q1 > 0) & (q0 > 0))
    sums = _grouped(rows.withColumn("chapter", F.substring("hs_code", 1, 2)), ["report_date", "chapter"], "all",
                    F.count(F.lit(1)).alias("n_rows"), stored_sum(v1).alias("v1"), stored_sum(v0).alias("v0"),
                    F.sum(v1 * q0 / q1).alias("old_quantities"), F.sum(v0 * q1 / q0).alias("old_prices"))
    value, laspeyres, paasche = (100 * F.col(a) / F.col(b) for a, b in (
        ("v1", "v0"), ("old_quantities", "v0"), ("v1", "old_prices")))
    fisher = F.sqrt(laspeyres * paasche)
    return sums.select("report_date", "chapter", "n_rows", value.alias("value_index"), laspeyres.alias("price_laspeyres"),
                       paasche.alias("price_paasche"), fisher.alias("price_fisher"), (100 * value / fisher).alias("volume_fisher"))


def growth_contributions(usd: DataFrame) -> DataFrame:
    """How many percentage points each country, and each chapter, adds to a month's growth over the year before.

    Missing figures count as 0. A line without a code belongs to a chapter without a name.
    """
    lines = distinct_lines(usd).select(
        "report_date", F.explode(F.array(
            F.struct(F.lit("country").alias("dimension"), F.col("country_name").alias("member")),
            F.struct(F.lit("chapter").alias("dimension"), F.substring("hs_code", 1, 2).alias("member")))).alias("of"),
        *(F.coalesce(c, F.lit(0.0)).alias(c) for c in (NOW, BEFORE)))
    sums = lines.groupBy("report_date", "of.dimension", "of.member").agg(
        stored_sum(NOW).alias("value_usd"), stored_sum(BEFORE).alias("prev_usd"))
    months = sums.where(F.col("dimension") == "country").groupBy("report_date").agg(stored_sum("prev_usd").alias("all_prev"))
    return sums.join(months, "report_date").select(
        "report_date", "dimension", "member", "value_usd", "prev_usd",
        F.try_divide(100 * (F.col("value_usd") - F.col("prev_usd")), F.col("all_prev")).alias("contribution_pp"))


def supplier_similarity(usd: DataFrame) -> DataFrame:
    """How alike the baskets of two countries are, for each pair that supplies a commodity code in common.

    A basket holds each code's share of the country's value over all months, where values above 0 count. The similarity is
    the sum of the smaller share of each common code, in percent. Countries meet through the codes that they supply, so
    pairs without one never arise, and partial sums leave each task with one row per pair.
    """
    values = distinct_lines(usd).where(F.col("hs_code").isNotNull()).groupBy("country_name", "hs_code").agg(
        stored_sum(NOW).alias("value")).where("value > 0")
    totals = values.groupBy("country_name").agg(stored_sum("value").alias("total"))
    shares = values.join(totals, "country_name").select("hs_code", "country_name", (F.col("value") / F.col("total")).alias("share"))
    a, b = (shares.toDF("hs_code", f"country_{x}", f"share_{x}") for x in "ab")
    return a.join(b, "hs_code").where("country_a < country_b").groupBy("country_a", "country_b").agg(
        F.count(F.lit(1)).alias("n_common_codes"), (100 * F.sum(F.least("share_a", "share_b"))).alias("similarity_pct"))


def extended_value_history(usd: DataFrame) -> DataFrame:
    """Value per country, month and code, with months that were never loaded taken from reports of a year later.

    ``source`` is 'loaded', or 'stated' for months that only those reports tell about. A loaded month never takes stated
    figures, not even for codes that it lacks.
    """
    lines = distinct_lines(usd).where(F.col("hs_code").isNotNull())
    keys = ["country_name", "report_date", "hs_code"]
    sums = lines.groupBy(*keys).agg(stored_sum(NOW).alias("now"), stored_sum(BEFORE).alias("before"))
    months = sums.select("country_name", "report_date").distinct()
    loaded = sums.select(*keys, F.col("now").alias("value_usd"), F.lit("loaded").alias("source"))
    earlier = sums.select("country_name", F.add_months("report_date", -12).alias("report_date"), "hs_code",
                          F.col("before").alias("value_usd"), F.lit("stated").alias("source"))
    return loaded.unionByName(earlier.join(months, ["country_name", "report_date"], "left_anti")).where("value_usd is not null")


def supplier_shift_share(usd: DataFrame) -> DataFrame:
    """Split each country's yearly change in value into three effects, rounded to 6 places.

    ``growth_effect`` is what it would have won by growing like all imports, ``mix_effect`` comes from codes that grow faster
    or slower than these, and ``own_effect`` is ground won or lost within its codes. All are NULL if the year has no
    value to compare with.
    """
    lines = distinct_lines(usd).where(F.col("hs_code").isNotNull() & F.col(NOW).isNotNull() & F.col(BEFORE).isNotNull())
    own = lines.groupBy("year", "country_name", "hs_code").agg(stored_sum(NOW).alias("v"), stored_sum(BEFORE).alias("p"))
    codes = own.groupBy("year", "hs_code").agg(stored_sum("v").alias("code_v"), stored_sum("p").alias("code_p"))
    years = codes.groupBy("year").agg(F.try_divide(stored_sum("code_v"), stored_sum("code_p")).alias("g"))
    growth = codes.join(years, "year").select(
        "year", "hs_code", "g", F.coalesce(F.try_divide("code_v", "code_p"), "g").alias("g_code"))
    p, v, g, g_code = map(F.col, ("p", "v", "g", "g_code"))
    return own.join(growth, ["year", "hs_code"]).groupBy("year", "country_name").agg(
        stored_sum("p").alias("prev_usd"), stored_sum("v").alias("value_usd"), F.first("g").alias("g"),
        F.sum(p * (g_code - g)).alias("mix"), F.sum(v - p * g_code).alias("own")).select(
        F.col("year").cast("long").alias("year"), "country_name", "prev_usd", "value_usd",
        round_half_up(F.col("prev_usd") * (g - 1), 6).alias("growth_effect"),
        round_half_up(F.when(g.isNotNull(), F.col("mix")), 6).alias("mix_effect"),
        round_half_up(F.when(g.isNotNull(), F.col("own")), 6).alias("own_effect"))
