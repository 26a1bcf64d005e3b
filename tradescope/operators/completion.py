"""Fill gaps in what is known: labels for codes without one, and values for months without a report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradescope.functions import stored_sum
from tradescope.operators.growth import NOW, distinct_lines
from tradescope.operators.reports import clean_labels
from tradescope.operators.staging import detail_rows
from tradescope.session import stored

WORD = r"[\p{L}\p{Nd}]+"
#: Similarities are rounded to this many places, so that equal ones tie.
PLACES = 6
#: A month this many months away counts half as much as one next to the month to estimate.
HALF_AWAY = 60


def _weight(words: Column) -> Column:
    """Total weight of words (n, word), where n codes have the word."""
    return F.aggregate(words, F.lit(0.0), lambda total, x: total + F.lit(1.0) / x["n"])


def _similarity() -> Column:
    """Weight of the words in both ``words`` and ``known_words``, over the weight of all their words."""
    common = _weight(F.array_intersect("words", "known_words"))
    return F.round(common / (F.col("weight") + F.col("known_weight") - common), PLACES)


def _most_similar(asked: DataFrame, known: DataFrame) -> DataFrame:
    """asked_id, known_id and similarity of the most similar sets of words, ties included.

    Words are ordered from rare to common. The sets that share the rarest possible word give a first similarity. A set that
    reaches it must also share a word from which on the words weigh enough for it, so common words, which hardly
    weigh anything, are looked up only where nothing better is known.
    """
    lookup = known.select("known_id", F.explode("known_words.word").alias("word"))
    words = stored(asked.select("asked_id", "weight", F.posexplode("words").alias("at", "item"), "words").select(
        "asked_id", "at", "item.word", (_weight(F.slice("words", F.col("at") + 1, F.size("words"))) / F.col("weight")).alias(
            "reach")).join(lookup.select("word").distinct(), "word"), "asked-words")

    def compared(chosen: DataFrame) -> DataFrame:
        pairs = chosen.join(lookup, "word").select("asked_id", "known_id").distinct()
        return pairs.join(asked, "asked_id").join(known, "known_id").select(
            "asked_id", "known_id", _similarity().alias("similarity"))

    rarest = words.groupBy("asked_id").agg(F.min_by("word", "at").alias("word"))
    least = stored(compared(rarest).groupBy("asked_id").agg(F.max("similarity").alias("least")), "first-similarity")
    enough = words.join(least, "asked_id").where(F.col("reach") >= F.col("least") - 2 * 10.0 ** -PLACES)
    found = stored(compared(enough), "similarities")
    best = found.groupBy("asked_id").agg(F.max("similarity").alias("similarity"))
    return found.join(best, ["asked_id", "similarity"])


def complete_commodity_mapping(usd: DataFrame, mapping: DataFrame) -> DataFrame:
    """A clean label for every commodity code of the value facts.

    ``source`` is 'mapping' for codes that the mapping labels. Others take the label of the labelled code whose
    descriptions share most words with theirs ('similar'), where a word of n codes weighs 1/n; among equals a code of the
    same chapter goes first, then the smallest. Codes that share no word with a labelled one have no label ('none').
    Codes with the same words are compared once.
    """
    texts = detail_rows(usd).where("hs_code is not null").select("hs_code", F.lower("commodity").alias("text")).distinct()
    words = texts.select("hs_code", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word")).distinct()
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    described = words.join(counts, "word").groupBy("hs_code").agg(F.array_sort(F.collect_list(F.struct("n", "word"))).alias("words"))
    codes = stored(texts.select("hs_code").distinct().join(clean_labels(mapping), "hs_code", "left").join(
        described, "hs_code", "left").withColumn("chapter", F.substring("hs_code", 1, 2)), "described-codes")
    labelled, others = codes.where("label is not null"), codes.where("label is null")

    smallest, weight = F.min("hs_code"), _weight(F.col("words"))
    known = labelled.where("words is not null").groupBy("words").agg(smallest.alias("known_id")).select(
        "known_id", F.col("words").alias("known_words"), weight.alias("known_weight"))
    asked = others.where("words is not null").groupBy("words").agg(smallest.alias("asked_id")).select(
        "asked_id", "words", weight.alias("weight"))
    best = _most_similar(asked, known)

    # One code stands for all of its chapter with the same words.
    members = labelled.groupBy("words", F.col("chapter").alias("known_chapter")).agg(smallest.alias("code")).join(
        known.withColumnRenamed("known_words", "words"), "words").select("known_id", "known_chapter", "code")
    candidates = best.join(members, "known_id").groupBy("asked_id", "similarity", "known_chapter").agg(F.min("code").alias("code"))
    choice = F.min(F.struct(F.col("chapter") != F.col("known_chapter"), "code"))["code"]
    matched = others.join(asked.select("asked_id", "words"), "words").join(candidates, "asked_id").groupBy(
        "hs_code", "similarity").agg(choice.alias("matched_code"))
    labels = labelled.select(F.col("hs_code").alias("matched_code"), F.col("label").alias("commodity_clean"))
    similar = others.select("hs_code").join(matched.join(labels, "matched_code"), "hs_code", "left").select(
        "hs_code", "commodity_clean", F.when(F.col("matched_code").isNull(), "none").otherwise("similar").alias("source"),
        "matched_code", F.coalesce("similarity", F.lit(0.0)).alias("similarity"))
    return labelled.select("hs_code", F.col("label").alias("commodity_clean"), F.lit("mapping").alias("source"),
                           F.lit(None).cast("string").alias("matched_code"), F.lit(None).cast("double").alias("similarity")).union(similar)


def estimate_missing_months(usd: DataFrame) -> DataFrame:
    """Reported and estimated import value per country and month, from the first to the last month of any report.

    An estimate is the mean of the country's other reported months, in which near months weigh more. It never uses the
    month's own figures, so its error in reported months tells how good it is elsewhere. Countries with a single
    reported month are left out.
    """
    lines = distinct_lines(usd).where(F.col(NOW).isNotNull())
    months = stored(lines.groupBy("country_name", "report_date").agg(stored_sum(NOW).alias("actual_usd")), "reported-months")
    span = months.agg(F.min("report_date").alias("first"), F.max("report_date").alias("last")).where("first is not null")
    several = months.groupBy("country_name").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("country_name")
    every = span.select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("report_date"))
    others = months.select("country_name", F.col("report_date").alias("other"), F.col("actual_usd").alias("value"))
    weight = F.lit(HALF_AWAY) / (F.abs(F.months_between("report_date", "other")) + HALF_AWAY)
    estimates = several.crossJoin(every).join(others, "country_name").where("report_date != other").groupBy(
        "country_name", "report_date").agg((F.sum(weight * F.col("value")) / F.sum(weight)).alias("estimate_usd"))
    return estimates.join(months, ["country_name", "report_date"], "left").select(
        "country_name", "report_date", "actual_usd", "estimate_usd")
