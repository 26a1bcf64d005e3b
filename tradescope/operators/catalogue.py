"""The country catalogue: codes and names from the stored selection-form pages.

Form pages are parsed on the executors (see ``sources.html``) into one row
per option; the catalogue, its history, naming conflicts and the groups of
codes the lake's file naming cannot tell apart are then DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradescope.operators.graph import connected_components
from tradescope.functions import country_slug, display_name, strip_space
from tradescope.sources.html import form_options


def valid_options(forms: DataFrame) -> DataFrame:
    """Options with a real code (value present, not empty, not '0'), with their page's fetch time."""
    options = form_options(forms)
    valid = options.where(F.col("value").isNotNull() & ~F.col("value").isin("", "0"))
    return (valid.join(forms.select("page_id", "fetched_at"), "page_id")
            .select("page_id", "fetched_at", "position", F.col("value").alias("country_code"),
                    F.col("text").alias("country_name")))


def names_per_page(options: DataFrame) -> DataFrame:
    """One name per page and code: the last option carrying the code in that page."""
    return (options.groupBy("page_id", "fetched_at", "country_code")
            .agg(F.max_by("country_name", "position").alias("country_name")))


def extract_country_catalogue(forms: DataFrame) -> DataFrame:
    """One row per code: the name from the latest page listing it, and when it was seen."""
    per_page = names_per_page(valid_options(forms))
    latest = F.max(F.struct("fetched_at", "page_id", "country_name"))
    return (per_page.groupBy("country_code")
            .agg(latest.alias("_latest"), F.count(F.lit(1)).alias("n_pages"),
                 F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"))
            .select("country_code", F.col("_latest.country_name").alias("country_name"), "n_pages",
                    "first_seen", "last_seen"))


def country_code_conflicts(forms: DataFrame) -> DataFrame:
    """Codes listed with two or more distinct names, one row per code and name."""
    pairs = valid_options(forms).select("page_id", "fetched_at", "country_code", "country_name").distinct()
    per_name = (pairs.groupBy("country_code", "country_name")
                .agg(F.count(F.lit(1)).alias("n_pages"), F.max("fetched_at").alias("last_seen")))
    conflicted = (per_name.groupBy("country_code").agg(F.count(F.lit(1)).alias("_names"))
                  .where(F.col("_names") >= 2))
    return per_name.join(conflicted, "country_code", "left_semi")


def name_spells(forms: DataFrame, open_spells: DataFrame | None = None) -> DataFrame:
    """Validity intervals of each code's name across successive form fetches.

    A spell starts where a code's previous listing is not the previous page or had a
    different name; it is valid until the fetch of the page after its last. Its
    ``is_current`` tells that it includes the last page. ``open_spells`` (country_code,
    country_name, valid_from) are those of the page before the first of ``forms``, and go on from there.
    Only the ids of these pages are numbered in one task, never their options.
    """
    pages = forms.select("page_id", "fetched_at").withColumn(
        "page_no", F.row_number().over(Window.orderBy("fetched_at", "page_id")))
    pages = pages.withColumn("next_fetch", F.lead("fetched_at").over(Window.orderBy("page_no")))
    listed = names_per_page(valid_options(forms)).drop("fetched_at").join(pages, "page_id").select(
        "country_code", "country_name", "page_no", F.col("fetched_at").alias("valid_from"), "next_fetch")
    if open_spells is not None:
        first = pages.where("page_no = 1").select("fetched_at").scalar()
        listed = listed.unionByName(open_spells.select(
            "country_code", "country_name", F.lit(0).alias("page_no"), "valid_from", first.alias("next_fetch")))
    by_code = Window.partitionBy("country_code").orderBy("page_no")
    goes_on = ((F.lag("page_no").over(by_code) == F.col("page_no") - 1)
               & F.lag("country_name").over(by_code).eqNullSafe(F.col("country_name")))
    spells = listed.withColumn("_start", (~F.coalesce(goes_on, F.lit(False))).cast("int")).withColumn(
        "_spell", F.sum("_start").over(by_code.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return spells.groupBy("country_code", "_spell").agg(
        F.min_by("valid_from", "page_no").alias("valid_from"), F.first("country_name").alias("country_name"),
        F.max_by("next_fetch", "page_no").alias("valid_to")).select(
        "country_code", "valid_from", "country_name", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def country_slugs(catalogue: DataFrame) -> DataFrame:
    """File slug and loaded display name of each catalogue country, with collisions and bad names."""
    slug = country_slug("country_name")
    out = catalogue.select("country_code", "country_name", slug.alias("slug"))
    same_slug = Window.partitionBy("slug")
    return out.select(
        "country_code", "country_name", "slug", display_name("slug").alias("display_name"),
        (F.count(F.lit(1)).over(same_slug) > 1).alias("collides"),
        F.col("country_name").contains("/").alias("unstorable"))


def country_identity_components(spark: SparkSession, forms: DataFrame, pages: DataFrame) -> DataFrame:
    """Groups of country codes linked by shared names or by names with the same file slug."""
    option_pairs = valid_options(forms).select("country_code", "country_name")
    page_pairs = pages.select("country_code", strip_space("country_name").alias("country_name"))
    pairs = option_pairs.unionByName(page_pairs).where(
        F.col("country_code").isNotNull() & F.col("country_name").isNotNull()).distinct()
    code_node = F.concat(F.lit("c:"), F.col("country_code"))
    name_node = F.concat(F.lit("n:"), F.col("country_name"))
    slug_node = F.concat(F.lit("s:"), country_slug("country_name"))
    code_name = pairs.select(code_node.alias("src"), name_node.alias("dst"))
    name_slug = pairs.select(name_node.alias("src"), slug_node.alias("dst"))
    # Codes sort before names and slugs, so the smallest node of a component is its smallest code.
    labels = connected_components(code_name.union(name_slug))
    kind = F.substring("node", 1, 2)
    sizes = (labels.groupBy("component")
             .agg(F.count_if(kind == "c:").alias("n_codes"), F.count_if(kind == "n:").alias("n_names")))
    codes = labels.where(kind == "c:").select(F.expr("substring(node, 3)").alias("country_code"), "component")
    return codes.join(sizes, "component").select(
        "country_code", F.expr("substring(component, 3)").alias("component_id"), "n_codes", "n_names")
