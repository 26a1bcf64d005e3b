"""Pipelines that write: backfill, the monthly run, reloads, mart refresh and merge.

Every job works month by month on partitioned tables, so a rerun replaces
rather than appends and only the touched months are rewritten. Intermediate
results that feed a write into a table they were read from are checkpointed
to the shared folder first, which also cuts lineage if an executor is lost.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradescope.functions import exact_sum, stored_sum
from tradescope.functions.columns import target_period
from tradescope.operators import catalogue as catalogue_ops
from tradescope.operators import analytics, completion, extract, fact_sql, ingest, quality, reports
from tradescope.operators.mart import enrich, join_value_quantity
from tradescope.plans.warehouse import Warehouse, month_dates, months_frame
from tradescope.schemas import FACT_COLUMNS
from tradescope.session import stored
from tradescope.sources.html import report_table_rows
from tradescope.sources.lake_files import list_lake_files, month_folders, read_lake_files, write_lake_files
from tradescope.sources.tables import table_exists

ALL_MONTHS = tuple(range(1, 13))


def store_months(wh: Warehouse, pages: DataFrame, year: int, months: Iterable[int]) -> DataFrame:
    """Store the selected months' fetched reports in the lake (first write wins).

    Returns the per-month outcome counts, computed before the lake changes.
    """
    months = list(months)
    chosen = pages.where((F.col("year") == year) & F.col("month").isin(months))
    lake = wh.read("raw_files")
    objects, outcomes, failures = extract.store_raw_reports(chosen, lake)
    counts = extract.outcome_counts(outcomes).checkpoint()
    objects = objects.checkpoint()
    failures = failures.checkpoint()
    wh.append("raw_files", objects)
    # A month without new failures loses its old log.
    wh.replace_partitions("failures", failures, [{"year": year, "month": m} for m in months])
    return counts


def load_months(wh: Warehouse, year: int, months: Iterable[int], mode: str = "replace") -> DataFrame:
    """Load the selected month folders of one year into both fact tables (see ``load_periods``)."""
    return load_periods(wh, [(year, m) for m in months], mode)


def load_periods(wh: Warehouse, periods: Iterable[tuple[int, int]], mode: str = "replace") -> DataFrame:
    """Load the selected (year, month) folders of the lake into both fact tables in one pass.

    ``mode='replace'`` makes each selected month hold exactly what its folder
    loads (an empty folder empties the month); ``mode='append'`` adds the rows
    again, as a plain append would. Rejected files go to ``skipped_files``.
    Returns per-month files found and skipped.
    """
    periods = sorted(set(periods))
    prefixes = [f"raw/{y}/{m:02d}/" for y, m in periods]
    selected = wh.read("raw_files").where(F.substring("path", 1, 12).isin(prefixes))
    tokens = ingest.tokenize(selected).checkpoint()
    skipped = write_tokens(wh, tokens, periods, mode)
    y, m = ingest.folder_period(F.col("path"))
    found = (selected.where(F.col("path").endswith(".csv"))
             .select(y.alias("year"), m.alias("month"))
             .groupBy("year", "month").agg(F.count(F.lit(1)).alias("files_found")))
    n_skipped = skipped.groupBy("year", "month").agg(F.count(F.lit(1)).alias("files_skipped"))
    return found.join(n_skipped, ["year", "month"], "full")


def write_tokens(wh: Warehouse, tokens: DataFrame, periods: list[tuple[int, int]], mode: str = "replace") -> DataFrame:
    """Write the rows of tokenised files to both fact tables and the rejected files to ``skipped_files``; returns these."""
    loaded = ingest.load_rows(tokens)
    chosen_dates = [{"report_date": date(y, m, 1)} for y, m in periods]
    for metric, table in (("usd", "imports_usd"), ("quantity", "imports_quantity")):
        rows = ingest.facts_of(loaded, metric)
        if mode == "append":
            wh.append(table, rows)
        else:
            wh.replace_partitions(table, rows, chosen_dates, sort_by=["country_name", "hs_code"])
    return write_skipped(wh, tokens, periods)


def write_skipped(wh: Warehouse, tokens: DataFrame, periods: list[tuple[int, int]]) -> DataFrame:
    """Make ``skipped_files`` hold the rejected ones of the tokenised files in the chosen months; returns these."""
    skipped = ingest.skipped_files(tokens)
    y, m = ingest.folder_period(F.col("path"))
    skipped = skipped.withColumns({"year": y, "month": m})
    wh.replace_partitions("skipped_files", skipped, [{"year": yy, "month": mm} for yy, mm in periods])
    return skipped


def load_folder(wh: Warehouse, folder: str) -> DataFrame:
    """Load all CSV files of a real lake folder into the fact tables, replacing the months that it holds.

    Returns one row per file: path, n_bytes, status ('loaded' or 'skipped'), n_rows and value_sum of its fact rows.
    """
    listing = stored(list_lake_files(wh.spark, folder), "lake-listing")
    tokens = stored(ingest.tokenize(read_lake_files(listing, folder)), "lake-files")
    write_tokens(wh, tokens, [tuple(map(int, x.split("/")[1:])) for x in month_folders(folder)])
    rows = ingest.load_rows(tokens).groupBy("path").agg(
        F.count(F.lit(1)).alias("n_rows"), stored_sum("month_curr_year").alias("value_sum"))
    skipped = ingest.skipped_files(tokens).select("path", F.lit("skipped").alias("status"))
    return listing.join(skipped, "path", "left").join(rows, "path", "left").select(
        "path", F.col("size").alias("n_bytes"), F.coalesce("status", F.lit("loaded")).alias("status"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"), "value_sum")


def store_in_folder(pages: DataFrame, folder: str) -> DataFrame:
    """Write each newly fetched report as a CSV file of the lake folder; returns the paths of the new files."""
    listing = stored(list_lake_files(pages.sparkSession, folder), "lake-listing")
    objects, _, _ = extract.store_raw_reports(pages, listing)
    return stored(write_lake_files(objects, folder), "written-files").where("written").select("path")


def lake_months(wh: Warehouse) -> list[tuple[int, int]]:
    """The (year, month) folders present under raw/ (bounded by the calendar)."""
    y, m = ingest.folder_period(F.col("path"))
    rows = (wh.read("raw_files").select(y.alias("year"), m.alias("month"))
            .where(F.col("year").isNotNull()).distinct().collect())
    return sorted((r.year, r.month) for r in rows)


def load_lake(wh: Warehouse) -> DataFrame:
    """Load every month folder of the lake, replacing those months; returns the loaded rows."""
    load_periods(wh, lake_months(wh))
    return ingest.load_raw_files(wh.read("raw_files"))


def fact_counts(wh: Warehouse, year: int, months: Iterable[int]) -> DataFrame:
    """Rows of each fact table per selected month (partition-pruned scans)."""
    dates = month_dates(year, list(months))
    counts = []
    for table, name in (("imports_usd", "usd_rows"), ("imports_quantity", "quantity_rows")):
        counts.append(wh.read(table).where(F.col("report_date").isin(dates))
                      .groupBy(F.year("report_date").alias("year"), F.month("report_date").alias("month"))
                      .agg(F.count(F.lit(1)).alias(name)))
    return counts[0].join(counts[1], ["year", "month"], "full")


def backfill(wh: Warehouse, pages: DataFrame, year: int = 2025,
             months: Iterable[int] = ALL_MONTHS) -> DataFrame:
    """Store the selected months' pages in the lake, then load those month folders.

    One row per selected month with the store outcomes, files found and
    skipped, and the fact rows of the month after the run.
    """
    months = list(months)
    outcomes = store_months(wh, pages, year, months)
    files = load_months(wh, year, months).checkpoint()
    facts = fact_counts(wh, year, months).checkpoint()
    frame = months_frame(wh.spark, year, months)
    out = (frame.join(outcomes, ["year", "month"], "left").join(files, ["year", "month"], "left")
           .join(facts, ["year", "month"], "left"))
    counts = ["reports_stored", "reports_existing", "reports_failed", "files_found", "files_skipped",
              "usd_rows", "quantity_rows"]
    return out.select("year", "month", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                         for c in counts])


def refresh_mart(wh: Warehouse, dates: Iterable[date]) -> DataFrame:
    """Rebuild the chosen months of the stored mart from the current fact tables.

    Every mart total, share and rank is computed within one month, so the
    chosen months can be rebuilt from their own fact partitions alone.
    Returns, per chosen month, its rows and total after the refresh.
    """
    dates = list(dates)
    usd = wh.read("imports_usd").where(F.col("report_date").isin(dates))
    qty = wh.read("imports_quantity").where(F.col("report_date").isin(dates))
    mart = enrich(stored(join_value_quantity(usd, qty), "matched")).checkpoint()
    wh.replace_partitions("mart_imports", mart, [{"report_date": d} for d in dates],
                          sort_by=["country_name", "hs_code"])
    refreshed = wh.read("mart_imports").where(F.col("report_date").isin(dates))
    summary = (refreshed.groupBy("report_date")
               .agg(F.count(F.lit(1)).alias("n_rows"),
                    F.max("total_monthly_imports_usd").alias("total_monthly_imports_usd")))
    chosen = wh.spark.createDataFrame([(d,) for d in dates], "report_date date")
    return (chosen.join(summary, "report_date", "left")
            .select("report_date", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                    "total_monthly_imports_usd"))


def build_mart_table(wh: Warehouse) -> DataFrame:
    """Rebuild the whole mart table from the fact tables and return it.

    Totals and ranks need the joined facts several times, so these are stored once; each fact table is read once.
    """
    mart = enrich(stored(join_value_quantity(wh.read("imports_usd"), wh.read("imports_quantity")), "matched"))
    wh.replace_all("mart_imports", mart)
    return wh.read("mart_imports")


def monthly_run(wh: Warehouse, pages: DataFrame, run_date: date, lag: int = 3) -> DataFrame:
    """The scheduled run: backfill the month ``lag`` months before ``run_date`` and refresh its mart rows."""
    spark = wh.spark
    target = spark.range(1).select(target_period(F.lit(run_date), lag).alias("d")).first().d
    counts = backfill(wh, pages, target.year, [target.month]).checkpoint()
    mart = refresh_mart(wh, [target]).select(F.col("n_rows").alias("mart_rows"))
    return (counts.join(mart, how="inner")
            .select(F.lit(run_date).alias("run_date"), F.col("year").cast("int").alias("year"),
                    F.col("month").cast("int").alias("month"), "reports_stored", "reports_failed",
                    "usd_rows", "quantity_rows", "mart_rows"))


def reload_month(wh: Warehouse, year: int, month: int, mode: str = "replace") -> DataFrame:
    """Reload one month folder into both fact tables; rows of the month before and after."""
    before = fact_counts(wh, year, [month]).checkpoint()
    load_months(wh, year, [month], mode=mode)
    after = fact_counts(wh, year, [month])
    rows = []
    for table, col in (("imports_usd", "usd_rows"), ("imports_quantity", "quantity_rows")):
        b = before.select(F.lit(table).alias("table_name"), F.col(col).alias("rows_before"))
        a = after.select(F.lit(table).alias("table_name"), F.col(col).alias("rows_after"))
        rows.append(b.join(a, "table_name", "full"))
    names = wh.spark.createDataFrame([("imports_usd",), ("imports_quantity",)], "table_name string")
    both = rows[0].unionByName(rows[1])
    return (names.join(both, "table_name", "left")
            .select("table_name", F.coalesce("rows_before", F.lit(0)).cast("bigint").alias("rows_before"),
                    F.coalesce("rows_after", F.lit(0)).cast("bigint").alias("rows_after")))


def merge_reports_into_facts(wh: Warehouse) -> DataFrame:
    """Upsert every report loaded from the lake into the fact tables (see ``replace_reports``)."""
    return replace_reports(wh, ingest.load_raw_files(wh.read("raw_files")).checkpoint())


def replace_reports(wh: Warehouse, loaded: DataFrame) -> DataFrame:
    """Make the loaded reports replace their old rows in both fact tables.

    A report is (metric, country, month). For each month holding a new
    report, the month is rewritten as: old rows of reports not reloaded, plus
    all new rows. Months without new reports are not touched, but are counted too.
    """
    summaries = []
    for metric, table in (("usd", "imports_usd"), ("quantity", "imports_quantity")):
        new = ingest.facts_of(loaded, metric)
        reports = new.select("country_name", "report_date").distinct().checkpoint()
        dates = [r.report_date for r in reports.select("report_date").distinct().collect()]
        old = wh.read(table).where(F.col("report_date").isin(dates))
        merged = old.join(reports, ["country_name", "report_date"], "left_anti").unionByName(new).checkpoint()
        wh.replace_partitions(table, merged, [{"report_date": d} for d in dates],
                              sort_by=["country_name", "hs_code"])
        after = wh.read(table).groupBy("country_name", "report_date").agg(F.count(F.lit(1)).alias("n"))
        after = after.join(reports.withColumn("replaced", F.lit(True)), ["country_name", "report_date"], "left")
        summaries.append(after.groupBy(F.lit(table).alias("table_name"), "report_date").agg(
            F.count("replaced").alias("replaced_reports"),
            F.count_if(F.col("replaced").isNull()).alias("kept_reports"), F.sum("n").alias("n_rows")))
    return summaries[0].unionByName(summaries[1])


def fact_states(wh: Warehouse) -> DataFrame:
    """Rows and a sum over their hashes, per fact table and month; only equal months share both."""
    parts = [wh.read(name).groupBy(F.lit(name).alias("table_name"), "report_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*FACT_COLUMNS[name]).cast("decimal(38,0)")).alias("state"))
        for name in ("imports_usd", "imports_quantity")]
    return parts[0].unionByName(parts[1])


def catch_up(wh: Warehouse, pages: DataFrame) -> DataFrame:
    """Bring facts and mart up to date with all reports that wait as pages or lake files.

    New reports are stored in the lake, the whole lake is merged into the facts report by report, and the mart is refreshed
    in the months whose facts changed. Returns each country's monthly rows, value and rank in the mart before and after.
    A second run changes nothing.
    """
    before = stored(reports.country_standing(wh.read("mart_imports"), "before"), "standing-before")
    states = stored(fact_states(wh), "facts-before")
    store_all(wh, pages)
    lake = wh.read("raw_files").where(F.col("path").endswith(".csv") & ingest.folder_period(F.col("path"))[0].isNotNull())
    tokens = stored(ingest.tokenize(lake), "lake-files")
    write_skipped(wh, tokens, lake_months(wh))
    replace_reports(wh, stored(ingest.load_rows(tokens), "lake-rows"))
    changed = fact_states(wh).join(states, ["table_name", "report_date", "n", "state"], "left_anti")
    dates = [r.report_date for r in changed.select("report_date").distinct().collect()]
    if dates:
        refresh_mart(wh, dates)
    after = reports.country_standing(wh.read("mart_imports"), "after")
    counts = [F.coalesce(f"rows_{when}", F.lit(0)).cast("long").alias(f"rows_{when}") for when in ("before", "after")]
    return before.join(after, ["report_date", "country_name"], "full").select(
        "report_date", "country_name", *counts, "value_before", "value_after", "rank_before", "rank_after")


def publish_staging_views(wh: Warehouse) -> list[str]:
    """Publish the staged facts as the views stg_imports_usd and stg_imports_quantity; returns their full names.

    They follow the fact tables: once these change, the views show the new rows.
    """
    return [wh.define_view("stg_imports_usd", fact_sql.STAGE_USD_SQL, "imports_usd"),
            wh.define_view("stg_imports_quantity", fact_sql.STAGE_QUANTITY_SQL, "imports_quantity")]


def staging_summary(wh: Warehouse) -> DataFrame:
    """Rows, total rows and value of the other rows, per staging view and month, as the views show them now."""
    parts = []
    for name, value in (("stg_imports_usd", "month_curr_year_usd"), ("stg_imports_quantity", "month_curr_year_qty")):
        view = wh.spark.table(wh.table(name))
        parts.append(view.groupBy(F.lit(name).alias("view_name"), "report_date").agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_if("is_total_row").alias("n_total_rows"),
            stored_sum(F.when(~F.col("is_total_row"), F.col(value))).alias("value_sum")))
    return parts[0].unionByName(parts[1])


def store_all(wh: Warehouse, pages: DataFrame) -> DataFrame:
    """Store the reports of all pages in the lake (first write wins); returns the outcome of each report."""
    objects, outcomes, failures = extract.store_raw_reports(pages, wh.read("raw_files"))
    wh.append("raw_files", objects.checkpoint())
    months = outcomes.select("year", "month").distinct().collect()
    wh.replace_partitions("failures", failures, [r.asDict() for r in months])
    return outcomes


def write_result(wh: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    """Replace the stored result ``name`` and return it as a table of the catalog."""
    table = wh.table(name)
    wh.spark.sql(f"DROP TABLE IF EXISTS {table}")
    rows.write.mode("overwrite").option("path", wh.location(name)).saveAsTable(table)
    return wh.spark.table(table)


def rebuild(wh: Warehouse, pages: DataFrame, mapping: DataFrame) -> DataFrame:
    """Rebuild everything from stored pages and the lake, from the facts to the dashboard.

    Stores new reports, loads all months of the lake, publishes the staging views, writes the mart, and stores the results
    of its data tests (``data_tests``; failing ones don't stop the run) and the three dashboard tiles (``tile_...``).
    Returns fact rows, mart rows and value per month. A second run returns the same.
    """
    store_all(wh, pages)
    load_periods(wh, lake_months(wh))
    publish_staging_views(wh)
    mart = build_mart_table(wh)
    write_result(wh, "data_tests", analytics.mart_not_null_tests(mart))
    write_result(wh, "tile_top_partners", reports.top_partners(mart))
    write_result(wh, "tile_commodity_mix", reports.commodity_mix(mart, mapping))
    write_result(wh, "tile_import_pulse", reports.import_pulse(mart))
    counts = None
    for table, name in (("imports_usd", "usd_rows"), ("imports_quantity", "quantity_rows"), ("mart_imports", "mart_rows")):
        value = [exact_sum("month_curr_year_usd").alias("total_usd")] if name == "mart_rows" else []
        own = wh.read(table).groupBy("report_date").agg(F.count(F.lit(1)).alias(name), *value)
        counts = own if counts is None else counts.join(own, "report_date", "full" if name == "quantity_rows" else "left")
    return counts.select("report_date", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in (
        "usd_rows", "quantity_rows", "mart_rows")), "total_usd")


def write_completed_months(wh: Warehouse, usd: DataFrame) -> DataFrame:
    """Write ``completed_months``, the value of every country and month with estimates where no report is; returns both figures."""
    months = stored(completion.estimate_missing_months(usd), "month-estimates")
    write_result(wh, "completed_months", months.select(
        "country_name", "report_date", F.coalesce("actual_usd", "estimate_usd").alias("value_usd"),
        F.col("actual_usd").isNull().alias("is_estimate")))
    return months


def apply_report_revisions(wh: Warehouse, pages: DataFrame) -> DataFrame:
    """Bring loaded reports up to date with figures that were fetched after their lake object was stored.

    For each object, the latest later fetch whose table has rows replaces the report's fact rows, unless a load would reject
    it. Paths that several country codes share are left out, as their fetches can't be told apart. The lake stays as it is.
    Returns one row per replaced report with its rows and value before and after.
    """
    lake = wh.read("raw_files")
    parsed = stored(report_table_rows(pages), "page-rows")
    filled = parsed.where("status = 'ok' and row_no is not null").select("page_id").distinct()
    fetches = pages.where(~F.col("country_name").contains("/")).select(
        extract.report_path(F.col("country_name"), F.col("year"), F.col("month"), F.col("metric")).alias("path"),
        "page_id", "fetched_at", "country_code")
    shared = fetches.groupBy("path").agg(F.countDistinct("country_code").alias("n")).where("n > 1")
    latest = (fetches.join(filled, "page_id").join(lake.select("path", "uploaded_at"), "path")
              .where("fetched_at > uploaded_at").join(shared, "path", "left_anti")
              .groupBy("path").agg(F.max(F.struct("fetched_at", "page_id")).alias("latest")).select("path", "latest.*"))
    latest = stored(latest, "revisions")
    bodies = latest.join(extract.render_csv(parsed, latest), "page_id").select("path", "body")
    tokens = stored(ingest.tokenize(bodies), "revised-files")
    usable = latest.join(ingest.skipped_files(tokens), "path", "left_anti")
    new = stored(ingest.load_rows(tokens), "revised-rows")
    old = ingest.load_raw_files(lake.join(usable, "path", "left_semi"))

    def figures(rows: DataFrame, when: str) -> DataFrame:
        return rows.groupBy("path").agg(F.count(F.lit(1)).alias(f"rows_{when}"), stored_sum(
            F.when(F.col("sno").isNotNull(), F.col("month_curr_year"))).alias(f"value_{when}"))

    out = stored(usable.join(figures(old, "before"), "path", "left").join(figures(new, "after"), "path", "left").select(
        "path", "page_id", "fetched_at", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows_before", "rows_after")),
        "value_before", "value_after"), "revised-reports")
    replace_reports(wh, new)
    return out


def write_deduplicated(wh: Warehouse, table: str) -> DataFrame:
    """Write ``{table}_deduplicated`` with exact repeats collapsed and counted."""
    deduped = quality.dedupe_facts(wh.read(table))
    target = wh.location(f"{table}_deduplicated")
    (deduped.hint("rebalance", "report_date").sortWithinPartitions("report_date", "country_name")
     .write.mode("overwrite").partitionBy("report_date").parquet(target))
    cols = FACT_COLUMNS[table] + ["n_copies"]
    return wh.spark.read.parquet(target).select(*cols)


def write_quarantine(wh: Warehouse) -> DataFrame:
    """Write detail rows that cannot reach the mart, with their reason, to ``quarantine``."""
    rows = quality.invalid_fact_rows(wh.read("imports_usd"), wh.read("imports_quantity"))
    target = wh.location("quarantine")
    rows.write.mode("overwrite").partitionBy("table_name").parquet(target)
    return wh.spark.read.schema(rows.schema).parquet(target).select(
        "table_name", "country_name", "report_date", "sno", "hs_code", "commodity", "reason")


def write_failure_log(wh: Warehouse, pages: DataFrame) -> DataFrame:
    """Write one audit line per failed fetch, replacing each touched month."""
    failures = extract.failure_log(extract.page_outcomes(pages)).checkpoint()
    touched = [{"year": r.year, "month": r.month}
               for r in failures.select("year", "month").distinct().collect()]
    wh.replace_partitions("failures", failures, touched)
    return failures


def write_catalogue(wh: Warehouse, forms: DataFrame) -> DataFrame:
    """Write the country catalogue table and return it."""
    cat = catalogue_ops.extract_country_catalogue(forms)
    target = wh.location("country_catalogue")
    cat.write.mode("overwrite").parquet(target)
    return wh.spark.read.parquet(target)


def update_catalogue_history(wh: Warehouse, forms: DataFrame) -> DataFrame:
    """Merge form pages that came since the last run into the stored name history, and return it.

    Closed spells lie in a folder for each run and are never written again; only the open ones are replaced, together with
    the last page that they include. Pages fetched before that one are taken as merged. A run that is repeated after a
    failure replaces its own folder.
    """
    closed_at, open_at = (f"{wh.location('country_history')}/{part}" for part in ("closed", "open"))
    spells = None
    if table_exists(wh.spark, open_at):
        state = stored(wh.spark.read.parquet(open_at), "open-spells")
        last = state.where("last_page is not null").select("valid_from", "last_page").first()
        when = F.col("fetched_at")
        forms = forms.where((when > last.valid_from) | ((when == last.valid_from) & (F.col("page_id") > last.last_page)))
        spells = state.where("last_page is null")
    forms = stored(forms, "new-pages")
    newest = forms.orderBy(F.desc("fetched_at"), F.desc("page_id")).select("fetched_at", "page_id").first()
    if newest:
        found = stored(catalogue_ops.name_spells(forms, spells), "spells")
        found.where("not is_current").drop("is_current").write.mode("overwrite").parquet(f"{closed_at}/until={newest.page_id}")
        page = wh.spark.range(1).select(
            F.lit(None).cast("string").alias("country_code"), F.lit(newest.fetched_at).alias("valid_from"),
            F.lit(None).cast("string").alias("country_name"), F.lit(newest.page_id).cast("long").alias("last_page"))
        found.where("is_current").select("country_code", "valid_from", "country_name", F.lit(None).cast("long").alias(
            "last_page")).union(page).write.mode("overwrite").parquet(open_at)
    columns = "country_code string, valid_from timestamp, country_name string"
    if not table_exists(wh.spark, open_at):
        return wh.spark.createDataFrame([], f"{columns}, valid_to timestamp, is_current boolean")
    wh.spark.catalog.refreshByPath(open_at)
    now = wh.spark.read.schema(f"{columns}, last_page long").parquet(open_at).where("last_page is null").select(
        "country_code", "valid_from", "country_name", F.lit(None).cast("timestamp").alias("valid_to"), F.lit(True).alias("is_current"))
    return wh.spark.read.schema(f"{columns}, valid_to timestamp").parquet(closed_at).select(
        "country_code", "valid_from", "country_name", "valid_to", F.lit(False).alias("is_current")).union(now)
