"""Loading the CSV lake into typed fact rows.

The lake is a table of objects (path, body, size, upload time). Each report
CSV is tokenised where it lies (one row per object, so a file never spans
tasks), its own header decides which columns to keep and whether its width
fits its metric, and the data records are exploded into one row each and
typed by position. Rejected files are reported, not dropped silently.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradescope.functions import display_name, missing_text, month_start, normalize_hs_code, to_number
from tradescope.functions.columns import python_list_text
from tradescope.schemas import FACT_COLUMNS, MEASURES, QUANTITY_COLUMNS, USD_COLUMNS
from tradescope.sources import csv_text

EXPECTED_WIDTH = {"usd": len(USD_COLUMNS), "quantity": len(QUANTITY_COLUMNS)}
_PERIOD = r"^raw/([0-9]{4})/([0-9]{2})/"


def folder_period(path: Column) -> tuple[Column, Column]:
    """Year and month of a ``raw/{yyyy}/{MM}/`` path (NULL for other paths)."""
    year = F.when(path.rlike(_PERIOD), F.regexp_extract(path, _PERIOD, 1).cast("int"))
    month = F.when(path.rlike(_PERIOD), F.regexp_extract(path, _PERIOD, 2).cast("int"))
    return year, month


def path_columns() -> list[Column]:
    """Slug, metric, display name and period derived from a lake ``path``.

    The stem is the base name with every '.csv' removed; it splits at its last
    '_' into slug and metric (both NULL without an '_').
    """
    p = F.col("path")
    base = F.substring_index(p, "/", -1)
    stem = F.replace(base, F.lit(".csv"), F.lit(""))
    has_sep = F.instr(stem, "_") > 0
    slug = F.when(has_sep, F.regexp_extract(stem, r"^(.*)_([^_]*)$", 1))
    metric = F.when(has_sep, F.regexp_extract(stem, r"^(.*)_([^_]*)$", 2))
    year, month = folder_period(p)
    return [slug.alias("slug"), metric.alias("metric"), display_name(slug).alias("country_name"),
            year.alias("year"), month.alias("month")]


def is_raw_csv(path: Column) -> Column:
    """A CSV object under ``raw/`` (names are case-sensitive)."""
    return path.startswith("raw/") & path.endswith(".csv")


def parse_raw_paths(lake: DataFrame) -> DataFrame:
    """Slug, metric, display name and period of every CSV object under ``raw/``."""
    return lake.where(is_raw_csv(F.col("path"))).select("path", *path_columns())


def list_raw_files(lake: DataFrame, year: int, months: Iterable[int] = range(1, 13)) -> DataFrame:
    """The CSV objects of the selected month folders of one year, as the loader sees them."""
    prefixes = [f"raw/{year}/{m:02d}/" for m in months]
    p = F.col("path")
    in_months = F.substring(p, 1, 12).isin(prefixes) if prefixes else F.lit(False)
    y, m = folder_period(p)
    return (lake.where(in_months & p.endswith(".csv"))
            .select("path", "size", "uploaded_at", y.alias("year"), m.alias("month")))


def _keep_mask(headers: Column) -> Column:
    """True for header cells that name a real column (not blank, not 'Unnamed...')."""
    return F.transform(headers, lambda h: ~((F.trim(h) == "") | h.startswith("Unnamed")))


def tokenize(lake: DataFrame) -> DataFrame:
    """One row per lake CSV object under raw/ with its header, keep mask and data records.

    Columns: path, slug, metric, country_name, year, month, headers (kept
    header texts), n_cols, keep, body_records (data records as field arrays).
    """
    objects = lake.where(is_raw_csv(F.col("path"))).select("path", "body", *path_columns())
    parsed = objects.withColumn("_records", csv_text.parse(F.coalesce(F.col("body"), F.lit(""))))
    header = F.coalesce(F.get(F.col("_records"), 0), F.array().cast("array<string>"))
    keep = _keep_mask(header)
    kept_headers = F.filter(F.arrays_zip(header.alias("h"), keep.alias("k")), lambda z: z["k"])
    return (parsed
            .withColumn("keep", keep)
            .withColumn("headers", F.transform(kept_headers, lambda z: z["h"]))
            .withColumn("n_cols", F.size("headers").cast("int"))
            .withColumn("body_records", F.slice(F.col("_records"), 2, F.greatest(F.size("_records") - 1, F.lit(0))))
            .drop("_records", "body"))


def accepted(metric: Column, n_cols: Column) -> Column:
    """Whether a tokenised file loads: 'usd' with 9 kept columns or 'quantity' with 10."""
    return (((metric == "usd") & (n_cols == EXPECTED_WIDTH["usd"]))
            | ((metric == "quantity") & (n_cols == EXPECTED_WIDTH["quantity"])))


def _is_accepted(df: DataFrame) -> Column:
    return accepted(F.col("metric"), F.col("n_cols"))


def skipped_files(tokens: DataFrame) -> DataFrame:
    """Every lake CSV the load rejects: unknown metric, wrong width, no '_' or empty body."""
    line = F.format_string("%s | metric=%s | cols=%d | headers=%s", F.col("path"),
                           F.coalesce(F.col("metric"), F.lit("None")), F.col("n_cols"),
                           python_list_text(F.col("headers")))
    return (tokens.where(~F.coalesce(_is_accepted(tokens), F.lit(False)))
            .select("path", "metric", "n_cols", "headers", line.alias("line")))


def _bound_cells(tokens: DataFrame) -> DataFrame:
    """Data rows of accepted files with the kept cells, numbered from 1."""
    rows = (tokens.where(_is_accepted(tokens))
            .select("path", "metric", "country_name", "year", "month", "keep",
                    F.posexplode("body_records").alias("_pos", "_cells")))
    kept = F.filter(F.col("_cells"), lambda c, i: F.coalesce(F.get(F.col("keep"), i), F.lit(False)))
    return rows.select("path", (F.col("_pos") + 1).cast("int").alias("row_no"), "metric",
                       "country_name", "year", "month", kept.alias("cells"))


def _cell(name: str, metric_cols: dict[str, list[str]]) -> Column:
    """The cell bound to ``name`` by position, for either metric's layout."""
    def at(cols: list[str]) -> Column:
        return F.get(F.col("cells"), cols.index(name)) if name in cols else F.lit(None).cast("string")
    return (F.when(F.col("metric") == "usd", at(metric_cols["usd"]))
            .otherwise(at(metric_cols["quantity"])))


_LAYOUT = {"usd": USD_COLUMNS, "quantity": QUANTITY_COLUMNS}


def load_rows(tokens: DataFrame) -> DataFrame:
    """Typed fact rows of every accepted lake file, keyed by path and row number."""
    bound = _bound_cells(tokens)
    return bound.select(
        "path", "row_no", "metric", "country_name",
        F.col("year").cast("bigint").alias("year"), F.col("month").cast("bigint").alias("month"),
        month_start("year", "month").alias("report_date"),
        to_number(_cell("sno", _LAYOUT)).try_cast("bigint").alias("sno"),
        normalize_hs_code(missing_text(_cell("hs_code", _LAYOUT))).alias("hs_code"),
        missing_text(_cell("commodity", _LAYOUT)).alias("commodity"),
        missing_text(_cell("unit", _LAYOUT)).alias("unit"),
        *[to_number(_cell(m, _LAYOUT)).alias(m) for m in MEASURES],
    )


def load_raw_files(lake: DataFrame) -> DataFrame:
    """Typed value and quantity rows of all accepted CSV objects of the lake."""
    p = F.col("path")
    return load_rows(tokenize(lake.where(p.rlike(_PERIOD) & p.endswith(".csv"))))


def facts_of(loaded: DataFrame, metric: str) -> DataFrame:
    """Loaded rows of one metric in the fact-table layout."""
    table = "imports_usd" if metric == "usd" else "imports_quantity"
    return loaded.where(F.col("metric") == metric).select(*FACT_COLUMNS[table])


def measure_parse_failures(tokens: DataFrame) -> DataFrame:
    """Per accepted file and measure column: data cells, blanks, unparsed and thousands-separated."""
    bound = _bound_cells(tokens)
    per_cell = bound.select("path", F.explode(F.array(*[
        F.struct(F.lit(m).alias("column_name"), _cell(m, _LAYOUT).alias("cell")) for m in MEASURES
    ])).alias("c")).select("path", "c.*")
    cell = F.col("cell")
    blank = cell.isNull() | (cell == "")
    unparsed = ~blank & to_number(cell).isNull()
    thousands = unparsed & cell.contains(",") & to_number(F.replace(cell, F.lit(","), F.lit(""))).isNotNull()
    per_file = (per_cell.groupBy("path", "column_name")
                .agg(F.count(F.lit(1)).alias("n_cells"), F.count_if(blank).alias("n_blank"),
                     F.count_if(unparsed).alias("n_unparsed"), F.count_if(thousands).alias("n_thousands")))
    accepted_files = tokens.where(_is_accepted(tokens)).select("path")
    every = accepted_files.select("path", F.explode(F.array(*[F.lit(m) for m in MEASURES]))
                                  .alias("column_name"))
    return (every.join(per_file, ["path", "column_name"], "left")
            .select("path", "column_name",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("n_cells", "n_blank", "n_unparsed", "n_thousands")]))


def load_summary(lake: DataFrame, tokens: DataFrame, loaded: DataFrame) -> DataFrame:
    """Files found, files skipped and rows loaded per month folder holding CSV objects."""
    p = F.col("path")
    y, m = folder_period(p)
    found = (lake.where(p.rlike(_PERIOD) & p.endswith(".csv"))
             .groupBy(y.alias("year"), m.alias("month"))
             .agg(F.count(F.lit(1)).alias("files_found")))
    skipped = (skipped_files(tokens).select(*[c.alias(n) for c, n in zip(folder_period(p), ("year", "month"))])
               .groupBy("year", "month").agg(F.count(F.lit(1)).alias("files_skipped")))
    rows = (loaded.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))
            .agg(F.count_if(F.col("metric") == "usd").alias("usd_rows"),
                 F.count_if(F.col("metric") == "quantity").alias("quantity_rows")))
    out = found.join(skipped, ["year", "month"], "left").join(rows, ["year", "month"], "left")
    return out.select("year", "month", "files_found",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("files_skipped", "usd_rows", "quantity_rows")])


def lake_inventory(lake: DataFrame) -> DataFrame:
    """Objects, CSV objects, empty objects, bytes and last upload per top folder and month."""
    pattern = r"^([^/]+)/([0-9]{4})/([0-9]{2})/"
    p = F.col("path")
    ok = p.rlike(pattern)
    return (lake.groupBy(F.when(ok, F.regexp_extract(p, pattern, 1)).alias("top"),
                         F.when(ok, F.regexp_extract(p, pattern, 2).cast("int")).alias("year"),
                         F.when(ok, F.regexp_extract(p, pattern, 3).cast("int")).alias("month"))
            .agg(F.count(F.lit(1)).alias("n_objects"),
                 F.count_if(p.endswith(".csv")).alias("n_csv"),
                 F.count_if(F.col("size") == 0).alias("n_empty"),
                 F.sum("size").cast("bigint").alias("bytes"),
                 F.max("uploaded_at").alias("last_upload")))


def late_reports(lake: DataFrame, max_days: int = 120) -> DataFrame:
    """Objects uploaded more than ``max_days`` days after the end of their report month."""
    y, m = folder_period(F.col("path"))
    month_end = F.add_months(month_start(y, m), 1).cast("timestamp")
    seconds = F.unix_timestamp("uploaded_at") - F.unix_timestamp(month_end)
    return (lake.select("path", y.alias("year"), m.alias("month"), "uploaded_at",
                        month_end.alias("_end"), seconds.alias("_s"))
            .where(F.col("year").isNotNull()
                   & (F.col("uploaded_at") > F.col("_end") + F.make_dt_interval(F.lit(max_days))))
            .select("path", "year", "month", "uploaded_at",
                    F.floor(F.col("_s") / 86400).cast("bigint").alias("days_late")))
