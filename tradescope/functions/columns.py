"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Growth thresholds in percent: at or above HIGH is high growth, at or above
# MODERATE is moderate growth, above STABLE_FLOOR is stable, anything else
# (including a missing growth figure) is a decline.
HIGH_GROWTH_PCT = 25.0
MODERATE_GROWTH_PCT = 5.0
STABLE_FLOOR_PCT = -5.0

# Metric codes of the report form and the names used in lake object names.
METRIC_VALUE = 1
METRIC_QUANTITY = 2

# Cell texts that mean "no value" in a lake CSV text column.
MISSING_TEXTS = ("", "NA", "N/A", "null")

# A plain decimal number: optional sign, digits with an optional fraction.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space removed from both ends of names, labels and codes.
WHITE_SPACE = " \t\n\r\f\x0b\u00a0"


def strip_space(c: str | Column) -> Column:
    """Remove all leading and trailing white space (tabs and newlines too)."""
    return F.btrim(col(c), F.lit(WHITE_SPACE))


def normalize_hs_code(c: str | Column) -> Column:
    """Normalise a stored commodity-code text.

    Trimmed; NULL, empty or 'nan' (any case) become NULL; one trailing '.0'
    is dropped (a lost-float artefact); an all-digit code of odd length gets
    one leading '0' back. Other text is kept after trimming. Only plain string
    functions and one anchored digit check are used, so the expression stays
    cheap inside generated code.
    """
    t = strip_space(c)
    t = F.when(~F.lower(t).isin("", "nan"), t)
    t = F.when(t.endswith(".0"), t.substr(F.lit(1), F.length(t) - 2)).otherwise(t)
    return F.when(t.rlike("^[0-9]+$") & (F.length(t) % 2 == 1), F.concat(F.lit("0"), t)).otherwise(t)


def round_half_up(c: str | Column, places: int) -> Column:
    """Round to ``places`` decimals, halves away from zero."""
    return F.round(col(c), places)


def exact_sum(c: str | Column) -> Column:
    """Sum of 2-place values, exact and independent of row order.

    The values are summed as decimals and returned as a double, so equal
    totals tie exactly and reruns give identical figures.
    """
    return F.sum(col(c).cast("decimal(28,2)")).cast("double")


def growth_bucket(c: str | Column) -> Column:
    """Bucket a growth percentage into four named categories."""
    g = col(c)
    return (F.when(g >= HIGH_GROWTH_PCT, "high_growth")
            .when(g >= MODERATE_GROWTH_PCT, "moderate_growth")
            .when(g > STABLE_FLOOR_PCT, "stable")
            .otherwise("decline"))


def metric_name(c: str | Column) -> Column:
    """1 is 'usd'; any other metric code is 'quantity'."""
    return F.when(col(c) == METRIC_VALUE, "usd").otherwise("quantity")


def month_label(c: str | Column) -> Column:
    """Month number as two digits."""
    return F.format_string("%02d", col(c).cast("int"))


def month_start(year: str | Column, month: str | Column) -> Column:
    """First day of the month; NULL for an impossible month."""
    y, m = col(year).cast("int"), col(month).cast("int")
    return F.when(m.between(1, 12), F.make_date(y, m, F.lit(1)))


def country_slug(name: str | Column) -> Column:
    """File-name slug of a country name.

    Lower-cased; each space and hyphen becomes '_'; '.', '(', ')' and ','
    are deleted; everything else is kept.
    """
    return F.translate(F.lower(col(name)), " -.(),", "__")


def title_case(c: str | Column) -> Column:
    """Title case where a letter is upper-cased after any non-letter.

    Splitting after every non-letter makes each piece start a new word, and
    initcap then upper-cases its first letter and lower-cases the rest.
    """
    pieces = F.split(col(c), r"(?<=[^\p{L}])")
    return F.when(col(c).isNotNull(), F.array_join(F.transform(pieces, F.initcap), ""))


def display_name(slug: str | Column) -> Column:
    """Country name as loaded from a file slug: '_' as spaces, title-cased."""
    return title_case(F.regexp_replace(col(slug), "_", " "))


def raw_path(year: str | Column, month: str | Column, slug: str | Column,
             metric: str | Column) -> Column:
    """Lake path of one report: raw/{year}/{MM}/{slug}_{usd|quantity}.csv."""
    return F.format_string("raw/%d/%02d/%s_%s.csv", col(year).cast("int"),
                           col(month).cast("int"), col(slug), metric_name(metric))


def to_number(c: str | Column) -> Column:
    """A plain decimal number as a double; anything else is NULL."""
    t = col(c)
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def missing_text(c: str | Column) -> Column:
    """NULL for empty and 'NA'-like cells, the text otherwise."""
    t = col(c)
    return F.when(t.isin(*MISSING_TEXTS), F.lit(None).cast("string")).otherwise(t)


def target_period(run_date: str | Column, lag: int = 3) -> Column:
    """First day of the report month a run on ``run_date`` should load."""
    return F.trunc(F.add_months(col(run_date), -lag), "month")


def iso_micros(ts: str | Column) -> Column:
    """Timestamp as ISO 8601 text with microseconds."""
    return F.date_format(col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def python_list_text(arr: str | Column) -> Column:
    """An array of strings written the way a Python list of strings prints."""
    quoted = F.transform(col(arr), lambda s: F.concat(F.lit("'"), s, F.lit("'")))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def safe_divide(a: str | Column, b: str | Column) -> Column:
    """a / b, NULL when b is 0 or NULL."""
    return F.try_divide(col(a), col(b))


def stored_sum(value: Column | str) -> Column:
    """Exact sum of stored figures with all their decimal places; NULL when all are NULL."""
    column = F.col(value) if isinstance(value, str) else value
    return F.sum(column.cast("decimal(38,10)")).cast("double")
