"""Column helpers: code normalisation, rounding, growth buckets, names and paths."""

from tradescope.functions.columns import (
    country_slug,
    display_name,
    exact_sum,
    growth_bucket,
    iso_micros,
    metric_name,
    missing_text,
    month_label,
    month_start,
    normalize_hs_code,
    raw_path,
    round_half_up,
    safe_divide,
    stored_sum,
    strip_space,
    target_period,
    title_case,
    to_number,
)

__all__ = [
    "country_slug", "display_name", "exact_sum", "growth_bucket", "iso_micros",
    "metric_name", "missing_text", "month_label", "month_start", "normalize_hs_code",
    "raw_path", "round_half_up", "safe_divide", "stored_sum", "strip_space", "target_period",
    "title_case", "to_number",
]
