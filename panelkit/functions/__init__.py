"""Column-level cleaning rules: each function maps Columns to a Column and stays inside the JVM."""

from panelkit.functions.clean import (
    binarize_outcome,
    clean_text,
    combine_flags,
    label_levels,
    parse_date,
    parse_flag,
    parse_integer,
    parse_numeric,
    recode_values,
    sentinel_to_null,
    share_of_total,
)
from panelkit.functions.keys import composite_key, pseudonym, resolve_secret

__all__ = [
    "binarize_outcome", "clean_text", "combine_flags", "label_levels", "parse_date", "parse_flag",
    "parse_integer", "parse_numeric", "recode_values", "sentinel_to_null", "share_of_total",
    "composite_key", "pseudonym", "resolve_secret",
]
