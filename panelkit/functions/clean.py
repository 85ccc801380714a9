"""Scalar cleaning rules for the raw extracts.

All rules are built from ``pyspark.sql.functions`` so that they run inside whole-stage code generation;
none of them calls Python per row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"

# What may surround a number without being part of it.
BLANKS = " \t\n\x0b\f\r"

# A leading calendar date written year-month-day with '-' or '/' (the same separator twice).
DATE_PATTERN = r"^[0-9]{4}([-/])[0-9]{1,2}\1[0-9]{1,2}"

# Flag texts read as booleans; anything else is unknown.
TRUE_TOKENS = ("T", "TRUE", "true", "True")
FALSE_TOKENS = ("F", "FALSE", "false", "False")

_INT_MIN = -2147483648
_INT_MAX = 2147483647


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str, trim: bool = True, null_tokens: tuple[str, ...] = ("", "NA")) -> Column:
    """Trim surrounding blanks and turn empty text and the missing-value tokens into null."""
    c = _col(c)
    t = F.trim(c) if trim else c
    return F.when(~t.isin(*null_tokens), t)


def parse_numeric(c: Column | str) -> Column:
    """Number text to double: trim ASCII white space, drop every apostrophe, and read a plain decimal number.

    ``1'234.50`` gives 1234.5; ``k.A.``, ``n/a``, ``-``, empty text or any other text gives null.
    """
    s = F.replace(F.btrim(_col(c), F.lit(BLANKS)), F.lit("'"), F.lit(""))
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def parse_integer(c: Column | str) -> Column:
    """Number text to int, truncating toward zero; values outside the int range give null."""
    v = parse_numeric(c)
    return F.when((v > F.lit(_INT_MIN - 1.0)) & (v < F.lit(_INT_MAX + 1.0)), v.cast("int"))


def sentinel_to_null(c: Column | str, sentinel: int = 0) -> Column:
    """Treat a sentinel value (0 for an unknown year) as missing."""
    return F.nullif(_col(c), F.lit(sentinel))


def parse_date(c: Column | str) -> Column:
    """Leading ``yyyy-m-d`` or ``yyyy/m/d`` of a trimmed text as a date; impossible dates give null.

    Characters after the day (a time, say) are ignored; other layouts such as ``04.03.2021`` give null.
    """
    day = F.regexp_extract(F.trim(_col(c)), DATE_PATTERN, 0)
    return F.translate(day, "/", "-").try_cast("date")


def binarize_outcome(c: Column | str) -> Column:
    """Round a failure fraction up (any failure counts as one); null, NaN and infinities give null."""
    c = _col(c)
    finite = c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(9.0e18))
    return F.when(finite, F.ceil(c))


def label_levels(c: Column | str, levels: Mapping[int, str] | None = None) -> Column:
    """Map a rounded failure fraction onto fixed levels (0 Pass, 1 Fail); anything else is null."""
    levels = levels or {0: "Pass", 1: "Fail"}
    outcome = binarize_outcome(c)
    expr = None
    for value, label in levels.items():
        expr = (F.when if expr is None else expr.when)(outcome == F.lit(value), F.lit(label))
    return expr


def parse_flag(c: Column | str) -> Column:
    """Flag text to boolean: the true and false spellings, trimmed; anything else is unknown."""
    t = F.trim(_col(c))
    return F.when(t.isin(*TRUE_TOKENS), F.lit(True)).when(t.isin(*FALSE_TOKENS), F.lit(False))


def combine_flags(a: Column | str, b: Column | str) -> Column:
    """Three-valued OR of two flag texts: true if either is true, false if both are false, else null."""
    return parse_flag(a) | parse_flag(b)


def recode_values(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Exact dictionary lookup; unknown values and null give null."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def share_of_total(x: Column | str, total: Column | str, scale: float = 100.0) -> Column:
    """``x / total * scale`` with IEEE results for a zero total.

    Null operands give null; a nonzero value over 0 gives an infinity with the value's sign and 0 over 0
    gives NaN, so the job never fails or silently drops a division by zero.
    """
    x, total = _col(x), _col(total)
    return F.when(total == 0, x * F.lit(float("inf"))).otherwise((x / total) * F.lit(scale))
