"""The cleaning rules written as SQL expressions (DuckDB dialect), for equivalent queries over the extracts.

Each function returns the SQL text of the same rule as the Column function of the same name in
:mod:`panelkit.functions.clean`; the equivalent queries beside the jobs are built from them.
"""

from __future__ import annotations

from collections.abc import Mapping

NUMBER_RE = r"[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?"


def quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def text(x: str) -> str:
    return f"(CASE WHEN trim({x}) IN ('', 'NA') THEN NULL ELSE trim({x}) END)"


def number(x: str) -> str:
    s = f"replace(trim({x}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '''', '')"
    return f"(CASE WHEN regexp_full_match({s}, '{NUMBER_RE}') THEN CAST({s} AS DOUBLE) END)"


def integer(x: str) -> str:
    n = number(x)
    return f"(CASE WHEN {n} > -2147483649 AND {n} < 2147483648 THEN CAST(trunc({n}) AS INTEGER) END)"


def date(x: str) -> str:
    t = f"trim({x})"
    parts = []
    for sep in ("-", "/"):
        pat = f"^([0-9]{{4}}){sep}([0-9]{{1,2}}){sep}([0-9]{{1,2}})"
        ymd = (f"regexp_extract({t}, '{pat}', 1) || '-' || lpad(regexp_extract({t}, '{pat}', 2), 2, '0') || '-' || "
               f"lpad(regexp_extract({t}, '{pat}', 3), 2, '0')")
        parts.append(f"WHEN regexp_matches({t}, '{pat}') THEN CAST(try_strptime({ymd}, '%Y-%m-%d') AS DATE)")
    return f"(CASE {' '.join(parts)} END)"


def outcome(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL OR isnan({x}) OR isinf({x}) THEN NULL ELSE CAST(ceil({x}) AS BIGINT) END)"


def label(x: str) -> str:
    return f"(CASE {outcome(x)} WHEN 0 THEN 'Pass' WHEN 1 THEN 'Fail' END)"


def flag(x: str) -> str:
    return (f"(CASE WHEN trim({x}) IN ('T', 'TRUE', 'true', 'True') THEN TRUE "
            f"WHEN trim({x}) IN ('F', 'FALSE', 'false', 'False') THEN FALSE END)")


def recode(x: str, mapping: Mapping[str, str]) -> str:
    whens = " ".join(f"WHEN {quote(k)} THEN {quote(v)}" for k, v in mapping.items())
    return f"(CASE {x} {whens} END)"


def share(x: str, total: str) -> str:
    by_zero = (f"CASE WHEN {x} IS NULL THEN NULL WHEN isnan({x}) OR {x} = 0 THEN CAST('nan' AS DOUBLE) "
               f"WHEN {x} > 0 THEN CAST('inf' AS DOUBLE) ELSE CAST('-inf' AS DOUBLE) END")
    return f"(CASE WHEN {total} = 0 THEN {by_zero} ELSE ({x} / {total}) * 100 END)"


def zero_fill(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL OR isnan({x}) THEN 0.0 ELSE {x} END)"


def key_text(*parts: str) -> str:
    return " || '_' || ".join(f"coalesce(CAST({p} AS VARCHAR), 'NA')" for p in parts)
