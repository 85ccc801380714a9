"""Row-multiset comparison of a Spark result with the same query in DuckDB."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = (
    "inspections", "farm_structure", "nutrient_flows", "milk_deliveries", "land_area", "crop_areas",
    "animals_yearround", "animals_summering",
)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.9g}")
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in records)


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    """True when both sides hold the same rows (as multisets) under the same column names."""
    rel = con.sql(sql)
    d_cols = [c for c in rel.columns]
    if [c for c in spark_df.columns] != d_cols:
        return False, f"columns differ: spark {spark_df.columns} duckdb {d_cols}"
    s = rows_of(tuple(r) for r in spark_df.collect())
    d = rows_of(rel.fetchall())
    if s == d:
        return True, f"{sum(s.values())} rows"
    only_s = list((s - d).items())[:3]
    only_d = list((d - s).items())[:3]
    return False, f"spark-only {sum((s - d).values())} e.g. {only_s}; duckdb-only {sum((d - s).values())} e.g. {only_d}"
