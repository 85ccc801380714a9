"""Cutting lineage on storage that every executor can read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelkit.plans.workspace import shared_dir


def settle(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that later steps read it instead of
    repeating its work, and a lost executor costs no more than its own tasks."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
