"""Readers for the raw extracts and the panel sink."""
from panelkit.sources.extracts import fold_header, read_extract, read_extracts
from panelkit.sources.tables import read_table, write_panel

__all__ = [
    "fold_header", "read_extract", "read_extracts", "read_table",
    "write_panel",
]
