"""Readers for price sheet deliveries: table loaders, delivery resolution, sheet and CSV readers."""

from pricelens.sources.tables import PriceTables, load_price_tables
from pricelens.sources.deliveries import current_sheets, latest_sheet_deliveries
from pricelens.sources.sheet_reader import LAYOUT, sheet_lines_with_flags, read_sheet_lines, rejected_sheets

__all__ = [
    "PriceTables", "load_price_tables", "current_sheets", "latest_sheet_deliveries",
    "LAYOUT", "sheet_lines_with_flags", "read_sheet_lines", "rejected_sheets",
]
