"""Reading source extracts and writing warehouse tables."""

from strata.sources.extracts import conform, enforce_widths, extract_file, read_extract, write_extract_csv
from strata.sources.warehouse import Warehouse

__all__ = ["conform", "enforce_widths", "extract_file", "read_extract", "write_extract_csv", "Warehouse"]
