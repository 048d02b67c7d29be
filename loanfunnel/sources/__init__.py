"""Reading the warehouse tables and writing staged and output tables."""

from loanfunnel.sources.schemas import SCHEMAS, TABLES
from loanfunnel.sources.tables import Sources, conform, scan_table

__all__ = ["SCHEMAS", "TABLES", "Sources", "conform", "scan_table"]
