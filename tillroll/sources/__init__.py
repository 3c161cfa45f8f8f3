"""Readers and writers: warehouse tables, CSV exports, workbooks and layer storage."""

from tillroll.sources.tables import (
    read_audit_entries,
    read_export_records,
    read_invoice_lines,
    read_table,
    staging_lines,
)

__all__ = [
    "read_audit_entries",
    "read_export_records",
    "read_invoice_lines",
    "read_table",
    "staging_lines",
]
