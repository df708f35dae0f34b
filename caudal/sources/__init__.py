"""Table scans, raw-input readers, table writers and report exports."""

from caudal.sources.tables import SchemaMismatchError, Tables, scan_table

__all__ = ["SchemaMismatchError", "Tables", "scan_table"]
