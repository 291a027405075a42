"""Table schemas, readers and writers."""

from tessera.sources.files import scan_csv_header, scan_delimited, scan_text
from tessera.sources.tables import SCHEMAS, Tables, read_table, table_path

__all__ = [
    "SCHEMAS", "Tables", "read_table", "table_path",
    "scan_text", "scan_delimited", "scan_csv_header",
    
]
