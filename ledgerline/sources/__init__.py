"""Extract readers, typing and writers."""

from ledgerline.sources.extracts import (
    ORD,
    MissingColumnError,
    check_columns,
    extract_files,
    extract_path,
    read_extract,
    typed,
)
from ledgerline.sources.schemas import (
    CRITICAL_COLUMNS,
    DATE_COLUMNS,
    EXPECTED_COLUMNS,
    KEYS,
    MONEY_COLUMNS,
    RAW_COLUMNS,
    RECEIVABLES_TABLES,
)
from ledgerline.sources.sinks import (
    checkpoint_dir,
    materialize,
    output_root,
    read_csv_report,
    table_path,
    temporary_tables,
    write_csv_report,
    write_table,
    write_text_summary,
)

__all__ = [
    "ORD",
    "CRITICAL_COLUMNS",
    "DATE_COLUMNS",
    "EXPECTED_COLUMNS",
    "KEYS",
    "MONEY_COLUMNS",
    "MissingColumnError",
    "RAW_COLUMNS",
    "RECEIVABLES_TABLES",
    "check_columns",
    "checkpoint_dir",
    "extract_files",
    "materialize",
    "extract_path",
    "output_root",
    "read_csv_report",
    "read_extract",
    "table_path",
    "temporary_tables",
    "typed",
    "write_csv_report",
    "write_table",
    "write_text_summary",
]
