"""Readers and writers: catalog tables, headed CSV folders and delivered CSV files."""

from tablewash.sources.csv_folder import read_csv_folder, write_csv_folder
from tablewash.sources.deliveries import (
    CATALOG_COLUMNS,
    NULL_TOKENS,
    malformed_records,
    parse_delivery_records,
    typed_catalog_records,
)
from tablewash.sources.tables import read_table, terms_for_role

__all__ = [
    "CATALOG_COLUMNS",
    "NULL_TOKENS",
    "malformed_records",
    "parse_delivery_records",
    "read_csv_folder",
    "read_table",
    "terms_for_role",
    "typed_catalog_records",
    "write_csv_folder",
]
