"""Table sources and sinks: declared schemas, CSV ingest, table writes, scratch space."""

from fitloom.sources.tables import (
    BANK_CONTACTS_SCHEMA,
    BANK_LEADS_SCHEMA,
    CARD_TRANSACTIONS_SCHEMA,
    SHOP_CUSTOMERS_SCHEMA,
    read_table,
    table_path,
)
from fitloom.sources.sinks import read_back, write_table
from fitloom.sources.workspace import scratch_path, shared_dir

__all__ = [
    "BANK_CONTACTS_SCHEMA",
    "BANK_LEADS_SCHEMA",
    "CARD_TRANSACTIONS_SCHEMA",
    "SHOP_CUSTOMERS_SCHEMA",
    "read_table",
    "table_path",
    "read_back",
    "write_table",
    "scratch_path",
    "shared_dir",
]
