"""Input tables, declared schemas and stored snapshots."""

from wardflow.sources.schemas import TABLE_SCHEMAS
from wardflow.sources.snapshots import (
    checkpoint_root,
    read_snapshot,
    rebuild_snapshot,
    snapshot_path,
    write_snapshot,
)
from wardflow.sources.tables import SchemaMismatch, read_table, table_path

__all__ = [
    "TABLE_SCHEMAS", "SchemaMismatch", "read_table", "table_path",
    "checkpoint_root", "read_snapshot", "rebuild_snapshot", "snapshot_path", "write_snapshot",
]
