"""Sources: broker records at rest or as a stream, table exports and snapshots."""

from tidemark.sources.feed import read_records, read_table, stream_kafka, stream_records, table_path
from tidemark.sources.snapshot import read_source_table, snapshot_to_changes

__all__ = ["read_records", "read_table", "stream_kafka", "stream_records", "table_path", "snapshot_to_changes", "read_source_table"]
