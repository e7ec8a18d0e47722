"""Sources and sinks: declared schemas, table readers, the table store and input parsers."""

from actiscope.sources.tables import TableStore, checkpoint_root, read_table, scratch_folder

__all__ = ["TableStore", "checkpoint_root", "read_table", "scratch_folder"]
