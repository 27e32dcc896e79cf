"""Reading raw tables and writing staged tables, catalog tables and views."""

from ledgerloom.sources.csv import load_csv
from ledgerloom.sources.sinks import (create_namespace, create_tables, publish_view,
                                      replace_table, replace_tables, stage)
from ledgerloom.sources.tables import read_table, table_path

__all__ = ["load_csv", "create_namespace", "create_tables", "publish_view", "replace_table", "replace_tables",
           "stage", "read_table", "table_path"]
