"""Reading raw tables with declared schemas and publishing result tables."""

from hydrorank.sources.tables import RAW_SCHEMAS, read_raw, read_table
from hydrorank.sources.storage import latest_table, publish, scratch_dir, work_root

__all__ = ["RAW_SCHEMAS", "read_raw", "read_table", "publish", "latest_table",
           "scratch_dir", "work_root"]
