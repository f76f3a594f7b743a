"""Table readers, file sinks and the JDBC reader."""

from shipplan.sources.files import read_demand_file, read_report_file, write_demand, write_report
from shipplan.sources.tables import read_table, table_path

__all__ = [
    "read_demand_file",
    "read_report_file",
    "read_table",
    "table_path",
    "write_demand",
    "write_report",
]
