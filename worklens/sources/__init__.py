"""Readers and writers: work-item extracts, the plant directory, the task
taxonomy, landed workbooks and named output tables."""

from worklens.sources.tables import (
    read_table,
    load_work_items,
    load_plant_directory,
    load_task_categories,
    schema_check,
)
from worklens.sources.sinks import write_tables, read_tables, write_partitioned_by_extract_month

__all__ = [
    "read_table", "load_work_items", "load_plant_directory", "load_task_categories",
    "schema_check", "write_tables", "read_tables", "write_partitioned_by_extract_month",
]
