"""Readers and writers for tables, CSV and Parquet folders and fitted models."""

from sanaflow.sources.tables import (
    read_table, csv_scan, csv_sink, parquet_scan, parquet_sink, table_path,
)
