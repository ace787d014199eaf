"""Readers and writers: Parquet tables, report exports, CSV, JDBC, record pages,
spreadsheet workbooks and record services."""
