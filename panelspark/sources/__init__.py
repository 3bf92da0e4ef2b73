"""Readers and writers: landed weather files, demand series, the mapping, Parquet and JDBC."""
