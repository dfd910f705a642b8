"""Data I/O for the raw Parquet dump and the catalog warehouse."""
