"""Readers and writers for Parquet dataset stores, raw input files, exports and databases."""
