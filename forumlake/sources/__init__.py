"""Readers and writers for Parquet directories, versioned datasets, CSV and relational databases."""
