"""Readers and writers for Parquet tables, report files and relational databases."""
