"""Readers and writers: spreadsheets, text sheets, CSV, JSON requests and Parquet tables."""
