"""Readers for CSV files and Parquet datasets, and writers for warehouse tables."""
