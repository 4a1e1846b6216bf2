"""Warehouse tables and load pipelines: CSV to staging, staging to bronze, bronze to silver."""
