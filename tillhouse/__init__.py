"""Tillhouse: a layered PySpark sales warehouse, from CSV order lines to a star schema and reports."""
