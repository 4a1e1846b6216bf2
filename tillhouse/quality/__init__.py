"""Data quality: source profiling, rejected row reporting and cross-layer reconciliation."""
