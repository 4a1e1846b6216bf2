"""Gold layer: the star schema built from silver, as DataFrames, views and materialized tables."""
