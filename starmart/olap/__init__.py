"""OLAP cubes, hierarchies and materialized aggregates over the star schema."""
