"""Data access for the source tables, the raw zone and the warehouse."""
