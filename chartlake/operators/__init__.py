"""Relational operators of the lakehouse: newest row per key, merge (upsert), the
silver cleanse, the gold star schema, the collaboration graph, data-quality checks and
chart reports.  Each takes and returns DataFrames."""
