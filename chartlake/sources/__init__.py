"""Readers of the lakehouse inputs: the typed delivery log, the stored bronze table,
landing CSV files (batch and streaming) and upserted Parquet tables."""
