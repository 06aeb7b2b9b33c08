"""chartlake: an incremental music-chart lakehouse on Apache Spark.

Landing CSV files stream into a typed bronze table, are cleansed into silver, and
published as a gold star schema (chart fact, artist and song dimensions with
deterministic keys, and an artist-to-song edge list).  Every table is plain Parquet
written through a keyed upsert sink; every job is a checkpointed Structured Streaming
query.  A set of reports runs over the current chart state.
"""

__version__ = "0.1.0"
