"""Readers and writers: databases, JSON files, message topics, and the
partitioned Parquet layers the pipeline stores."""
