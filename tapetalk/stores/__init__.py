"""Output storage: Parquet datasets, keyed tables and relational tables."""
