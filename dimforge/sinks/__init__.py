"""Writers: replace, append, partitioned and clustered Parquet tables."""
