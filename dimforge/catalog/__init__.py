"""Named queries, each a function of (spark, data_dir), with plain-SQL statements of their results."""
