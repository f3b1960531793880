"""Jobs: each wires operators to stored tables and takes ``(spark, source_dir)``."""
