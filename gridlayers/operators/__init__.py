"""DataFrame -> DataFrame operators: layers, joins, marts, dedup, quality,
incremental loads and table upkeep."""
