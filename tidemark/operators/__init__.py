"""DataFrame operators: deduplication, type-2 dimension steps, keys, joins and profiles."""
