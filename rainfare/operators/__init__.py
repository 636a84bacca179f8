"""DataFrame -> DataFrame building blocks: dedup, validation, joins, aggregates, upserts."""
