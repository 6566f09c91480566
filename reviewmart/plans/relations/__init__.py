"""Individual filters, joins, aggregations and merges, run in isolation to trace a metric."""
