"""DataFrame -> DataFrame operators: detectors, aggregations, joins, scoring, merges."""
