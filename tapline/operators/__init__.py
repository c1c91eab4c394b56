"""General table operators: de-duplication, reshaping, keys, buckets,
statistics, ordered-sequence helpers and calendar tables."""
