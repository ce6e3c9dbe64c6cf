"""Table-level operators: deduplication, key joins and the two text models."""
