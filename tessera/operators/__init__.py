"""General DataFrame operators: relational helpers, merges, data-quality
reports and skew-safe percentiles."""
