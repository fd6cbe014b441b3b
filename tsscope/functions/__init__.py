"""Column-level building blocks: bucket keys, value predicates, quantiles."""
