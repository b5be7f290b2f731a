"""Column-level helpers: text splitting, number rules, time buckets."""
