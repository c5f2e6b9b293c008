"""Column expressions shared by the operators (parsing, buckets, ratios, hashing)."""
