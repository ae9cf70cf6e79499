"""Column expressions: calendar buckets, payload fields, amounts and labels."""
