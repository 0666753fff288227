"""Column expressions: calendar buckets, exact arithmetic, rounding, labels and
validation rules."""
