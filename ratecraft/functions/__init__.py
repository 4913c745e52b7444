"""Column expressions: tokenisers, field splitters and exact rounding."""
