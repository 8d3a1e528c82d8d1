"""Column expressions: parsing raw text, outcomes and points, elapsed time and bet settlement."""
