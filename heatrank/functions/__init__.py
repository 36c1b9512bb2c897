"""Column expressions: strict text parsing, calendar arithmetic, geometry and aggregates."""
