"""Column functions: cell standardisation roles, patterns and small text helpers."""
