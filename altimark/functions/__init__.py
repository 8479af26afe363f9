"""Column expressions and rule data: parsing, standardising, banding and measures."""
