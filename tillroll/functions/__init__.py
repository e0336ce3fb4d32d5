"""Column expressions used by the load: cleaning rules, mixed-format dates, file names."""
