"""Column-level helpers: dates, fiscal periods, ratios and truncation."""
