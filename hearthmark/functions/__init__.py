"""Column expressions for numbers, text, dates, JSON values and geographic coordinates."""
