"""Column expressions for distances, city names, text fields and dates."""
