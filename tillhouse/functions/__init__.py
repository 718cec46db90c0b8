"""Column expressions: parsing, calendar arithmetic and pack sizes."""
