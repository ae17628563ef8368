"""Column expressions for text, dates, arrays, SIRETs and XML."""
