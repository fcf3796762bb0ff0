"""Column expressions for formulas and string-matching rules shared across jobs."""
