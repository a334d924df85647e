"""Live dashboard: eight SQL queries published as views over the stored sales table."""
