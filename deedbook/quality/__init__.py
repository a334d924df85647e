"""Data quality checks to run before reporting: anomalous values, duplicate sales and property matching."""
