"""Multi-year market analyses that extend the report: trends, geography, outliers, resales and price indices."""
