"""Exchange rates: daily tables, spreads, completeness checks and common risk factors."""
