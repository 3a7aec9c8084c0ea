"""Key risk indicators: thresholds, digests, breach histories and statistical monitoring."""
