"""Extraction of rates and prices from fetched web pages."""
