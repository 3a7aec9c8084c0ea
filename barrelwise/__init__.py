"""Spark jobs for crude-oil volumes and prices, currency and policy rates, and risk indicators."""

__version__ = "0.1.0"
