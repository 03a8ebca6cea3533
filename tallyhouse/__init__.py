"""Cleaning, reporting, warehousing and fraud review of retail-bank transactions on Spark."""
