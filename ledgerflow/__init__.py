"""Incremental extract, enrich and publish of retail sales and returns on Spark."""
