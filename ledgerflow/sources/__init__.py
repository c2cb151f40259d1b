"""Declared source schemas and readers for the landed ERP tables."""
