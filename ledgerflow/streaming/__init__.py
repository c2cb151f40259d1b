"""Structured Streaming versions of the sync and of arrival monitoring."""
