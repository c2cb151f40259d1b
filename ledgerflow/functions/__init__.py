"""Column-to-Column functions: dates, keys, amounts and record text."""
