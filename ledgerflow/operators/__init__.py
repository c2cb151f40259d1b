"""DataFrame-to-DataFrame building blocks: records, feeds, cursors, checks, reports."""
