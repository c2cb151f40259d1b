-- Rows dated after the UTC day they were loaded.
SELECT * FROM (
  SELECT 'pxa' AS source_table, xano, storeno, "date", "time", loaded_at FROM pxa
  UNION ALL SELECT 'xalog2', xano, storeno, "date", "time", loaded_at FROM xalog2
) WHERE "date" > CAST(strftime(loaded_at AT TIME ZONE 'UTC', '%Y%m%d') AS INTEGER)
