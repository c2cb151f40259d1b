-- Raw date keys that are not real calendar days, and null.
SELECT source_table, "date", count(*) AS "rows" FROM (
  SELECT 'pxa' AS source_table, "date" FROM pxa UNION ALL SELECT 'xalog2', "date" FROM xalog2
) WHERE CASE WHEN "date" BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST("date" AS VARCHAR), '%Y%m%d') AS DATE) END IS NULL
GROUP BY source_table, "date"
