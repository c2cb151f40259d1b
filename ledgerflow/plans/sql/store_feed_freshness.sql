-- Rows, undated rows, late rows and worst lag per table and store.
WITH r AS (
  SELECT 'pxa' AS source_table, storeno, "date", "time", loaded_at FROM pxa
  UNION ALL SELECT 'xalog2', storeno, "date", "time", loaded_at FROM xalog2
), m AS (
  SELECT source_table, storeno,
         (epoch_us(loaded_at) - (date_diff('day', DATE '1970-01-01', CASE WHEN "date" BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST("date" AS VARCHAR), '%Y%m%d') AS DATE) END) * 86400 + "time") * 1000000) / 3.6e9 AS lag
  FROM r
)
SELECT source_table, storeno, count(*) AS "rows",
       count(*) FILTER (WHERE lag IS NULL) AS undated,
       count(*) FILTER (WHERE lag > 24) AS late_rows,
       max(lag) AS max_lag_hours
FROM m GROUP BY source_table, storeno
