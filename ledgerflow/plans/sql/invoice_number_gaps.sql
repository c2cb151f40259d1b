-- Runs of invoice numbers that a store lacks, with the days of the sales beside each run.
WITH dated AS (
  SELECT storeno, nfno,
         CASE WHEN "date" BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST("date" AS VARCHAR), '%Y%m%d') AS DATE) END AS day
  FROM pxa WHERE nfno IS NOT NULL
), numbers AS (
  SELECT storeno, nfno, min(day) AS lo, max(day) AS hi FROM dated GROUP BY storeno, nfno
), pairs AS (
  SELECT *, lead(nfno) OVER w AS next, lead(lo) OVER w AS next_lo, lead(hi) OVER w AS next_hi
  FROM numbers WINDOW w AS (PARTITION BY storeno ORDER BY nfno)
)
SELECT storeno, nfno + 1 AS first_missing, next - 1 AS last_missing, least(lo, next_lo) AS from_date, greatest(hi, next_hi) AS to_date
FROM pairs WHERE next > nfno + 1
