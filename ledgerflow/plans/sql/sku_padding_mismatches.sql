-- Codes that match a product only after trimming both sides.
WITH codes AS (
  SELECT 'pxaprd' AS source_table, prdno, count(*) AS n FROM pxaprd GROUP BY prdno
  UNION ALL SELECT 'xalog2', prdno, count(*) FROM xalog2 GROUP BY prdno
)
SELECT c.source_table, c.prdno, min(r.no) AS product_no, c.n AS "rows"
FROM codes c JOIN prd r ON trim(r.no) = trim(c.prdno)
WHERE c.prdno NOT IN (SELECT no FROM prd)
GROUP BY c.source_table, c.prdno, c.n
