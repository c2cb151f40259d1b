-- Rows, distinct whole rows and extra copies of every source table.
SELECT 'pxa' AS table_name, (SELECT count(*) FROM pxa) AS "rows", (SELECT count(*) FROM (SELECT DISTINCT * FROM pxa)) AS distinct_rows, (SELECT count(*) FROM pxa) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pxa)) AS extra_copies
UNION ALL
SELECT 'pxaprd' AS table_name, (SELECT count(*) FROM pxaprd) AS "rows", (SELECT count(*) FROM (SELECT DISTINCT * FROM pxaprd)) AS distinct_rows, (SELECT count(*) FROM pxaprd) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pxaprd)) AS extra_copies
UNION ALL
SELECT 'xaprd2' AS table_name, (SELECT count(*) FROM xaprd2) AS "rows", (SELECT count(*) FROM (SELECT DISTINCT * FROM xaprd2)) AS distinct_rows, (SELECT count(*) FROM xaprd2) - (SELECT count(*) FROM (SELECT DISTINCT * FROM xaprd2)) AS extra_copies
UNION ALL
SELECT 'xalog2' AS table_name, (SELECT count(*) FROM xalog2) AS "rows", (SELECT count(*) FROM (SELECT DISTINCT * FROM xalog2)) AS distinct_rows, (SELECT count(*) FROM xalog2) - (SELECT count(*) FROM (SELECT DISTINCT * FROM xalog2)) AS extra_copies
UNION ALL
SELECT 'inv' AS table_name, (SELECT count(*) FROM inv) AS "rows", (SELECT count(*) FROM (SELECT DISTINCT * FROM inv)) AS distinct_rows, (SELECT count(*) FROM inv) - (SELECT count(*) FROM (SELECT DISTINCT * FROM inv)) AS extra_copies
UNION ALL
SELECT 'custp' AS table_name, (SELECT count(*) FROM custp) AS "rows", (SELECT count(*) FROM (SELECT DISTINCT * FROM custp)) AS distinct_rows, (SELECT count(*) FROM custp) - (SELECT count(*) FROM (SELECT DISTINCT * FROM custp)) AS extra_copies
UNION ALL
SELECT 'prd' AS table_name, (SELECT count(*) FROM prd) AS "rows", (SELECT count(*) FROM (SELECT DISTINCT * FROM prd)) AS distinct_rows, (SELECT count(*) FROM prd) - (SELECT count(*) FROM (SELECT DISTINCT * FROM prd)) AS extra_copies
UNION ALL
SELECT 'prdtype' AS table_name, (SELECT count(*) FROM prdtype) AS "rows", (SELECT count(*) FROM (SELECT DISTINCT * FROM prdtype)) AS distinct_rows, (SELECT count(*) FROM prdtype) - (SELECT count(*) FROM (SELECT DISTINCT * FROM prdtype)) AS extra_copies
UNION ALL
SELECT 'sku_allowlist' AS table_name, (SELECT count(*) FROM sku_allowlist) AS "rows", (SELECT count(*) FROM (SELECT DISTINCT * FROM sku_allowlist)) AS distinct_rows, (SELECT count(*) FROM sku_allowlist) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sku_allowlist)) AS extra_copies
UNION ALL
SELECT 'feed_cursor' AS table_name, (SELECT count(*) FROM feed_cursor) AS "rows", (SELECT count(*) FROM (SELECT DISTINCT * FROM feed_cursor)) AS distinct_rows, (SELECT count(*) FROM feed_cursor) - (SELECT count(*) FROM (SELECT DISTINCT * FROM feed_cursor)) AS extra_copies
