-- Return order code of every distinct document text.
SELECT doc, CASE WHEN strpos(doc, '/') > 0 THEN substring(doc, 1, strpos(doc, '/') - 1) || '/' || substring(doc, strpos(doc, '/') + 1, 2) ELSE '/' || substring(doc, 1, 2) END AS order_code, count(*) AS "rows"
FROM xalog2 WHERE doc IS NOT NULL GROUP BY doc
