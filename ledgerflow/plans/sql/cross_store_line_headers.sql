-- Sale lines whose store differs from a header with the same transaction.
WITH l AS (SELECT xano, storeno, prdno, count(*) AS line_rows FROM pxaprd GROUP BY xano, storeno, prdno),
h AS (SELECT DISTINCT xano, storeno FROM pxa)
SELECT l.xano, l.storeno AS line_store, h.storeno AS header_store, l.prdno, l.line_rows
FROM l JOIN h ON h.xano = l.xano AND h.storeno <> l.storeno
