-- Returned against sold quantities per store, order code and product.
WITH returns AS (
  SELECT storeno,
         CASE WHEN strpos(doc, '/') > 0 THEN substring(doc, 1, strpos(doc, '/') - 1) || '/' || substring(doc, strpos(doc, '/') + 1, 2)
              ELSE '/' || substring(doc, 1, 2) END AS order_code,
         trim(prdno) AS sku, -sum(qtty) AS returned
  FROM (SELECT DISTINCT * FROM xalog2) x
  WHERE qtty < 0 AND EXISTS (SELECT 1 FROM inv i WHERE i.storeno = x.storeno AND i.auxLong1 = x.xano)
  GROUP BY ALL
), invoices AS (
  SELECT DISTINCT xano, storeno, CAST(nfno AS VARCHAR) || '/' || substring(nfse, 1, 2) AS order_code FROM pxa
), sold AS (
  SELECT i.storeno, i.order_code, trim(l.prdno) AS sku, sum(coalesce(l.qtty, 0)) AS sold
  FROM invoices i JOIN pxaprd l ON l.xano = i.xano GROUP BY ALL
)
SELECT r.storeno, r.order_code, r.sku, r.returned / 1000 AS returned, coalesce(s.sold, 0) / 1000 AS sold,
       CASE WHEN NOT EXISTS (SELECT 1 FROM invoices i WHERE i.storeno = r.storeno AND i.order_code = r.order_code) THEN 'no_invoice'
            WHEN s.sold IS NULL THEN 'not_sold'
            WHEN r.returned > s.sold THEN 'exceeds' ELSE 'covered' END AS status
FROM returns r LEFT JOIN sold s ON s.storeno = r.storeno AND s.order_code = r.order_code AND s.sku = r.sku
