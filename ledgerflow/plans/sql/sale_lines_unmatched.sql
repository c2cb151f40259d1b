-- Sale lines that yield no enriched sales row, with the first missing link.
WITH hdr AS (
  SELECT m.xano, max(CASE WHEN c.no IS NOT NULL THEN 1 END) AS customer_ok
  FROM pxa m LEFT JOIN custp c ON c.no = m.custno GROUP BY m.xano
), price AS (SELECT DISTINCT xano, storeno, prdno FROM xaprd2),
prod AS (SELECT r.no, t.no AS tno FROM prd r LEFT JOIN prdtype t ON t.no = r.typeno)
SELECT f.xano, f.storeno, f.prdno, f.qtty,
       CASE WHEN h.xano IS NULL THEN 'no_header'
            WHEN p.xano IS NULL THEN 'no_price'
            WHEN h.customer_ok IS NULL THEN 'no_customer'
            WHEN d.no IS NULL THEN 'no_product'
            WHEN d.tno IS NULL THEN 'no_category' END AS reason
FROM pxaprd f
LEFT JOIN hdr h ON h.xano = f.xano
LEFT JOIN price p ON p.xano = f.xano AND p.storeno = f.storeno AND p.prdno = f.prdno
LEFT JOIN prod d ON d.no = f.prdno
WHERE h.xano IS NULL OR p.xano IS NULL OR h.customer_ok IS NULL OR d.no IS NULL OR d.tno IS NULL
