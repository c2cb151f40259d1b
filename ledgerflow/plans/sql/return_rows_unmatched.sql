-- Negative movements that yield no enriched return row, with the first missing link.
WITH inv_keys AS (SELECT DISTINCT storeno, auxLong1 FROM inv),
prod AS (SELECT r.no, t.no AS tno FROM prd r LEFT JOIN prdtype t ON t.no = r.typeno)
SELECT x.xano, x.storeno, x.custno, x.prdno, x."date", x.qtty,
       CASE WHEN c.no IS NULL THEN 'no_customer'
            WHEN d.no IS NULL THEN 'no_product'
            WHEN d.tno IS NULL THEN 'no_category'
            WHEN i.auxLong1 IS NULL THEN 'no_invoice' END AS reason
FROM xalog2 x
LEFT JOIN custp c ON c.no = x.custno
LEFT JOIN prod d ON d.no = x.prdno
LEFT JOIN inv_keys i ON i.storeno = x.storeno AND i.auxLong1 = x.xano
WHERE x.qtty < 0 AND (c.no IS NULL OR d.no IS NULL OR d.tno IS NULL OR i.auxLong1 IS NULL)
