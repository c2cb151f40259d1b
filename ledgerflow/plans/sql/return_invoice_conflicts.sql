-- Negative-movement transactions without exactly one invoice in their store.
WITH mv AS (SELECT storeno, xano, count(*) AS movement_rows FROM xalog2 WHERE qtty < 0 GROUP BY storeno, xano),
same AS (SELECT storeno, auxLong1 AS xano, count(*) AS n FROM inv GROUP BY storeno, auxLong1),
anyst AS (SELECT auxLong1 AS xano, count(*) AS n FROM inv GROUP BY auxLong1)
SELECT mv.storeno, mv.xano, mv.movement_rows, coalesce(same.n, 0) AS invoice_rows,
       coalesce(anyst.n, 0) - coalesce(same.n, 0) AS other_store_invoices
FROM mv LEFT JOIN same ON same.storeno = mv.storeno AND same.xano = mv.xano
LEFT JOIN anyst ON anyst.xano = mv.xano
WHERE coalesce(same.n, 0) <> 1
