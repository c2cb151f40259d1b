-- Sale-line keys with two or more price rows.
WITH g AS (
  SELECT xano, storeno, prdno, count(*) AS price_rows, count(DISTINCT precoUnitario) AS distinct_prices,
         min(precoUnitario) AS min_price, max(precoUnitario) AS max_price
  FROM xaprd2 GROUP BY xano, storeno, prdno HAVING count(*) >= 2
), l AS (SELECT xano, storeno, prdno, count(*) AS n FROM pxaprd GROUP BY xano, storeno, prdno)
SELECT g.xano, g.storeno, g.prdno, g.price_rows, g.distinct_prices, g.min_price, g.max_price,
       coalesce(l.n, 0) AS line_rows
FROM g LEFT JOIN l ON l.xano = g.xano AND l.storeno = g.storeno AND l.prdno = g.prdno
