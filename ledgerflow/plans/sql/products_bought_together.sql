-- Pairs of products in the same sale, and how much more often than by chance.
WITH items AS (
  SELECT DISTINCT xano, trim(prdno) AS sku FROM pxaprd WHERE qtty > 0 AND xano IN (SELECT xano FROM pxa)
), held AS (SELECT sku, count(*) AS n FROM items GROUP BY sku
), pairs AS (
  SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS baskets
  FROM items a JOIN items b ON a.xano = b.xano AND a.sku < b.sku GROUP BY a.sku, b.sku
)
SELECT sku_a, sku_b, baskets, a.n AS baskets_a, b.n AS baskets_b,
       baskets * (SELECT count(DISTINCT xano) FROM items) / (a.n * b.n) AS lift
FROM pairs JOIN held a ON a.sku = sku_a JOIN held b ON b.sku = sku_b
