-- Product codes the integer allow-list test treats specially.
WITH coded AS (
  SELECT no, trim(no) AS sku,
         CASE WHEN regexp_full_match(trim(no), '[0-9]+') THEN regexp_replace(trim(no), '^0+([0-9])', '\1') END AS digits FROM prd
), shared AS (SELECT digits, count(*) AS holders FROM coded WHERE digits IS NOT NULL GROUP BY digits)
SELECT * FROM (
  SELECT c.no, c.sku, try_cast(c.digits AS BIGINT) AS prdno,
         CASE WHEN c.digits IS NULL THEN 'not_integer'
              WHEN s.holders > 1 THEN 'shared_integer'
              WHEN starts_with(c.sku, '0') THEN 'leading_zero' END AS anomaly
  FROM coded c LEFT JOIN shared s ON s.digits = c.digits
) WHERE anomaly IS NOT NULL
