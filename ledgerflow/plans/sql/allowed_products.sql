-- Catalog products whose numeric code is on the allow-list, with their category.
SELECT trim(r.no) AS sku,
       CASE WHEN regexp_full_match(trim(r.no), '[0-9]+') THEN try_cast(trim(r.no) AS BIGINT) END AS prdno,
       r.name AS product_description,
       r.typeno AS typeno,
       t.name AS category
FROM prd r
LEFT JOIN prdtype t ON t.no = r.typeno
WHERE CASE WHEN regexp_full_match(trim(r.no), '[0-9]+') THEN try_cast(trim(r.no) AS BIGINT) END IN (SELECT prdno FROM sku_allowlist)
