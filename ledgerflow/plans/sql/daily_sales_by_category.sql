-- Daily published sales by category from the first-run sales feed.
SELECT col_date, category, count(*) AS lines, sum(quantity) AS quantity,
       sum(quantity * total_value) AS sales_value, count(DISTINCT col_nfno) AS invoices
FROM (SELECT m.storeno AS storeno, m."time" AS col_time, m.nfno AS col_nfno,
         CASE WHEN m."date" BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(m."date" AS VARCHAR), '%Y%m%d') AS DATE) END AS col_date,
         c.cpf_cgc AS document, m.custno AS client_internal_code, c.name AS client_name,
         '(' || substring(c.ddd, 1, 2) || ')' || substring(c.tel, 1, 9) AS number, c.email AS email,
         CAST(m.nfno AS VARCHAR) || '/' || m.nfse AS order_code,
         CASE WHEN m."date" BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(m."date" AS VARCHAR), '%Y%m%d') AS DATE) END AS payment_date,
         trim(f.prdno) AS sku, r.name AS product_description, t.name AS category,
         f.qtty / 1000 AS quantity, p.precoUnitario / 100 AS total_value,
         m."date" AS key_date, m."time" AS key_time, m.nfno AS key_nfno
  FROM pxaprd f
  JOIN pxa m ON f.xano = m.xano
  JOIN xaprd2 p ON f.xano = p.xano AND f.prdno = p.prdno AND f.storeno = p.storeno
  JOIN custp c ON c.no = m.custno
  JOIN prd r ON r.no = f.prdno
  JOIN prdtype t ON t.no = r.typeno
  WHERE m.storeno = 1 AND CASE WHEN regexp_full_match(trim(r.no), '[0-9]+') THEN try_cast(trim(r.no) AS BIGINT) END IN (SELECT prdno FROM sku_allowlist) AND (m."date" > 0 OR (m."date" = 0 AND m."time" > 0) OR (m."date" = 0 AND m."time" = 0 AND m.nfno > 0))) GROUP BY col_date, category
