-- The returns increment rendered as export text, nulls blank.
SELECT coalesce(CAST(col_time AS VARCHAR), '') AS col_time,
       coalesce(CAST(col_nfno AS VARCHAR), '') AS col_nfno,
       coalesce(strftime(col_date, '%Y-%m-%d'), '') AS col_date,
       coalesce(document, '') AS document,
       coalesce(CAST(client_internal_code AS VARCHAR), '') AS client_internal_code,
       coalesce(client_name, '') AS client_name,
       coalesce(number, '') AS number,
       coalesce(email, '') AS email,
       coalesce(order_code, '') AS order_code,
       coalesce(strftime(payment_date, '%Y-%m-%d'), '') AS payment_date,
       coalesce(sku, '') AS sku,
       coalesce(product_description, '') AS product_description,
       coalesce(category, '') AS category,
       coalesce(regexp_replace(regexp_replace(CAST(CAST(quantity AS DECIMAL(38,10)) AS VARCHAR), '0+$', ''), '\.$', ''), '') AS quantity,
       coalesce(regexp_replace(regexp_replace(CAST(CAST(total_value AS DECIMAL(38,10)) AS VARCHAR), '0+$', ''), '\.$', ''), '') AS total_value
FROM (SELECT x.storeno AS storeno, x."time" AS col_time, i.nfNfno AS col_nfno,
         CASE WHEN x."date" BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(x."date" AS VARCHAR), '%Y%m%d') AS DATE) END AS col_date,
         c.cpf_cgc AS document, x.custno AS client_internal_code, c.name AS client_name,
         '(' || substring(c.ddd, 1, 2) || ')' || substring(c.tel, 1, 9) AS number, c.email AS email,
         CASE WHEN strpos(x.doc, '/') > 0 THEN substring(x.doc, 1, strpos(x.doc, '/') - 1) || '/' || substring(x.doc, strpos(x.doc, '/') + 1, 2) ELSE '/' || substring(x.doc, 1, 2) END AS order_code,
         CASE WHEN x."date" BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(x."date" AS VARCHAR), '%Y%m%d') AS DATE) END AS payment_date,
         trim(x.prdno) AS sku, r.name AS product_description, t.name AS category,
         x.qtty / 1000 AS quantity, (round_even((CAST(x.qtty AS HUGEINT) * x.price - 1000 * abs(CAST(x.discount AS HUGEINT)))::DOUBLE / 100000.0 * 100, 0) / 100 + 0.0) AS total_value,
         x."date" AS key_date, x."time" AS key_time, i.nfNfno AS key_nfno
  FROM xalog2 x
  JOIN custp c ON c.no = x.custno
  JOIN prd r ON r.no = x.prdno
  JOIN prdtype t ON t.no = r.typeno
  JOIN inv i ON i.storeno = x.storeno AND i.auxLong1 = x.xano
  CROSS JOIN (SELECT "date" AS cd, "time" AS ct, nfno AS cn FROM feed_cursor WHERE feed = 'xalog2'
      ORDER BY "date" DESC, "time" DESC, nfno DESC LIMIT 1) k
  WHERE x.qtty < 0 AND x.storeno = 1 AND CASE WHEN regexp_full_match(trim(r.no), '[0-9]+') THEN try_cast(trim(r.no) AS BIGINT) END IN (SELECT prdno FROM sku_allowlist) AND (x."date" > k.cd OR (x."date" = k.cd AND x."time" > k.ct) OR (x."date" = k.cd AND x."time" = k.ct AND i.nfNfno > k.cn)))
