-- The sales increment cut into ordered chunks of 100 rows.
WITH n AS (
  SELECT key_date, key_time, key_nfno,
         row_number() OVER (ORDER BY key_date NULLS FIRST, key_time NULLS FIRST, key_nfno NULLS FIRST) AS pos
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
  CROSS JOIN (SELECT "date" AS cd, "time" AS ct, nfno AS cn FROM feed_cursor WHERE feed = 'pxa'
      ORDER BY "date" DESC, "time" DESC, nfno DESC LIMIT 1) k
  WHERE m.storeno = 1 AND CASE WHEN regexp_full_match(trim(r.no), '[0-9]+') THEN try_cast(trim(r.no) AS BIGINT) END IN (SELECT prdno FROM sku_allowlist) AND (m."date" > k.cd OR (m."date" = k.cd AND m."time" > k.ct) OR (m."date" = k.cd AND m."time" = k.ct AND m.nfno > k.cn)))
)
SELECT CAST((pos - 1) // 100 + 1 AS INTEGER) AS chunk_no, CAST(count(*) AS INTEGER) AS "rows",
       arg_min_null(key_date, pos) AS first_date, arg_min_null(key_time, pos) AS first_time, arg_min_null(key_nfno, pos) AS first_nfno,
       arg_max_null(key_date, pos) AS last_date, arg_max_null(key_time, pos) AS last_time, arg_max_null(key_nfno, pos) AS last_nfno
FROM n GROUP BY 1
