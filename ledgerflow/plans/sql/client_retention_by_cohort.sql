-- Clients by month of first purchase, and how many of them buy in each later month.
WITH RECURSIVE ids AS (
  SELECT no, regexp_replace(cpf_cgc, '[^0-9]', '', 'g') AS tax, lower(trim(email)) AS mail FROM custp
), held AS (
  SELECT no, 't' || tax AS key FROM ids
  WHERE length(tax) IN (11, 14) AND replace(tax, substring(tax, 1, 1), '') <> ''
  UNION ALL SELECT no, 'e' || mail FROM ids WHERE contains(mail, '@')
), links AS (
  SELECT DISTINCT a.no AS a, b.no AS b FROM held a JOIN held b USING (key) WHERE a.no <> b.no
), reached AS (
  SELECT no AS a, no AS b FROM custp
  UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
), clients AS (SELECT a AS no, min(b) AS client_id FROM reached GROUP BY a), identities AS (
  SELECT no, client_id, count(*) OVER (PARTITION BY client_id) AS registrations
  FROM custp JOIN clients USING (no)
), dated AS (
  SELECT custno, loaded_at,
         CASE WHEN "date" BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST("date" AS VARCHAR), '%Y%m%d') AS DATE) END AS day
  FROM pxa WHERE custno IS NOT NULL
), bought AS (
  SELECT DISTINCT coalesce(i.client_id, d.custno) AS client, year(day) * 12 + month(day) - 1 AS month
  FROM dated d LEFT JOIN identities i ON i.no = d.custno WHERE day <= CAST(loaded_at AS DATE)
), cohorts AS (SELECT client, min(month) AS first FROM bought GROUP BY client
), sizes AS (SELECT first, count(*) AS cohort_clients FROM cohorts GROUP BY first
), grid AS (
  SELECT first, cohort_clients, unnest(range(0, (SELECT max(month) FROM bought) - first + 1)) AS months_later FROM sizes
), counts AS (
  SELECT first, month - first AS months_later, count(*) AS clients FROM bought JOIN cohorts USING (client) GROUP BY ALL
)
SELECT printf('%04d-%02d', first // 12, first % 12 + 1) AS cohort, months_later, coalesce(clients, 0) AS clients,
       cohort_clients, coalesce(clients, 0) / cohort_clients AS share
FROM grid LEFT JOIN counts USING (first, months_later)
