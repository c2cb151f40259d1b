-- One contact record per client; each value from the registration that bought last and has it.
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
), ranked AS (
  SELECT i.client_id, i.registrations, c.*,
         row_number() OVER (PARTITION BY i.client_id ORDER BY s.last_sale DESC NULLS LAST, c.no) AS place
  FROM custp c JOIN identities i USING (no)
  LEFT JOIN (SELECT custno AS no, max(loaded_at) AS last_sale FROM pxa GROUP BY custno) s USING (no)
)
SELECT client_id, registrations,
       arg_min(name, place) FILTER (trim(name) <> '') AS client_name,
       arg_min(cpf_cgc, place) FILTER (length(regexp_replace(cpf_cgc, '[^0-9]', '', 'g')) IN (11, 14)
         AND len(list_distinct(string_split(regexp_replace(cpf_cgc, '[^0-9]', '', 'g'), ''))) > 1) AS document,
       arg_min(email, place) FILTER (contains(email, '@')) AS email,
       arg_min('(' || substring(ddd, 1, 2) || ')' || substring(tel, 1, 9), place)
         FILTER (ddd IS NOT NULL AND regexp_matches(tel, '[0-9]')) AS number
FROM ranked GROUP BY client_id, registrations
