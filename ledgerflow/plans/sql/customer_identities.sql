-- Customers united through shared tax ids and e-mails, directly or through others.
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
), clients AS (SELECT a AS no, min(b) AS client_id FROM reached GROUP BY a)
SELECT no AS client_internal_code, client_id, count(*) OVER (PARTITION BY client_id) AS registrations
FROM custp JOIN clients USING (no)
