-- Tax ids, digits only, held by two or more customers.
SELECT tax_id, count(*) AS customers, min(no) AS min_no, max(no) AS max_no
FROM (SELECT regexp_replace(cpf_cgc, '[^0-9]', '', 'g') AS tax_id, no FROM custp)
WHERE tax_id IS NOT NULL AND tax_id <> ''
GROUP BY tax_id HAVING count(*) >= 2
